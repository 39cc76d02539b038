-- Silver as it was after each of the last eight daily loads.
WITH r AS (SELECT CAST(d AS TIMESTAMPTZ) AS run_time FROM generate_series(TIMESTAMPTZ '2024-03-25 00:00:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00', INTERVAL 1 DAY) g(d)),
s AS (
    SELECT run_time, other_measure FROM r JOIN source_records ON last_updated < run_time
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY run_time, id ORDER BY last_updated DESC, some_measure_column DESC NULLS LAST,
                                             other_measure DESC NULLS LAST, some_dimension_column DESC NULLS LAST) = 1
)
SELECT run_time, count(s.run_time) AS rows, sum(other_measure) AS total_measure, run_time = TIMESTAMPTZ '2024-04-01 00:00:00+00' AS live
FROM r LEFT JOIN s USING (run_time) GROUP BY run_time
