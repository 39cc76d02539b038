-- Simulates one strict-watermark load per arrival day and counts the rows each load skips.
WITH RECURSIVE e AS (
    SELECT CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS arrival_date, event_timestamp
    FROM event_log
), days AS (
    SELECT arrival_date, row_number() OVER (ORDER BY arrival_date) AS k FROM (SELECT DISTINCT arrival_date FROM e)
), daymax AS (
    SELECT d.k, e.event_timestamp FROM e JOIN days d USING (arrival_date)
), sim(k, wm_before) AS (
    SELECT 1, TIMESTAMPTZ '1900-01-01 00:00:00+00'
    UNION ALL
    SELECT s.k + 1,
           GREATEST(s.wm_before, COALESCE((SELECT MAX(x.event_timestamp) FROM daymax x
                                           WHERE x.k = s.k AND x.event_timestamp > s.wm_before), s.wm_before))
    FROM sim s WHERE s.k < (SELECT MAX(k) FROM days)
)
SELECT d.arrival_date, count(*) AS rows_arrived,
       count(*) FILTER (WHERE e.event_timestamp IS NULL OR e.event_timestamp <= s.wm_before) AS rows_lost
FROM e JOIN days d USING (arrival_date) JOIN sim s ON s.k = d.k
GROUP BY d.arrival_date
