-- Gold after one watermark load into empty layers: batch rows newer than the stored watermark.
WITH src AS (SELECT * FROM source_records WHERE last_updated > (SELECT COALESCE(MAX(last_processed_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM control_state WHERE table_name = 'source_records')),
silver AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_updated DESC NULLS LAST, some_measure_column DESC NULLS LAST,
                                     other_measure DESC NULLS LAST, some_dimension_column DESC NULLS LAST,
                                     tags DESC NULLS LAST, meta DESC NULLS LAST) AS rn
        FROM src WHERE id IS NOT NULL) WHERE rn = 1
    UNION ALL SELECT * FROM src WHERE id IS NULL)
SELECT some_dimension_column, AVG(some_measure_column) AS avg_measure, SUM(other_measure) AS total_measure
FROM silver GROUP BY some_dimension_column
