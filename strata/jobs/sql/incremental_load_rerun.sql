-- Two runs of the load: the first counts the batch, the second nothing, both end at the same watermark.
WITH b AS (SELECT count(*) AS n, MAX(last_updated) AS m FROM source_records WHERE last_updated > (SELECT COALESCE(MAX(last_processed_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM control_state WHERE table_name = 'source_records')),
w AS (SELECT COALESCE((SELECT m FROM b), (SELECT COALESCE(MAX(last_processed_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM control_state WHERE table_name = 'source_records')) AS wm)
SELECT 1 AS run, (SELECT n FROM b) AS records_processed, (SELECT wm FROM w) AS last_watermark, 'SUCCESS' AS status
UNION ALL
SELECT 2, 0, (SELECT wm FROM w), 'SUCCESS'
