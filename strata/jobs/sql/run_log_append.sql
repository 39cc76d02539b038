-- The run-log row of one extraction run at 2024-04-01 00:00:00.
WITH b AS (SELECT count(*) AS n, MAX(last_updated) AS m FROM source_records WHERE last_updated > (SELECT COALESCE(MAX(last_processed_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM control_state WHERE table_name = 'source_records')),
w AS (SELECT COALESCE((SELECT m FROM b), (SELECT COALESCE(MAX(last_processed_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM control_state WHERE table_name = 'source_records')) AS wm)
SELECT '2024-04-01 00:00:00' AS pipeline_run_time, 'source_records' AS source_table, (SELECT n FROM b) AS records_processed,
       CASE WHEN microsecond(timezone('UTC', wm)) % 1000000 = 0 THEN strftime(timezone('UTC', wm), '%Y-%m-%d %H:%M:%S')
            ELSE strftime(timezone('UTC', wm), '%Y-%m-%d %H:%M:%S.%f') END AS last_watermark,
       'SUCCESS' AS status
FROM w
