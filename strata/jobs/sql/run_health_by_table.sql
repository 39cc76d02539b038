-- Runs, successes, failures, rows processed and last success per source table.
WITH d AS (SELECT DISTINCT * FROM run_history),
s AS (SELECT *, upper(trim(status)) AS st FROM d)
SELECT source_table,
       count(*) AS runs,
       count(*) FILTER (WHERE st = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE st = 'FAILED') AS failed,
       CAST(COALESCE(SUM(records_processed) FILTER (WHERE st = 'SUCCESS'), 0) AS BIGINT) AS records_processed,
       MAX(TRY_CAST(pipeline_run_time || '+00:00' AS TIMESTAMPTZ)) FILTER (WHERE st = 'SUCCESS') AS last_success
FROM s GROUP BY source_table
