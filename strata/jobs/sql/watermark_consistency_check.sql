-- Control watermark against the watermark of the last successful logged run.
WITH names AS (SELECT table_name FROM control_state UNION SELECT source_table FROM run_history),
cw AS (SELECT table_name, MAX(last_processed_timestamp) AS w FROM control_state GROUP BY table_name),
ok AS (
    SELECT source_table AS table_name,
           TRY_CAST(pipeline_run_time || '+00:00' AS TIMESTAMPTZ) AS rt,
           TRY_CAST(last_watermark || '+00:00' AS TIMESTAMPTZ) AS lw
    FROM run_history WHERE upper(trim(status)) = 'SUCCESS'
),
lg AS (
    SELECT table_name, lw FROM (
        SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY rt DESC NULLS LAST, lw DESC NULLS LAST) AS rn
        FROM ok) WHERE rn = 1
)
SELECT n.table_name, cw.w AS control_watermark, lg.lw AS logged_watermark,
       CASE WHEN cw.w IS NULL OR lg.lw IS NULL THEN 'missing'
            WHEN cw.w = lg.lw THEN 'match'
            WHEN cw.w > lg.lw THEN 'control_ahead'
            ELSE 'log_ahead' END AS state
FROM names n LEFT JOIN cw ON cw.table_name = n.table_name LEFT JOIN lg ON lg.table_name = n.table_name
