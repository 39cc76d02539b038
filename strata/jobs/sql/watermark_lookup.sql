-- Watermark per run-log source name plus an unseen name, defaulting to 1900-01-01.
WITH names AS (
    SELECT DISTINCT source_table AS table_name FROM run_history
    UNION SELECT 'unknown_table'
)
SELECT n.table_name,
       COALESCE(MAX(c.last_processed_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS watermark
FROM names n LEFT JOIN control_state c ON c.table_name = n.table_name
GROUP BY n.table_name
