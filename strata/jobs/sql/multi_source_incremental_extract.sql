-- Batch size and watermarks of three sources extracted under one control table.
WITH w AS (
    SELECT n.table_name, COALESCE(MAX(c.last_processed_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS prev
    FROM (VALUES ('source_records'), ('event_log'), ('customer_feed')) n(table_name)
    LEFT JOIN control_state c ON c.table_name = n.table_name GROUP BY n.table_name
), t AS (
    SELECT 'source_records' AS table_name, last_updated AS ts FROM source_records
    UNION ALL SELECT 'event_log', event_timestamp FROM event_log
    UNION ALL SELECT 'customer_feed', load_date FROM customer_feed
)
SELECT w.table_name, w.prev AS previous_watermark, count(t.ts) AS records_processed, COALESCE(MAX(t.ts), w.prev) AS new_watermark
FROM w LEFT JOIN t ON t.table_name = w.table_name AND t.ts > w.prev
GROUP BY w.table_name, w.prev
