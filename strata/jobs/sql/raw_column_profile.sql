-- Per column of the raw sources: rows, nulls, distinct values; for text also blanks and values told apart by more than spelling.
WITH cells AS (
    SELECT 'source_records' AS table_name, * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM source_records) ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL
    SELECT 'customer_feed', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM customer_feed) ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL
    SELECT 'event_log', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM event_log) ON COLUMNS(*) INTO NAME column_name VALUE v)
), sizes AS (
    SELECT 'source_records' AS table_name, count(*) AS n FROM source_records
    UNION ALL SELECT 'customer_feed', count(*) FROM customer_feed
    UNION ALL SELECT 'event_log', count(*) FROM event_log
)
SELECT k.table_name, k.column_name, any_value(n) AS rows, any_value(n) - count(v) AS nulls, count(DISTINCT v) AS distinct_values,
       CASE WHEN any_value(data_type) = 'VARCHAR' THEN count(*) FILTER (trim(v) = '') END AS blanks,
       CASE WHEN any_value(data_type) = 'VARCHAR' THEN count(DISTINCT lower(trim(v))) END AS folded_values
FROM duckdb_columns() k JOIN sizes USING (table_name) LEFT JOIN cells c ON c.table_name = k.table_name AND c.column_name = k.column_name
GROUP BY ALL
