-- The ten most frequent keys of each merge key column, with their share of the table's rows.
WITH keys AS (
    SELECT 'source_records' AS table_name, 'id' AS key_column, id AS key_value FROM source_records
    UNION ALL SELECT 'customer_feed', 'customer_id', customer_id FROM customer_feed
    UNION ALL SELECT 'customer_dim', 'customer_id', customer_id FROM customer_dim
    UNION ALL SELECT 'event_log', 'primary_key', primary_key FROM event_log
    UNION ALL SELECT 'event_log', 'id', id FROM event_log
    UNION ALL SELECT 'entity_dim', 'id', id FROM entity_dim),
counted AS (SELECT table_name, key_column, key_value, count(*) AS n FROM keys GROUP BY ALL),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY table_name, key_column) AS total,
                  row_number() OVER (PARTITION BY table_name, key_column ORDER BY n DESC, key_value NULLS FIRST) AS key_rank
           FROM counted)
SELECT table_name, key_column, CAST(key_rank AS INTEGER) AS key_rank, key_value, n AS rows, CAST(n AS DOUBLE) / total AS share
FROM ranked WHERE key_rank <= 10
