-- Per landing file: rows, survivors of (primary_key, event_timestamp) deduplication, dropped repeats.
WITH s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY primary_key, event_timestamp
                                     ORDER BY source_file, id NULLS FIRST, name NULLS FIRST, hash NULLS FIRST) AS rn
        FROM event_log) WHERE rn = 1
), r AS (SELECT source_file, count(*) AS rows FROM event_log GROUP BY source_file),
k AS (SELECT source_file, count(*) AS kept FROM s GROUP BY source_file)
SELECT r.source_file, r.rows, COALESCE(k.kept, 0) AS kept, r.rows - COALESCE(k.kept, 0) AS dropped
FROM r LEFT JOIN k ON k.source_file = r.source_file
