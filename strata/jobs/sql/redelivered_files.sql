-- Files repeating (primary_key, event_timestamp) pairs that a file with a smaller name delivered.
WITH m AS (
    SELECT source_file, source_file > MIN(source_file) OVER (PARTITION BY primary_key, event_timestamp) AS rep
    FROM event_log
)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE rep) AS repeated_rows,
       count(*) FILTER (WHERE rep) = count(*) AS fully_redelivered
FROM m GROUP BY source_file HAVING count(*) FILTER (WHERE rep) > 0
