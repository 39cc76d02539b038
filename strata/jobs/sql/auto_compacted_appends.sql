-- Rows of each daily append and their running total; how many small files remain is left open.
WITH b AS (
    SELECT try_cast(regexp_extract(source_file, '^raw/events/(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS arrival_date, count(*) AS rows_appended
    FROM event_log GROUP BY 1
)
SELECT arrival_date, rows_appended, sum(rows_appended) OVER (ORDER BY arrival_date NULLS LAST)::BIGINT AS table_rows FROM b
