-- Daily write activity per lake layer.
SELECT regexp_extract(table_path, '/lake/([^/]+)', 1) AS layer,
       CAST(timezone('UTC', started_at) AS DATE) AS run_date,
       count(*) AS runs,
       count(*) FILTER (WHERE committed_at IS NULL) AS uncommitted,
       SUM(rows_written) AS rows_written,
       MEDIAN((epoch_us(committed_at) - epoch_us(started_at)) / 1000000.0) AS median_seconds
FROM table_commits GROUP BY 1, 2
