-- Maintenance plan per table: live files, small files, compacted count and what retention removes.
WITH m AS (SELECT table_path, run_id, modified_at FROM file_listing WHERE path LIKE '%/\_SUCCESS' ESCAPE '\'),
live AS (SELECT table_path, MAX(run_id) AS live_run FROM m GROUP BY table_path),
lf AS (
    SELECT f.table_path, count(*) AS live_files, SUM(size_bytes) AS live_bytes,
           count(*) FILTER (WHERE size_bytes < 67108864) AS small_files
    FROM file_listing f JOIN live l ON l.table_path = f.table_path AND l.live_run = f.run_id
    WHERE f.path NOT LIKE '%/\_SUCCESS' ESCAPE '\' GROUP BY f.table_path
), sup AS (
    SELECT f.*, (SELECT m2.modified_at FROM m m2 WHERE m2.table_path = f.table_path AND m2.run_id > f.run_id
                 ORDER BY m2.run_id LIMIT 1) AS superseded_at
    FROM file_listing f
), ex AS (
    SELECT s.table_path, count(*) AS expired_files, SUM(s.size_bytes) AS expired_bytes
    FROM sup s LEFT JOIN live l ON l.table_path = s.table_path
    WHERE (l.live_run IS NULL OR s.run_id <> l.live_run)
      AND s.superseded_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 168 HOUR
    GROUP BY s.table_path
)
SELECT t.table_path,
       COALESCE(lf.live_files, 0) AS live_files,
       CAST(COALESCE(lf.live_bytes, 0) AS BIGINT) AS live_bytes,
       COALESCE(lf.small_files, 0) AS small_files,
       CAST(CASE WHEN COALESCE(lf.live_files, 0) = 0 THEN 0 ELSE GREATEST(1, ceil(lf.live_bytes / 134217728.0)) END AS BIGINT) AS planned_files,
       COALESCE(ex.expired_files, 0) AS expired_files,
       CAST(COALESCE(ex.expired_bytes, 0) AS BIGINT) AS expired_bytes
FROM (SELECT DISTINCT table_path FROM file_listing) t
LEFT JOIN lf ON lf.table_path = t.table_path LEFT JOIN ex ON ex.table_path = t.table_path
