-- Non-live files superseded by a later complete run at least 168 hours before 2024-04-01.
WITH m AS (SELECT table_path, run_id, modified_at FROM file_listing WHERE path LIKE '%/\_SUCCESS' ESCAPE '\'),
live AS (SELECT table_path, MAX(run_id) AS live_run FROM m GROUP BY table_path),
sup AS (
    SELECT f.path, f.table_path, f.run_id, f.size_bytes,
           (SELECT m2.modified_at FROM m m2 WHERE m2.table_path = f.table_path AND m2.run_id > f.run_id
            ORDER BY m2.run_id LIMIT 1) AS superseded_at
    FROM file_listing f
)
SELECT s.path, s.table_path, s.run_id, s.size_bytes, s.superseded_at
FROM sup s LEFT JOIN live l ON l.table_path = s.table_path
WHERE (l.live_run IS NULL OR s.run_id <> l.live_run)
  AND s.superseded_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 168 HOUR
