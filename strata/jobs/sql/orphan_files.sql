-- Files of runs unknown to the commit table or never committed.
SELECT f.path, f.table_path, f.run_id, f.size_bytes,
       CASE WHEN c.run_id IS NULL THEN 'unknown_run' ELSE 'uncommitted_run' END AS reason
FROM file_listing f LEFT JOIN table_commits c ON c.run_id = f.run_id
WHERE c.run_id IS NULL OR c.committed_at IS NULL
