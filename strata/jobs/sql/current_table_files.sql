-- Data files of each table's newest complete run.
WITH live AS (SELECT table_path, MAX(run_id) AS run_id FROM file_listing WHERE path LIKE '%/\_SUCCESS' ESCAPE '\' GROUP BY table_path)
SELECT f.table_path, f.run_id, f.path, f.size_bytes FROM file_listing f JOIN live USING (table_path, run_id)
WHERE f.path NOT LIKE '%/\_SUCCESS' ESCAPE '\'
