-- One row for each event that no daily strict-watermark load took.
WITH RECURSIVE e AS (
    SELECT *, try_cast(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day FROM event_log
), days AS (
    SELECT day, max(event_timestamp) AS top, row_number() OVER (ORDER BY day) AS k FROM e WHERE day IS NOT NULL GROUP BY day
), sim(k, wm) AS (
    SELECT 1, TIMESTAMPTZ '1900-01-01 00:00:00+00'
    UNION ALL
    SELECT s.k + 1, greatest(s.wm, coalesce(d.top, s.wm)) FROM sim s JOIN days d ON d.k = s.k
), r AS (
    SELECT e.*, coalesce(event_timestamp > wm, false) AS taken FROM e LEFT JOIN days USING (day) LEFT JOIN sim USING (k)
)
SELECT primary_key, event_timestamp, id, name, hash, source_file FROM r
QUALIFY NOT bool_or(taken) OVER (PARTITION BY primary_key, event_timestamp)
    AND row_number() OVER (PARTITION BY primary_key, event_timestamp
                           ORDER BY source_file NULLS FIRST, id NULLS FIRST, name NULLS FIRST, hash NULLS FIRST) = 1
