-- Type-2 integrity faults per id of entity_dim (NULL keys form one group).
WITH d AS (SELECT *, row_number() OVER () AS rid FROM entity_dim),
seq AS (
    SELECT id, start_date, lag(end_date) OVER w AS pe, row_number() OVER w AS rn
    FROM d WINDOW w AS (PARTITION BY id ORDER BY start_date, end_date NULLS LAST, COALESCE(is_current, false))
)
SELECT id, 'multiple_current' AS problem FROM d GROUP BY id HAVING count(*) FILTER (WHERE is_current) > 1
UNION ALL
SELECT id, 'no_current' FROM d GROUP BY id HAVING count(*) FILTER (WHERE is_current) = 0
UNION ALL
SELECT DISTINCT id, 'bad_interval' FROM d WHERE end_date <= start_date
UNION ALL
SELECT DISTINCT a.id, 'overlap' FROM d a JOIN d b ON a.id IS NOT DISTINCT FROM b.id AND a.rid < b.rid
WHERE GREATEST(a.start_date, b.start_date) < LEAST(COALESCE(a.end_date, 'infinity'::TIMESTAMPTZ), COALESCE(b.end_date, 'infinity'::TIMESTAMPTZ))
UNION ALL
SELECT DISTINCT id, 'gap' FROM seq WHERE rn > 1 AND pe < start_date
UNION ALL
SELECT DISTINCT id, 'current_closed' FROM d WHERE is_current AND end_date IS NOT NULL
