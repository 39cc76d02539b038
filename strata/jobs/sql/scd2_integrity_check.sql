-- Type-2 integrity faults per customer_id of customer_dim (NULL keys form one group).
WITH d AS (SELECT *, row_number() OVER () AS rid FROM customer_dim),
seq AS (
    SELECT customer_id, effective_date, lag(expiry_date) OVER w AS pe, row_number() OVER w AS rn
    FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, expiry_date NULLS LAST, COALESCE(is_current, false))
)
SELECT customer_id, 'multiple_current' AS problem FROM d GROUP BY customer_id HAVING count(*) FILTER (WHERE is_current) > 1
UNION ALL
SELECT customer_id, 'no_current' FROM d GROUP BY customer_id HAVING count(*) FILTER (WHERE is_current) = 0
UNION ALL
SELECT DISTINCT customer_id, 'bad_interval' FROM d WHERE expiry_date <= effective_date
UNION ALL
SELECT DISTINCT a.customer_id, 'overlap' FROM d a JOIN d b ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.rid < b.rid
WHERE GREATEST(a.effective_date, b.effective_date) < LEAST(COALESCE(a.expiry_date, 'infinity'::TIMESTAMPTZ), COALESCE(b.expiry_date, 'infinity'::TIMESTAMPTZ))
UNION ALL
SELECT DISTINCT customer_id, 'gap' FROM seq WHERE rn > 1 AND pe < effective_date
UNION ALL
SELECT DISTINCT customer_id, 'current_closed' FROM d WHERE is_current AND expiry_date IS NOT NULL
