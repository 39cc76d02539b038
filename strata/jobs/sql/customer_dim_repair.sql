-- Customer dimension with intervals rebuilt from version starts; exact repeats count once; NULL-id rows unchanged.
SELECT customer_id, name, email, address, status, load_date, surrogate_key, effective_date,
       CASE WHEN customer_id IS NULL THEN expiry_date ELSE lead(effective_date) OVER w END AS expiry_date,
       CASE WHEN customer_id IS NULL THEN is_current ELSE lead(effective_date) OVER w IS NULL END AS is_current,
       batch_id
FROM (SELECT DISTINCT * FROM customer_dim WHERE customer_id IS NOT NULL
      UNION ALL SELECT * FROM customer_dim WHERE customer_id IS NULL)
WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, batch_id, surrogate_key)
