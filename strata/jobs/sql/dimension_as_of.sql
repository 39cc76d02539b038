-- Customer versions valid at 2023-11-15 00:00:00.
SELECT customer_id, name, email, address, status, load_date, effective_date, expiry_date FROM customer_dim
WHERE effective_date <= TIMESTAMPTZ '2023-11-15 00:00:00+00'
  AND (expiry_date IS NULL OR expiry_date > TIMESTAMPTZ '2023-11-15 00:00:00+00')
