-- Every feed row with the reason it is quarantined, NULL when accepted.
SELECT *, CASE WHEN customer_id IS NULL THEN 'null_key' WHEN load_date IS NULL THEN 'null_load_date' END AS reject_reason
FROM customer_feed
