-- Latest feed row per customer replaces the current dimension row of that customer or is inserted.
WITH src AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC NULLS LAST, file_arrival DESC NULLS LAST,
                                     source_file DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
                                     address DESC NULLS LAST, status DESC NULLS LAST, loyalty_tier DESC NULLS LAST) AS rn
        FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1
    UNION ALL SELECT * FROM customer_feed WHERE customer_id IS NULL),
tgt AS (SELECT customer_id, name, email, address, status, load_date FROM customer_dim WHERE is_current)
SELECT * FROM tgt WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM src WHERE customer_id IS NOT NULL)
UNION ALL
SELECT customer_id, name, email, address, status, load_date FROM src
