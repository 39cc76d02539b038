-- Changes from the current dimension snapshot to the latest feed snapshot.
WITH after AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC NULLS LAST, file_arrival DESC NULLS LAST,
                                     source_file DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
                                     address DESC NULLS LAST, status DESC NULLS LAST, loyalty_tier DESC NULLS LAST) AS rn
        FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1
    UNION ALL SELECT * FROM customer_feed WHERE customer_id IS NULL) WHERE customer_id IS NOT NULL),
before AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC NULLS LAST, name NULLS FIRST,
                                     email NULLS FIRST, address NULLS FIRST, status NULLS FIRST,
                                     load_date NULLS FIRST, surrogate_key NULLS FIRST) AS rn
        FROM customer_dim WHERE is_current AND customer_id IS NOT NULL) WHERE rn = 1
), j AS (
    SELECT COALESCE(b.customer_id, a.customer_id) AS customer_id,
           b.customer_id IS NOT NULL AS hb, a.customer_id IS NOT NULL AS ha,
           b.name AS bn, b.email AS be, b.address AS ba, b.status AS bs,
           a.name AS an, a.email AS ae, a.address AS aa, a.status AS as_
    FROM before b FULL OUTER JOIN after a ON a.customer_id = b.customer_id
)
SELECT customer_id, an AS name, ae AS email, aa AS address, as_ AS status, 'insert' AS _change_type FROM j WHERE NOT hb
UNION ALL SELECT customer_id, bn, be, ba, bs, 'delete' FROM j WHERE NOT ha
UNION ALL SELECT customer_id, bn, be, ba, bs, 'update_preimage' FROM j
  WHERE hb AND ha AND (bn IS DISTINCT FROM an OR be IS DISTINCT FROM ae OR ba IS DISTINCT FROM aa OR bs IS DISTINCT FROM as_)
UNION ALL SELECT customer_id, an, ae, aa, as_, 'update_postimage' FROM j
  WHERE hb AND ha AND (bn IS DISTINCT FROM an OR be IS DISTINCT FROM ae OR ba IS DISTINCT FROM aa OR bs IS DISTINCT FROM as_)
