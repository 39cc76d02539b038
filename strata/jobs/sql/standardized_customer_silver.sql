-- Newest feed row per customer with standardized text; unusable e-mail addresses and statuses are emptied and named.
WITH newest AS (
    SELECT * FROM customer_feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC NULLS LAST, file_arrival DESC NULLS LAST,
                               source_file DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
                               address DESC NULLS LAST, status DESC NULLS LAST) = 1
), spaced AS (
    SELECT customer_id, load_date, nullif(trim(regexp_replace(COLUMNS(['name', 'email', 'address', 'status']),
        '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '')
    FROM newest
), standard AS (
    SELECT customer_id, name, lower(email) AS email, address, lower(status) AS status, load_date FROM spaced
), judged AS (
    SELECT *, email NOT SIMILAR TO '[^@ ]+@[^@ ]+' AS bad_email, status NOT IN ('active', 'inactive', 'suspended', 'closed') AS bad_status FROM standard
)
SELECT customer_id, name, CASE WHEN NOT bad_email THEN email END AS email, address, CASE WHEN NOT bad_status THEN status END AS status, load_date,
       nullif(concat_ws(',', CASE WHEN bad_email THEN 'email' END, CASE WHEN bad_status THEN 'status' END), '') AS rejected
FROM judged
