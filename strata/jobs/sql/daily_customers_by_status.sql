-- The last log entry of every customer before the end of every day, counted by status.
WITH log AS (
    SELECT customer_id, effective_date AS t, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS fa, CAST(NULL AS VARCHAR) AS sf,
           name, email, address, status, load_date FROM customer_dim
    UNION ALL
    SELECT customer_id, load_date, 1, file_arrival, source_file, name, email, address, status, load_date FROM customer_feed
), days AS (SELECT CAST(d AS DATE) AS snapshot_date FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) g(d)),
states AS (
    SELECT snapshot_date, lower(trim(status, ' ')) AS status
    FROM days JOIN log ON t < CAST(snapshot_date + 1 AS TIMESTAMPTZ) WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id
        ORDER BY t DESC, src DESC, fa DESC NULLS LAST, sf DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
                 address DESC NULLS LAST, status DESC NULLS LAST) = 1
)
SELECT snapshot_date, status, count(*) AS customers FROM states GROUP BY ALL
