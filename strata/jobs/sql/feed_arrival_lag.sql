-- Daily arrival lag of customer changes.
SELECT CAST(timezone('UTC', file_arrival) AS DATE) AS arrival_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(file_arrival) - epoch_us(load_date) > 86400000000) AS late_rows,
       CAST(floor(MAX(epoch_us(file_arrival) - epoch_us(load_date)) / 1000000.0) AS BIGINT) AS max_lag_seconds,
       count(*) FILTER (WHERE file_arrival < load_date) AS early_rows
FROM customer_feed WHERE load_date IS NOT NULL GROUP BY 1
