-- How late events land, per arrival day of their landing file.
WITH e AS (
    SELECT CAST(NULLIF(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS arrival_date,
           CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date
    FROM event_log
), l AS (SELECT arrival_date, arrival_date - event_date AS lag_days FROM e)
SELECT arrival_date, count(*) AS rows,
       count(*) FILTER (WHERE lag_days IS NULL) AS untimed_rows,
       count(*) FILTER (WHERE lag_days > 0) AS late_rows,
       CAST(max(lag_days) AS BIGINT) AS max_lag_days,
       count(*) FILTER (WHERE lag_days < 0) AS early_rows
FROM l GROUP BY arrival_date
