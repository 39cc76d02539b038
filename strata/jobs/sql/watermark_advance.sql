-- Control table after advancing source_records to its newest extracted row.
WITH w AS (
    SELECT COALESCE(MAX(last_processed_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS w
    FROM control_state WHERE table_name = 'source_records'
), n AS (
    SELECT COALESCE(MAX(last_updated), (SELECT w FROM w)) AS nw
    FROM source_records WHERE last_updated > (SELECT w FROM w)
)
SELECT table_name, last_processed_timestamp, processed_at
FROM control_state WHERE table_name IS DISTINCT FROM 'source_records'
UNION ALL
SELECT 'source_records', nw, TIMESTAMPTZ '2024-04-01 00:00:00+00' FROM n
