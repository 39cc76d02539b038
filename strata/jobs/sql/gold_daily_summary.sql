-- Current dimension rows per UTC date of their event time.
SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date, count(*) AS total_events
FROM entity_dim WHERE is_current GROUP BY 1
