-- Each event with every dimension version of its id valid at its time.
SELECT e.primary_key, e.event_timestamp, e.id, e.name, d.name AS dim_name, d.hash AS dim_hash, d.start_date AS dim_start_date
FROM event_log e LEFT JOIN entity_dim d
  ON d.id = e.id AND d.start_date <= e.event_timestamp AND (d.end_date IS NULL OR e.event_timestamp < d.end_date)
