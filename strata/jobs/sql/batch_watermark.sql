-- Batch size and new watermark for two previous watermarks.
SELECT p.previous, count(e.event_timestamp) AS records_processed, COALESCE(MAX(e.event_timestamp), p.previous) AS new_watermark
FROM (VALUES (TIMESTAMPTZ '2024-03-01 00:00:00+00'), (TIMESTAMPTZ '2025-01-01 00:00:00+00')) p(previous)
LEFT JOIN event_log e ON e.event_timestamp > p.previous
GROUP BY p.previous
