-- Events strictly newer than 2024-03-01 with their watermark column copied.
SELECT *, event_timestamp AS source_watermark FROM event_log WHERE event_timestamp > TIMESTAMPTZ '2024-03-01 00:00:00+00'
