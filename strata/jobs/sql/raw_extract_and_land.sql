-- Raw rows landed by one extraction: rows newer than the stored watermark.
SELECT *, last_updated AS source_watermark FROM source_records WHERE last_updated > (SELECT COALESCE(MAX(last_processed_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM control_state WHERE table_name = 'source_records')
