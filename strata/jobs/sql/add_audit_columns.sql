-- Every source row with the run's ingestion time and a never-NULL validity flag.
SELECT *, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS ingestion_timestamp, COALESCE(some_measure_column > 0, false) AS is_valid
FROM source_records
