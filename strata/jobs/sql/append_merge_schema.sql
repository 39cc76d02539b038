-- All source rows once each; meta reads NULL for rows of the first append, which lacked it.
SELECT id, last_updated, some_dimension_column, some_measure_column, other_measure, tags,
       CASE WHEN last_updated IS NULL OR last_updated < TIMESTAMPTZ '2024-02-15 00:00:00+00' THEN NULL ELSE meta END AS meta
FROM source_records
