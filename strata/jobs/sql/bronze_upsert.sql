-- Bronze after a first load up to the cut and an upsert of the later batch by id.
WITH early AS (SELECT * FROM source_records WHERE last_updated <= TIMESTAMPTZ '2024-02-15 00:00:00+00'),
late AS (SELECT * FROM source_records WHERE last_updated > TIMESTAMPTZ '2024-02-15 00:00:00+00'),
b1 AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_updated DESC NULLS LAST, some_measure_column DESC NULLS LAST,
                                     other_measure DESC NULLS LAST, some_dimension_column DESC NULLS LAST,
                                     tags DESC NULLS LAST, meta DESC NULLS LAST) AS rn
        FROM early WHERE id IS NOT NULL) WHERE rn = 1
    UNION ALL SELECT * FROM early WHERE id IS NULL),
b2 AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_updated DESC NULLS LAST, some_measure_column DESC NULLS LAST,
                                     other_measure DESC NULLS LAST, some_dimension_column DESC NULLS LAST,
                                     tags DESC NULLS LAST, meta DESC NULLS LAST) AS rn
        FROM late WHERE id IS NOT NULL) WHERE rn = 1
    UNION ALL SELECT * FROM late WHERE id IS NULL)
SELECT *, last_updated AS source_watermark, TIMESTAMPTZ '2024-02-15 00:00:00+00' AS ingestion_timestamp, true AS is_valid
FROM b1 WHERE id IS NULL OR id NOT IN (SELECT id FROM b2 WHERE id IS NOT NULL)
UNION ALL
SELECT *, last_updated, TIMESTAMPTZ '2024-04-01 00:00:00+00', true FROM b2
