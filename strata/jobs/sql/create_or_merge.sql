-- Silver after a create, a merge and a replayed merge: latest row per id plus NULL-id rows.
WITH src AS (SELECT * FROM source_records WHERE last_updated IS NOT NULL),
silver AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_updated DESC NULLS LAST, some_measure_column DESC NULLS LAST,
                                     other_measure DESC NULLS LAST, some_dimension_column DESC NULLS LAST,
                                     tags DESC NULLS LAST, meta DESC NULLS LAST) AS rn
        FROM src WHERE id IS NOT NULL) WHERE rn = 1
    UNION ALL SELECT * FROM src WHERE id IS NULL)
SELECT * FROM silver
