-- Silver up to 2024-03-31 23:00 merged with the later rows, and which of 256 key partitions those touch.
WITH ranked AS (
    SELECT *, ((id % 256) + 256) % 256 AS part, last_updated > TIMESTAMPTZ '2024-03-31 23:00:00+00' AS late
    FROM source_records WHERE last_updated IS NOT NULL),
latest AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, some_measure_column DESC NULLS LAST,
                                     other_measure DESC NULLS LAST, some_dimension_column DESC NULLS LAST,
                                     tags DESC NULLS LAST, meta DESC NULLS LAST) AS rn
        FROM ranked WHERE id IS NOT NULL) WHERE rn = 1
    UNION ALL SELECT * FROM ranked WHERE id IS NULL)
SELECT * EXCLUDE (part, late), CAST(part AS INTEGER) AS silver_partition,
       EXISTS (SELECT 1 FROM ranked r WHERE r.late AND r.part IS NOT DISTINCT FROM latest.part) AS rewritten
FROM latest
