-- Hash-guarded merge of the latest deduplicated event per id: close changed rows, insert unseen ids.
WITH s AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY primary_key, event_timestamp
                                     ORDER BY source_file, id NULLS FIRST, name NULLS FIRST, hash NULLS FIRST) AS rn
        FROM event_log) WHERE rn = 1
), src AS (
    SELECT id, name, hash FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_timestamp DESC NULLS LAST, primary_key DESC) AS rn
        FROM s WHERE id IS NOT NULL) WHERE rn = 1
    UNION ALL SELECT id, name, hash FROM s WHERE id IS NULL
), upd AS (
    SELECT d.*, (d.is_current AND x.hash IS NOT NULL AND d.hash IS NOT NULL AND d.hash <> x.hash) AS closing
    FROM entity_dim d LEFT JOIN (SELECT id, hash FROM src WHERE id IS NOT NULL) x ON d.id = x.id
)
SELECT id, name, start_date,
       CASE WHEN closing THEN TIMESTAMPTZ '2024-04-01 00:00:00+00' ELSE end_date END AS end_date,
       CASE WHEN closing THEN false ELSE is_current END AS is_current, hash, event_timestamp
FROM upd
UNION ALL
SELECT id, name, TIMESTAMPTZ '2024-04-01 00:00:00+00', CAST(NULL AS TIMESTAMPTZ), true, hash, CAST(NULL AS TIMESTAMPTZ)
FROM src WHERE id IS NULL OR id NOT IN (SELECT id FROM entity_dim WHERE id IS NOT NULL)
