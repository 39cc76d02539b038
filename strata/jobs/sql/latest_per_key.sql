-- Latest event per entity id; NULL-id events pass through.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_timestamp DESC NULLS LAST, primary_key DESC,
                                 source_file, name NULLS FIRST, hash NULLS FIRST) AS rn
    FROM event_log WHERE id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT * FROM event_log WHERE id IS NULL
