-- Per entity of the rebuilt dimension: newest name, versions, and the deduplicated events it had.
WITH s AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY primary_key, event_timestamp
                                     ORDER BY source_file, id NULLS FIRST, name NULLS FIRST, hash NULLS FIRST) AS rn
        FROM event_log) WHERE rn = 1
), su AS (SELECT * FROM s WHERE id IS NOT NULL AND event_timestamp IS NOT NULL),
touched AS (SELECT DISTINCT id FROM su),
log AS (
    SELECT d.id, d.name, d.hash, d.event_timestamp, d.start_date AS t, 0 AS src, CAST(NULL AS BIGINT) AS pk
    FROM entity_dim d JOIN touched USING (id)
    UNION ALL
    SELECT id, name, hash, event_timestamp, event_timestamp, 1, primary_key FROM su
), last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id, t ORDER BY src DESC, pk DESC NULLS LAST,
                                     name NULLS FIRST, hash NULLS FIRST, event_timestamp NULLS FIRST) AS rn
        FROM log) WHERE rn = 1
), ch AS (
    SELECT *, lag(hash) OVER (PARTITION BY id ORDER BY t) AS ph,
           row_number() OVER (PARTITION BY id ORDER BY t) AS k
    FROM last
), v AS (SELECT * FROM ch WHERE k = 1 OR ph IS DISTINCT FROM hash),
vv AS (SELECT id, name, t AS start_date, lead(t) OVER (PARTITION BY id ORDER BY t) AS end_date, hash, event_timestamp FROM v),
dim AS (
    SELECT id, name, start_date FROM vv
    UNION ALL
    SELECT id, name, start_date FROM entity_dim WHERE id IS NULL OR id NOT IN (SELECT id FROM touched)
), activity AS (
    SELECT id, count(*) AS events, count(DISTINCT CAST(event_timestamp AS DATE)) AS active_days,
           min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
    FROM su GROUP BY id
), entity AS (
    SELECT id, first(name ORDER BY start_date DESC, name DESC NULLS LAST) AS name, count(*) AS versions FROM dim GROUP BY id
)
SELECT id, name, versions, coalesce(events, 0) AS events, coalesce(active_days, 0) AS active_days, first_event, last_event
FROM entity LEFT JOIN activity USING (id)
