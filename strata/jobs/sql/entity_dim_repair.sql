-- Entity dimension with intervals rebuilt from version starts; exact repeats count once;
-- rows without id or start unchanged.
SELECT id, name, start_date,
       CASE WHEN id IS NULL OR start_date IS NULL THEN end_date
            ELSE lead(start_date) OVER w END AS end_date,
       CASE WHEN id IS NULL OR start_date IS NULL THEN is_current
            ELSE lead(start_date) OVER w IS NULL END AS is_current,
       hash, event_timestamp
FROM (SELECT DISTINCT * FROM entity_dim WHERE id IS NOT NULL AND start_date IS NOT NULL
      UNION ALL SELECT * FROM entity_dim WHERE id IS NULL OR start_date IS NULL)
WINDOW w AS (PARTITION BY id, (start_date IS NULL)
             ORDER BY start_date, event_timestamp NULLS FIRST, hash NULLS FIRST, name NULLS FIRST)
