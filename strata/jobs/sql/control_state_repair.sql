-- One control row per source name (case and trailing spaces aside), the greatest watermark winning.
SELECT table_name, last_processed_timestamp, processed_at
FROM (SELECT lower(rtrim(table_name, ' ')) AS table_name, last_processed_timestamp, processed_at,
             row_number() OVER (PARTITION BY lower(rtrim(table_name, ' '))
                                ORDER BY last_processed_timestamp DESC NULLS LAST, processed_at DESC NULLS LAST) AS rn
      FROM control_state)
WHERE rn = 1
