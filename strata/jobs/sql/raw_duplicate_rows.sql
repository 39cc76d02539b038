-- Source rows present more than once, with their number of copies.
SELECT id, last_updated, some_dimension_column, some_measure_column, other_measure, tags, meta, count(*) AS copies
FROM source_records GROUP BY ALL HAVING count(*) > 1
