-- Average and total measure per exact dimension value over all source rows.
SELECT some_dimension_column, AVG(some_measure_column) AS avg_measure, SUM(other_measure) AS total_measure
FROM source_records GROUP BY some_dimension_column
