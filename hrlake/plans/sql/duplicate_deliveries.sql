-- DuckDB reference for the query of the same name; views are named after the source tables.
SELECT record_id, any_value(employee_id) AS employee_id, any_value(source_file) AS source_file,
  CAST(count(*) AS BIGINT) AS copies
FROM staff_records
GROUP BY record_id
HAVING count(*) > 1
