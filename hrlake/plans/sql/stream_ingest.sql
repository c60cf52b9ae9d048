-- DuckDB reference for the query of the same name; views are named after the source tables.
SELECT record_id, employee_id, first_name, last_name, email, department, job_title, salary,
  hire_date, location, status, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp, source_file
FROM staff_records
