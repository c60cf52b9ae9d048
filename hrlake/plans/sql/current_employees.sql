-- DuckDB reference for the query of the same name; views are named after the source tables.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY ingestion_timestamp DESC, record_id DESC) AS rn,
    count(DISTINCT record_id) OVER (PARTITION BY employee_id) AS records
  FROM staff_records
),
current_rows AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT record_id, employee_id, first_name, last_name, email, department, job_title, salary, hire_date, location,
  status, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp, source_file, CAST(records AS BIGINT) AS records
FROM current_rows
