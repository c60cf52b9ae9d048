-- DuckDB reference for the query of the same name; views are named after the source tables.
WITH recs AS (SELECT DISTINCT ON (record_id) * FROM staff_records),
ordered AS (
  SELECT *, lag(struct_pack(first_name, last_name, email, department, job_title, salary, hire_date, location, status))
      OVER (PARTITION BY employee_id ORDER BY ingestion_timestamp, record_id) AS prev,
    row_number() OVER (PARTITION BY employee_id ORDER BY ingestion_timestamp, record_id) AS pos
  FROM recs
),
flagged AS (
  SELECT *, (pos = 1
    OR prev.first_name IS DISTINCT FROM first_name OR prev.last_name IS DISTINCT FROM last_name
    OR prev.email IS DISTINCT FROM email OR prev.department IS DISTINCT FROM department
    OR prev.job_title IS DISTINCT FROM job_title OR prev.salary IS DISTINCT FROM salary
    OR prev.hire_date IS DISTINCT FROM hire_date OR prev.location IS DISTINCT FROM location
    OR prev.status IS DISTINCT FROM status) AS opens
  FROM ordered
),
versions AS (
  SELECT employee_id, record_id, first_name, last_name, email, department, job_title, salary, hire_date, location,
    status, ingestion_timestamp,
    row_number() OVER (PARTITION BY employee_id ORDER BY ingestion_timestamp, record_id) AS version
  FROM flagged WHERE opens
),
history AS (
  SELECT employee_id, CAST(version AS INTEGER) AS version, record_id, first_name, last_name, email, department,
    job_title, salary, hire_date, location, status,
    timezone('UTC', ingestion_timestamp) AS valid_from,
    timezone('UTC', lead(ingestion_timestamp) OVER (PARTITION BY employee_id ORDER BY version)) AS valid_to,
    lead(ingestion_timestamp) OVER (PARTITION BY employee_id ORDER BY version) IS NULL AS is_current
  FROM versions
),
pairs AS (
  SELECT a.employee_id, a.department AS from_department, b.department AS to_department
  FROM history a JOIN history b ON a.employee_id IS NOT DISTINCT FROM b.employee_id AND b.version = a.version + 1
  WHERE a.department IS DISTINCT FROM b.department
)
SELECT from_department, to_department, CAST(count(*) AS BIGINT) AS transfers,
  CAST(count(DISTINCT employee_id) AS BIGINT) AS employees
FROM pairs GROUP BY from_department, to_department
ORDER BY transfers DESC, from_department, to_department
