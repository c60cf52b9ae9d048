-- DuckDB reference for the query of the same name; views are named after the source tables.
WITH enriched AS (
  SELECT record_id, source_file, ingestion_timestamp AS raw_ts,
    employee_id,
    first_name || ' ' || last_name AS full_name,
    first_name,
    last_name,
    lower(trim(email, ' ')) AS email,
    coalesce(department, 'Unknown') AS department,
    coalesce(job_title, 'Not Specified') AS job_title,
    coalesce(location, 'Unknown') AS location,
    CAST(coalesce(salary, 0) AS FLOAT) AS salary,
    CASE WHEN salary IS NULL OR salary = 0 THEN 'Not Specified'
         WHEN salary < 400000 THEN 'Entry Level (< R400k)'
         WHEN salary < 700000 THEN 'Mid Level (R400k-R700k)'
         WHEN salary < 1000000 THEN 'Senior (R700k-R1M)'
         WHEN salary < 1300000 THEN 'Executive (R1M-R1.3M)'
         ELSE 'C-Suite (>= R1.3M)' END AS salary_band,
    hire_date,
    CAST(CAST(coalesce(greatest((datediff('day', hire_date, DATE '2026-05-03') * 800 + 1461) // 2922, 0), 0) AS DECIMAL(18, 0))
         * 0.01 AS DECIMAL(10, 2)) AS tenure_years,
    CASE WHEN datediff('day', hire_date, DATE '2026-05-03') < 730 THEN 'Entry Level'
         WHEN datediff('day', hire_date, DATE '2026-05-03') < 1825 THEN 'Mid Level'
         ELSE 'Senior Level' END AS tenure_category,
    coalesce(status, 'Unknown') AS status,
    coalesce(lower(status) = 'active', false) AS is_active,
    timezone('UTC', ingestion_timestamp) AS bronze_ingestion_timestamp,
    TIMESTAMP '2026-05-03 06:00:00' AS silver_processed_timestamp,
    (employee_id IS NULL OR employee_id = '') AS fails_id,
    (first_name IS NULL OR last_name IS NULL) AS v_name,
    (department IS NULL) AS v_department_raw,
    (location IS NULL) AS v_location_raw,
    NOT coalesce(CAST(coalesce(salary, 0) AS FLOAT) > 0, false) AS v_salary,
    NOT coalesce(salary > 0, false) AS v_salary_raw,
    (hire_date IS NULL OR hire_date > DATE '2026-05-03') AS v_hire_date,
    NOT coalesce(lower(trim(email, ' ')) LIKE '%@%.%', false) AS v_email,
    NOT coalesce(email LIKE '%@%.%', false) AS v_email_raw,
    NOT coalesce(CAST(coalesce(salary, 0) AS FLOAT) BETWEEN 250000 AND 2000000, false) AS v_range,
    NOT coalesce(salary BETWEEN 250000 AND 2000000, false) AS v_range_raw
  FROM staff_records
),
m AS (
  SELECT 'output' AS check_mode, 0 AS o, 'valid_employee_id' AS rule, 'fail' AS action, CAST(count(*) FILTER (WHERE NOT (fails_id)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE fails_id) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'output' AS check_mode, 1 AS o, 'valid_name' AS rule, 'drop' AS action, CAST(count(*) FILTER (WHERE NOT (v_name)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE v_name) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'output' AS check_mode, 2 AS o, 'valid_department' AS rule, 'drop' AS action, CAST(count(*) FILTER (WHERE NOT (false)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'output' AS check_mode, 3 AS o, 'valid_salary' AS rule, 'drop' AS action, CAST(count(*) FILTER (WHERE NOT (v_salary)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE v_salary) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'output' AS check_mode, 4 AS o, 'valid_hire_date' AS rule, 'drop' AS action, CAST(count(*) FILTER (WHERE NOT (v_hire_date)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE v_hire_date) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'output' AS check_mode, 5 AS o, 'valid_location' AS rule, 'drop' AS action, CAST(count(*) FILTER (WHERE NOT (false)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'output' AS check_mode, 6 AS o, 'valid_email_format' AS rule, 'warn' AS action, CAST(count(*) FILTER (WHERE NOT (v_email)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE v_email) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'output' AS check_mode, 7 AS o, 'reasonable_salary_range' AS rule, 'warn' AS action, CAST(count(*) FILTER (WHERE NOT (v_range)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE v_range) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'input' AS check_mode, 0 AS o, 'valid_employee_id' AS rule, 'fail' AS action, CAST(count(*) FILTER (WHERE NOT (fails_id)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE fails_id) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'input' AS check_mode, 1 AS o, 'valid_name' AS rule, 'drop' AS action, CAST(count(*) FILTER (WHERE NOT (v_name)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE v_name) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'input' AS check_mode, 2 AS o, 'valid_department' AS rule, 'drop' AS action, CAST(count(*) FILTER (WHERE NOT (v_department_raw)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE v_department_raw) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'input' AS check_mode, 3 AS o, 'valid_salary' AS rule, 'drop' AS action, CAST(count(*) FILTER (WHERE NOT (v_salary_raw)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE v_salary_raw) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'input' AS check_mode, 4 AS o, 'valid_hire_date' AS rule, 'drop' AS action, CAST(count(*) FILTER (WHERE NOT (v_hire_date)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE v_hire_date) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'input' AS check_mode, 5 AS o, 'valid_location' AS rule, 'drop' AS action, CAST(count(*) FILTER (WHERE NOT (v_location_raw)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE v_location_raw) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'input' AS check_mode, 6 AS o, 'valid_email_format' AS rule, 'warn' AS action, CAST(count(*) FILTER (WHERE NOT (v_email_raw)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE v_email_raw) AS BIGINT) AS failed FROM enriched
  UNION ALL
  SELECT 'input' AS check_mode, 7 AS o, 'reasonable_salary_range' AS rule, 'warn' AS action, CAST(count(*) FILTER (WHERE NOT (v_range_raw)) AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE v_range_raw) AS BIGINT) AS failed FROM enriched
)
SELECT check_mode, rule, action, passed, failed FROM m ORDER BY check_mode DESC, o
