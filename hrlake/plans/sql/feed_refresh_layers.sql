-- DuckDB reference for the query of the same name; views are named after the source tables.
WITH lines AS (
  SELECT file_path, line_number, min(landed_at) AS landed_at, any_value(line) AS line, count(*) AS copies
  FROM staff_feed_lines GROUP BY file_path, line_number
),
texts AS (SELECT *, regexp_replace(line, '^\x{FEFF}', '') AS txt FROM lines),
parsed AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j
  FROM texts
),
classified AS (
  SELECT *,
    CASE WHEN regexp_full_match(txt, '\s*') THEN 'skipped'
         WHEN j IS NULL THEN 'rejected'
         WHEN (CASE WHEN NOT (json_type(j, '$."employee_id"') IS NULL OR json_type(j, '$."employee_id"') = 'NULL' OR coalesce(json_type(j, '$."employee_id"') = 'VARCHAR', false)) THEN 'employee_id' WHEN NOT (json_type(j, '$."first_name"') IS NULL OR json_type(j, '$."first_name"') = 'NULL' OR coalesce(json_type(j, '$."first_name"') = 'VARCHAR', false)) THEN 'first_name' WHEN NOT (json_type(j, '$."last_name"') IS NULL OR json_type(j, '$."last_name"') = 'NULL' OR coalesce(json_type(j, '$."last_name"') = 'VARCHAR', false)) THEN 'last_name' WHEN NOT (json_type(j, '$."email"') IS NULL OR json_type(j, '$."email"') = 'NULL' OR coalesce(json_type(j, '$."email"') = 'VARCHAR', false)) THEN 'email' WHEN NOT (json_type(j, '$."department"') IS NULL OR json_type(j, '$."department"') = 'NULL' OR coalesce(json_type(j, '$."department"') = 'VARCHAR', false)) THEN 'department' WHEN NOT (json_type(j, '$."job_title"') IS NULL OR json_type(j, '$."job_title"') = 'NULL' OR coalesce(json_type(j, '$."job_title"') = 'VARCHAR', false)) THEN 'job_title' WHEN NOT (json_type(j, '$."salary"') IS NULL OR json_type(j, '$."salary"') = 'NULL' OR coalesce(json_type(j, '$."salary"') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE'), false)) THEN 'salary' WHEN NOT (json_type(j, '$."hire_date"') IS NULL OR json_type(j, '$."hire_date"') = 'NULL' OR coalesce((json_type(j, '$."hire_date"') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$."hire_date"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(j, '$."hire_date"'), '%Y-%m-%d') IS NOT NULL), false)) THEN 'hire_date' WHEN NOT (json_type(j, '$."location"') IS NULL OR json_type(j, '$."location"') = 'NULL' OR coalesce(json_type(j, '$."location"') = 'VARCHAR', false)) THEN 'location' WHEN NOT (json_type(j, '$."status"') IS NULL OR json_type(j, '$."status"') = 'NULL' OR coalesce(json_type(j, '$."status"') = 'VARCHAR', false)) THEN 'status' WHEN NOT (json_type(j, '$."ingestion_timestamp"') IS NULL OR json_type(j, '$."ingestion_timestamp"') = 'NULL' OR coalesce((json_type(j, '$."ingestion_timestamp"') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$."ingestion_timestamp"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') AND try_strptime(json_extract_string(j, '$."ingestion_timestamp"'), '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL), false)) THEN 'ingestion_timestamp' END) IS NOT NULL THEN 'rejected'
         ELSE 'valid' END AS klass,
    CASE WHEN j IS NOT NULL THEN CASE WHEN NOT (json_type(j, '$."employee_id"') IS NULL OR json_type(j, '$."employee_id"') = 'NULL' OR coalesce(json_type(j, '$."employee_id"') = 'VARCHAR', false)) THEN 'employee_id' WHEN NOT (json_type(j, '$."first_name"') IS NULL OR json_type(j, '$."first_name"') = 'NULL' OR coalesce(json_type(j, '$."first_name"') = 'VARCHAR', false)) THEN 'first_name' WHEN NOT (json_type(j, '$."last_name"') IS NULL OR json_type(j, '$."last_name"') = 'NULL' OR coalesce(json_type(j, '$."last_name"') = 'VARCHAR', false)) THEN 'last_name' WHEN NOT (json_type(j, '$."email"') IS NULL OR json_type(j, '$."email"') = 'NULL' OR coalesce(json_type(j, '$."email"') = 'VARCHAR', false)) THEN 'email' WHEN NOT (json_type(j, '$."department"') IS NULL OR json_type(j, '$."department"') = 'NULL' OR coalesce(json_type(j, '$."department"') = 'VARCHAR', false)) THEN 'department' WHEN NOT (json_type(j, '$."job_title"') IS NULL OR json_type(j, '$."job_title"') = 'NULL' OR coalesce(json_type(j, '$."job_title"') = 'VARCHAR', false)) THEN 'job_title' WHEN NOT (json_type(j, '$."salary"') IS NULL OR json_type(j, '$."salary"') = 'NULL' OR coalesce(json_type(j, '$."salary"') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE'), false)) THEN 'salary' WHEN NOT (json_type(j, '$."hire_date"') IS NULL OR json_type(j, '$."hire_date"') = 'NULL' OR coalesce((json_type(j, '$."hire_date"') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$."hire_date"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(j, '$."hire_date"'), '%Y-%m-%d') IS NOT NULL), false)) THEN 'hire_date' WHEN NOT (json_type(j, '$."location"') IS NULL OR json_type(j, '$."location"') = 'NULL' OR coalesce(json_type(j, '$."location"') = 'VARCHAR', false)) THEN 'location' WHEN NOT (json_type(j, '$."status"') IS NULL OR json_type(j, '$."status"') = 'NULL' OR coalesce(json_type(j, '$."status"') = 'VARCHAR', false)) THEN 'status' WHEN NOT (json_type(j, '$."ingestion_timestamp"') IS NULL OR json_type(j, '$."ingestion_timestamp"') = 'NULL' OR coalesce((json_type(j, '$."ingestion_timestamp"') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$."ingestion_timestamp"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') AND try_strptime(json_extract_string(j, '$."ingestion_timestamp"'), '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL), false)) THEN 'ingestion_timestamp' END END AS bad
  FROM parsed
),
feed_bronze AS (
  SELECT json_extract_string(j, '$."employee_id"') AS employee_id,
  json_extract_string(j, '$."first_name"') AS first_name,
  json_extract_string(j, '$."last_name"') AS last_name,
  json_extract_string(j, '$."email"') AS email,
  json_extract_string(j, '$."department"') AS department,
  json_extract_string(j, '$."job_title"') AS job_title,
  CAST(json_extract(j, '$."salary"') AS DOUBLE) AS salary,
  CAST(strptime(json_extract_string(j, '$."hire_date"'), '%Y-%m-%d') AS DATE) AS hire_date,
  json_extract_string(j, '$."location"') AS location,
  json_extract_string(j, '$."status"') AS status,
  strptime(json_extract_string(j, '$."ingestion_timestamp"'), '%Y-%m-%dT%H:%M:%SZ') AS ingestion_timestamp
  FROM classified WHERE klass = 'valid'
),
enriched AS (
  SELECT 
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
    ingestion_timestamp AS bronze_ingestion_timestamp,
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
  FROM feed_bronze
),
silver AS (
  SELECT * FROM enriched
  WHERE CASE WHEN fails_id THEN error('quality rule valid_employee_id failed') ELSE NOT (v_name OR v_salary OR v_hire_date) END
)
SELECT * FROM (
  SELECT 'bronze_employees' AS table_name, 'bronze' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM feed_bronze
  UNION ALL SELECT 'employees_silver_mv', 'silver', CAST(count(*) AS BIGINT) FROM silver
  UNION ALL SELECT 'quality_summary_report', 'gold', CAST(1 AS BIGINT)
  UNION ALL SELECT 'quality_by_department', 'gold', CAST(count(DISTINCT department) AS BIGINT) FROM silver
  UNION ALL SELECT 'quality_salary_distribution', 'gold', CAST(count(DISTINCT salary_band) AS BIGINT) FROM silver
  UNION ALL SELECT 'quality_tenure_distribution', 'gold', CAST(count(DISTINCT tenure_category) AS BIGINT) FROM silver
  UNION ALL SELECT 'quality_employment_status', 'gold',
    CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT status, is_active FROM silver)
)
