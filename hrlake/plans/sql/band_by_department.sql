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
silver AS (
  SELECT * FROM enriched
  WHERE CASE WHEN fails_id THEN error('quality rule valid_employee_id failed') ELSE NOT (v_name OR v_salary OR v_hire_date) END
),
p AS (SELECT department, salary_band, count(*) AS n,
    count(*) FILTER (WHERE is_active) AS n_active,
    count(*) FILTER (WHERE NOT is_active) AS n_inactive,
    sum(CAST(CAST(salary AS DOUBLE) * 1048576 AS HUGEINT)) AS s,
    CAST(CAST(min(salary) AS DOUBLE) * 1048576 AS HUGEINT) AS smin,
    CAST(CAST(max(salary) AS DOUBLE) * 1048576 AS HUGEINT) AS smax,
    sum(CAST(tenure_years * 100 AS HUGEINT)) AS t FROM silver GROUP BY department, salary_band)
SELECT department, salary_band, CAST(n AS BIGINT) AS employee_count, CAST(n_active AS BIGINT) AS active_count,
  CAST(CAST((20000 * n + sum(n) OVER (PARTITION BY department)) // (2 * sum(n) OVER (PARTITION BY department)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(27, 2)) AS share_of_department_pct,
  CAST(CAST(coalesce(try((200 * s + n * 1048576) // (2 * n * 1048576)), 0) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(15, 2)) AS avg_salary_zar
FROM p
ORDER BY department, salary_band
