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
per_line AS (
  SELECT c.*, l2.first_landed, l2.last_landed FROM classified c
  JOIN (SELECT file_path, line_number, min(landed_at) AS first_landed, max(landed_at) AS last_landed
        FROM staff_feed_lines GROUP BY 1, 2) l2 USING (file_path, line_number)
)
SELECT file_path, CAST(count(*) AS BIGINT) AS lines, CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies,
  CAST(count(*) FILTER (WHERE klass = 'skipped') AS BIGINT) AS skipped,
  CAST(count(*) FILTER (WHERE klass = 'valid') AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE klass = 'rejected') AS BIGINT) AS rejected,
  timezone('UTC', min(first_landed)) AS first_landed_at,
  timezone('UTC', max(last_landed)) AS last_landed_at
FROM per_line GROUP BY file_path ORDER BY file_path
