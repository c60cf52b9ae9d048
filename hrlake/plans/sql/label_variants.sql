-- DuckDB reference for the query of the same name; views are named after the source tables.
WITH long AS (
  SELECT 'department' AS column_name, department AS raw_label FROM staff_records
  UNION ALL SELECT 'job_title', job_title FROM staff_records
  UNION ALL SELECT 'location', location FROM staff_records
  UNION ALL SELECT 'status', status FROM staff_records
),
counts AS (
  SELECT column_name, raw_label, CAST(count(*) AS BIGINT) AS rows,
    lower(regexp_replace(raw_label, '^\s+|\s+$', '', 'g')) AS normal_label
  FROM long WHERE raw_label IS NOT NULL
  GROUP BY column_name, raw_label
)
SELECT column_name, normal_label, raw_label, rows
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, normal_label) AS variants FROM counts)
WHERE variants >= 2
ORDER BY column_name, normal_label, raw_label
