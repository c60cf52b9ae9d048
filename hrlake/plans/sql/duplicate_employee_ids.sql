-- DuckDB reference for the query of the same name; views are named after the source tables.
SELECT employee_id, CAST(count(DISTINCT record_id) AS BIGINT) AS records,
  CAST(count(*) AS BIGINT) AS deliveries,
  timezone('UTC', min(ingestion_timestamp)) AS first_extracted,
  timezone('UTC', max(ingestion_timestamp)) AS last_extracted,
  CAST(count(DISTINCT department) AS BIGINT) AS departments
FROM staff_records
GROUP BY employee_id
HAVING count(DISTINCT record_id) > 1
