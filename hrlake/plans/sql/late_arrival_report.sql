-- DuckDB reference for the query of the same name; views are named after the source tables.
WITH recs AS (SELECT DISTINCT ON (record_id) * FROM staff_records),
slots AS (
  SELECT *,
    (CAST(regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) - DATE '1970-01-01') * 4
      + CAST(regexp_extract(source_file, '-([0-9]+)\.[A-Za-z]+$', 1) AS BIGINT) % 4 AS file_slot,
    CAST(floor(epoch_us(ingestion_timestamp) / 21600000000) AS BIGINT) AS record_slot
  FROM recs
)
SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS extract_date, source_file,
  CAST(count(*) AS BIGINT) AS late_records,
  CAST(max(file_slot - record_slot) AS BIGINT) AS max_batches_late,
  CAST(min(file_slot - record_slot) AS BIGINT) AS min_batches_late
FROM slots
WHERE file_slot > record_slot
GROUP BY 1, 2
ORDER BY 1, 2
