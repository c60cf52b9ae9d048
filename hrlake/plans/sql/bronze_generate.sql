-- DuckDB reference for the query of the same name; views are named after the source tables.
WITH rows_ AS (SELECT range AS row_num FROM range(1, 200 + 1)),
salts AS (SELECT unnest(['fname_', 'lname_', 'dept_', 'job_', 'loc_', 'salary_', 'hire_', 'status_']) AS salt),
texts AS (SELECT row_num, salt, salt || CAST(row_num AS VARCHAR) AS txt FROM rows_, salts),
h0 AS (SELECT row_num, salt, xor(list_reduce(list_concat([42::UBIGINT], list_transform(range(length(txt) // 4), lambda j: (ascii(substr(txt, 4 * j + 1, 1)) + ascii(substr(txt, 4 * j + 2, 1)) * 256 + ascii(substr(txt, 4 * j + 3, 1)) * 65536 + ascii(substr(txt, 4 * j + 4, 1)) * 16777216)::UBIGINT), list_transform(range(4 * (length(txt) // 4), length(txt)), lambda j: ascii(substr(txt, j + 1, 1))::UBIGINT)), lambda h, w: (((((xor(h, ((((((((w::UBIGINT * 3432918353) % 4294967296)) << 15) | ((((w::UBIGINT * 3432918353) % 4294967296)) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w::UBIGINT * 3432918353) % 4294967296)) << 15) | ((((w::UBIGINT * 3432918353) % 4294967296)) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), length(txt)::UBIGINT) AS h FROM texts),
f1 AS (SELECT row_num, salt, xor(h, h >> 16) AS h FROM h0),
f2 AS (SELECT row_num, salt, (h * 2246822507) % 4294967296 AS h FROM f1),
f3 AS (SELECT row_num, salt, xor(h, h >> 13) AS h FROM f2),
f4 AS (SELECT row_num, salt, (h * 3266489909) % 4294967296 AS h FROM f3),
f5 AS (SELECT row_num, salt, xor(h, h >> 16) AS h FROM f4),
hashed AS (SELECT row_num, salt, CAST(h AS BIGINT) - CASE WHEN h >= 2147483648 THEN 4294967296::BIGINT ELSE 0 END AS h
           FROM f5),
sizes AS (SELECT list_name, count(*) AS n FROM name_lists GROUP BY list_name),
draws AS (
  SELECT row_num,
    max(abs(h) % 24) FILTER (WHERE salt = 'fname_') AS d_fname,
    max(abs(h) % 24) FILTER (WHERE salt = 'lname_') AS d_lname,
    max(h) FILTER (WHERE salt = 'dept_') AS h_dept,
    max(h) FILTER (WHERE salt = 'job_') AS h_job,
    max(h) FILTER (WHERE salt = 'loc_') AS h_loc,
    max(h) FILTER (WHERE salt = 'fname_') AS h_fname,
    max(h) FILTER (WHERE salt = 'lname_') AS h_lname,
    max(abs(h) % 1200000) FILTER (WHERE salt = 'salary_') AS d_salary,
    max(abs(h) % 1800) FILTER (WHERE salt = 'hire_') AS d_hire,
    max(abs(h) % 100) FILTER (WHERE salt = 'status_') AS d_status
  FROM hashed GROUP BY row_num
),
pick AS (
  SELECT d.*,
    (SELECT value FROM name_lists v WHERE v.list_name = 'first_name'
       AND v.position = abs(d.h_fname) % (SELECT n FROM sizes WHERE list_name = 'first_name')) AS first_name,
    (SELECT value FROM name_lists v WHERE v.list_name = 'last_name'
       AND v.position = abs(d.h_lname) % (SELECT n FROM sizes WHERE list_name = 'last_name')) AS last_name,
    (SELECT value FROM name_lists v WHERE v.list_name = 'department'
       AND v.position = abs(d.h_dept) % (SELECT n FROM sizes WHERE list_name = 'department')) AS department,
    (SELECT value FROM name_lists v WHERE v.list_name = 'job_title'
       AND v.position = abs(d.h_job) % (SELECT n FROM sizes WHERE list_name = 'job_title')) AS job_title,
    (SELECT value FROM name_lists v WHERE v.list_name = 'location'
       AND v.position = abs(d.h_loc) % (SELECT n FROM sizes WHERE list_name = 'location')) AS location
  FROM draws d
),
bronze AS (
  SELECT 'EMP' || lpad(CAST(row_num AS VARCHAR), CAST(greatest(5, length(CAST(row_num AS VARCHAR))) AS INTEGER), '0') AS employee_id,
    first_name, last_name,
    'employee' || CAST(row_num AS VARCHAR) || '@company.com' AS email,
    department, job_title,
    CAST(300000 + d_salary AS INTEGER) AS salary,
    CAST(DATE '2020-01-01' + CAST(d_hire AS INTEGER) AS DATE) AS hire_date,
    location,
    CASE WHEN d_status < 80 THEN 'Active' ELSE 'On Leave' END AS status,
    TIMESTAMP '2026-05-03 06:00:00' AS ingestion_timestamp
  FROM pick
)
SELECT employee_id, first_name, last_name, email, department, job_title, salary, hire_date, location, status,
  ingestion_timestamp
FROM bronze
