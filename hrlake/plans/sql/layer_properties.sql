-- DuckDB reference for the query of the same name; views are named after the source tables.
SELECT * FROM (VALUES
  ('bronze_employees', 'quality', 'bronze'),
  ('employees_silver_mv', 'quality', 'silver'),
  ('quality_summary_report', 'quality', 'gold'),
  ('quality_summary_report', 'report_type', 'executive_summary'),
  ('quality_by_department', 'quality', 'gold'),
  ('quality_by_department', 'report_type', 'department_analysis'),
  ('quality_salary_distribution', 'quality', 'gold'),
  ('quality_salary_distribution', 'report_type', 'compensation_analysis'),
  ('quality_tenure_distribution', 'quality', 'gold'),
  ('quality_tenure_distribution', 'report_type', 'tenure_analysis'),
  ('quality_employment_status', 'quality', 'gold'),
  ('quality_employment_status', 'report_type', 'status_monitoring')
) AS t(table_name, property, value)
