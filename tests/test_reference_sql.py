"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import SQL_DIR, diff, duckdb_rows, reference_sql
from hrlake.plans import feed_jobs, incremental, jobs
from hrlake.streaming import jobs as streams

QUERIES = {
    "silver_refresh": jobs.silver_refresh,
    "silver_input_check": jobs.silver_input_check,
    "enrich_employees": jobs.enrich_employees,
    "expectation_metrics": jobs.expectation_metrics,
    "dropped_rows": jobs.dropped_rows,
    "warned_rows": jobs.warned_rows,
    "summary_report": jobs.summary_report,
    "department_report": jobs.department_report,
    "salary_distribution": jobs.salary_distribution,
    "tenure_distribution": jobs.tenure_distribution,
    "status_report": jobs.status_report,
    "location_report": jobs.location_report,
    "job_title_report": jobs.job_title_report,
    "department_location_matrix": jobs.department_location_matrix,
    "band_by_department": jobs.band_by_department,
    "tenure_by_department": jobs.tenure_by_department,
    "hire_cohort_report": jobs.hire_cohort_report,
    "duplicate_deliveries": jobs.duplicate_deliveries,
    "duplicate_employee_ids": jobs.duplicate_employee_ids,
    "label_variants": jobs.label_variants,
    "rule_metrics_by_file": jobs.rule_metrics_by_file,
    "ingestion_volume_by_day": jobs.ingestion_volume_by_day,
    "refresh_layers": jobs.refresh_layers,
    "layer_properties": jobs.layer_properties,
    "bronze_generate": jobs.bronze_generate,
    "generated_salary_distribution": jobs.generated_salary_distribution,
    "current_employees": incremental.current_employees,
    "current_silver": incremental.current_silver,
    "current_department_report": incremental.current_department_report,
    "employee_history": incremental.employee_history,
    "status_transitions": incremental.status_transitions,
    "department_transfers": incremental.department_transfers,
    "salary_changes": incremental.salary_changes,
    "headcount_as_of": incremental.headcount_as_of,
    "late_arrival_report": incremental.late_arrival_report,
    "ingest_feed_lines": feed_jobs.ingest_feed_lines,
    "feed_quarantine": feed_jobs.feed_quarantine,
    "feed_file_audit": feed_jobs.feed_file_audit,
    "feed_lateness": feed_jobs.feed_lateness,
    "quarantine_summary": feed_jobs.quarantine_summary,
    "feed_refresh_layers": feed_jobs.feed_refresh_layers,
    "stream_ingest": streams.stream_ingest,
    "stream_silver": streams.stream_silver,
    "stream_rule_metrics": streams.stream_rule_metrics,
    "stream_summary_report": streams.stream_summary_report,
    "stream_department_report": streams.stream_department_report,
    "stream_salary_distribution": streams.stream_salary_distribution,
    "stream_tenure_distribution": streams.stream_tenure_distribution,
    "stream_status_report": streams.stream_status_report,
    "stream_current_employees": streams.stream_current_employees,
    "stream_employee_history": streams.stream_employee_history,
    "stream_ingest_feed": streams.stream_ingest_feed,
}


@pytest.mark.parametrize("name", sorted(n for n in QUERIES if (SQL_DIR / f"{n}.sql").exists()))
def test_matches_reference_sql(spark, data_dir, name, request):
    scale = request.config.getoption("--scale", default="sf0.001")
    source = data_dir / scale
    df = QUERIES[name](spark, str(source))
    got = df.collect()
    columns, expected = duckdb_rows(reference_sql(name), source)
    assert df.columns == list(columns)
    problem = diff(got, expected)
    assert not problem, problem
