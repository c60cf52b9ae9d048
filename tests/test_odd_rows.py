"""The small copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from hrlake.plans import feed_jobs, incremental, jobs


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


def test_missing_employee_ids_fail_the_silver_run(spark, odd, lake):
    with pytest.raises(Exception, match="valid_employee_id"):
        jobs.silver_refresh(spark, odd, lake=lake)
    assert not lake.exists("employees_silver_mv")


def test_rule_free_jobs_cover_every_row(spark, odd):
    total = spark.read.parquet(f"{odd}/staff_records.parquet").count()
    assert jobs.enrich_employees(spark, odd).count() == total
    metrics = {(r["check_mode"], r["rule"]): r for r in jobs.expectation_metrics(spark, odd).collect()}
    assert metrics[("output", "valid_employee_id")]["failed"] > 0
    assert all(r["passed"] + r["failed"] == total for r in metrics.values())
    files = jobs.rule_metrics_by_file(spark, odd)
    assert files.groupBy("rule").sum("rows").collect()[0][1] == total
    assert sum(r["copies"] - 1 for r in jobs.duplicate_deliveries(spark, odd).collect()) == (
        total - spark.read.parquet(f"{odd}/staff_records.parquet").select("record_id").distinct().count())


def test_history_and_feed_on_odd_rows(spark, odd, lake):
    history = incremental.employee_history(spark, odd, lake=lake)
    current = history.filter("is_current").count()
    ids = spark.read.parquet(f"{odd}/staff_records.parquet").select("employee_id").distinct().count()
    assert current == ids
    lines = spark.read.parquet(f"{odd}/staff_feed_lines.parquet").select("file_path", "line_number").distinct().count()
    audit = feed_jobs.feed_file_audit(spark, odd).agg({"lines": "sum"}).first()[0]
    assert audit == lines
