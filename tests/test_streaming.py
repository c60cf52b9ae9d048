"""Streaming jobs over several landed files equal the batch jobs, also across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hrlake.plans import feed_jobs, incremental, jobs
from hrlake.sinks.lake import Lake
from hrlake.sources.tables import STAFF_RECORDS_SCHEMA, read_feed_lines, read_staff_records
from hrlake.streaming import jobs as S


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def landing(spark, data_dir, tmp_path):
    """A source folder whose staff_records and feed lines arrive as several files; half land first."""
    src = tmp_path / "src"
    records = read_staff_records(spark, str(data_dir / "sf0.001")).withColumn("_part", F.col("record_id") % 6)
    lines = read_feed_lines(spark, str(data_dir / "sf0.001"))

    def land(parts):
        (records.filter(F.col("_part").isin(parts)).drop("_part").repartition(3)
         .write.mode("append").parquet(str(src / "staff_records.parquet")))

    land([0, 1, 2])
    lines.filter(F.col("line_number") % 2 == 0).repartition(3).write.parquet(str(src / "staff_feed_lines.parquet"))

    def land_rest():
        land([3, 4, 5])
        (lines.filter(F.col("line_number") % 2 == 1).repartition(2).write.mode("append")
         .parquet(str(src / "staff_feed_lines.parquet")))

    return src, land_rest


def lake_for(spark, tmp_path, name):
    return Lake(spark, str(tmp_path / name), f"s_{name}_{tmp_path.name[-8:]}".lower().replace("-", "_"))


def test_stream_reports_and_metrics_follow_the_batch_results(spark, tmp_path, landing):
    src, land_rest = landing
    lake = lake_for(spark, tmp_path, "reports")
    for step in range(2):
        for fn, batch in [(S.stream_department_report, jobs.department_report),
                          (S.stream_summary_report, jobs.summary_report),
                          (S.stream_status_report, jobs.status_report)]:
            got = fn(spark, str(src), lake=lake, max_files_per_trigger=1)
            expected = batch(spark, str(src), lake=lake_for(spark, tmp_path, f"b{step}{fn.__name__[-6:]}"))
            assert got.collect() == expected.collect()
        metrics = rows(S.stream_rule_metrics(spark, str(src), lake=lake, max_files_per_trigger=1))
        expected = rows(jobs.expectation_metrics(spark, str(src)).filter("check_mode = 'output'").drop("check_mode"))
        assert metrics == expected
        if step == 0:
            land_rest()
    # A restart with nothing new changes nothing.
    again = S.stream_department_report(spark, str(src), lake=lake, max_files_per_trigger=1)
    assert again.collect() == jobs.department_report(spark, str(src), lake=lake_for(spark, tmp_path, "b9")).collect()


def test_stream_silver_current_and_history_follow_the_batch_results(spark, tmp_path, landing):
    src, land_rest = landing
    lake = lake_for(spark, tmp_path, "merges")
    for step in range(2):
        silver = S.stream_silver(spark, str(src), lake=lake, max_files_per_trigger=1)
        assert rows(silver) == rows(jobs.silver(spark, str(src)))
        current = S.stream_current_employees(spark, str(src), lake=lake, max_files_per_trigger=1)
        assert rows(current) == rows(incremental.current_employees(
            spark, str(src), lake=lake_for(spark, tmp_path, f"c{step}")))
        history = S.stream_employee_history(spark, str(src), lake=lake, max_files_per_trigger=1)
        assert rows(history) == rows(incremental.employee_history(
            spark, str(src), lake=lake_for(spark, tmp_path, f"h{step}")))
        feed = S.stream_ingest_feed(spark, str(src), lake=lake, max_files_per_trigger=1)
        assert rows(feed) == rows(feed_jobs.ingest_feed_lines(
            spark, str(src), lake=lake_for(spark, tmp_path, f"f{step}")))
        if step == 0:
            land_rest()
    counts = S.stream_rule_counts(lake)
    assert counts.select("batch_id").distinct().count() >= 6
    total = counts.groupBy("rule", "action").agg(F.sum("passed"), F.sum("failed"))
    assert rows(total) == rows(jobs.expectation_metrics(spark, str(src)).filter("check_mode = 'output'").drop("check_mode"))


def test_each_stream_stores_its_own_silver(spark, tmp_path, landing):
    src, _ = landing
    lake = lake_for(spark, tmp_path, "second")
    n = S.stream_silver(spark, str(src), lake=lake, max_files_per_trigger=1).count()
    # Another checkpoint counts its micro-batches from 0 again.
    stream = S.read_records_stream(spark, str(src / "staff_records.parquet"), 1)
    query, _ = S.start_silver_stream(stream, lake, name="other")
    query.awaitTermination()
    assert S.read_stream_silver(lake).count() == S.read_stream_silver(lake, "other").count() == n


def test_one_stream_keeps_all_reports_current(spark, tmp_path, landing):
    src, land_rest = landing
    lake = lake_for(spark, tmp_path, "all")
    for step in range(2):
        got = S.stream_reports(spark, str(src), lake=lake, max_files_per_trigger=1).collect()
        batch = lake_for(spark, tmp_path, f"a{step}")
        for table, job, label in [("quality_by_department", jobs.department_report, "department"), ("quality_salary_distribution", jobs.salary_distribution, "salary_band")]:
            expected = {r[label]: (r["employee_count"], r["avg_salary_zar"]) for r in job(spark, str(src), lake=batch).collect()}
            assert {r["label"]: (r["employee_count"], r["avg_salary_zar"]) for r in got if r["report"] == table} == expected
        total = jobs.summary_report(spark, str(src), lake=batch).first()["total_employees"]
        assert [r["employee_count"] for r in got if r["report"] == "quality_summary_report"] == [total]
        assert len({r["report"] for r in got}) == 5
        if step == 0:
            land_rest()


def test_stream_silver_stops_on_a_fail_rule(spark, tmp_path):
    src = tmp_path / "bad"
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up rows; the second has no employee id.
    good = (1, "E1", "A", "B", "a@b.co", "IT", "T", 1.0, dt.date(2020, 1, 1), "D", "Active", ts, "f")
    bad = (2, None, "A", "B", "a@b.co", "IT", "T", 1.0, dt.date(2020, 1, 1), "D", "Active", ts, "f")
    spark.createDataFrame([good], STAFF_RECORDS_SCHEMA).write.parquet(str(src / "staff_records.parquet"))
    lake = lake_for(spark, tmp_path, "bad")
    assert S.stream_silver(spark, str(src), lake=lake).count() == 1
    spark.createDataFrame([bad], STAFF_RECORDS_SCHEMA).write.mode("append").parquet(str(src / "staff_records.parquet"))
    with pytest.raises(Exception, match="valid_employee_id"):
        S.stream_silver(spark, str(src), lake=lake)
    assert S.read_stream_silver(lake).count() == 1
    assert S.stream_rule_counts(lake).count() == 8   # the first batch's eight rules only
