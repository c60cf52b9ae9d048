"""Gold reports on four hand-worked rows, on empty input, and batch against partial finishing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hrlake.functions import measures as M
from hrlake.operators import reports as R
from hrlake.operators.clean import clean_employees
from hrlake.sources.tables import STAFF_RECORDS_SCHEMA

AS_OF = dt.date(2026, 5, 3)
RUN_TS = dt.datetime(2026, 5, 3, 6, 0, tzinfo=dt.timezone.utc)
TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def golden_silver(spark):
    # Four made-up employees with results worked out by hand.
    people = [
        ("E1", "IT", "Durban", 300000.0, dt.date(2025, 5, 3), "Active"),
        ("E2", "IT", "Pretoria", 500000.0, dt.date(2024, 5, 3), "On Leave"),
        ("E3", "IT", "Durban", 600000.0, dt.date(2021, 5, 4), "Active"),
        ("E4", "HR", "Durban", 1300000.0, dt.date(2026, 5, 3), "Active"),
    ]
    rows = [(i, e, "A", "B", "a@b.co", dept, "T", sal, hired, loc, st, TS, "f")
            for i, (e, dept, loc, sal, hired, st) in enumerate(people)]
    return clean_employees(spark.createDataFrame(rows, STAFF_RECORDS_SCHEMA), AS_OF, RUN_TS)


def values(df):
    return [tuple(r)[:-1] if "report_generated_at" in df.columns else tuple(r) for r in df.collect()]


def test_golden_reports(spark):
    s = golden_silver(spark)
    assert values(R.summary_report(s, RUN_TS)) == [(4, 3, 1, D("75.00"), D("675000.00"), D("2.00"), 2, 2)]
    assert values(R.department_report(s, RUN_TS)) == [
        ("IT", 3, 2, 1, D("66.67"), D("466666.67"), D("300000.00"), D("600000.00"), D("2.67")),
        ("HR", 1, 1, 0, D("100.00"), D("1300000.00"), D("1300000.00"), D("1300000.00"), D("0.00")),
    ]
    assert values(R.salary_distribution(s, RUN_TS)) == [
        ("Entry Level (< R400k)", 1, 1, D("25.00"), D("300000.00"), D("1.00")),
        ("Mid Level (R400k-R700k)", 2, 1, D("50.00"), D("550000.00"), D("3.50")),
        ("C-Suite (>= R1.3M)", 1, 1, D("25.00"), D("1300000.00"), D("0.00")),
    ]
    assert values(R.tenure_distribution(s, RUN_TS)) == [
        ("Entry Level", 2, 2, D("50.00"), D("800000.00"), D("0.50")),
        ("Mid Level", 1, 0, D("25.00"), D("500000.00"), D("2.00")),
        ("Senior Level", 1, 1, D("25.00"), D("600000.00"), D("5.00")),
    ]
    assert values(R.status_report(s, RUN_TS)) == [
        ("Active", True, 3, D("75.00"), D("733333.33"), D("2.00")),
        ("On Leave", False, 1, D("25.00"), D("500000.00"), D("2.00")),
    ]
    assert all(r["report_generated_at"] == dt.datetime(2026, 5, 3, 6, 0)
               for r in R.summary_report(s, RUN_TS).collect())


def test_empty_input(spark):
    s = golden_silver(spark).limit(0)
    assert values(R.summary_report(s, RUN_TS)) == [(0, 0, 0, None, D("0.00"), D("0.00"), 0, 0)]
    for build in (R.department_report, R.salary_distribution, R.tenure_distribution, R.status_report):
        assert build(s, RUN_TS).count() == 0


def test_partial_finishing_equals_native_aggregates(spark, data_dir):
    """Finishing from partials gives exactly Spark's own avg/min/max and rounding."""
    from pyspark.sql import functions as F

    from hrlake.plans.jobs import silver

    s = silver(spark, str(data_dir / "sf0.001"))
    native = (s.groupBy("department").agg(
        F.round(F.avg("salary"), 2).cast("decimal(15,2)").alias("a"),
        F.round(F.avg("tenure_years"), 2).cast("decimal(10,2)").alias("t"),
        F.round(F.count_if("is_active") * F.lit(D("100.0")) / F.count(F.lit(1)), 2).alias("r")))
    finished = R.department_report(s, RUN_TS).select(
        "department", F.col("avg_salary_zar").alias("a"), F.col("avg_tenure_years").alias("t"),
        F.col("retention_rate_pct").alias("r"))
    assert sorted(native.collect()) == sorted(finished.collect())
    # The shared grain finishes all five reports to the same rows as the direct ones.
    grain = R.partials(s, R.REPORT_GRAIN)
    for name, df in R.finish_gold_reports(grain, RUN_TS).items():
        direct = R.gold_reports(s, RUN_TS)[name]
        assert df.collect() == direct.collect(), name
    assert M.PARTIAL_COLUMNS == [c for c in grain.columns if c not in R.REPORT_GRAIN]
