"""Properties that hold on any input: totals add up and partitioning does not matter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hrlake.operators import reports as R
from hrlake.operators.clean import clean_employees
from hrlake.sources.tables import read_staff_records

AS_OF = dt.date(2026, 5, 3)
RUN_TS = dt.datetime(2026, 5, 3, 6, 0, tzinfo=dt.timezone.utc)


def test_report_headcounts_total_the_silver_count(spark, data_dir):
    silver = clean_employees(read_staff_records(spark, str(data_dir / "sf0.01")), AS_OF, RUN_TS)
    n = silver.count()
    for name, report in R.gold_reports(silver, RUN_TS).items():
        column = "total_employees" if name == "quality_summary_report" else "employee_count"
        assert report.agg(F.sum(column)).first()[0] == n, name
    matrix = R.department_location_matrix(silver)
    assert matrix.agg(F.sum("employee_count")).first()[0] == n
    shares = R.band_by_department(silver).groupBy("department").agg(F.sum("employee_count").alias("c"))
    by_dept = {r["department"]: r["employee_count"] for r in R.department_report(silver, RUN_TS).collect()}
    assert {r["department"]: r["c"] for r in shares.collect()} == by_dept


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    records = read_staff_records(spark, str(data_dir / "sf0.001"))
    layouts = [records, records.repartition(1), records.repartition(13, "department"),
               records.orderBy(F.rand(5)).repartition(5)]
    outputs = []
    for df in layouts:
        silver = clean_employees(df, AS_OF, RUN_TS)
        outputs.append({name: report.collect() for name, report in R.gold_reports(silver, RUN_TS).items()})
    assert all(o == outputs[0] for o in outputs[1:])
