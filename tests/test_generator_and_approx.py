"""Synthetic employees, and the approximate department measures against exact answers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from hrlake.functions.generate import hash_bucket
from hrlake.operators import reports as R
from hrlake.operators.clean import clean_employees
from hrlake.plans.jobs import silver
from hrlake.sources.generator import generate_employees
from hrlake.sources.tables import read_name_lists

RUN_TS = dt.datetime(2026, 5, 3, 6, 0, tzinfo=dt.timezone.utc)


def test_hash_draw_matches_known_murmur_values(spark):
    df = spark.createDataFrame([("",), ("abc",), ("k_1",), ("Spark",)], "s string")
    got = [r[0] for r in df.select(F.hash("s")).collect()]
    assert got == [142593372, 1322437556, -1893968754, 228093765]
    assert df.select(hash_bucket(F.lit(1), "fname_", 24)).first()[0] in range(24)


def test_demonstration_run(spark, data_dir):
    vocab = read_name_lists(spark, str(data_dir / "sf0.001"))
    bronze = generate_employees(spark, vocab, 200, RUN_TS)
    report = R.salary_distribution(clean_employees(bronze, dt.date(2026, 5, 3), RUN_TS), RUN_TS).collect()
    assert [r["employee_count"] for r in report] == [18, 51, 50, 49, 32]
    assert [r["active_count"] for r in report] == [16, 34, 38, 35, 25]
    again = generate_employees(spark, vocab, 200, RUN_TS, partitions=7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, bronze.collect()))


def test_ids_unique_beyond_five_digits(spark, data_dir):
    bronze = generate_employees(spark, read_name_lists(spark, str(data_dir / "sf0.001")), 150000, RUN_TS)
    stats = bronze.agg(F.count_distinct("employee_id"), F.count(F.lit(1)), F.min("salary"), F.max("salary"),
                       F.max("hire_date")).first()
    assert stats[0] == stats[1] == 150000
    assert 300000 <= stats[2] and stats[3] <= 1499999 and stats[4] <= dt.date(2024, 12, 4)


def test_approximate_measures_are_within_bounds(spark, data_dir):
    s = silver(spark, str(data_dir / "sf0.01"))
    exact = {r["department"]: (r["n"], r["e"]) for r in
             s.groupBy("department").agg(F.count(F.lit(1)).alias("n"),
                                          F.count_distinct("employee_id").alias("e")).collect()}
    approx = R.approx_headcount_by_department(s).collect()
    assert {r["department"] for r in approx} == set(exact)
    for r in approx:
        n, e = exact[r["department"]]
        assert r["records"] == n
        assert abs(r["approx_employees"] - e) <= 0.05 * e
        if e < 20:
            assert r["approx_employees"] == e
    salaries = {}
    for r in s.select("department", "salary").collect():
        salaries.setdefault(r[0], []).append(float(r[1]))
    for r in R.salary_quantiles_by_department(s).collect():
        values = sorted(salaries[r["department"]])
        n = len(values)
        assert r["records"] == n and r["salary_p50"] <= r["salary_p90"]
        for q, got in ((0.5, r["salary_p50"]), (0.9, r["salary_p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "quantile must be an observed salary"
            slack = max(1, 0.01 * n)
            assert min(abs(k - target) for k in ranks) <= slack


def test_headcount_estimate_beyond_the_sketch_size(spark):
    rows = spark.range(60_000).selectExpr("concat('E', id % 40000) AS employee_id", "'IT' AS department")
    few = spark.range(900).selectExpr("concat('E', id % 300) AS employee_id", "'HR' AS department")
    got = {r["department"]: (r["records"], r["approx_employees"]) for r in R.approx_headcount_by_department(rows.union(few)).collect()}
    assert got["HR"] == (900, 300)
    assert got["IT"][0] == 60_000 and abs(got["IT"][1] - 40_000) <= 0.05 * 40_000
