"""Small operators one by one: draws, projections, measures, ordering, table helpers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from hrlake.functions import enrich as E
from hrlake.functions import generate as G
from hrlake.functions import measures as M
from hrlake.operators import reports as R
from hrlake.operators.clean import audit_stamp
from hrlake.operators.expectations import Rule, expect_or_drop, expect_or_fail, expect_or_warn
from hrlake.sinks import tables as TB
from hrlake.sources.generator import row_source


def test_draws_and_ids(spark):
    df = row_source(spark, 120000).select(
        "row_num", G.padded_id("row_num", "EMP").alias("id"), G.templated_email("row_num").alias("mail"),
        G.uniform_amount("row_num", "s_", 10, 5).alias("amt"), G.uniform_date("row_num", "d_", "2020-01-01", 3)
        .alias("day"), G.weighted_label("row_num", "w_", 80, "A", "B").alias("lab"),
        G.pick_category("row_num", "p_", ["x", "y", "z"]).alias("cat"),
        G.pick_category("row_num", "p_", F.array(F.lit("x"), F.lit("y"), F.lit("z"))).alias("cat2"))
    stats = df.agg(F.count_distinct("id"), F.min("amt"), F.max("amt"), F.min("day"), F.max("day"),
                   F.count_if(F.col("cat") != F.col("cat2")), F.avg((F.col("lab") == "A").cast("int"))).first()
    assert stats[0] == 120000 and (stats[1], stats[2]) == (10, 14)
    assert (stats[3], stats[4]) == (dt.date(2020, 1, 1), dt.date(2020, 1, 3))
    assert stats[5] == 0 and 0.78 < stats[6] < 0.82
    first = df.orderBy("row_num").first()
    assert (first["id"], first["mail"]) == ("EMP00001", "employee1@company.com")
    assert df.filter("row_num = 100000").first()["id"] == "EMP100000"


def test_measures_ordering_and_stamps(spark):
    df = spark.createDataFrame([("a", 1.005, True), ("a", 2.0, False), ("b", 4.0, True)], "k string, v double, f boolean")
    g = M.grouped_stats(df, ["k"], [M.rounded_stat(F.avg, "v").alias("avg_v"),
                                    M.conditional_count(F.col("f")).alias("n_f")])
    rows = {r["k"]: r for r in g.collect()}
    assert rows["a"]["row_count"] == 2 and rows["a"]["avg_v"] == D("1.50") and rows["a"]["n_f"] == 1
    one = M.global_stats(df.limit(0), [M.distinct_count("k").alias("keys")]).collect()
    assert [tuple(r) for r in one] == [(0, 0)]
    assert df.select(M.safe_percent(F.lit(1), F.lit(0))).first()[0] is None
    assert df.select(M.safe_percent(F.lit(2), F.lit(3))).first()[0] == D("66.67")
    shares = R.share_of_total(g, "row_count", "pct").collect()
    assert sorted(r["pct"] for r in shares) == [D("33.33"), D("66.67")]
    assert [r["k"] for r in R.order_by_count(g, "row_count", ["k"]).collect()] == ["a", "b"]
    assert [r["k"] for r in R.order_by_labels(g, "k", ["b"]).collect()] == ["b", "a"]
    ts = dt.datetime(2026, 5, 3, 6, tzinfo=dt.timezone.utc)
    stamped = audit_stamp(df.withColumn("ingestion_timestamp", F.lit(ts)), "silver_ts", ts,
                          carry=("ingestion_timestamp", "bronze_ts"))
    assert {"bronze_ts", "silver_ts"} <= set(stamped.columns)


def test_projection_functions(spark):
    df = spark.createDataFrame([(None, "X", 0.0, "ACTIVE", dt.date(2026, 5, 3)),
                                ("Ann", None, 1300000.0, None, None)], "f string, l string, s double, st string, h date")
    out = df.select(E.full_name("f", "l").alias("n"), E.salary_band("s").alias("b"), E.active_flag("st").alias("a"),
                    E.normalize_salary(F.lit(None).cast("double")).alias("z"),
                    E.tenure_years("h", dt.date(2026, 5, 3)).alias("y")).collect()
    assert [tuple(r) for r in out] == [(None, "Not Specified", True, 0.0, D("0.00")),
                                       (None, "C-Suite (>= R1.3M)", False, 0.0, D("0.00"))]
    filled = E.fill_defaults(spark.createDataFrame([(None, None)], "department string, job_title string"))
    assert tuple(filled.first()) == ("Unknown", "Not Specified")


def test_expectation_operators(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    rules = [Rule("positive", F.col("x") > 1, "drop"), Rule("small", F.col("x") < 2, "warn")]
    assert expect_or_drop(df, rules).count() == 1
    warned = expect_or_warn(df, rules, column="warnings").orderBy("x").collect()
    assert [r["warnings"] for r in warned] == [["small"], [], ["small"]]
    assert expect_or_fail(df, [Rule("any", F.lit(True), "fail")]).count() == 3


def test_table_helpers(spark, lake):
    df = spark.createDataFrame([("IT", "Active", 1), ("HR", "On Leave", 2)], "department string, status string, v int")
    stored = TB.write_clustered(df, "clustered", ["department", "status"], lake, properties={"quality": "silver"},
                                comment="a test table")
    assert stored.count() == 2
    name = f"{lake.database}.clustered"
    assert TB.read_layer(spark, name).count() == 2
    props = {r["key"]: r["value"] for r in TB.tag_table(spark, name, "retagged", {"steward": "hr"}).collect()}
    assert props["steward"] == "hr" and props["quality"] == "silver"
    assert TB.materialize(df.limit(1), "clustered", lake, "silver").count() == 1


def test_scale_settings_and_job_listing():
    from hrlake.__main__ import available_jobs
    from hrlake.session import scale_settings

    assert scale_settings(100 * 2**40)["spark.sql.shuffle.partitions"] == "200000"
    assert scale_settings(10 * 2**30)["spark.sql.shuffle.partitions"] == "200"
    jobs = available_jobs()
    assert {"refresh_layers", "employee_history", "stream_silver", "ingest_feed_lines"} <= set(jobs)
