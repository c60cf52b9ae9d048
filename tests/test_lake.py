"""Versioned tables: all-or-nothing refresh, reruns, properties, per-rule metrics."""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from hrlake.plans import incremental, jobs, layers as L
from hrlake.sinks.lake import Lake, TableWrite
from hrlake.sinks.pointers import PointerFiles
from hrlake.sources.tables import STAFF_RECORDS_SCHEMA

AS_OF = dt.date(2026, 5, 3)
RUN_TS = dt.datetime(2026, 5, 3, 6, 0, tzinfo=dt.timezone.utc)
TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def records(spark, ids):
    # Made-up delivery rows; an id of None breaks the fail rule.
    rows = [(i, e, "A", "B", "a@b.co", "IT", "T", 500000.0, dt.date(2020, 1, 1), "Durban", "Active", TS, "f")
            for i, e in enumerate(ids)]
    return spark.createDataFrame(rows, STAFF_RECORDS_SCHEMA)


def test_refresh_is_all_or_nothing(spark, lake):
    L.refresh(spark, lake, records(spark, ["E1", "E2"]), AS_OF, RUN_TS).collect()
    before = {t: sorted(map(tuple, lake.read(t).collect()), key=repr) for t in L.LAYER_TABLES}
    with pytest.raises(Exception, match="valid_employee_id"):
        L.refresh(spark, lake, records(spark, ["E1", "E2", None]), AS_OF, RUN_TS)
    after = {t: sorted(map(tuple, Lake(spark, lake.root, lake.database).read(t).collect()), key=repr)
             for t in L.LAYER_TABLES}
    assert after == before
    assert spark.table(f"{lake.database}.{L.SILVER}").count() == 2


def test_rerun_stores_the_same_rows_and_tags(spark, lake, data_dir):
    source = str(data_dir / "sf0.001")
    first = sorted(map(tuple, jobs.refresh_layers(spark, source, lake=lake).collect()), key=repr)
    silver1 = sorted(map(tuple, lake.read(L.SILVER).collect()), key=repr)
    second = sorted(map(tuple, jobs.refresh_layers(spark, source, lake=lake).collect()), key=repr)
    assert first == second
    assert sorted(map(tuple, lake.read(L.SILVER).collect()), key=repr) == silver1
    props = {(r["table_name"], r["property"]): r["value"] for r in L.layer_properties(spark, lake).collect()}
    assert len(props) == 12
    assert props[(L.SILVER, "quality")] == "silver"
    assert props[(L.STATUS, "report_type")] == "status_monitoring"
    comment = spark.sql(f"DESCRIBE TABLE EXTENDED {lake.database}.{L.SILVER}").filter("col_name = 'Comment'").collect()
    assert comment and comment[0]["data_type"] == L.COMMENTS[L.SILVER]


def test_silver_metrics_are_stored_with_the_commit(spark, lake, data_dir):
    source = str(data_dir / "sf0.001")
    jobs.silver_refresh(spark, source, lake=lake)
    stored = {m["rule"]: (m["passed"], m["failed"]) for m in lake.latest()[L.SILVER]["metrics"]}
    expected = {r["rule"]: (r["passed"], r["failed"])
                for r in jobs.expectation_metrics(spark, source).collect() if r["check_mode"] == "output"}
    assert stored == expected


def test_append_tables_and_commit_isolation(spark, lake):
    df = spark.range(3).toDF("x")
    lake.commit({"t": TableWrite(df, "bronze", mode="append")})
    lake.commit({"t": TableWrite(df, "bronze", mode="append")})
    assert lake.read("t").count() == 6
    pinned = lake.read("t")
    lake.commit({"t": TableWrite(spark.range(1).toDF("x"), "bronze")})
    assert lake.read("t").count() == 1
    assert pinned.count() == 6  # readers of an older version keep their snapshot


def test_jobs_that_append_at_once_all_keep_their_rows(spark, lake):
    jobs_at_once = 8
    start = threading.Barrier(jobs_at_once)

    def append(i):
        own = Lake(spark, lake.root, lake.database)
        staged = own.stage("t", TableWrite(spark.range(i * 10, i * 10 + i + 1).toDF("x"), "bronze", mode="append"), own.new_commit_id())
        own.latest()
        start.wait()
        own.publish([staged])

    with ThreadPoolExecutor(jobs_at_once) as pool:
        list(pool.map(append, range(jobs_at_once)))
    found = Lake(spark, lake.root, lake.database)
    assert sorted(r.x for r in found.read("t").collect()) == [i * 10 + k for i in range(jobs_at_once) for k in range(i + 1)]
    assert found.latest()["t"]["number"] == jobs_at_once
    assert spark.table(f"{lake.database}.t").count() == found.read("t").count()


def test_the_newest_pointer_is_found_without_gaps(spark, tmp_path):
    files = PointerFiles(spark, str(tmp_path / "p"))
    assert files.newest() == 0
    for n in range(1, 40):
        assert files.create(n, {"n": n}) and not files.create(n, {"n": -1})
        assert files.newest() == files.newest(n // 2) == n and files.read(n) == {"n": n}


def test_many_appended_parts_are_joined(spark, lake, monkeypatch):
    monkeypatch.setattr("hrlake.sinks.lake.MAX_PARTS", 3)
    for i in range(9):
        lake.write("t", spark.range(i, i + 1).toDF("x"), "bronze", mode="append")
        assert sorted(r.x for r in lake.read("t").collect()) == list(range(i + 1))
    assert len(lake.latest()["t"]["parts"]) <= 3


def test_a_merge_rewrites_only_its_own_buckets(spark, lake):
    incremental.merge_current(lake, records(spark, [f"E{i}" for i in range(200)] + [None]), AS_OF, RUN_TS, with_silver=False)
    incremental.merge_history(lake, records(spark, [f"E{i}" for i in range(200)]))
    before = lake.latest()
    later = records(spark, ["E7"]).selectExpr("record_id + 1000 AS record_id", "* EXCEPT (record_id, ingestion_timestamp)", "ingestion_timestamp + INTERVAL 1 DAY AS ingestion_timestamp")
    incremental.merge_current(lake, later, AS_OF, RUN_TS, with_silver=False)
    incremental.merge_history(lake, later.withColumn("salary", F.lit(1.0)))
    for table in (incremental.CURRENT, incremental.CURRENT_LEDGER, incremental.HISTORY, incremental.HISTORY_LEDGER):
        old, new = before[table]["parts"], lake.latest()[table]["parts"]
        assert len(old) > 10 and old.keys() == new.keys()
        assert sum(tuple(old[k]) != tuple(new[k]) for k in old) == 1
    assert lake.read(incremental.CURRENT).where("employee_id = 'E7'").first()["records"] == 2
    assert lake.read(incremental.HISTORY).count() == 201 and lake.read(incremental.CURRENT).count() == 201
    assert spark.table(f"{lake.database}.{incremental.CURRENT}").count() == 201


def test_batches_are_recognised_for_replays(spark, lake):
    cid = lake.new_commit_id()
    st = lake.stage("appended", TableWrite(spark.range(2).toDF("x"), "silver", mode="append", batch_id="q-7"), cid)
    assert not lake.has_batch("appended", "q-7")
    lake.publish([st])
    assert lake.has_batch("appended", "q-7") and not lake.has_batch("appended", "q-8")
    assert not lake.has_batch("appended", "q-70")


def test_the_catalog_shows_all_appended_rows(spark, lake):
    for i in range(3):
        lake.write("log", spark.range(i, i + 2).toDF("x"), "bronze", mode="append", comment="the log's rows")
        assert sorted(r.x for r in spark.table(f"{lake.database}.log").collect()) == sorted(x for k in range(i + 1) for x in (k, k + 1))
    lake.write("log", spark.range(5).toDF("x"), "bronze")
    assert spark.table(f"{lake.database}.log").count() == 5


def test_a_slow_job_that_publishes_last_is_current(spark, lake):
    slow, fast = (Lake(spark, lake.root, lake.database) for _ in range(2))
    staged = slow.stage("t", TableWrite(spark.range(3).toDF("x"), "gold"), slow.new_commit_id())
    fast.write("t", spark.range(9).toDF("x"), "gold")
    slow.publish([staged])
    assert Lake(spark, lake.root, lake.database).read("t").count() == 3


def test_a_merge_on_outdated_rows_is_refused(spark, lake):
    lake.write("t", spark.range(3).toDF("x"), "gold")
    seen = lake.versions()
    Lake(spark, lake.root, lake.database).write("t", spark.range(9).toDF("x"), "gold")
    with pytest.raises(RuntimeError, match="another job changed t"):
        lake.commit({"t": TableWrite(spark.range(1).toDF("x"), "gold")}, based_on=seen)
    assert Lake(spark, lake.root, lake.database).read("t").count() == 9
