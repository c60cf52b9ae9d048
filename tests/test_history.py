"""Current state and type 2 history against brute-force Python, including hot keys and late rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hrlake.operators import reports as R
from hrlake.operators import history as H
from hrlake.operators import sequence
from hrlake.plans import incremental as I
from hrlake.sources.tables import STAFF_RECORDS_SCHEMA, TRACKED_COLUMNS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
FIELDS = [f.name for f in STAFF_RECORDS_SCHEMA.fields]


def make_records(n=400, seed=7):
    """Made-up deliveries: one hot id, ties on timestamps, exact repeats, nulls, late rows."""
    rnd = random.Random(seed)
    out = []
    for rid in range(1, n + 1):
        emp = "EMP0" if rnd.random() < 0.4 else rnd.choice(["EMP1", "EMP2", "EMP3", None, ""])
        ts = T0 + dt.timedelta(minutes=rnd.randrange(0, 600))
        rec = dict(record_id=rid, employee_id=emp, first_name=rnd.choice(["A", "B", None]), last_name="L",
                   email="e@x.co", department=rnd.choice(["IT", "HR", None]), job_title="T",
                   salary=rnd.choice([500000.0, 600000.0]), hire_date=dt.date(2020, 1, 1), location="D",
                   status=rnd.choice(["Active", "On Leave", None]), ingestion_timestamp=ts,
                   source_file=f"b{rnd.randrange(5)}")
        out.append(tuple(rec[f] for f in FIELDS))
        if rnd.random() < 0.05:
            out.append(tuple(rec[f] for f in FIELDS))
    rnd.shuffle(out)
    return out


def brute_history(rows):
    idx = {f: i for i, f in enumerate(FIELDS)}
    distinct = {r[0]: r for r in rows}
    by_emp = {}
    for r in distinct.values():
        by_emp.setdefault(r[idx["employee_id"]], []).append(r)
    out = []
    for emp, recs in by_emp.items():
        recs.sort(key=lambda r: (r[idx["ingestion_timestamp"]], r[0]))
        versions, prev = [], None
        for r in recs:
            tracked = tuple(r[idx[c]] for c in TRACKED_COLUMNS)
            if prev is None or tracked != prev:
                versions.append(r)
            prev = tracked
        for v, r in enumerate(versions, 1):
            nxt = versions[v][idx["ingestion_timestamp"]] if v < len(versions) else None
            out.append((emp, v, r[0], *[r[idx[c]] for c in TRACKED_COLUMNS],
                        r[idx["ingestion_timestamp"]].replace(tzinfo=None),
                        nxt.replace(tzinfo=None) if nxt else None, nxt is None))
    return sorted(out, key=repr)


def brute_current(rows):
    idx = {f: i for i, f in enumerate(FIELDS)}
    best, ids = {}, {}
    for r in rows:
        e = r[idx["employee_id"]]
        ids.setdefault(e, set()).add(r[0])
        key = (r[idx["ingestion_timestamp"]], r[0])
        if e not in best or key > (best[e][idx["ingestion_timestamp"]], best[e][0]):
            best[e] = r
    return sorted(((*[v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r], len(ids[e]))
                   for e, r in best.items()), key=repr)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def recs():
    return make_records()


@pytest.mark.parametrize("hot_rows,bucket_seconds", [(1_000_000, 60), (5, 60), (5, 3600), (0, 1)])
def test_history_equals_brute_force(spark, recs, hot_rows, bucket_seconds):
    df = spark.createDataFrame(recs, STAFF_RECORDS_SCHEMA).repartition(7)
    got = rows_of(H.build_history(df, bucket_seconds=bucket_seconds, hot_rows=hot_rows))
    assert got == brute_history(recs)


def test_latest_records_equal_brute_force(spark, recs):
    df = spark.createDataFrame(recs, STAFF_RECORDS_SCHEMA).repartition(5)
    assert rows_of(H.latest_records(df)) == brute_current(recs)


@pytest.mark.parametrize("splits,hot_rows", [(4, 1_000_000), (7, 3)])
def test_merges_in_any_batch_split_equal_the_full_result(spark, lake, recs, splits, hot_rows):
    rnd = random.Random(splits)
    batches = [recs[i::splits] for i in range(splits)]
    rnd.shuffle(batches)
    for b in batches + [batches[0]]:            # the last batch is a replay
        part = spark.createDataFrame(b, STAFF_RECORDS_SCHEMA)
        I.merge_history(lake, part, hot_rows=hot_rows)
        I.merge_current(lake, part, with_silver=False)
    assert rows_of(lake.read(I.HISTORY)) == brute_history(recs)
    assert rows_of(lake.read(I.CURRENT)) == brute_current(recs)


def test_records_are_known_by_their_ids_alone(spark, lake, recs, monkeypatch):
    compared, unseen = [], I.K.unseen
    monkeypatch.setattr(I.K, "unseen", lambda incoming, *rest: compared.append(incoming.columns) or unseen(incoming, *rest))
    batch = spark.createDataFrame(recs, STAFF_RECORDS_SCHEMA)
    I.merge_history(lake, batch)
    stored = lake.versions()
    I.merge_history(lake, batch)
    assert compared == [["record_id"]] and lake.versions() == stored


def test_transitions_and_headcount(spark, recs):
    hist = H.build_history(spark.createDataFrame(recs, STAFF_RECORDS_SCHEMA))
    brute = brute_history(recs)
    pairs = {}
    by_emp = {}
    for v in brute:
        by_emp.setdefault(v[0], []).append(v)
    for vs in by_emp.values():
        vs.sort(key=lambda v: v[1])
        for a, b in zip(vs, vs[1:]):
            if a[11] != b[11]:
                pairs.setdefault((a[11], b[11]), []).append(a[0])
    # Like COUNT(DISTINCT), the employee count leaves out a NULL id.
    expected = sorted(((f, t, len(es), len(set(es) - {None})) for (f, t), es in pairs.items()), key=repr)
    assert rows_of(H.status_transitions(hist)) == expected
    at = dt.datetime(2026, 1, 1, 5, 0, tzinfo=dt.timezone.utc)
    got = {r["department"]: r["employees"] for r in H.headcount_as_of(hist, at).collect()}
    naive = at.replace(tzinfo=None)
    valid = [v for v in brute if v[12] <= naive and (v[13] is None or v[13] > naive)]
    assert sum(got.values()) == len(valid) == len({v[0] for v in valid})


def test_salary_changes_against_brute_force(spark, recs):
    hist = H.build_history(spark.createDataFrame(recs, STAFF_RECORDS_SCHEMA))
    by_emp = {}
    for v in brute_history(recs):
        by_emp.setdefault(v[0], []).append(v)
    expected = {}
    for vs in by_emp.values():
        vs.sort(key=lambda v: v[1])
        for a, b in zip(vs, vs[1:]):
            old, new = a[8], b[8]
            if old is not None and new is not None and old != new:
                d = expected.setdefault(b[6] or "Unknown", [0, 0, 0, set(), []])
                d[0] += 1
                d[1] += new > old
                d[2] += new < old
                d[3].add(b[0])
                if old > 0:
                    d[4].append((new - old) / old * 100.0)
    got = {r["department"]: r for r in H.salary_changes(hist).collect()}
    assert set(got) == set(expected)
    for dept, (n, up, down, emps, pcts) in expected.items():
        r = got[dept]
        assert (r["changes"], r["raises"], r["cuts"], r["employees"]) == (n, up, down, len(emps - {None}))
        assert r["avg_change_pct"] is None if not pcts else abs(r["avg_change_pct"] - sum(pcts) / len(pcts)) < 0.006


def test_a_raise_from_zero_counts_but_has_no_percentage(spark):
    rows = [("E1", 1, 0.0, "Sales"), ("E1", 2, 100.0, "Sales"), ("E1", 3, 150.0, "Sales"), ("E1", 4, -5.0, "Sales")]
    r = H.salary_changes(spark.createDataFrame([(*x, None) for x in rows], "employee_id string, version int, salary double, department string, valid_from timestamp")).first()
    assert (r["changes"], r["raises"], r["cuts"], r["employees"]) == (3, 2, 1, 1)
    assert r["avg_change_pct"] == round((50.0 - 155 / 150 * 100) / 2, 2)


def test_current_state_accepts_missing_ids(spark, lake, tmp_path):
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up rows: two without an employee id, one employee delivered twice.
    rows = [(i, e, "A", "B", "a@b.co", "IT", "T", float(i), dt.date(2020, 1, 1), "D", "Active", ts + dt.timedelta(days=i), "f")
            for i, e in [(1, None), (2, "E1"), (3, None), (4, "E1"), (5, "")]]
    spark.createDataFrame(rows, STAFF_RECORDS_SCHEMA).write.parquet(str(tmp_path / "staff_records.parquet"))
    got = {r["employee_id"]: r["salary"] for r in I.current_employees(spark, str(tmp_path), lake=lake).collect()}
    assert got == {None: 3.0, "E1": 4.0, "": 5.0}


def test_pay_is_compared_with_the_median_of_the_title(spark):
    rows = [("a", "T", 100.0), ("b", "T", 300.0), ("c", "T", 200.0), ("d", "T", 500.0), ("e", "U", 70.0)]
    got = {r["employee_id"]: tuple(r)[3:] for r in R.pay_comparison(spark.createDataFrame(rows, "employee_id string, job_title string, salary float")).collect()}
    assert got["a"] == (4, 250.0, 0.4) and got["d"] == (4, 250.0, 2.0) and got["e"] == (1, 70.0, 1.0)


def test_time_buckets_follow_the_number_of_rows(spark):
    rows = spark.range(1_000).selectExpr("'E0' AS employee_id", "timestamp_seconds(id * 3600) AS at")
    hot = sequence.hot_keys(rows, "employee_id", "at", hot_rows=100)
    assert sequence.mark_hot_keys(rows, "employee_id", "at", hot).select("_bucket").distinct().count() <= 50


def moves(df):
    """How often the plan of ``df`` moves rows between tasks."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_a_first_history_moves_the_records_once(spark, lake, recs):
    df = spark.createDataFrame(recs, STAFF_RECORDS_SCHEMA)
    dealt, any_hot = sequence.deal_timelines(df, "employee_id", "ingestion_timestamp", stored_in=lake.bucket(df["employee_id"]))
    assert moves(H.versions_of(dealt, any_hot)) == 1


def test_the_latest_records_are_found_with_one_move(spark, recs):
    df = spark.createDataFrame(recs, STAFF_RECORDS_SCHEMA)
    assert moves(H.latest_records(df)) == 1
    assert rows_of(H.latest_records(df, hot_rows=5)) == brute_current(recs)
