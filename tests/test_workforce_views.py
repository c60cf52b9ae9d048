"""Column profile, headcount movement, shareable groups and the unified workforce against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from hrlake.operators.movement import FLOWS, headcount_movement
from hrlake.operators.profile import column_profile
from hrlake.operators.release import ATTRIBUTES, HIDDEN_IN_TURN, anonymous_groups
from hrlake.plans import feed_jobs, incremental, jobs
from hrlake.sources.tables import BRONZE_FIELDS, read_staff_records


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_profile_counts_every_column(spark, data_dir):
    source = str(data_dir / "sf0.001")
    records = read_staff_records(spark, source)
    rows = records.collect()
    expected = []
    for f in records.schema.fields:
        values = Counter(r[f.name] for r in rows)
        nulls, text = values.pop(None, 0), f.dataType.typeName() == "string"
        top = min(values.items(), key=lambda x: (-x[1], x[0])) if values else (None, 0)
        blanks = sum(n for v, n in values.items() if text and not v.strip())
        expected.append((f.name, nulls, blanks if text else None, len(values), top[1], top[0] if text else None))
    assert rows_of(jobs.bronze_profile(spark, source)) == sorted(expected, key=repr)


def test_profile_of_odd_values(spark):
    # Made-up values: kinds of white space, equal zeros, ties, a column of nulls, and a table without rows.
    df = spark.createDataFrame([(" ", 0.0, None), ("", -0.0, None), ("b", 1.0, None), ("a", None, None)], "t string, x double, n string")
    assert rows_of(column_profile(df)) == [("n", 4, 0, 0, 0, None), ("t", 0, 2, 4, 1, ""), ("x", 1, None, 2, 2, None)]
    assert rows_of(column_profile(df.limit(0))) == [("n", 0, 0, 0, 0, None), ("t", 0, 0, 0, 0, None), ("x", 0, None, 0, 0, None)]


def months_between(low, high):
    month = dt.datetime(low.year, low.month, 1)
    while month <= high:
        after = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        yield month, after
        month = after


def expected_movement(versions):
    versions = [v for v in versions if v["employee_id"] is not None]
    times = [v["valid_from"] for v in versions]

    def state(t):
        valid = [v for v in versions if v["valid_from"] <= t and (v["valid_to"] is None or v["valid_to"] > t)]
        return {v["employee_id"]: (v["department"] or "Unknown") if (v["status"] or "").lower() == "active" else None for v in valid}

    out = []
    for start, end in months_between(min(times), max(times)):
        a, b = state(start), state(end)
        for d in {*a.values(), *b.values()} - {None}:
            here, gone = [e for e in b if b[e] == d], [e for e in a if a[e] == d]
            flows = (sum(e not in a for e in here), sum(e in a and a[e] is None for e in here), sum(a.get(e) not in (None, d) for e in here),
                     sum(b[e] is None for e in gone), sum(b[e] not in (None, d) for e in gone))
            out.append((start.date(), d, len(gone), *flows, len(here)))
    return sorted(out, key=repr)


def test_movement_over_the_history(spark, lake, data_dir):
    source = str(data_dir / "sf0.001")
    got = incremental.headcount_movement(spark, source, lake=lake)
    assert got.columns == ["month", "department", "opening", *FLOWS, "closing"]
    versions = [r.asDict() for r in lake.read(incremental.HISTORY).collect()]
    assert rows_of(got) == expected_movement(versions)


def test_movement_at_the_edges_of_months(spark):
    # Made-up timelines: changes on the first instant of a month, within one month, across months, and without any.
    t = {k: dt.datetime(2026, m, d) for k, (m, d) in {"jan1": (1, 1), "jan9": (1, 9), "jan20": (1, 20), "feb1": (2, 1), "mar5": (3, 5), "apr1": (4, 1)}.items()}
    rows = [("a", "jan1", "feb1", "IT", "Active"), ("a", "feb1", None, "HR", "ACTIVE"), ("b", "jan9", "jan20", "IT", "active"), ("b", "jan20", "mar5", None, "Active"),
            ("b", "mar5", None, "IT", None), ("c", "jan9", "apr1", "HR", "On Leave"), ("c", "apr1", None, "HR", "Active"), ("d", "jan9", "jan9", "X", "Active"),
            ("d", "jan9", None, "IT", "Active"), (None, "jan9", None, "IT", "Active")]
    rows = [(e, t[a].replace(tzinfo=dt.timezone.utc), t[b].replace(tzinfo=dt.timezone.utc) if b else None, d, s) for e, a, b, d, s in rows]
    history = spark.createDataFrame(rows, "employee_id string, valid_from timestamp, valid_to timestamp, department string, status string")
    versions = [r.asDict() for r in history.collect()]
    assert rows_of(headcount_movement(history)) == expected_movement(versions)
    assert headcount_movement(history.limit(0)).count() == 0


def expected_groups(people, smallest):
    shown, left, out = list(ATTRIBUTES), people, []
    for hidden in [None, *HIDDEN_IN_TURN]:
        shown = [a for a in shown if a != hidden]
        sizes = Counter(tuple(p[a] for a in shown) for p in left)
        out += [(*(dict(zip(shown, k)).get(a) for a in ATTRIBUTES), n) for k, n in sizes.items() if n >= smallest]
        left = [p for p in left if sizes[tuple(p[a] for a in shown)] < smallest]
    return sorted(out, key=repr), len(left)


def test_shared_groups_are_large_enough_and_count_everyone_once(spark, lake, data_dir):
    got = rows_of(incremental.anonymous_release(spark, str(data_dir / "sf0.001"), lake=lake))
    people = [r.asDict() for r in lake.read(incremental.CURRENT_SILVER).collect()]
    groups, withheld = expected_groups(people, 10)
    assert got == groups and sum(g[-1] for g in got) == len(people) - withheld
    assert rows_of(anonymous_groups(lake.read(incremental.CURRENT_SILVER), 3)) == expected_groups(people, 3)[0]


def test_unified_workforce_takes_the_newest_record_of_both_sources(spark, lake, data_dir):
    source = str(data_dir / "sf0.001")
    newest = {}
    fields = [f.name for f in BRONZE_FIELDS.fields]
    staff = [((r["ingestion_timestamp"], 1, "", r["record_id"]), r) for r in read_staff_records(spark, source).collect()]
    feed = [((r["ingestion_timestamp"] or dt.datetime.min, 0, r["file_path"], r["line_number"]), r) for r in feed_jobs.ingest_feed_lines(spark, source, lake=lake).collect()]
    for order, r in staff + feed:
        if r["employee_id"] not in newest or order > newest[r["employee_id"]][0]:
            newest[r["employee_id"]] = (order, r)
    if None in newest or "" in newest:
        with pytest.raises(Exception, match="valid_employee_id"):
            feed_jobs.unified_workforce(spark, source, lake=lake)
        return
    kept = {e: ("staff_records" if o[1] else "staff_feed_lines", r["ingestion_timestamp"]) for e, (o, r) in newest.items()}
    clean = jobs.clean_employees(spark.createDataFrame([tuple(r[f] for f in fields) for _, r in newest.values()], BRONZE_FIELDS), jobs.REPORTING_DATE, jobs.REPORTING_RUN_TS)
    got = feed_jobs.unified_workforce(spark, source, lake=lake)
    assert rows_of(got.drop("source")) == rows_of(clean)
    assert {r["employee_id"]: (r["source"], r["bronze_ingestion_timestamp"]) for r in got.collect()}.items() <= kept.items()


def test_a_rerun_without_new_records_writes_nothing(spark, lake, data_dir):
    source = str(data_dir / "sf0.001")
    for job in (incremental.current_employees, incremental.current_silver, incremental.employee_history):
        job(spark, source, lake=lake)
        before = lake.versions()
        job(spark, source, lake=lake)
        assert lake.versions() == before
    other = incremental.current_silver(spark, source, lake=lake, as_of=dt.date(2027, 1, 1)).first()
    assert lake.versions() != before and other is not None
