"""Landed feed lines: validity rules, quarantine reasons, re-landed files, audits."""

from __future__ import annotations

import datetime as dt

from hrlake.operators import feed as FD
from hrlake.plans import feed_jobs as FJ
from hrlake.sources.tables import FEED_LINES_SCHEMA

LANDED = dt.datetime(2026, 2, 1, 12, 0, tzinfo=dt.timezone.utc)
GOOD = ('{"employee_id": "E1", "first_name": "A", "last_name": "B", "email": "a@b.co", "department": "IT", '
        '"job_title": "T", "salary": 512000.5, "hire_date": "2021-03-14", "location": "D", "status": "Active", '
        '"ingestion_timestamp": "2026-01-30T10:00:00Z"}')


def line(n, text, path="landing/f1.jsonl"):
    return (path, n, LANDED, text)


# Made-up feed lines covering each way a line can be valid, skipped or rejected.
CASES = {
    1: (GOOD, "valid", None),
    2: ("\ufeff" + GOOD, "valid", None),
    3: ("", "skipped", None),
    4: ("   \t", "skipped", None),
    5: ("\ufeff", "skipped", None),
    6: (GOOD[:40], "rejected", "not_json_object"),
    7: ("employee_id,first_name,last_name", "rejected", "not_json_object"),
    8: ("E1,A,B,400000", "rejected", "not_json_object"),
    9: (GOOD + " trailing", "rejected", "not_json_object"),
    10: ("[" + GOOD + "]", "rejected", "not_json_object"),
    11: (GOOD.replace('512000.5', '"R 512000"'), "rejected", "salary"),
    12: (GOOD.replace('"2021-03-14"', '"14/03/2021"'), "rejected", "hire_date"),
    13: (GOOD.replace('"2021-03-14"', '"2021-02-30"'), "rejected", "hire_date"),
    14: (GOOD.replace('"E1"', '1'), "rejected", "employee_id"),
    15: (GOOD.replace('"2026-01-30T10:00:00Z"', '"2026-01-30 10:00:00"'), "rejected", "ingestion_timestamp"),
    16: (GOOD.replace('"department": "IT", ', ''), "valid", None),
    17: (GOOD.replace('"status": "Active"', '"status": null'), "valid", None),
    18: (GOOD.replace('}', ', "badge": "teal"}'), "valid", None),
    19: (GOOD.replace('"salary": 512000.5', '"Salary": 1'), "valid", None),
    20: (GOOD.replace('"E1"', '"E1"').replace('"first_name": "A"', '"first_name": 5').replace('512000.5', '"x"'),
         "rejected", "first_name"),
    21: (GOOD + "]", "rejected", "not_json_object"),
    22: (GOOD + "] junk", "rejected", "not_json_object"),
    23: (GOOD + "],[1", "rejected", "not_json_object"),
}


def test_each_line_is_classified(spark):
    df = spark.createDataFrame([line(n, t) for n, (t, _, _) in CASES.items()], FEED_LINES_SCHEMA)
    got = {r["line_number"]: r for r in FD.classify_lines(df).collect()}
    for n, (_, klass, detail) in CASES.items():
        r = got[n]
        assert r["klass"] == klass, n
        if klass == "rejected":
            if detail == "not_json_object":
                assert (r["reason"], r["bad_field"]) == ("not_json_object", None), n
            else:
                assert (r["reason"], r["bad_field"]) == ("bad_field", detail), n
    v = got[1]
    assert (v["salary"], v["hire_date"], v["ingestion_timestamp"]) == (
        512000.5, dt.date(2021, 3, 14), dt.datetime(2026, 1, 30, 10, 0))
    assert got[16]["department"] is None and got[19]["salary"] is None


def test_relanded_file_is_ingested_once(spark, lake):
    first = spark.createDataFrame([line(n, t) for n, (t, _, _) in CASES.items()], FEED_LINES_SCHEMA)
    FJ.ingest_lines(lake, first)
    FJ.ingest_lines(lake, first.union(first))
    assert FJ.read_feed_bronze(lake).count() == sum(1 for _, k, _ in CASES.values() if k == "valid")
    assert FJ.read_feed_quarantine(lake).count() == sum(1 for _, k, _ in CASES.values() if k == "rejected")
    second = spark.createDataFrame([line(1, GOOD, "landing/f2.jsonl")], FEED_LINES_SCHEMA)
    FJ.ingest_lines(lake, second)
    assert FJ.read_feed_bronze(lake).filter("file_path = 'landing/f2.jsonl'").count() == 1


def test_file_audit_and_lateness(spark):
    rows = [line(n, t) for n, (t, _, _) in CASES.items()]
    df = spark.createDataFrame(rows + rows[:3], FEED_LINES_SCHEMA)
    audit = FD.feed_file_audit(df).collect()[0]
    assert (audit["lines"], audit["extra_copies"]) == (len(CASES), 3)
    assert audit["skipped"] + audit["valid"] + audit["rejected"] == len(CASES)
    late = FD.feed_lateness(FD.classify_lines(FD.distinct_lines(df))).collect()[0]
    lag = int((LANDED - dt.datetime(2026, 1, 30, 10, tzinfo=dt.timezone.utc)).total_seconds())
    assert (late["max_lag_seconds"], late["late_records"]) == (lag, late["records"])


def test_quarantined_lines_are_repaired_once(spark, lake):
    salary = lambda text: GOOD.replace("512000.5", text)
    hired = lambda text: GOOD.replace("2021-03-14", text)
    # Made-up lines: what is repaired, as (salary, hire date), or None for lines that stay in quarantine.
    cases = [(salary('"R 512000"'), (512000.0, dt.date(2021, 3, 14), True, False)), (salary('"R 0512.25"'), (512.25, dt.date(2021, 3, 14), True, False)),
             (hired("14/03/2021"), (512000.5, dt.date(2021, 3, 14), False, True)), (hired("03/12/2021").replace("512000.5", '"R 7"'), (7.0, dt.date(2021, 12, 3), True, True)),
             (salary('"\\u0052 8"'), (8.0, dt.date(2021, 3, 14), True, False)),
             *[(salary(text), None) for text in ('"r 512000"', '"R 5 "', '"R  5"', '"R 5."', '"R .5"', '"R -5"', '"R 5\\n"', '"512000"', "1e400", '"R 1' + "0" * 400 + '"', "[1]")],
             *[(hired(text), None) for text in ("30/02/2021", "3/12/2021", "03/13/2021", "2021/03/14", "03/12/2021 ")],
             (salary('"R 5"').replace('"E1"', "1"), None), (salary('"R 5"')[:-1], None), (GOOD, None)]
    landed = spark.createDataFrame([line(n, text) for n, (text, _) in enumerate(cases)], FEED_LINES_SCHEMA)
    FJ.ingest_lines(lake, landed)
    before = {r["line_number"] for r in FJ.read_feed_quarantine(lake).collect()}
    assert before == set(range(len(cases) - 1))
    for _ in range(2):
        FJ.repair_lines(lake)
        FJ.ingest_lines(lake, landed)
        repaired = {r["line_number"]: (r["salary"], r["hire_date"], r["salary_repaired"], r["hire_date_repaired"]) for r in lake.read(FJ.FEED_REPAIRS).collect()}
        assert repaired == {n: want for n, (_, want) in enumerate(cases) if want}
        assert sorted(r["line_number"] for r in FJ.read_feed_bronze(lake).collect()) == sorted([*repaired, len(cases) - 1])
        assert sorted(r["line_number"] for r in FJ.read_feed_quarantine(lake).collect()) == sorted(before - set(repaired))


def test_lines_are_parsed_once_however_the_results_are_filtered(spark):
    df = spark.createDataFrame([line(n, t) for n, (t, _, _) in CASES.items()], FEED_LINES_SCHEMA)
    plan = FD.valid_rows(FD.classify_lines(df))._jdf.queryExecution().optimizedPlan().toString()
    # Each field's type is read in one place, and that of the whole line in one more.
    assert plan.count("schema_of_variant") <= 2 * (len(FD.FEED_FIELDS) + 1)
