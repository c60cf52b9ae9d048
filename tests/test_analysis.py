"""People, pay, status spells, unusual and overdue deliveries, and months, against plain versions. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hrlake.operators import deliveries, months, pay, people, survival, trend
from hrlake.operators.clean import clean_employees
from hrlake.operators.history import latest_records
from hrlake.operators.reports import summary_report
from hrlake.plans import analysis, feed_jobs
from hrlake.sinks.lake import Lake
from hrlake.sources.tables import STAFF_RECORDS_SCHEMA, read_staff_records
from hrlake.streaming import jobs as streams

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def pairs(groups: dict) -> int:
    return sum(n * (n - 1) // 2 for n in Counter(groups.values()).values())


def test_people_are_found_behind_shared_and_double_ids(spark, data_dir):
    records = read_staff_records(spark, str(data_dir / "sf0.01")).dropDuplicates(["record_id"])
    full = F.lit(True)
    for c in ("first_name", "last_name", "email", "hire_date"):
        full &= F.coalesce(F.trim(F.col(c).cast("string")) != "", F.lit(False))
    ordinary = F.coalesce(~F.col("employee_id").isin("", analysis.PLACEHOLDER_ID), F.lit(False)) & full
    truth = {r[0]: r[1] for r in records.where(ordinary).select("record_id", "employee_id").collect()}
    draw = F.pmod(F.xxhash64("record_id"), F.lit(20))
    planted = F.when(ordinary & (draw == 0), analysis.PLACEHOLDER_ID).when(ordinary & (draw == 1), F.concat(F.lit("X"), "record_id")).otherwise(F.col("employee_id"))
    found = people.resolve_people(records.withColumn("employee_id", planted).union(records.limit(50)))
    person = {r.record_id: r.person_id for r in found.collect()}
    assert found.count() == len(person) == records.count()
    person = {i: person[i] for i in truth}
    both = pairs({i: (truth[i], person[i]) for i in truth})
    assert both / pairs(truth) > 0.97 and both / pairs(person) > 0.97  # recall and precision


def test_a_common_name_alone_joins_nobody(spark):
    row = lambda i, first, last, mail, hired: (i, f"E{i}", first, last, mail, "IT", "T", 1.0, hired, "D", "Active", TS, "f")
    hired = dt.date(2020, 1, 1)
    rows = [row(i, "Ann", f"L{i % 7}", f"ann{i}@b.co", hired + dt.timedelta(i)) for i in range(90)]
    rows += [row(100, "Ann", "L1", None, None), row(101, "Ann", "L1", None, None), row(102, None, None, None, None), row(103, None, None, None, None)]
    rows += [row(200, "Bo", "Rare", "BO@b.co ", hired), row(201, " bo", "RARE", "bo@b.co", hired), row(202, "Bo", "Rare", None, hired)]
    found = {r.record_id: r.person_id for r in people.resolve_people(spark.createDataFrame(rows, STAFF_RECORDS_SCHEMA)).collect()}
    assert [found[i] for i in (200, 201, 202)] == [200] * 3
    assert len({found[i] for i in found if i < 200}) == 94
    assert people.resolve_people(spark.createDataFrame([], STAFF_RECORDS_SCHEMA)).count() == 0


def test_status_survival_equals_a_plain_version(spark):
    draw = random.Random(3)
    rows = []
    for person in range(150):
        at = TS
        for version in range(1, draw.randint(1, 6) + 1):
            rows.append((f"E{person}", version, draw.choice(["Active", "On Leave", None]), at))
            at += dt.timedelta(days=draw.randint(0, 9), seconds=draw.randint(0, 90000))
    end = max(r[3] for r in rows) + dt.timedelta(hours=5)
    spells = []
    for person in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == person), key=lambda r: r[1])
        starts = [r for i, r in enumerate(own) if not i or own[i - 1][2] != r[2]]
        spells += [(r[2] or "Unknown", ((starts[i + 1][3] if i + 1 < len(starts) else end) - r[3]).days, i + 1 < len(starts)) for i, r in enumerate(starts)]
    expected = {}
    for status in {s for s, _, _ in spells}:
        held = 1.0
        for days in sorted({d for s, d, c in spells if s == status and c}):
            at_risk = sum(s == status and d >= days for s, d, _ in spells)
            changed = sum((s, d, c) == (status, days, True) for s, d, c in spells)
            held *= 1 - changed / at_risk
            expected[status, days] = (at_risk, changed, held)
    history = spark.createDataFrame(rows, "employee_id string, version int, status string, valid_from timestamp")
    found = {(r.status, r.days): (r.at_risk, r.changed, r.still_held) for r in survival.survival(survival.status_spells(history, F.lit(end))).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][:2] == expected[k][:2] and math.isclose(found[k][2], expected[k][2], abs_tol=1e-12) for k in expected)


def test_pay_fit_equals_least_squares_on_all_rows(spark):
    draw = np.random.default_rng(5)
    n = 400
    department, title = draw.integers(0, 5, n), draw.integers(0, 7, n)
    title[department == 4] += 7  # a department that shares no title with the others
    tenure = draw.integers(0, 4000, n) / 100
    salary = np.exp(12 + 0.1 * department + 0.05 * title + 0.01 * tenure + draw.normal(0, 0.1, n))
    rows = [(f"D{d}" if d else None, f"T{t}", float(s), float(x)) for d, t, s, x in zip(department, title, salary, tenure)]
    silver = spark.createDataFrame(rows, "department string, job_title string, salary double, tenure_years double")
    design = np.concatenate([np.eye(5)[department], np.eye(14)[title], tenure[:, None]], 1)
    fitted = np.linalg.lstsq(design, np.log(salary), rcond=None)[0]
    found = {r.department: r for r in pay.adjusted_pay(silver).collect()}
    group = department != 4
    for d in range(4):
        r = found[f"D{d}" if d else None]
        assert r.employees == (department == d).sum()
        assert math.isclose(r.adjusted_pay_ratio, math.exp(fitted[d] - fitted[department[group]].mean()), rel_tol=1e-6)
        assert math.isclose(r.pay_ratio, math.exp(np.log(salary)[department == d].mean() - np.log(salary)[group].mean()), rel_tol=1e-9)
    assert math.isclose(found["D4"].adjusted_pay_ratio, 1) and math.isclose(found["D4"].pay_ratio, 1)
    same = pay.adjusted_pay(silver.withColumns({"job_title": F.lit("T"), "tenure_years": F.lit(3.0)})).collect()
    assert all(math.isclose(r.pay_ratio, r.adjusted_pay_ratio, rel_tol=1e-9) for r in same)
    assert pay.adjusted_pay(silver.limit(0)).count() == 0


def test_a_planted_bad_delivery_is_unusual_and_ordinary_ones_are_not(spark, data_dir):
    records = read_staff_records(spark, str(data_dir / "sf0.1")).limit(40_000)
    dealt = records.withColumn("source_file", F.concat(F.lit("f"), F.floor(F.rand(7) ** 2 * 160).cast("string")))
    found = deliveries.unusual_deliveries(dealt, dt.date(2026, 5, 3)).collect()
    assert sum(r.unusual for r in found) <= 0.01 * len(found)
    assert not any(r.unusual for r in found if not r.failed)
    small = next(r.source_file for r in sorted(found, key=lambda r: r.rows) if r.rows >= 50)
    planted = dealt.withColumn("location", F.when((F.col("source_file") == small) & (F.col("record_id") % 2 == 0), None).otherwise(F.col("location")))
    found = {(r.source_file, r.rule): r.unusual for r in deliveries.unusual_deliveries(planted, dt.date(2026, 5, 3)).collect()}
    assert found[small, "valid_location"]


def test_chance_of_failures_adds_up():
    a, b, n = 1.3, 9.0, 40
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    exact = [math.comb(n, k) * math.exp(beta(k + a, n - k + b) - beta(a, b)) for k in range(n + 1)]
    for failed in (0, 1, 5, 40):
        assert math.isclose(deliveries.chance_of_failures(failed, n, a, b), sum(exact[failed:]), abs_tol=1e-9)


def test_people_between_months_are_close_also_when_added_in_parts(spark, lake):
    seen = {m: {f"E{i}" for i in range(m * 3000, m * 3000 + 9000)} for m in (1, 2, 3)}
    rows = [(e, dt.datetime(2026, m, 1 + len(e) * 3, tzinfo=dt.timezone.utc)) for m, ids in seen.items() for e in sorted(ids)] + [(None, TS)]
    records = spark.createDataFrame(rows, "employee_id string, ingestion_timestamp timestamp")
    for part in (F.col("employee_id") < "E5", F.lit(True)):
        analysis.add_to_months(lake, records.where(part))
    found = {(r.month.month, r.other_month.month): r.approx_people for r in months.people_between_months(lake.read(analysis.PEOPLE_BY_MONTH)).collect()}
    assert found.keys() == {(a, b) for a in seen for b in seen if a != b}
    assert all(abs(found[a, b] - len(seen[a] - seen[b])) <= 450 for a, b in found)


def test_overdue_deliveries_are_reported_once_and_taken_back(spark, tmp_path):
    src, lake = tmp_path / "src", Lake(spark, str(tmp_path / "lake"), "overdue_test")
    reports = lambda: Counter((r.series, r.batch, r.overdue) for r in spark.read.parquet(lake.area("stream/overdue/data")).collect())

    def land(*names):
        rows = [(i, "E", "A", "B", "a@b.co", "IT", "T", 1.0, None, "D", "Active", TS, name) for i, name in enumerate(names)]
        spark.createDataFrame(rows * 3, STAFF_RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(str(src / "staff_records.parquet"))
        return {(r.series, r.batch): r.due_from for r in streams.overdue_deliveries(spark, str(src), lake=lake).collect()}

    assert land("x-000-00003.json", "x-000-00005.json", "y-001-00009.json", "other.json").keys() == {("000", 4)}
    assert land("x-000-00008.json").keys() == {("000", 4), ("000", 6), ("000", 7)}
    found = land("x-000-00004.json", "x-000-00001.json", "y-001-00009.json")
    assert found.keys() == {("000", 2), ("000", 6), ("000", 7)}
    assert found["000", 6].astimezone(dt.timezone.utc) == TS + dt.timedelta(hours=36)
    assert set(reports().values()) == {1} and reports()["000", 4, False] == 1


def test_two_loads_at_once_lose_and_repeat_nothing(spark, data_dir, lake):
    source = str(data_dir / "sf0.001")
    for _ in range(2):
        found = feed_jobs.parallel_ingest(spark, source, lake=lake)
        counts = {r[0]: r[1] for r in found.groupBy("source").count().collect()}
        assert counts == {"staff_records": read_staff_records(spark, source).count(), "staff_feed_lines": feed_jobs.ingest_feed_lines(spark, source).count()}


def test_each_days_summary_equals_a_report_of_that_evening(spark, data_dir):
    records = read_staff_records(spark, str(data_dir / "sf0.001"))
    found = {r.report_date: r for r in trend.summary_trend(records.union(records.limit(100))).collect()}
    days = sorted(found)
    assert days == [days[0] + dt.timedelta(i) for i in range(len(days))]
    for day in (days[0], days[40], days[-1]):
        evening = dt.datetime.combine(day + dt.timedelta(1), dt.time(), dt.timezone.utc)
        known = records.where((F.col("ingestion_timestamp") < F.lit(evening)) & (F.col("employee_id") != ""))
        expected = summary_report(clean_employees(latest_records(known), day)).drop("report_generated_at").first()
        assert tuple(found[day])[1:] == tuple(expected)


def test_days_without_people_are_kept(spark):
    row = lambda i, employee, day, last: (i, employee, "Ann", last, "a@b.co", "IT", "T", 300000.0, dt.date(2020, 1, 1), "D", "Active", TS + dt.timedelta(day), "f")
    rows = [row(1, "E1", 0, None), row(2, "E1", 2, "Lee"), row(3, "E1", 4, None), row(4, "", 9, "Lee"), row(5, None, 9, "Lee")]
    found = trend.summary_trend(spark.createDataFrame(rows, STAFF_RECORDS_SCHEMA)).collect()
    assert [r.total_employees for r in found] == [0, 0, 1, 1, 0]
    assert [r.retention_rate_pct for r in found] == [None, None, 100, 100, None]
    assert [r.avg_salary_zar for r in found] == [0, 0, 300000, 300000, 0]
    assert trend.summary_trend(spark.createDataFrame([], STAFF_RECORDS_SCHEMA)).count() == 0
