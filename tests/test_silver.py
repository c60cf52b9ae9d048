"""Silver cleaning and quality rules on small rows built here, edge values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from hrlake.operators import audits as A
from hrlake.operators.clean import SILVER_COLUMNS, clean_employees, enrich_employees
from hrlake.operators.expectations import expectation_metrics, silver_rules
from hrlake.sources.tables import STAFF_RECORDS_SCHEMA

AS_OF = dt.date(2026, 5, 3)
RUN_TS = dt.datetime(2026, 5, 3, 6, 0, tzinfo=dt.timezone.utc)
TS = dt.datetime(2026, 1, 1, 0, 0, tzinfo=dt.timezone.utc)


def row(rid, **over):
    """A valid record (made up for the test), with fields overridden."""
    base = dict(record_id=rid, employee_id=f"E{rid}", first_name="Ana", last_name="Bell", email="ana@x.com",
                department="IT", job_title="Analyst", salary=500000.0, hire_date=dt.date(2025, 5, 3),
                location="Durban", status="Active", ingestion_timestamp=TS, source_file="f1")
    base.update(over)
    return tuple(base[f.name] for f in STAFF_RECORDS_SCHEMA.fields)


@pytest.fixture(scope="module")
def edges(spark):
    rows = [
        row(1),
        row(2, employee_id=" "),
        row(3, employee_id="E1"),                       # duplicate id stays
        row(4, first_name=None),
        row(5, last_name=""),                           # empty name passes
        row(6, department=None),
        row(7, location=None),
        row(8, job_title=None),
        row(9, salary=None),
        row(10, salary=0.0),
        row(11, salary=-1.0),
        row(12, salary=249999.0),
        row(13, salary=250000.0),
        row(14, salary=2000000.0),
        row(15, salary=2000001.0),
        row(16, salary=399999.0),
        row(17, salary=400000.0),
        row(18, salary=699999.0),
        row(19, salary=700000.0),
        row(20, salary=999999.0),
        row(21, salary=1000000.0),
        row(22, salary=1299999.0),
        row(23, salary=1300000.0),
        row(24, salary=399999.99),
        row(25, hire_date=None),
        row(26, hire_date=dt.date(2026, 5, 4)),
        row(27, hire_date=dt.date(2026, 5, 3)),
        row(28, hire_date=dt.date(2024, 5, 4)),
        row(29, hire_date=dt.date(2024, 5, 3)),
        row(30, hire_date=dt.date(2021, 5, 5)),
        row(31, hire_date=dt.date(2021, 5, 4)),
        row(32, email="  A@X.COM "),
        row(33, email="\tA@X.COM"),
        row(34, email="a@b"),
        row(35, email=None),
        row(36, email="@."),
        row(37, status="ACTIVE"),
        row(38, status="Active "),
        row(39, status=None),
    ]
    return spark.createDataFrame(rows, STAFF_RECORDS_SCHEMA)


def by_id(df):
    return {r["record_id"]: r for r in df.collect()}


def test_output_mode_keeps_and_drops(edges):
    silver = by_id(clean_employees(edges, AS_OF, RUN_TS, keep=("record_id",)))
    dropped = {4, 9, 10, 11, 25, 26}
    assert set(silver) == set(range(1, 40)) - dropped
    assert silver[6]["department"] == "Unknown" and silver[7]["location"] == "Unknown"
    assert silver[8]["job_title"] == "Not Specified"
    assert silver[5]["full_name"] == "Ana "


def test_input_mode_drops_missing_department_and_location(edges):
    silver = by_id(clean_employees(edges, AS_OF, RUN_TS, check="input", keep=("record_id",)))
    assert set(silver) == set(range(1, 40)) - {4, 6, 7, 9, 10, 11, 25, 26}


def test_bands_tenure_and_flags(edges):
    s = by_id(clean_employees(edges, AS_OF, RUN_TS, keep=("record_id",)))
    band = {k: v["salary_band"] for k, v in s.items()}
    assert band[16] == "Entry Level (< R400k)" and band[17] == "Mid Level (R400k-R700k)"
    assert band[18] == "Mid Level (R400k-R700k)" and band[19] == "Senior (R700k-R1M)"
    assert band[20] == "Senior (R700k-R1M)" and band[21] == "Executive (R1M-R1.3M)"
    assert band[22] == "Executive (R1M-R1.3M)" and band[23] == "C-Suite (>= R1.3M)"
    assert band[24] == "Entry Level (< R400k)" and s[24]["salary"] == pytest.approx(400000.0)
    assert (s[27]["tenure_years"], s[27]["tenure_category"]) == (Decimal("0.00"), "Entry Level")
    assert (s[28]["tenure_years"], s[28]["tenure_category"]) == (Decimal("2.00"), "Entry Level")
    assert (s[29]["tenure_years"], s[29]["tenure_category"]) == (Decimal("2.00"), "Mid Level")
    assert (s[30]["tenure_years"], s[30]["tenure_category"]) == (Decimal("4.99"), "Mid Level")
    assert (s[31]["tenure_years"], s[31]["tenure_category"]) == (Decimal("5.00"), "Senior Level")
    assert s[32]["email"] == "a@x.com" and s[33]["email"] == "\ta@x.com"
    assert s[37]["is_active"] is True and s[38]["is_active"] is False
    assert (s[39]["status"], s[39]["is_active"]) == ("Unknown", False)
    assert list(clean_employees(edges, AS_OF, RUN_TS).columns) == SILVER_COLUMNS


def test_enrichment_edges_without_rules(edges):
    e = by_id(enrich_employees(edges, AS_OF, RUN_TS, keep=("record_id",)))
    assert len(e) == 39
    assert (e[25]["tenure_years"], e[25]["tenure_category"]) == (Decimal("0.00"), "Senior Level")
    assert (e[26]["tenure_years"], e[26]["tenure_category"]) == (Decimal("0.00"), "Entry Level")
    assert (e[9]["salary"], e[9]["salary_band"]) == (0.0, "Not Specified")
    assert (e[11]["salary"], e[11]["salary_band"]) == (-1.0, "Entry Level (< R400k)")
    assert e[4]["full_name"] is None


def test_metrics_count_every_row_before_drops(edges):
    m = {r["rule"]: (r["passed"], r["failed"]) for r in
         expectation_metrics(clean_employees(edges, AS_OF, RUN_TS, rules=[]), silver_rules(AS_OF)).collect()}
    assert m["valid_employee_id"] == (39, 0)
    assert m["valid_name"][1] == 1
    assert m["valid_salary"][1] == 3
    assert m["valid_hire_date"][1] == 2
    assert m["valid_department"][1] == 0 and m["valid_location"][1] == 0
    assert m["valid_email_format"][1] == 2         # 'a@b' and NULL; '@.' passes
    assert m["reasonable_salary_range"][1] == 5    # 249999, 2000001 and the three dropped salaries


@pytest.mark.parametrize("bad_id", [None, ""])
def test_fail_rule_aborts_even_on_a_dropped_row(spark, bad_id):
    df = spark.createDataFrame([row(1), row(2, employee_id=bad_id, first_name=None)], STAFF_RECORDS_SCHEMA)
    with pytest.raises(Exception, match="valid_employee_id"):
        clean_employees(df, AS_OF, RUN_TS).collect()


def test_dropped_and_warned_rows_partition_the_input(edges):
    dropped = {r["record_id"]: r["dropped_by"] for r in A.dropped_rows(edges, AS_OF).collect()}
    assert dropped == {4: ["valid_name"], 9: ["valid_salary"], 10: ["valid_salary"], 11: ["valid_salary"],
                       25: ["valid_hire_date"], 26: ["valid_hire_date"]}
    warned = {r["record_id"]: r["warnings"] for r in A.warned_rows(edges, AS_OF, RUN_TS).collect()}
    assert warned == {12: ["reasonable_salary_range"], 15: ["reasonable_salary_range"],
                      34: ["valid_email_format"], 35: ["valid_email_format"]}
