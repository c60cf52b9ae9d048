"""Runnable jobs over a source folder of raw workforce tables.

Every job takes ``(spark, source_dir)`` plus keyword options and returns a
DataFrame. ``source_dir`` holds ``staff_records.parquet``,
``staff_feed_lines.parquet`` and ``name_lists.parquet``. Jobs that store
tables write them into the source's lake (see ``hrlake.sinks.lake``) unless a
``lake`` is given, and return the stored rows read back.

The default ``as_of`` and ``run_ts`` are the feed's standard reporting
parameters, so reruns are reproducible; pass ``as_of=None`` / ``run_ts=None``
to use the current date and time of the query instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.functions import enrich as E
from hrlake.operators import audits as A
from hrlake.operators import reports as R
from hrlake.operators.profile import column_profile
from hrlake.operators.clean import clean_employees
from hrlake.operators.clean import enrich_employees as _enrich
from hrlake.operators.expectations import silver_rules
from hrlake.plans import layers as L
from hrlake.sinks.lake import Lake, TableWrite
from hrlake.sources.generator import generate_employees
from hrlake.plans.defaults import REPORTING_DATE, REPORTING_RUN_TS, job_lake
from hrlake.sources.tables import read_name_lists, read_staff_records


DROPPED_ROWS = "silver_dropped_rows"


def silver(spark: SparkSession, source_dir: str, as_of=REPORTING_DATE, run_ts=REPORTING_RUN_TS,
           check: str = "output") -> DataFrame:
    """Silver rows computed on the fly from staff_records (rules enforced, nothing stored)."""
    return clean_employees(read_staff_records(spark, source_dir), as_of, run_ts, check=check)


# ---------------------------------------------------------------------------
# Silver and its quality checks
# ---------------------------------------------------------------------------

def silver_refresh(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                   run_ts=REPORTING_RUN_TS, check: str = "output") -> DataFrame:
    """Clean every staff record into the stored silver table under the eight rules.

    A fail-rule violation aborts before anything is published; the per-rule
    counts are stored with the commit.
    """
    lake = job_lake(spark, source_dir, lake)
    lake.commit({L.SILVER: L.silver_write(read_staff_records(spark, source_dir), as_of, run_ts, check)})
    return lake.read(L.SILVER)


def silver_input_check(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE,
                       run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Silver with the rules judged on raw bronze values (missing department or location drops)."""
    return silver(spark, source_dir, as_of, run_ts, check="input")


def enrich_employees(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE,
                     run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Silver's cleaning and enrichment of every record, no rule applied."""
    return _enrich(read_staff_records(spark, source_dir), as_of, run_ts, keep=("record_id",))


def expectation_metrics(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE) -> DataFrame:
    """Passed and failed counts of the eight rules, on cleaned values and on raw values.

    One scan of the records and one global aggregate of 17 counters: each
    rule is judged on the raw columns and on the cleaned ones side by side.
    """
    records = read_staff_records(spark, source_dir)
    rules = silver_rules(as_of)
    raw_cols = ["employee_id", "first_name", "last_name", "email", "department", "location", "salary", "hire_date"]
    both = records.select(*[F.col(c).alias(f"raw_{c}") for c in raw_cols],
                          *[cleaned_col.alias(f"out_{name}") for name, cleaned_col in
                            zip(raw_cols, _cleaned_columns(as_of))])
    counters = []
    for mode in ("output", "input"):
        prefix = "out_" if mode == "output" else "raw_"
        renamed = {c: F.col(f"{prefix}{c}") for c in raw_cols}
        for i, r in enumerate(silver_rules(as_of, columns=renamed)):
            counters.append(F.count_if(r.violation()).alias(f"{mode}_{i}"))
    agg = both.agg(F.count(F.lit(1)).alias("rows"), *counters)
    pairs = ", ".join(f"'{mode}', {i}, '{r.name}', '{r.action}', {mode}_{i}"
                      for mode in ("output", "input") for i, r in enumerate(rules))
    stacked = agg.selectExpr("rows", f"stack({2 * len(rules)}, {pairs}) as (check_mode, o, rule, action, failed)")
    return (stacked.select("check_mode", "o", "rule", "action",
                           (F.col("rows") - F.col("failed")).cast("long").alias("passed"),
                           F.col("failed").cast("long").alias("failed"))
            .orderBy(F.col("check_mode").desc(), "o").drop("o"))


def _cleaned_columns(as_of):
    """The rule columns as silver presents them, in the order of expectation_metrics' raw columns."""
    c = F.col
    return [c("employee_id"), c("first_name"), c("last_name"), E.normalize_email("email"),
            E.with_default("department"), E.with_default("location"), E.normalize_salary("salary"), c("hire_date")]


def dropped_rows(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                 run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Quarantine of records the silver drop rules remove, stored beside silver in one commit."""
    lake = job_lake(spark, source_dir, lake)
    records = read_staff_records(spark, source_dir)
    lake.commit({
        L.SILVER: L.silver_write(records, as_of, run_ts),
        DROPPED_ROWS: TableWrite(A.dropped_rows(records, as_of), "silver", {"quality": "quarantine"},
                                 "Records removed by the silver drop rules, with the rules they break"),
    })
    return lake.read(DROPPED_ROWS)


def warned_rows(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE) -> DataFrame:
    """Silver records breaking a warning rule, listed for follow-up."""
    return A.warned_rows(read_staff_records(spark, source_dir), as_of, REPORTING_RUN_TS)


# ---------------------------------------------------------------------------
# Gold reports
# ---------------------------------------------------------------------------

def _report_job(spark, source_dir, lake, as_of, run_ts, table, build) -> DataFrame:
    lake = job_lake(spark, source_dir, lake)
    report = build(silver(spark, source_dir, as_of, run_ts), run_ts)
    lake.commit({table: L.gold_write(table, report)})
    return L.report_order(table, lake.read(table))


def summary_report(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                   run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Executive one-row summary of the workforce, stored as a gold table."""
    return _report_job(spark, source_dir, lake, as_of, run_ts, L.SUMMARY, R.summary_report)


def department_report(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                      run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Headcount, retention, pay range and tenure per department, stored as a gold table."""
    return _report_job(spark, source_dir, lake, as_of, run_ts, L.BY_DEPARTMENT, R.department_report)


def salary_distribution(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                        run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Workforce by salary band, stored as a gold table."""
    return _report_job(spark, source_dir, lake, as_of, run_ts, L.SALARY, R.salary_distribution)


def tenure_distribution(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                        run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Workforce by tenure category, stored as a gold table."""
    return _report_job(spark, source_dir, lake, as_of, run_ts, L.TENURE, R.tenure_distribution)


def status_report(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                  run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Workforce by employment status as typed, stored as a gold table."""
    return _report_job(spark, source_dir, lake, as_of, run_ts, L.STATUS, R.status_report)


def location_report(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE) -> DataFrame:
    """Headcount, retention, pay range and tenure per office location in silver."""
    return R.location_report(silver(spark, source_dir, as_of))


def job_title_report(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE) -> DataFrame:
    """Headcount, retention, pay range and tenure per job title in silver."""
    return R.job_title_report(silver(spark, source_dir, as_of))


def department_location_matrix(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE) -> DataFrame:
    """Headcount, active count and mean pay per (department, location) pair in silver."""
    return R.department_location_matrix(silver(spark, source_dir, as_of))


def band_by_department(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE) -> DataFrame:
    """Salary band mix inside each department, with each band's share of the department."""
    return R.band_by_department(silver(spark, source_dir, as_of))


def tenure_by_department(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE) -> DataFrame:
    """Tenure category mix inside each department, with share, mean pay and tenure."""
    return R.tenure_by_department(silver(spark, source_dir, as_of))


def hire_cohort_report(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE) -> DataFrame:
    """Headcount, retention and mean pay per calendar year of hire."""
    return R.hire_cohort_report(silver(spark, source_dir, as_of))


def approx_headcount_by_department(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE) -> DataFrame:
    """Records and an approximate count of distinct employees per department (HyperLogLog++)."""
    return R.approx_headcount_by_department(silver(spark, source_dir, as_of))


def salary_quantiles_by_department(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE) -> DataFrame:
    """Approximate median and 90th percentile salary per department (quantile summaries)."""
    return R.salary_quantiles_by_department(silver(spark, source_dir, as_of))


# ---------------------------------------------------------------------------
# Feed audits
# ---------------------------------------------------------------------------

def bronze_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, blank, distinct and most common values of every column of the raw records."""
    return column_profile(read_staff_records(spark, source_dir))


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records delivered more than once, identical in every column, with their copy counts."""
    return A.duplicate_deliveries(read_staff_records(spark, source_dir))


def duplicate_employee_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee ids carrying several distinct records: the primary-key check the source skips."""
    return A.duplicate_employee_ids(read_staff_records(spark, source_dir))


def label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department, job title, location and status labels that differ only in case or spacing."""
    return A.label_variants(read_staff_records(spark, source_dir))


def rule_metrics_by_file(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE) -> DataFrame:
    """Rows and failures of each quality rule per landing batch, to trace problems to a delivery."""
    return A.rule_metrics_by_file(read_staff_records(spark, source_dir), as_of)


def ingestion_volume_by_day(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE) -> DataFrame:
    """Daily feed volume by extraction date: rows, records, employees, batches and dropped rows."""
    return A.ingestion_volume_by_day(read_staff_records(spark, source_dir), as_of)


# ---------------------------------------------------------------------------
# Full refresh and the demonstration run
# ---------------------------------------------------------------------------

def refresh_layers(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                   run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Refresh bronze (the records as delivered), silver and the five reports as one commit.

    Returns one row per stored table with its layer and stored row count.
    """
    lake = job_lake(spark, source_dir, lake)
    return L.refresh(spark, lake, read_staff_records(spark, source_dir), as_of, run_ts).orderBy(
        F.array_position(F.array(*[F.lit(t) for t in L.LAYER_TABLES]), F.col("table_name")))


def scheduled_refresh(spark: SparkSession, source_dir: str, *, lake: Lake | None = None) -> DataFrame:
    """The regular production run: the full refresh for today (UTC), with one clock reading for all tables."""
    run_ts = dt.datetime.now(dt.timezone.utc)
    stored = refresh_layers(spark, source_dir, lake=job_lake(spark, source_dir, lake, "scheduled"), as_of=run_ts.date(), run_ts=run_ts)
    return stored.withColumns({"as_of": F.lit(run_ts.date()), "run_ts": F.lit(run_ts).cast("timestamp")})


def layer_properties(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                     run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Run the full refresh, then read back the layer and report-type properties of its tables."""
    lake = job_lake(spark, source_dir, lake)
    refresh_layers(spark, source_dir, lake=lake, as_of=as_of, run_ts=run_ts).collect()
    return L.layer_properties(spark, lake)


def bronze_generate(spark: SparkSession, source_dir: str, *, n: int = 200, lake: Lake | None = None,
                    run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Generate ``n`` repeatable synthetic employees from the name lists into the bronze table."""
    lake = lake or Lake.for_source(spark, source_dir, "generated")
    bronze = generate_employees(spark, read_name_lists(spark, source_dir), n, run_ts)
    lake.commit({L.BRONZE: L.bronze_write(bronze, f"{n} made-up employees, drawn from the name lists and the same on every run")})
    return lake.read(L.BRONZE)


def generated_salary_distribution(spark: SparkSession, source_dir: str, *, n: int = 200, as_of=REPORTING_DATE,
                                  run_ts=REPORTING_RUN_TS) -> DataFrame:
    """The demonstration run: generate, clean to silver and report salary bands."""
    bronze = generate_employees(spark, read_name_lists(spark, source_dir), n, run_ts)
    return R.salary_distribution(clean_employees(bronze, as_of, run_ts), run_ts)
