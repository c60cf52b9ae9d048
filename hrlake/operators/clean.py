"""The silver step: clean and enrich bronze employee records under quality rules.

``silver_projection`` derives all seventeen silver columns from the raw bronze
columns in one ``select``: the salary band reads the raw salary and the tenure
category reads whole days, never derived columns. ``clean_employees`` adds the
rules as one ``filter``. There is no shuffle: the step is a map over bronze.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.functions import enrich as E
from hrlake.operators.expectations import Rule, guarded_keep_condition, metric_columns, silver_rules

SILVER_COLUMNS = [
    "employee_id", "full_name", "first_name", "last_name", "email", "department", "job_title",
    "location", "salary", "salary_band", "hire_date", "tenure_years", "tenure_category", "status",
    "is_active", "bronze_ingestion_timestamp", "silver_processed_timestamp",
]


def stamp(run_ts: dt.datetime | None) -> Column:
    """The run's timestamp literal, or the query's current timestamp."""
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")


def audit_stamp(df: DataFrame, column: str, run_ts: dt.datetime | None = None,
                carry: tuple[str, str] | None = None) -> DataFrame:
    """Stamp each row with the run time in ``column``; ``carry`` renames an upstream stamp.

    For example ``audit_stamp(bronze, "silver_processed_timestamp", run_ts,
    carry=("ingestion_timestamp", "bronze_ingestion_timestamp"))``.
    """
    out = df.withColumnRenamed(*carry) if carry else df
    return out.withColumn(column, stamp(run_ts))


def reporting_date(as_of: dt.date | Column | None) -> Column:
    """The reporting date as a literal or each row's own, or the query's current date."""
    if isinstance(as_of, Column):
        return as_of
    return F.current_date() if as_of is None else F.lit(as_of)


def silver_projection(as_of: dt.date | None = None, run_ts: dt.datetime | None = None,
                      keep: tuple[str, ...] = ()) -> list[Column]:
    """The silver columns as expressions over bronze column names.

    ``keep`` names bronze columns (such as ``record_id``) carried in front.
    """
    day = reporting_date(as_of)
    c = F.col
    return [c(k) for k in keep] + [
        c("employee_id"),
        E.full_name("first_name", "last_name").alias("full_name"),
        c("first_name"),
        c("last_name"),
        E.normalize_email("email").alias("email"),
        E.with_default("department"),
        E.with_default("job_title"),
        E.with_default("location"),
        E.normalize_salary("salary").alias("salary"),
        E.salary_band("salary").alias("salary_band"),
        c("hire_date"),
        E.tenure_years("hire_date", day).alias("tenure_years"),
        E.tenure_category("hire_date", day).alias("tenure_category"),
        E.with_default("status"),
        E.active_flag("status").alias("is_active"),
        c("ingestion_timestamp").alias("bronze_ingestion_timestamp"),
        stamp(run_ts).alias("silver_processed_timestamp"),
    ]


def enrich_employees(bronze: DataFrame, as_of: dt.date | None = None, run_ts: dt.datetime | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver's cleaning and enrichment for every row, with no rule applied."""
    return bronze.select(*silver_projection(as_of, run_ts, keep))


def clean_employees(bronze: DataFrame, as_of: dt.date | None = None, run_ts: dt.datetime | None = None,
                    check: str = "output", rules: list[Rule] | None = None,
                    metrics_name: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The silver table: enrichment plus the quality rules.

    ``check="output"`` judges the rules on the cleaned values, so defaulted
    department and location never drop a row; ``check="input"`` judges them on
    the raw bronze values. A fail-rule violation raises when the result is
    computed. With ``metrics_name``, per-rule failure counts over every input
    row (before any drop) are attached with ``observe``.
    """
    if check not in ("output", "input"):
        raise ValueError("check must be 'output' or 'input'")
    rules = silver_rules(as_of) if rules is None else rules
    if check == "output":
        out = bronze.select(*silver_projection(as_of, run_ts, keep))
        if metrics_name:
            out = out.observe(metrics_name, *metric_columns(rules))
        return out.filter(guarded_keep_condition(rules))
    src = bronze
    if metrics_name:
        src = src.observe(metrics_name, *metric_columns(rules))
    return src.filter(guarded_keep_condition(rules)).select(*silver_projection(as_of, run_ts, keep))


def output_rule_frame(bronze: DataFrame, as_of: dt.date | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows with the columns the rules read, as silver presents them.

    Cheaper than the full projection when only rule outcomes are needed.
    """
    c = F.col
    return bronze.select(
        *[c(k) for k in keep],
        c("employee_id"), c("first_name"), c("last_name"),
        E.normalize_email("email").alias("email"),
        E.with_default("department"),
        E.with_default("location"),
        E.normalize_salary("salary").alias("salary"),
        c("hire_date"),
    )
