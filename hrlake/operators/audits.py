"""Data-quality audits of the raw record feed.

These answer "what is wrong with the delivered data, and where did it come
from": rows the silver rules drop or warn about, exact re-deliveries,
primary-key collisions, label spelling variants, per-batch rule failures and
daily volumes. All are scans with map-side combined aggregates; none holds a
group's rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.operators.clean import clean_employees, output_rule_frame
from hrlake.operators.expectations import DROP, WARN, Rule, silver_rules, violated

LABEL_COLUMNS = ["department", "job_title", "location", "status"]


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def dropped_rows(records: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Every record that the silver drop rules remove, with the rules it violates."""
    rules = [r for r in silver_rules(as_of) if r.action == DROP]
    judged = output_rule_frame(records, as_of, keep=("record_id", "source_file", "ingestion_timestamp"))
    return (judged.select("record_id", "employee_id", "source_file", "ingestion_timestamp",
                          violated(rules).alias("dropped_by"))
            .filter(F.size("dropped_by") > 0))


def warned_rows(records: DataFrame, as_of: dt.date | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver rows that break a warning rule, with the rules they break."""
    rules = [r for r in silver_rules(as_of) if r.action == WARN]
    silver = clean_employees(records, as_of, run_ts, keep=("record_id",))
    return (silver.select("record_id", "employee_id", "email", "salary", violated(rules).alias("warnings"))
            .filter(F.size("warnings") > 0))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """record_ids delivered on more than one row, with the number of copies."""
    return (records.groupBy("record_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.any_value("employee_id").alias("employee_id"),
                 F.any_value("source_file").alias("source_file"))
            .filter(F.col("copies") > 1)
            .select("record_id", "employee_id", "source_file", "copies"))


def duplicate_employee_ids(records: DataFrame) -> DataFrame:
    """employee_ids carrying more than one distinct record_id."""
    return (records.groupBy("employee_id")
            .agg(F.count_distinct("record_id").alias("records"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.min("ingestion_timestamp").alias("first_extracted"),
                 F.max("ingestion_timestamp").alias("last_extracted"),
                 F.count_distinct("department").alias("departments"))
            .filter(F.col("records") > 1)
            .select("employee_id", F.col("records").cast("long"), "deliveries", "first_extracted",
                    "last_extracted", F.col("departments").cast("long")))


def normal_label(c: Column) -> Column:
    """Label with surrounding Unicode white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def label_variants(records: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Raw labels that share a normal form with another raw label of the same column."""
    pairs = ", ".join(f"'{c}', {c}" for c in columns)
    long = records.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, raw_label)")
    counts = (long.filter(F.col("raw_label").isNotNull())
              .groupBy("column_name", "raw_label").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("normal_label", normal_label(F.col("raw_label"))))
    variants = F.count(F.lit(1)).over(Window.partitionBy("column_name", "normal_label"))
    return (counts.withColumn("variants", variants).filter(F.col("variants") >= 2)
            .select("column_name", "normal_label", "raw_label", "rows")
            .orderBy("column_name", "normal_label", "raw_label"))


def rule_failures_by(records: DataFrame, key: str, as_of: dt.date | None = None,
                     rules: list[Rule] | None = None) -> DataFrame:
    """Rows and per-rule failures (on silver output values) for each value of ``key``."""
    rules = silver_rules(as_of) if rules is None else rules
    judged = output_rule_frame(records, as_of, keep=(key,))
    agg = judged.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                                  *[F.count_if(r.violation()).alias(f"f{i}") for i, r in enumerate(rules)])
    pairs = ", ".join(f"'{r.name}', '{r.action}', f{i}" for i, r in enumerate(rules))
    return agg.selectExpr(key, "rows", f"stack({len(rules)}, {pairs}) as (rule, action, failed)").select(
        key, "rule", "action", F.col("rows").cast("long"), F.col("failed").cast("long"))


def rule_metrics_by_file(records: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per landing batch and rule: rows of the batch and rows failing the rule."""
    return rule_failures_by(records, "source_file", as_of).orderBy("source_file", "rule")


def ingestion_volume_by_day(records: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Daily feed volume by UTC extraction date, with rows the silver rules drop."""
    rules = [r for r in silver_rules(as_of) if r.action == DROP]
    judged = output_rule_frame(records, as_of, keep=("record_id", "source_file", "ingestion_timestamp"))
    dropped = F.lit(False)
    for r in rules:
        dropped = dropped | r.violation()
    return (judged.withColumn("extract_date", utc_date("ingestion_timestamp"))
            .groupBy("extract_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("record_id").alias("records"),
                 F.count_distinct("employee_id").alias("employees"),
                 F.count_distinct("source_file").alias("source_files"),
                 F.count_if(dropped).alias("dropped"))
            .select("extract_date", "rows", F.col("records").cast("long"), F.col("employees").cast("long"),
                    F.col("source_files").cast("long"), F.col("dropped").cast("long"))
            .orderBy("extract_date"))
