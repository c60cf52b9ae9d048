"""Bronze, silver and gold layers of the workforce lake, and their safe refresh.

Table names, layers, report types and comments are fixed here. A refresh
writes every layer to new versions, computing silver from the stored bronze
and gold from the stored silver, and publishes all of them in one commit: a
failed rule or a failed job leaves every previous table as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hrlake.functions import enrich as E
from hrlake.operators import reports as R
from hrlake.operators.clean import clean_employees
from hrlake.operators.expectations import metrics_rows, silver_rules
from hrlake.operators.lineage import checkpoint
from hrlake.sinks.lake import Lake, StagedTable, TableWrite

BRONZE = "bronze_employees"
SILVER = "employees_silver_mv"
SUMMARY = "quality_summary_report"
BY_DEPARTMENT = "quality_by_department"
SALARY = "quality_salary_distribution"
TENURE = "quality_tenure_distribution"
STATUS = "quality_employment_status"

GOLD_TABLES = [SUMMARY, BY_DEPARTMENT, SALARY, TENURE, STATUS]
LAYER_TABLES = [BRONZE, SILVER] + GOLD_TABLES

# report_type property of each gold table.
REPORT_TYPES = {
    SUMMARY: "executive_summary",
    BY_DEPARTMENT: "department_analysis",
    SALARY: "compensation_analysis",
    TENURE: "tenure_analysis",
    STATUS: "status_monitoring",
}

COMMENTS = {
    BRONZE: "One row per record as the source sent it, repeats included",
    SILVER: "Records that pass the drop rules, with defaults filled in, pay band, tenure and active flag",
    SUMMARY: "A single row: headcount, active share, mean pay and tenure of everyone in silver",
    BY_DEPARTMENT: "Headcount, active share, pay range and mean tenure, one row per department",
    SALARY: "How many people fall into each pay band, and their share of the headcount",
    TENURE: "How many people fall into each length of service, and their share of the headcount",
    STATUS: "How many people have each employment status, spelled as the source does",
}

SILVER_CLUSTER_KEYS = ("department", "status")


def gold_write(table: str, df: DataFrame) -> TableWrite:
    """A gold report write tagged with its quality layer and report type."""
    return TableWrite(df, "gold", {"quality": "gold", "report_type": REPORT_TYPES[table]}, COMMENTS[table])


def bronze_write(df: DataFrame, comment: str = COMMENTS[BRONZE]) -> TableWrite:
    """The bronze table write, tagged quality = bronze."""
    return TableWrite(df, "bronze", {"quality": "bronze"}, comment)


def silver_write(bronze: DataFrame, as_of: dt.date | None, run_ts: dt.datetime | None,
                 check: str = "output", name: str = "silver_rules") -> TableWrite:
    """The silver table write, clustered by department and status, with rule metrics.

    The per-rule passed and failed counts are observed over every bronze row
    while the table is written and are stored with the commit.
    """
    rules = silver_rules(as_of)
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    # Cluster first, on the keys as silver will show them, so the rule counters
    # and the write sit in the final (result) stage, whose counters Spark applies
    # once per partition even when tasks are retried.
    clustered = (bronze.withColumn("_c_department", F.coalesce("department", F.lit("Unknown")))
                 .withColumn("_c_status", F.coalesce("status", F.lit("Unknown")))
                 .hint("rebalance", "_c_department", "_c_status"))
    silver = clean_employees(clustered, as_of, run_ts, check=check, rules=rules, metrics_name=obs)

    def metrics():
        return [dict(zip(("rule", "action", "passed", "failed"), row)) for row in metrics_rows(obs.get, rules)]

    return TableWrite(silver, "silver", {"quality": "silver"}, COMMENTS[SILVER],
                      sort_within=SILVER_CLUSTER_KEYS, metrics=metrics)


def report_order(table: str, df: DataFrame) -> DataFrame:
    """Rows of a stored report in the report's order (stored files keep no order)."""
    if table == BY_DEPARTMENT:
        return df.orderBy(F.col("employee_count").desc(), "department")
    if table == SALARY:
        return df.orderBy(E.order_rank("salary_band", E.SALARY_BAND_ORDER), "salary_band")
    if table == TENURE:
        return df.orderBy(E.order_rank("tenure_category", E.TENURE_ORDER), "tenure_category")
    if table == STATUS:
        return df.orderBy(F.col("employee_count").desc(), "status", "is_active")
    return df


def refresh(spark: SparkSession, lake: Lake, bronze_source: DataFrame | StagedTable, as_of: dt.date | None,
            run_ts: dt.datetime | None, bronze_comment: str = COMMENTS[BRONZE],
            extra_staged: list[StagedTable] | None = None, commit_id: str | None = None) -> DataFrame:
    """Write bronze, silver and the five reports, then publish them together.

    Silver is computed from the stored bronze version and gold from the stored
    silver version; bronze may be written already. ``extra_staged`` tables (such as a quarantine) are
    published in the same commit. Returns (table_name, layer, row_count)
    counted on the stored tables.
    """
    commit_id = commit_id or lake.new_commit_id()
    staged: list[StagedTable] = list(extra_staged or [])
    bronze = bronze_source if isinstance(bronze_source, StagedTable) else lake.stage(BRONZE, bronze_write(bronze_source, bronze_comment), commit_id)
    staged.append(bronze)
    silver = lake.stage(SILVER, silver_write(lake.read_staged(bronze), as_of, run_ts), commit_id)
    staged.append(silver)
    # One scan of the stored silver into partial measures at the shared report
    # grain (one row per label combination); all five reports finish from it.
    grain = checkpoint(R.partials(spark.read.parquet(silver.path), R.REPORT_GRAIN))
    # The five reports are small, independent jobs over the same grain; run them together.
    reports = R.finish_gold_reports(grain, run_ts)
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        futures = [pool.submit(lake.stage, table, gold_write(table, df), commit_id) for table, df in reports.items()]
        staged.extend(f.result() for f in futures)
    lake.publish(staged)
    return stored_counts(lake, [s for s in staged if s.name in LAYER_TABLES])


def stored_counts(lake: Lake, staged: list[StagedTable]) -> DataFrame:
    """(table_name, layer, row_count) counted on the stored files of each table."""
    parts = [lake.read_staged(s).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(s.name).alias("table_name"), F.lit(s.write.layer).alias("layer"), "row_count")
             for s in staged]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_properties(spark: SparkSession, lake: Lake, tables: list[str] = LAYER_TABLES) -> DataFrame:
    """The quality and report_type properties stored on the layer tables, read from the catalog."""
    parts = []
    for t in tables:
        props = spark.sql(f"SHOW TBLPROPERTIES {lake.database}.{t}")
        parts.append(props.filter(F.col("key").isin("quality", "report_type"))
                     .select(F.lit(t).alias("table_name"), F.col("key").alias("property"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
