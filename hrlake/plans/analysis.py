"""Analyses of the workforce and its deliveries: people, pay, status spells, unusual files, months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrlake.operators import deliveries, months, pay, people, survival, trend
from hrlake.plans import incremental
from hrlake.plans.defaults import REPORTING_DATE, REPORTING_RUN_TS, job_lake
from hrlake.sinks.lake import Lake, TableWrite
from hrlake.sources.tables import read_staff_records

PLACEHOLDER_ID = "EMP000000000"
PEOPLE_BY_MONTH = "people_by_month"
SKETCHES = T.StructType([T.StructField("month", T.DateType()), T.StructField("people", T.BinaryType())])


def resolve_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which records are of one person, whatever employee id they carry."""
    return people.resolve_people(read_staff_records(spark, source_dir))


def status_survival(spark: SparkSession, source_dir: str, *, lake: Lake | None = None) -> DataFrame:
    """How long people keep an employment status, from the history; the shared placeholder id is left out."""
    lake = job_lake(spark, source_dir, lake, "history")
    history = incremental.employee_history(spark, source_dir, lake=lake).where(~F.col("employee_id").isin("", PLACEHOLDER_ID))
    latest = read_staff_records(spark, source_dir).agg(F.max("ingestion_timestamp")).first()[0]
    return survival.survival(survival.status_spells(history, F.lit(latest)))


def adjusted_pay_by_department(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                               run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Pay differences between departments, as they are and at equal job title and tenure."""
    lake = job_lake(spark, source_dir, lake, "current-silver")
    return pay.adjusted_pay(incremental.current_silver(spark, source_dir, lake=lake, as_of=as_of, run_ts=run_ts))


def summary_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The executive summary of every day of the feed, as it stood that evening."""
    return trend.summary_trend(read_staff_records(spark, source_dir))


def unusual_deliveries(spark: SparkSession, source_dir: str, *, as_of=REPORTING_DATE) -> DataFrame:
    """Landing files in which a quality rule fails far more often than files ordinarily differ."""
    return deliveries.unusual_deliveries(read_staff_records(spark, source_dir), as_of)


def add_to_months(lake: Lake, records: DataFrame) -> None:
    """Add records to the stored sketches of their months."""
    seen = lake.versions()
    merged = months.add_sketches(lake.read_or_empty(PEOPLE_BY_MONTH, SKETCHES), months.month_sketches(records))
    lake.commit({PEOPLE_BY_MONTH: TableWrite(merged, "gold", {"quality": "sketch"}, "A sketch of the employee ids seen in each month")}, based_on=seen)


def approx_people_between_months(spark: SparkSession, source_dir: str, *, lake: Lake | None = None) -> DataFrame:
    """About how many people were seen in one month but not in another, for every two months."""
    lake = job_lake(spark, source_dir, lake, "months")
    incremental.merge_until_published(lambda: add_to_months(lake, read_staff_records(spark, source_dir)))
    return months.people_between_months(lake.read(PEOPLE_BY_MONTH))
