"""The executive summary as it stood on each day, from records that were extracted until then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.functions.enrich import tenure_years
from hrlake.functions.measures import PARTIAL_COLUMNS
from hrlake.operators.audits import utc_date
from hrlake.operators.clean import clean_employees
from hrlake.operators.lineage import checkpoint
from hrlake.operators.reports import finish_summary
from hrlake.sources.tables import BRONZE_FIELDS


def latest_by_day(records: DataFrame, last: Column) -> DataFrame:
    """Each employee's latest record of every UTC day that has any, valid from ``day`` to ``last_day``.

    Records are combined before the shuffle, and the window sees one row per
    employee and day, so an id shared by very many records stays small.
    """
    fields = [f.name for f in BRONZE_FIELDS.fields if f.name not in ("employee_id", "ingestion_timestamp")]
    newest = F.max(F.struct("ingestion_timestamp", "record_id", *fields)).alias("r")
    days = records.groupBy("employee_id", utc_date("ingestion_timestamp").alias("day")).agg(newest)
    following = F.lead("day").over(Window.partitionBy("employee_id").orderBy("day"))
    return days.select("employee_id", "day", F.coalesce(F.date_sub(following, 1), last).alias("last_day"), "r.ingestion_timestamp", *[f"r.{c}" for c in fields])


def totals_by_day(changes: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Running totals of ``measures`` for each of ``keys`` on every ``report_date`` on which ``n`` is above 0."""
    by_key = Window.partitionBy(*keys).orderBy("date")
    summed = changes.groupBy("date", *keys).agg(*[F.sum(F.col("sign") * m).alias(name) for name, m in measures.items()])
    totals = summed.select(*keys, "date", F.lead("date").over(by_key).alias("next"), *[F.sum(name).over(by_key).alias(name) for name in measures])
    days = F.explode(F.sequence("date", F.date_sub("next", 1))).alias("report_date")
    return totals.where("n > 0").select(days, *keys, *measures)


def summary_trend(records: DataFrame) -> DataFrame:
    """One summary for every UTC day from the first to the last extraction.

    A day's summary covers the latest record that each employee had by its end,
    cleaned and checked with that day as the reporting date. Records without an
    employee id don't count. A day on which no record passes has the summary of
    an empty workforce; without any record there are no days.

    A record is counted in on its first day and out after its last. Only totals
    by place and by hire date are carried from day to day, so the number of days
    doesn't multiply the work on records.
    """
    known = records.where(F.col("employee_id") != "")
    first, last = (F.lit(day).cast("date") for day in known.select(utc_date("ingestion_timestamp").alias("day")).agg(F.min("day"), F.max("day")).first())
    # Of the rules, only the one on future hire dates depends on the day: it passes from the hire date on.
    silver = clean_employees(latest_by_day(known, last), F.col("last_day"), keep=("day", "last_day"))
    ends = F.array(F.struct(F.greatest("day", "hire_date").alias("date"), F.lit(1).alias("sign")),
                   F.struct(F.date_add("last_day", 1).alias("date"), F.lit(-1).alias("sign")))
    changes = checkpoint(silver.select(F.inline(ends), "hire_date", "department", "location", "is_active", "salary"))
    one = F.lit(1)
    places = totals_by_day(changes, ["department", "location"], {
        "n": one, "n_active": F.col("is_active").cast("int"), "salary_sum": F.col("salary").cast("double")})
    hired = totals_by_day(changes, ["hire_date"], {"n": one})
    tenure = hired.select("report_date", (F.col("n") * tenure_years("hire_date", F.col("report_date"))).cast("decimal(20,2)").alias("tenure_sum"))
    both = places.unionByName(tenure, allowMissingColumns=True)
    unused = {c: F.lit(None).cast("double") for c in PARTIAL_COLUMNS if c not in both.columns}
    found = finish_summary(both.withColumns(unused), by=("report_date",)).drop("report_generated_at")
    days = records.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("report_date"))
    absent = [c for c in found.columns if c not in ("report_date", "retention_rate_pct")]
    return (days.join(found, "report_date", "left")
            .select(*[F.coalesce(c, F.lit(0).cast(found.schema[c].dataType)).alias(c) if c in absent else F.col(c) for c in found.columns])
            .orderBy("report_date"))
