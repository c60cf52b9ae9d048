"""Monthly movement of active headcount, from the versioned history of employees.

What counts is each employee's version at the first instant of every month. A
version is kept as the range of month starts that it covers, so the work follows
the number of versions, not employees times months. The version before it is
found by an equi-join on (employee, month start), a unique key, so that an id
with very many versions is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.operators.audits import utc_date
from hrlake.operators.lineage import checkpoint

FLOWS = ["first_seen", "activated", "moved_in", "deactivated", "moved_out"]


def _month(ts: str) -> Column:
    """The UTC month of a timestamp, counted from year 0."""
    return F.year(utc_date(ts)) * 12 + F.month(utc_date(ts)) - 1


def _starts_month(ts: str) -> Column:
    return (F.dayofmonth(utc_date(ts)) == 1) & (F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)) == 0)


def headcount_movement(history: DataFrame) -> DataFrame:
    """Per UTC month and department: active employees at its start and end, and the flows between the two.

    An employee counts where the version valid at that instant is active.
    ``first_seen`` had no version at the start; ``activated`` and ``deactivated``
    changed status; ``moved_in`` and ``moved_out`` changed department. Versions
    without an employee id are left out.
    """
    versions = history.where("employee_id IS NOT NULL")
    covered = versions.select(
        "employee_id", F.coalesce("department", F.lit("Unknown")).alias("department"),
        F.coalesce(F.lower("status") == "active", F.lit(False)).alias("active"),
        (_month("valid_from") + F.when(_starts_month("valid_from"), 0).otherwise(1)).alias("first"),
        (_month("valid_to") - F.when(_starts_month("valid_to"), 1).otherwise(0)).alias("last"),
    ).where("last IS NULL OR first <= last")
    before = covered.where("last IS NOT NULL").select(F.col("employee_id").alias("_id"), (F.col("last") + 1).alias("_next"),
                                                      F.col("department").alias("_department"), F.col("active").alias("_active"))
    pairs = covered.join(before, (F.col("employee_id") == F.col("_id")) & (F.col("first") == F.col("_next")), "left")

    was, now = F.coalesce("_active", F.lit(False)), F.col("active")
    moved = was & now & (F.col("department") != F.col("_department"))
    came = F.when(now & F.col("_id").isNull(), "first_seen").when(now & ~was, "activated").when(moved, "moved_in")
    went = F.when(was & ~now, "deactivated").when(moved, "moved_out")
    flows = F.explode(F.array(F.struct("department", came.alias("flow")), F.struct(F.col("_department").alias("department"), went.alias("flow"))))
    # A few rows per month and department, used twice below.
    months = checkpoint(pairs.select((F.col("first") - 1).alias("month"), flows.alias("f")).where("f.flow IS NOT NULL")
                        .groupBy("month", "f.department").agg(*[F.count_if(F.col("f.flow") == x).alias(x) for x in FLOWS]))

    # A department has a row in every month from its first employee on, also in those without any change.
    ends = versions.agg(F.min(_month("valid_from")).alias("low"), F.max(_month("valid_from")).alias("high")).first()
    if ends.low is None:
        ends = {"low": 0, "high": 0}
    every = (months.groupBy("department").agg(F.min("month").alias("since"))
             .select("department", F.explode(F.sequence("since", F.lit(ends["high"]))).alias("month")))
    in_order = Window.partitionBy("department").orderBy("month")
    net = F.col("first_seen") + F.col("activated") + F.col("moved_in") - F.col("deactivated") - F.col("moved_out")
    return (every.join(months, ["department", "month"], "left").na.fill(0, FLOWS)
            .withColumn("closing", F.sum(net).over(in_order)).withColumn("opening", F.col("closing") - net)
            .where((F.col("month") >= ends["low"]) & ((F.col("opening") > 0) | (F.col("closing") > 0)))
            .select(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
                    "department", "opening", *FLOWS, "closing"))
