"""How long an employment status lasts, with spells that still go on counted as such."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def status_spells(history: DataFrame, seen_until: Column) -> DataFrame:
    """status, days and changed: one row per longest run of versions with one status.

    A run that no other status follows is open: it has lasted until ``seen_until``
    and counts as not changed.
    """
    person = Window.partitionBy("employee_id").orderBy("version")
    named = history.select("employee_id", "version", "valid_from", F.coalesce("status", F.lit("Unknown")).alias("status"))
    starts = named.withColumn("before", F.lag("status").over(person)).where("before IS NULL OR before <> status")
    ended = F.lead("valid_from").over(person)
    days = F.floor((F.unix_micros(F.coalesce("ended", seen_until)) - F.unix_micros("valid_from")) / DAY_MICROS).cast("long")
    return starts.withColumn("ended", ended).select("status", days.alias("days"), F.col("ended").isNotNull().alias("changed"))


def survival(spells: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per status: after ``days``, the share ``still_held`` of spells that go on.

    One row per length at which a spell changed; spells are counted by length
    first, so the running totals go over few rows.
    """
    by_length = spells.groupBy("status", "days").agg(F.count("*").alias("n"), F.count_if("changed").alias("changed"))
    longer = Window.partitionBy("status").orderBy(F.desc("days"))
    at_risk = by_length.withColumn("at_risk", F.sum("n").over(longer)).where("changed > 0")
    held = F.product(1 - F.col("changed") / F.col("at_risk")).over(Window.partitionBy("status").orderBy("days"))
    return at_risk.select("status", "days", "at_risk", "changed", held.alias("still_held"))
