"""People seen in one month but not in another, from one small sketch per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch keeps up to 2 ** SKETCH_BITS hashes: estimates are within about 1 % of the larger month.
SKETCH_BITS = 15


def month_sketches(records: DataFrame) -> DataFrame:
    """(month, people): a theta sketch of the employee ids seen in each UTC month."""
    # Micros since 1970 don't depend on the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingestion_timestamp") / 86_400_000_000).cast("int"))
    return (records.where("employee_id IS NOT NULL").groupBy(F.trunc(day, "month").alias("month"))
            .agg(F.theta_sketch_agg("employee_id", SKETCH_BITS).alias("people")))


def add_sketches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored sketches with those of new records added; people already seen change nothing."""
    old = stored.withColumnRenamed("people", "old")
    both = F.when(F.col("old").isNull(), F.col("people")).when(F.col("people").isNull(), F.col("old")).otherwise(F.theta_union("old", "people", SKETCH_BITS))
    return old.join(new, "month", "full_outer").select("month", both.alias("people"))


def people_between_months(sketches: DataFrame) -> DataFrame:
    """For each ordered pair of months, about how many people were seen in the first but not in the second."""
    other = F.broadcast(sketches.select(F.col("month").alias("other_month"), F.col("people").alias("others")))  # one row per month
    gone = F.theta_sketch_estimate(F.theta_difference("people", "others"))
    return sketches.join(other, F.col("month") != F.col("other_month")).select("month", "other_month", gone.cast("long").alias("approx_people"))
