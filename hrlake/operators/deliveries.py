"""Deliveries that break a quality rule more often than deliveries ordinarily do."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hrlake.operators.expectations import silver_rules

# A delivery is unusual if ordinary variation makes as many failures with a smaller chance than this.
UNUSUAL_CHANCE = 0.001


def chance_of_failures(failed: int, rows: int, a: float, b: float) -> float:
    """The chance of ``failed`` failures or more among ``rows``, when a delivery's own failure rate is drawn from a beta distribution."""
    if not failed:
        return 1.0
    k = np.arange(failed - 1)
    steps = np.log(rows - k) - np.log(k + 1) + np.log(a + k) - np.log(b + rows - k - 1)
    none = math.lgamma(b + rows) + math.lgamma(a + b) - math.lgamma(b) - math.lgamma(a + b + rows)
    return 1.0 - float(np.exp(none + np.concatenate([[0.0], np.cumsum(steps)])).sum())


@F.pandas_udf(DoubleType())
def _chance(failed: pd.Series, rows: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([chance_of_failures(*x) for x in zip(failed, rows, a, b)], dtype="float64")


def unusual_deliveries(records: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per landing file and rule (judged on the raw records): rows, failed, and whether that is out of the ordinary.

    A rule's usual failure rate and how much it varies between files are taken
    from all other files, so a bad file doesn't make itself look ordinary.
    """
    rules = silver_rules(as_of)
    files = records.groupBy("source_file").agg(F.count("*").alias("rows"), *[F.count_if(r.violation()).alias(r.name) for r in rules])
    long = files.unpivot(["source_file", "rows"], [r.name for r in rules], "rule", "failed")
    n, f = F.col("rows").cast("double"), F.col("failed").cast("double")
    squares = {"s_n": n, "s_f": f, "s_nn": n * n, "s_fn": f * n, "s_ff": f * f}
    totals = long.groupBy(F.col("rule").alias("_rule")).agg(*[F.sum(x).alias(name) for name, x in squares.items()])
    joined = long.join(F.broadcast(totals), F.col("rule") == F.col("_rule"))  # one row per rule
    others: dict[str, Column] = {name: F.col(name) - x for name, x in squares.items()}
    rate = (others["s_f"] + 0.5) / (others["s_n"] + 1)
    joined = joined.withColumns({"rate": rate, **{f"o{name}": x for name, x in others.items()}})
    # What files differ more than chance makes them, as the correlation of two rows of one file.
    binomial = F.col("rate") * (1 - F.col("rate"))
    spread = F.col("os_ff") - 2 * F.col("rate") * F.col("os_fn") + F.col("rate") ** 2 * F.col("os_nn")
    alike = F.when(F.col("os_nn") > F.col("os_n"), (spread - F.col("os_n") * binomial) / (binomial * (F.col("os_nn") - F.col("os_n")))).otherwise(0.0)
    weight = 1 / F.least(F.lit(0.9), F.greatest(F.lit(1e-6), alike)) - 1
    judged = joined.withColumn("weight", weight).withColumn(
        "chance", _chance("failed", "rows", F.col("rate") * F.col("weight"), (1 - F.col("rate")) * F.col("weight")))
    # Of equally large files, one with more failures is never less unusual.
    least = F.min(F.when((F.col("failed") > 0) & (F.col("chance") < UNUSUAL_CHANCE), F.col("failed"))).over(Window.partitionBy("rule", "rows"))
    return judged.withColumn("least", least).select(
        "source_file", "rule", "rows", F.col("failed").cast("long"), F.coalesce(F.col("failed") >= F.col("least"), F.lit(False)).alias("unusual"))
