"""Repeatable synthetic bronze employees.

Row ``i`` of ``1..n`` always becomes the same employee: every value is a hash
draw from ``i`` and a per-column salt. Rows come from ``spark.range``, which is
split across tasks with no shuffle, so generating a billion rows is as parallel
as generating two hundred. Names, departments, titles and towns come from a
vocabulary table of (list_name, position, value); each list is joined on the
drawn position. The vocabulary is broadcast only after its size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.functions import generate as G

# Salt of each drawn column, as used by the generator's hash draws.
LIST_SALTS = {
    "first_name": "fname_",
    "last_name": "lname_",
    "department": "dept_",
    "job_title": "job_",
    "location": "loc_",
}
SALARY_SALT, SALARY_LOW, SALARY_SPAN = "salary_", 300000, 1200000
HIRE_SALT, HIRE_START, HIRE_DAYS = "hire_", dt.date(2020, 1, 1), 1800
STATUS_SALT, ACTIVE_PCT = "status_", 80

# Largest vocabulary that is broadcast to every task; larger ones are joined by shuffle.
BROADCAST_VOCABULARY_ROWS = 100_000

GENERATED_COLUMNS = ["employee_id", "first_name", "last_name", "email", "department", "job_title",
                     "salary", "hire_date", "location", "status", "ingestion_timestamp"]


def row_source(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Row numbers 1..n inclusive in column ``row_num`` (bigint)."""
    if partitions is None:
        partitions = max(1, min(spark.sparkContext.defaultParallelism, (n // 50_000) + 1))
    return spark.range(1, n + 1, 1, partitions).withColumnRenamed("id", "row_num")


def generate_employees(spark: SparkSession, vocabulary: DataFrame, n: int = 200,
                       run_ts: dt.datetime | None = None, partitions: int | None = None) -> DataFrame:
    """``n`` synthetic bronze employees drawn from ``vocabulary`` (list_name, position, value).

    Identical on every run apart from ``ingestion_timestamp`` (``run_ts``, or
    the query time when omitted).
    """
    vocab = vocabulary.select("list_name", "position", "value").dropDuplicates(["list_name", "position"])
    # Per-list sizes: one row per list, bounded by the number of lists.
    sizes = {r["list_name"]: int(r["n"]) for r in
             vocab.groupBy("list_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    missing = [name for name in LIST_SALTS if not sizes.get(name)]
    if missing:
        raise ValueError(f"vocabulary lacks lists: {missing}")
    small = sum(sizes[name] for name in LIST_SALTS) <= BROADCAST_VOCABULARY_ROWS

    rows = row_source(spark, n, partitions)
    draws = rows.select(
        "row_num",
        *[G.hash_bucket("row_num", salt, sizes[name]).alias(f"{name}_pos") for name, salt in LIST_SALTS.items()],
    )
    for name in LIST_SALTS:
        side = vocab.filter(F.col("list_name") == name).select(
            F.col("position").alias(f"{name}_pos"), F.col("value").alias(name))
        if small:
            side = F.broadcast(side)
        draws = draws.join(side, on=f"{name}_pos", how="left")

    stamp = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    return draws.select(
        G.padded_id("row_num", "EMP", 5).alias("employee_id"),
        "first_name",
        "last_name",
        G.templated_email("row_num").alias("email"),
        "department",
        "job_title",
        G.uniform_amount("row_num", SALARY_SALT, SALARY_LOW, SALARY_SPAN).cast("int").alias("salary"),
        G.uniform_date("row_num", HIRE_SALT, HIRE_START, HIRE_DAYS).alias("hire_date"),
        "location",
        G.weighted_label("row_num", STATUS_SALT, ACTIVE_PCT, "Active", "On Leave").alias("status"),
        stamp.alias("ingestion_timestamp"),
    )
