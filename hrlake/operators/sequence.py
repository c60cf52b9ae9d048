"""Skew-safe neighbours and numbering along each key's timeline.

A window ``partitionBy(key).orderBy(ts)`` sends all rows of a key to one task.
When one key holds a large share of the data (a placeholder id, a default
label) that task holds it all. Here keys with more than ``hot_rows`` rows are
cut into time buckets and the window runs per (key, bucket), which spreads a
hot key over many tasks; ordinary keys keep one bucket and need nothing else.
Rows of a hot key that need something from another bucket (the previous
row, the count of earlier rows, the next row) get it from a per-bucket summary
that has one row per hot bucket, joined back on (key, bucket). The summary is
broadcast only after its size is checked. Results equal the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hrlake.operators.keys import small_side
from hrlake.operators.lineage import checkpoint

DEFAULT_BUCKET_SECONDS = 60
# Keys with more rows than this are split into time buckets.
DEFAULT_HOT_ROWS = 1_000_000
# Tasks that the rows of one storage bucket are dealt to.
BUCKET_SHARES = 64


def time_bucket(ts: Column | str, seconds: Column | int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-long slots since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / (F.lit(seconds) * 1_000_000)).cast("long")


def hot_keys(df: DataFrame, key: str, ts: str, hot_rows: int = DEFAULT_HOT_ROWS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Keys with more than ``hot_rows`` rows, at most rows / hot_rows of them, and the length of their time buckets.

    A bucket is as long as it takes to hold about a quarter of ``hot_rows`` (judged by
    the middle nine tenths of the rows), so the number of buckets follows the number of rows.
    """
    hot = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > hot_rows)
           .select(F.col(key).alias("_hot_key"), "_n"))
    times = (df.select(key, F.unix_micros(ts).alias("_us")).join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("_hot_key")))
             .groupBy("_hot_key", "_n").agg(F.percentile_approx("_us", [0.05, 0.95], 1000).alias("_q")))
    seconds = (F.col("_q")[1] - F.col("_q")[0]) / 900_000 * hot_rows / 4 / F.col("_n")
    return times.select("_hot_key", F.lit(True).alias("_hot"), F.greatest(F.ceil(seconds), F.lit(bucket_seconds)).cast("long").alias("_seconds"))


def mark_hot_keys(df: DataFrame, key: str, ts: str, hot: DataFrame) -> DataFrame:
    """Add ``_hot`` (key is among ``hot``, from ``hot_keys``) and ``_bucket`` (time bucket if hot, else 0).

    The hot keys number at most rows / hot_rows, so joining them back is a
    broadcast of a few rows.
    """
    marked = df.join(F.broadcast(hot), df[key].eqNullSafe(hot["_hot_key"]), "left").drop("_hot_key")
    return marked.withColumns({"_hot": F.coalesce(F.col("_hot"), F.lit(False)),
                               "_bucket": F.coalesce(time_bucket(ts, F.col("_seconds")), F.lit(0).cast("long"))}).drop("_seconds")


def deal_timelines(df: DataFrame, key: str, ts: str, hot_rows: int = DEFAULT_HOT_ROWS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   stored_in: Column | None = None) -> tuple[DataFrame, bool]:
    """Mark hot keys and move the rows once, so that later windows and groups of a key find them together.

    ``stored_in`` is the bucket in which a key's rows are stored; rows of one
    bucket go to ``BUCKET_SHARES`` tasks at most, which can write them where they
    are. Also returns whether there is a hot key.
    """
    hot = checkpoint(hot_keys(df, key, ts, hot_rows, bucket_seconds))
    any_hot = not hot.isEmpty()
    marked = mark_hot_keys(df, key, ts, hot) if any_hot else df.withColumns({"_hot": F.lit(False), "_bucket": F.lit(0).cast("long")})
    place = F.xxhash64(key, "_bucket")
    if stored_in is not None:
        place = stored_in * BUCKET_SHARES + F.pmod(place, F.lit(BUCKET_SHARES))
    return marked.withColumn("_place", place).repartition("_place"), any_hot


def _join_summary(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Left-join a per-(key, bucket) summary of hot buckets; broadcast when checked small."""
    summary = summary.withColumnRenamed(key, "_s_key").withColumnRenamed("_bucket", "_s_bucket")
    summary = small_side(checkpoint(summary))
    cond = df[key].eqNullSafe(summary["_s_key"]) & (df["_bucket"] == summary["_s_bucket"])
    return df.join(summary, cond, "left").drop("_s_key", "_s_bucket")


def _timeline(key: str) -> WindowSpec:
    """One task's part of a key's rows.

    ``_hot`` follows from the key; naming it lets a filter on it skip other keys' windows.
    ``_place`` follows as well; naming it lets the window take the rows where ``deal_timelines`` put them.
    """
    return Window.partitionBy(key, "_bucket", "_hot", "_place")


def with_previous(df: DataFrame, key: str, order: list[str], values: list[str], out: str,
                  any_hot: bool = True) -> DataFrame:
    """Add ``out``: struct of ``values`` of the previous row of the same key (NULL for the first).

    ``df`` must come from ``deal_timelines``; with
    ``any_hot=False`` (no hot key) the per-key window alone is complete.
    """
    w = _timeline(key).orderBy(*[F.col(c) for c in order])
    # Column by column: a struct of them would travel beside the columns to the window's tasks.
    inside = F.struct(*[F.lag(v).over(w).alias(v) for v in values])
    staged = df.withColumns({"_inside": inside, "_follows": F.row_number().over(w) > 1})
    if not any_hot:
        return staged.select(*[F.col(c) for c in df.columns], F.col("_inside").alias(out), F.col("_follows").alias(f"{out}_exists"))
    payload = F.struct(*[F.col(c) for c in order], F.struct(*values).alias("_v"))
    edges = (df.filter("_hot").groupBy(key, "_bucket").agg(F.max(payload).alias("_last"))
             .withColumn("_edge", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket"))["_v"])
             .select(key, "_bucket", "_edge"))
    joined = _join_summary(staged, edges, key)
    return joined.select(*[F.col(c) for c in df.columns],
                         F.when(F.col("_follows"), F.col("_inside")).otherwise(F.col("_edge")).alias(out),
                         (F.col("_follows") | F.col("_edge").isNotNull()).alias(f"{out}_exists"))


def number_and_next(df: DataFrame, key: str, order: list[str], next_value: str, number_out: str,
                    next_out: str, any_hot: bool = True) -> DataFrame:
    """Add ``number_out`` (1, 2, ... along the key's order) and ``next_out`` (``next_value`` of the next row).

    ``df`` must carry the columns of ``deal_timelines``; with
    ``any_hot=False`` (no hot key) the per-key window alone is complete.
    """
    w = _timeline(key).orderBy(*[F.col(c) for c in order])
    staged = (df.withColumn("_rn", F.row_number().over(w))
              .withColumn("_inside_next", F.lead(next_value).over(w)))
    if not any_hot:
        return staged.select(*[F.col(c) for c in df.columns], F.col("_rn").alias(number_out),
                             F.col("_inside_next").alias(next_out))
    first = F.struct(*[F.col(c) for c in order], F.col(next_value).alias("_v"))
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = (df.filter("_hot").groupBy(key, "_bucket")
               .agg(F.count(F.lit(1)).alias("_cnt"), F.min(first).alias("_first"))
               .withColumn("_before", F.coalesce(F.sum("_cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)))
               .withColumn("_edge_next", F.lead("_first").over(across)["_v"])
               .select(key, "_bucket", "_before", "_edge_next"))
    joined = _join_summary(staged, summary, key)
    return joined.select(*[F.col(c) for c in df.columns],
                         (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_rn")).alias(number_out),
                         F.coalesce(F.col("_inside_next"), F.col("_edge_next")).alias(next_out))
