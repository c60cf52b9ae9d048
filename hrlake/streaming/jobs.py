"""Structured Streaming jobs that keep the lake current as records arrive.

Every job reads its source with a declared schema, keeps its progress in a
checkpoint folder inside the lake, and is safe to stop and restart: each
micro-batch is either applied exactly once or replayed with the same result.

* ``stream_silver`` appends cleaned rows with Spark's file sink, whose own log
  stores each micro-batch exactly once. A query listener keeps the rule counts
  that are observed while a batch is written, one small file per batch.
* ``stream_reports`` keeps one streaming aggregate of combinable partial
  measures at the report grain (its state grows with label combinations, not
  rows) and republishes the finished reports after every micro-batch.
* ``stream_rule_metrics`` publishes per-micro-batch rule counts and the new
  running totals in one commit per batch id.
* ``stream_current_employees``, ``stream_employee_history`` and
  ``stream_ingest_feed`` apply the idempotent batch merges to each
  micro-batch with ``foreachBatch``.

Run with ``trigger="available_now"`` (the default) to catch up on the backlog
and stop, or with a processing-time interval to run continuously.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hrlake.functions import measures as M
from hrlake.operators import reports as R
from hrlake.operators.clean import SILVER_COLUMNS, clean_employees, output_rule_frame
from hrlake.operators.expectations import Rule, expectation_metrics, metrics_rows, silver_rules
from hrlake.operators.lineage import checkpoint
from hrlake.plans import feed_jobs as FJ
from hrlake.plans import incremental as I
from hrlake.plans import layers as L
from hrlake.sinks.lake import Lake, TableWrite
from hrlake.sinks.pointers import PointerFiles
from hrlake.sources.tables import FEED_LINES_SCHEMA, STAFF_RECORDS_SCHEMA, table_path
from hrlake.plans.defaults import REPORTING_DATE, REPORTING_RUN_TS


#: New files that one micro-batch takes at most, in bytes; what is left waits for the next one.
MAX_BATCH_BYTES = 50 * 2**30

STREAM_RULE_TOTALS = "stream_rule_totals"
STREAM_RULE_BATCHES = "stream_rule_batch_counts"
RULE_TOTALS_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("passed", T.LongType()),
    T.StructField("failed", T.LongType()),
])
SILVER_SCHEMA = T.StructType([
    T.StructField(c, t) for c, t in zip(SILVER_COLUMNS, [
        T.StringType(), T.StringType(), T.StringType(), T.StringType(), T.StringType(), T.StringType(),
        T.StringType(), T.StringType(), T.FloatType(), T.StringType(), T.DateType(), T.DecimalType(10, 2),
        T.StringType(), T.StringType(), T.BooleanType(), T.TimestampType(), T.TimestampType()])])
BATCH_METRICS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("rules", T.ArrayType(RULE_TOTALS_SCHEMA))])


# Measures of the five reports when they are returned together.
ALL_REPORTS_COLUMNS = {
    "is_active": "boolean", "employee_count": "bigint", "active_count": "bigint", "inactive_count": "bigint",
    "retention_rate_pct": "decimal(27,2)", "percentage_of_workforce": "decimal(27,2)",
    "avg_salary_zar": "decimal(15,2)", "min_salary_zar": "decimal(15,2)", "max_salary_zar": "decimal(15,2)",
    "avg_tenure_years": "decimal(10,2)", "total_departments": "bigint", "total_locations": "bigint",
}


def _limited_reader(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None) -> DataStreamReader:
    """A reader that splits a backlog into micro-batches, by number of files if given, else by MAX_BATCH_BYTES."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def _parquet_stream(spark: SparkSession, schema: T.StructType, path: str,
                    max_files_per_trigger: int | None) -> DataFrame:
    reader = _limited_reader(spark, schema, max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        # A single landed file: watch its folder for that file name.
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staff records landing as Parquet files under the folder ``path``, with the declared schema."""
    return _parquet_stream(spark, STAFF_RECORDS_SCHEMA, path, max_files_per_trigger)


def read_feed_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed lines landing as Parquet files under the folder ``path``."""
    return _parquet_stream(spark, FEED_LINES_SCHEMA, path, max_files_per_trigger)


def _trigger(writer, trigger: str | None):
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def stream_batch(lake: Lake, batch_id: int) -> str:
    """A micro-batch by its stream's own id and its number; the number alone restarts with every new checkpoint."""
    return f"{lake.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Bronze
# ---------------------------------------------------------------------------

def start_ingest_stream(spark: SparkSession, path: str, lake: Lake, fmt: str = "parquet",
                        schema: T.StructType = STAFF_RECORDS_SCHEMA, trigger: str | None = "available_now",
                        name: str = "bronze", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append newly arrived record files under ``path`` to a bronze folder, each file once.

    The schema is declared, never inferred; Spark's file sink and the
    checkpoint make each file land in bronze exactly once across restarts.
    """
    if fmt == "parquet":
        stream = _parquet_stream(spark, schema, path, max_files_per_trigger)
    else:
        stream = _limited_reader(spark, schema, max_files_per_trigger).format(fmt).load(path)
    writer = (stream.writeStream.format("parquet")
              .option("path", lake.area(f"stream/{name}/data"))
              .option("checkpointLocation", lake.area(f"stream/{name}/checkpoint"))
              .outputMode("append"))
    return _trigger(writer, trigger).start()


def stream_ingest(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the delivered staff record files into bronze (catch up and stop); returns stored bronze."""
    lake = lake or Lake.for_source(spark, source_dir, "stream-bronze")
    path = table_path(source_dir, "staff_records")
    _run(start_ingest_stream(spark, path, lake, fmt, max_files_per_trigger=max_files_per_trigger), wait=True)
    return spark.read.parquet(lake.area("stream/bronze/data"))


# ---------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------

class RuleCounts(StreamingQueryListener):
    """Keeps the rule counts of every micro-batch of one stream, in a file per batch that is created once."""

    def __init__(self, spark: SparkSession, folder: str, metrics_name: str, rules: list[Rule]):
        self.files, self.name, self.rules = PointerFiles(spark, folder), metrics_name, rules

    def store(self, progress: StreamingQueryProgress) -> None:
        counts = progress.observedMetrics.get(self.name)
        if counts is not None and counts["rows"]:
            rows = [dict(zip(("rule", "action", "passed", "failed"), row)) for row in metrics_rows(counts.asDict(), self.rules)]
            self.files.create(progress.batchId, {"batch_id": progress.batchId, "rules": rows})

    def onQueryProgress(self, event) -> None:
        self.store(event.progress)

    def onQueryStarted(self, event) -> None: ...

    def onQueryIdle(self, event) -> None: ...

    def onQueryTerminated(self, event) -> None: ...


def start_silver_stream(stream: DataFrame, lake: Lake, as_of=REPORTING_DATE, run_ts=REPORTING_RUN_TS,
                        trigger: str | None = "available_now", name: str = "silver") -> tuple[StreamingQuery, RuleCounts]:
    """Clean and check records as they arrive, appending silver rows; returns the query and the keeper of its rule counts.

    The rows go to the stream's own folder through Spark's file sink, so a batch
    replayed after a failure is stored once. A fail-rule violation stops the
    query before anything of that batch is visible. The counts cover every input
    row, before drops; should the process end between a batch and its progress
    report, that batch's counts are missing, never its rows.
    """
    spark, rules = lake.spark, silver_rules(as_of)
    metrics_name = f"{name}_rules_{uuid.uuid4().hex[:8]}"
    counts = RuleCounts(spark, lake.area(f"stream/{name}/rule_counts"), metrics_name, rules)
    spark.streams.addListener(counts)
    silver = clean_employees(stream, as_of, run_ts, rules=rules, metrics_name=metrics_name)
    writer = (silver.writeStream.format("parquet").outputMode("append").option("path", lake.area(f"stream/{name}/data"))
              .option("checkpointLocation", lake.area(f"stream/{name}/checkpoint")))
    return _trigger(writer, trigger).start(), counts


def read_stream_silver(lake: Lake, name: str = "silver") -> DataFrame:
    """The silver rows that a stream has stored; none before its first micro-batch."""
    return lake.read_folder(lake.area(f"stream/{name}/data"), SILVER_SCHEMA)


def stream_rule_counts(lake: Lake, name: str = "silver") -> DataFrame:
    """Passed and failed rows per rule of each micro-batch of streamed silver."""
    batches = lake.read_folder(lake.area(f"stream/{name}/rule_counts"), BATCH_METRICS_SCHEMA, "json")
    return batches.select("batch_id", F.explode("rules").alias("r")).select("batch_id", "r.*")


def stream_silver(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                  run_ts=REPORTING_RUN_TS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream staff records into silver (catch up and stop); returns the stored silver rows."""
    lake = lake or Lake.for_source(spark, source_dir, "stream-silver")
    stream = read_records_stream(spark, table_path(source_dir, "staff_records"), max_files_per_trigger)
    query, counts = start_silver_stream(stream, lake, as_of, run_ts)
    try:
        query.awaitTermination()
    finally:
        spark.streams.removeListener(counts)
        for progress in query.recentProgress:  # reports that the listener didn't get any more
            counts.store(progress)
    return read_stream_silver(lake)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def start_report_stream(stream: DataFrame, lake: Lake, tables: list[str], as_of=REPORTING_DATE,
                        run_ts=REPORTING_RUN_TS, trigger: str | None = "available_now",
                        name: str = "reports") -> StreamingQuery:
    """Keep the given gold tables current: one partial aggregate, finished after each micro-batch.

    The streaming state is the partial measures per combination of report
    keys; in complete mode each micro-batch hands the whole (small) state to
    ``foreachBatch``, which finishes the reports exactly as the batch job does
    and publishes them in one commit.
    """
    silver = clean_employees(stream, as_of, run_ts)
    partial = silver.groupBy(*R.REPORT_GRAIN).agg(*M.partial_measures())

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Stored once, so that the state is read once for all reports.
        finished = R.finish_gold_reports(checkpoint(batch), run_ts)
        lake.commit({t: L.gold_write(t, finished[t]) for t in tables})

    writer = (partial.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", lake.area(f"stream/{name}/checkpoint")))
    return _trigger(writer, trigger).start()


def stream_report_tables(spark: SparkSession, source_dir: str, tables: list[str], *, lake: Lake | None = None,
                   as_of=REPORTING_DATE, run_ts=REPORTING_RUN_TS, max_files_per_trigger: int | None = None,
                   name: str = "reports") -> dict[str, DataFrame]:
    """Stream staff records into the given gold tables (catch up and stop); returns them in report order."""
    lake = lake or Lake.for_source(spark, source_dir, f"stream-{name}")
    stream = read_records_stream(spark, table_path(source_dir, "staff_records"), max_files_per_trigger)
    _run(start_report_stream(stream, lake, tables, as_of, run_ts, name=name), wait=True)
    return {t: L.report_order(t, lake.read(t)) for t in tables}


def stream_reports(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Keep all five gold reports current from one stream; returns their rows together.

    ``report`` names a row's table and ``label`` its department, salary band,
    tenure category or status. Columns that a report lacks are null.
    """
    found = stream_report_tables(spark, source_dir, L.GOLD_TABLES, **kw)
    labels = {L.BY_DEPARTMENT: "department", L.SALARY: "salary_band", L.TENURE: "tenure_category", L.STATUS: "status"}
    renamed = {"employee_count": "total_employees", "active_count": "active_employees", "inactive_count": "inactive_employees"}
    parts = []
    for table, df in found.items():
        columns = []
        for name, kind in ALL_REPORTS_COLUMNS.items():
            source = renamed.get(name, name) if table == L.SUMMARY else name
            columns.append((F.col(source) if source in df.columns else F.lit(None)).cast(kind).alias(name))
        label = F.col(labels[table]) if table in labels else F.lit(None)
        parts.append(df.select(F.lit(table).alias("report"), label.cast("string").alias("label"), *columns))
    return reduce(DataFrame.unionByName, parts)


def stream_summary_report(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Keep the executive summary current while records stream in."""
    return stream_report_tables(spark, source_dir, [L.SUMMARY], name="summary", **kw)[L.SUMMARY]


def stream_department_report(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Keep the department report current while records stream in."""
    return stream_report_tables(spark, source_dir, [L.BY_DEPARTMENT], name="department", **kw)[L.BY_DEPARTMENT]


def stream_salary_distribution(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Keep the salary band distribution current while records stream in."""
    return stream_report_tables(spark, source_dir, [L.SALARY], name="salary", **kw)[L.SALARY]


def stream_tenure_distribution(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Keep the tenure distribution current while records stream in."""
    return stream_report_tables(spark, source_dir, [L.TENURE], name="tenure", **kw)[L.TENURE]


def stream_status_report(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Keep the employment status report current while records stream in."""
    return stream_report_tables(spark, source_dir, [L.STATUS], name="status", **kw)[L.STATUS]


# ---------------------------------------------------------------------------
# Rule metrics
# ---------------------------------------------------------------------------

def start_rule_metrics_stream(stream: DataFrame, lake: Lake, as_of=REPORTING_DATE,
                              trigger: str | None = "available_now", name: str = "rule_metrics") -> StreamingQuery:
    """Per-micro-batch rule counts (judged on silver values, before any drop) and running totals.

    Each micro-batch's counts and the new running totals (the stored totals
    plus this batch) are published in one commit named by the batch id; a
    replayed batch finds that commit and changes nothing.
    """
    rules = silver_rules(as_of)
    order = F.array_position(F.array(*[F.lit(r.name) for r in rules]), F.col("rule"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        marker = stream_batch(lake, batch_id)
        if lake.has_batch(STREAM_RULE_BATCHES, marker):
            return
        counts = checkpoint(expectation_metrics(output_rule_frame(batch, as_of), rules).select(
            F.lit(batch_id).cast("long").alias("batch_id"), "rule", "action", "passed", "failed"))
        previous = lake.read_or_empty(STREAM_RULE_TOTALS, RULE_TOTALS_SCHEMA)
        totals = (previous.unionByName(counts.drop("batch_id")).groupBy("rule", "action")
                  .agg(F.sum("passed").cast("long").alias("passed"), F.sum("failed").cast("long").alias("failed"))
                  .orderBy(order))
        lake.commit({
            STREAM_RULE_BATCHES: TableWrite(counts, "silver", {"quality": "metrics"},
                                            "Per-micro-batch passed and failed rows per quality rule",
                                            mode="append", batch_id=marker),
            STREAM_RULE_TOTALS: TableWrite(totals, "silver", {"quality": "metrics"},
                                           "Running totals of passed and failed rows per quality rule"),
        })

    writer = (stream.writeStream.foreachBatch(publish)
              .option("checkpointLocation", lake.area(f"stream/{name}/checkpoint")))
    return _trigger(writer, trigger).start()


def stream_rule_metrics(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running passed and failed totals per rule while records stream in."""
    lake = lake or Lake.for_source(spark, source_dir, "stream-rule-metrics")
    stream = read_records_stream(spark, table_path(source_dir, "staff_records"), max_files_per_trigger)
    _run(start_rule_metrics_stream(stream, lake, as_of), wait=True)
    rules = silver_rules(as_of)
    order = F.array_position(F.array(*[F.lit(r.name) for r in rules]), F.col("rule"))
    return lake.read(STREAM_RULE_TOTALS).orderBy(order)


# ---------------------------------------------------------------------------
# Overdue deliveries
# ---------------------------------------------------------------------------

FIRST_DELIVERY, DELIVERY_HOURS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), 6
DELIVERY_EVENTS = T.StructType([T.StructField("series", T.StringType()), T.StructField("batch", T.LongType()), T.StructField("overdue", T.BooleanType())])


def _distinct_deliveries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each delivery once per batch of rows: a file's rows come together, so few rows are shuffled."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(["series", "batch"]).aggregate([]).to_batches()


def _follow_series(key: tuple, tables: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Which deliveries of a series became overdue or came in after all.

    The state is the lowest and highest number so far and the missing ones in between.
    """
    first, last, missing = state.get if state.exists else (None, None, [])
    before = set(missing)
    arrived = set()
    for table in tables:
        arrived.update(table["batch"].tolist())
    if first is None:
        first = last = min(arrived)
    low, high = min(first, *arrived), max(last, *arrived)
    now = (before | set(range(low, first)) | set(range(last + 1, high + 1))) - arrived
    state.update((low, high, sorted(now)))
    events = [(key[0], n, True) for n in sorted(now - before)] + [(key[0], n, False) for n in sorted(before - now)]
    yield pd.DataFrame(events, columns=["series", "batch", "overdue"])


def start_overdue_stream(stream: DataFrame, lake: Lake, trigger: str | None = "available_now", name: str = "overdue") -> StreamingQuery:
    """Report every delivery that is overdue, once, and take the report back when it comes in after all.

    Files are numbered by series. One is overdue when an earlier and a later one
    of its series have arrived. The reports are appended with Spark's file sink.
    """
    number = r"-(\d{3})-(\d{5})\.json$"
    files = stream.where(F.col("source_file").rlike(number)).select(
        F.regexp_extract("source_file", number, 1).alias("series"), F.regexp_extract("source_file", number, 2).cast("long").alias("batch"))
    events = (files.mapInArrow(_distinct_deliveries, files.schema).groupBy("series")
              .applyInPandasWithState(_follow_series, DELIVERY_EVENTS, "first bigint, last bigint, missing array<bigint>", "append", GroupStateTimeout.NoTimeout))
    writer = (events.writeStream.format("parquet").outputMode("append").option("path", lake.area(f"stream/{name}/data"))
              .option("checkpointLocation", lake.area(f"stream/{name}/checkpoint")))
    return _trigger(writer, trigger).start()


def overdue_deliveries(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the stream of landing files (catch up and stop); returns the deliveries that are still overdue."""
    lake = lake or Lake.for_source(spark, source_dir, "stream-overdue")
    _run(start_overdue_stream(read_records_stream(spark, table_path(source_dir, "staff_records"), max_files_per_trigger), lake), wait=True)
    events = lake.read_folder(lake.area("stream/overdue/data"), DELIVERY_EVENTS)
    still = events.groupBy("series", "batch").agg(F.sum(F.when(F.col("overdue"), 1).otherwise(-1)).alias("reports")).where("reports > 0")
    seconds = int(FIRST_DELIVERY.timestamp()) + F.col("batch") * (DELIVERY_HOURS * 3600)
    return still.select("series", "batch", F.timestamp_seconds(seconds).alias("due_from"))


# ---------------------------------------------------------------------------
# Merges per micro-batch
# ---------------------------------------------------------------------------

def _merging_query(stream: DataFrame, lake: Lake, merge, name: str, trigger: str | None) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge(lake, batch)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation",
                                                           lake.area(f"stream/{name}/checkpoint"))
    return _trigger(writer, trigger).start()


def start_current_employees_stream(stream: DataFrame, lake: Lake, trigger: str | None = "available_now",
                                   name: str = "current") -> StreamingQuery:
    """Upsert each micro-batch into the current-state table."""
    return _merging_query(stream, lake, lambda lk, b: I.merge_current(lk, b, with_silver=False), name, trigger)


def start_history_stream(stream: DataFrame, lake: Lake, trigger: str | None = "available_now",
                         name: str = "history") -> StreamingQuery:
    """Merge each micro-batch into the type 2 history, splitting intervals for late records."""
    return _merging_query(stream, lake, I.merge_history, name, trigger)


def start_feed_stream(stream: DataFrame, lake: Lake, trigger: str | None = "available_now",
                      name: str = "feed") -> StreamingQuery:
    """Ingest each micro-batch of landed lines: valid rows to bronze, the rest to quarantine."""
    return _merging_query(stream, lake, FJ.ingest_lines, name, trigger)


def stream_current_employees(spark: SparkSession, source_dir: str, *, lake: Lake | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert streamed staff records into the current-state table; returns it."""
    lake = lake or Lake.for_source(spark, source_dir, "stream-current")
    stream = read_records_stream(spark, table_path(source_dir, "staff_records"), max_files_per_trigger)
    _run(start_current_employees_stream(stream, lake), wait=True)
    return lake.read(I.CURRENT)


def stream_employee_history(spark: SparkSession, source_dir: str, *, lake: Lake | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge streamed staff records into the type 2 history, late records included; returns it."""
    lake = lake or Lake.for_source(spark, source_dir, "stream-history")
    stream = read_records_stream(spark, table_path(source_dir, "staff_records"), max_files_per_trigger)
    _run(start_history_stream(stream, lake), wait=True)
    return lake.read(I.HISTORY)


def stream_ingest_feed(spark: SparkSession, source_dir: str, *, lake: Lake | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed feed lines as they arrive, each file once; returns the stored bronze rows."""
    lake = lake or Lake.for_source(spark, source_dir, "stream-feed")
    stream = read_feed_lines_stream(spark, table_path(source_dir, "staff_feed_lines"), max_files_per_trigger)
    _run(start_feed_stream(stream, lake), wait=True)
    return FJ.read_feed_bronze(lake)


def stream_feed_quarantine(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Ingest landed feed lines as they arrive and return the quarantine that this stores."""
    lake = kw.pop("lake", None) or Lake.for_source(spark, source_dir, "stream-quarantine")
    stream_ingest_feed(spark, source_dir, lake=lake, **kw)
    return FJ.read_feed_quarantine(lake)
