"""Incremental state over repeated deliveries: current employees and their history.

Both stores are merged, not rebuilt: each run (or each streaming micro-batch)
reads the stored state, folds in the new records and publishes the next
version of the state together with a ledger of the record_ids already seen,
in one commit. Re-running on records already merged changes nothing, and a
record that arrives late is placed by its extraction time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrlake.operators import history as H
from hrlake.operators import reports as R
from hrlake.operators import keys as K
from hrlake.operators import movement
from hrlake.operators.clean import clean_employees
from hrlake.operators.lineage import checkpoint
from hrlake.operators.release import anonymous_groups
from hrlake.operators.sequence import deal_timelines
from hrlake.sinks.lake import Conflict, Lake, TableWrite
from hrlake.sources.tables import STAFF_RECORDS_SCHEMA, TRACKED_COLUMNS, read_staff_records
from hrlake.plans.defaults import HEADCOUNT_AT, REPORTING_DATE, REPORTING_RUN_TS, job_lake

CURRENT = "current_employees"
CURRENT_SILVER = "current_employees_silver"
CURRENT_LEDGER = "current_employees_record_ids"
HISTORY = "employee_history"
HISTORY_LEDGER = "employee_history_records"

CURRENT_SCHEMA = T.StructType(STAFF_RECORDS_SCHEMA.fields + [T.StructField("records", T.LongType())])
LEDGER_SCHEMA = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("employee_id", T.StringType())])
_FIELDS = {f.name: f for f in STAFF_RECORDS_SCHEMA.fields}
HISTORY_RECORD_SCHEMA = T.StructType([_FIELDS["employee_id"], _FIELDS["record_id"]]
                                     + [_FIELDS[c] for c in TRACKED_COLUMNS] + [_FIELDS["ingestion_timestamp"]])
HISTORY_SCHEMA = T.StructType(
    [_FIELDS["employee_id"], T.StructField("version", T.IntegerType()), _FIELDS["record_id"]]
    + [_FIELDS[c] for c in TRACKED_COLUMNS]
    + [T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
       T.StructField("is_current", T.BooleanType())])


def merge_until_published(merge: Callable[[], None], attempts: int = 5) -> None:
    """Run a merge, and run it again when another job changed the same tables meanwhile.

    Records merged by the other job are no longer new then, so they count once.
    """
    for left in reversed(range(attempts)):
        try:
            return merge()
        except Conflict:
            if not left:
                raise


def merge_current(lake: Lake, batch: DataFrame, as_of=REPORTING_DATE, run_ts=REPORTING_RUN_TS,
                  with_silver: bool = True) -> None:
    """Fold a batch of records into the current-state table (and its silver view).

    Only a strictly newer record (by ingestion_timestamp, then record_id)
    replaces a stored row. Only the buckets of the batch's employees are read
    and written. Their current silver is cleaned anew from their current
    records; all of it is when the stored one has another reporting date or run
    stamp. A batch without new records writes nothing.
    """
    seen = lake.versions()
    batch = batch.select(*[f.name for f in STAFF_RECORDS_SCHEMA.fields])
    first = not lake.exists(CURRENT_LEDGER)
    ids = batch.select("record_id", "employee_id")
    silver_properties = {"quality": "silver", "as_of": str(as_of), "run_ts": str(run_ts)}
    same_silver = None not in (as_of, run_ts) and lake.latest().get(CURRENT_SILVER, {}).get("properties") == silver_properties
    if first:
        # First merge: the batch's latest records are the state.
        touched, merged = None, H.latest_records(batch, stored_in=lake.bucket(F.col("employee_id")))
    else:
        touched = lake.buckets_of(batch.select("employee_id"))
        ledger = lake.read_or_empty(CURRENT_LEDGER, LEDGER_SCHEMA, touched)
        new_ids = checkpoint(K.unseen(ids.dropDuplicates(["record_id"]), ledger, ["record_id"]))
        if (same_silver or not with_silver) and new_ids.isEmpty():
            return
        added = new_ids.groupBy("employee_id").agg(F.count(F.lit(1)).alias("new_records"))
        state = lake.read_or_empty(CURRENT, CURRENT_SCHEMA, touched)
        # Only the batch's employees meet the batch; every other row of their buckets is carried over.
        touched_keys = batch.select("employee_id").distinct()
        merged = H.merge_latest(K.restrict_to(state, touched_keys, ["employee_id"]),
                                H.latest_records(batch).drop("records"), added).unionByName(
            K.exclude(state, touched_keys, ["employee_id"]))
        ids = ledger.unionByName(new_ids)
    commit_id = lake.new_commit_id()
    write = TableWrite(merged, "silver", {"quality": "current"}, "Current state: the latest record of every employee id",
                       bucket_by="employee_id", replaces=touched)
    state = lake.stage_in_place({CURRENT: write}, commit_id)[0] if first else lake.stage(CURRENT, write, commit_id)
    staged = [state, lake.stage(CURRENT_LEDGER, TableWrite(
        ids, "silver", {"quality": "ledger"}, "record_ids already merged into the current state",
        bucket_by="employee_id", replaces=touched, unique_by="record_id" if first else None), commit_id)]
    if with_silver:
        rows = lake.read_staged(state)
        if not first and not same_silver:
            others = [k for k in range(lake.bucket_count()) if k not in touched]
            rows, touched = rows.unionByName(lake.read_or_empty(CURRENT, CURRENT_SCHEMA, others)), None
        staged += lake.stage_in_place({CURRENT_SILVER: TableWrite(
            clean_employees(rows, as_of, run_ts), "silver", silver_properties,
            "Silver for the current workforce: one cleaned row per employee", bucket_by="employee_id", replaces=touched)}, commit_id)
    lake.publish(staged, {s.name: seen.get(s.name) for s in staged})


def _history_writes(history: DataFrame, records: DataFrame, touched: list[int] | None = None) -> dict[str, TableWrite]:
    return {HISTORY: TableWrite(history, "silver", {"quality": "history"}, "Type 2 history of every employee id, one row per version",
                                bucket_by="employee_id", replaces=touched),
            HISTORY_LEDGER: TableWrite(records, "silver", {"quality": "ledger"}, "Distinct records already merged into the history",
                                       bucket_by="employee_id", replaces=touched)}


def merge_history(lake: Lake, batch: DataFrame, hot_rows: int = H.DEFAULT_HOT_ROWS) -> None:
    """Fold a batch of records into the stored type 2 history.

    Only the tail of each touched timeline is re-sequenced: from the earliest
    new record of an employee onward, its stored and new records are numbered
    again, continuing from the version open just before (the anchor), whose
    validity is then closed at the first new version. Only the buckets of these
    employees are read and written. A late record therefore
    opens a version between two others and shortens the interval it falls in,
    while the work per batch grows with the late window, not with an
    employee's whole history (a placeholder id with millions of records
    included). Employees without new records keep their stored versions.
    """
    order = F.struct("ingestion_timestamp", "record_id")
    seen = lake.versions()
    if not lake.exists(HISTORY_LEDGER):
        # First merge: every record is new and every timeline starts here.
        dealt, any_hot = deal_timelines(batch.select(*HISTORY_RECORD_SCHEMA.fieldNames()), "employee_id", "ingestion_timestamp", hot_rows,
                                        stored_in=lake.bucket(F.col("employee_id")))
        # Copies are together. Both tables need all columns of the dealt rows, so these are moved once for both.
        records = dealt.dropDuplicates(["_place", "_bucket", "_hot", "record_id"]).select(*HISTORY_RECORD_SCHEMA.fieldNames())
        staged = lake.stage_in_place(_history_writes(H.versions_of(dealt, any_hot), records), lake.new_commit_id())
        lake.publish(staged, {s.name: seen.get(s.name) for s in staged})
        return
    touched = lake.buckets_of(batch.select("employee_id"))
    ledger = lake.read_or_empty(HISTORY_LEDGER, HISTORY_RECORD_SCHEMA, touched)
    # Most of a batch may be merged already, so only ids are compared and whole records are moved for new ones alone.
    new_ids = checkpoint(K.unseen(batch.select("record_id").distinct(), ledger, ["record_id"]))
    if new_ids.isEmpty():
        return
    new = checkpoint(H.distinct_records(K.restrict_to(batch, new_ids, ["record_id"])).select(*HISTORY_RECORD_SCHEMA.fieldNames()))
    # Per touched employee, where its timeline must be re-sequenced from.
    starts = checkpoint(new.groupBy("employee_id").agg(F.min(order).alias("_t0")))
    start_bytes = K.size_in_bytes(starts)
    starts = K.small_side(starts, start_bytes)
    s = starts.withColumnRenamed("employee_id", "_s_emp")
    old = lake.read_or_empty(HISTORY, HISTORY_SCHEMA, touched)
    old_t = old.join(s, old["employee_id"].eqNullSafe(s["_s_emp"]), "left").drop("_s_emp")
    kept = old_t.filter(F.col("_t0").isNull() | (F.struct(F.col("valid_from"), F.col("record_id")) < F.col("_t0")))
    anchors = checkpoint(kept.filter(F.col("_t0").isNotNull()).groupBy("employee_id")
                         .agg(F.max(F.struct("version", *TRACKED_COLUMNS)).alias("_last"))
                         .select("employee_id", F.col("_last.version").alias("_base_version"),
                                 F.struct(*[F.col(f"_last.{c}").alias(c) for c in TRACKED_COLUMNS]).alias("_anchor")))
    # Nothing before the earliest new record can change: this bound reaches the
    # Parquet scan, so row-group statistics skip the older part of the ledger.
    # It is passed as microseconds, which no driver time zone can shift.
    earliest = starts.agg(F.min(F.unix_micros("_t0.ingestion_timestamp"))).first()[0]
    recent = ledger.filter(F.col("ingestion_timestamp") >= F.timestamp_micros(F.lit(earliest)))
    stored_tail = (recent.join(s, recent["employee_id"].eqNullSafe(s["_s_emp"]))
                   .filter(order >= F.col("_t0")).drop("_s_emp", "_t0"))
    rebuilt = H.build_history(stored_tail.unionByName(new), anchors=anchors, hot_rows=hot_rows)
    first_new = (rebuilt.groupBy("employee_id").agg(F.min("valid_from").alias("_first"))
                 .withColumnRenamed("employee_id", "_f_emp"))
    last_kept = anchors.select(F.col("employee_id").alias("_l_emp"), F.col("_base_version").alias("_l_version"))
    # Both sides have a row per touched employee at most, no wider than those of ``starts``.
    closed = (kept.join(K.small_side(last_kept, start_bytes),
                        kept["employee_id"].eqNullSafe(last_kept["_l_emp"])
                        & (kept["version"] == last_kept["_l_version"]), "left")
              .join(K.small_side(first_new, start_bytes),
                    kept["employee_id"].eqNullSafe(first_new["_f_emp"]), "left"))
    reopened = F.col("_l_version").isNotNull()
    history = closed.select(
        *[F.when(reopened, F.col("_first")).otherwise(F.col("valid_to")).alias(c) if c == "valid_to"
          else F.when(reopened, F.col("_first").isNull()).otherwise(F.col("is_current")).alias(c) if c == "is_current"
          else F.col(c) for c in HISTORY_SCHEMA.fieldNames()])
    lake.commit(_history_writes(history.unionByName(rebuilt), ledger.unionByName(new), touched), based_on=seen)


def current_employees(spark: SparkSession, source_dir: str, *, lake: Lake | None = None) -> DataFrame:
    """Upsert every staff record into the current-state table; one row per employee id."""
    lake = job_lake(spark, source_dir, lake, "current")
    merge_until_published(lambda: merge_current(lake, read_staff_records(spark, source_dir), with_silver=False))
    return lake.read(CURRENT)


def current_silver(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                   run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Silver of each employee's latest record only; employees whose latest record is dropped are absent."""
    lake = job_lake(spark, source_dir, lake, "current-silver")
    merge_until_published(lambda: merge_current(lake, read_staff_records(spark, source_dir), as_of, run_ts))
    return lake.read(CURRENT_SILVER)


def pay_comparison(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                   run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Each current employee's salary against the exact median of their job title."""
    lake = job_lake(spark, source_dir, lake, "current-silver")
    return R.pay_comparison(current_silver(spark, source_dir, lake=lake, as_of=as_of, run_ts=run_ts))


def current_department_report(spark: SparkSession, source_dir: str, *, lake: Lake | None = None,
                              as_of=REPORTING_DATE, run_ts=REPORTING_RUN_TS) -> DataFrame:
    """The department report over current employees: one row per person, not per record."""
    lake = job_lake(spark, source_dir, lake, "current-silver")
    silver = current_silver(spark, source_dir, lake=lake, as_of=as_of, run_ts=run_ts)
    return R.department_report(silver, run_ts)


def employee_history(spark: SparkSession, source_dir: str, *, lake: Lake | None = None) -> DataFrame:
    """Merge every staff record into the stored type 2 history and return it."""
    lake = job_lake(spark, source_dir, lake, "history")
    merge_until_published(lambda: merge_history(lake, read_staff_records(spark, source_dir)))
    return lake.read(HISTORY)


def status_transitions(spark: SparkSession, source_dir: str, *, lake: Lake | None = None) -> DataFrame:
    """Employment status changes between consecutive versions, per (from, to) pair."""
    lake = job_lake(spark, source_dir, lake, "history")
    return H.status_transitions(employee_history(spark, source_dir, lake=lake))


def department_transfers(spark: SparkSession, source_dir: str, *, lake: Lake | None = None) -> DataFrame:
    """Moves between departments across consecutive versions of each employee."""
    lake = job_lake(spark, source_dir, lake, "history")
    return H.department_transfers(employee_history(spark, source_dir, lake=lake))


def salary_changes(spark: SparkSession, source_dir: str, *, lake: Lake | None = None) -> DataFrame:
    """Raises and cuts across consecutive versions, per department."""
    lake = job_lake(spark, source_dir, lake, "history")
    return H.salary_changes(employee_history(spark, source_dir, lake=lake))


def headcount_as_of(spark: SparkSession, source_dir: str, *, at: dt.datetime = HEADCOUNT_AT,
                    lake: Lake | None = None) -> DataFrame:
    """Who was employed where at ``at``: headcount per department from the history."""
    lake = job_lake(spark, source_dir, lake, "history")
    return H.headcount_as_of(employee_history(spark, source_dir, lake=lake), at)


def headcount_movement(spark: SparkSession, source_dir: str, *, lake: Lake | None = None) -> DataFrame:
    """Monthly bridge from opening to closing active headcount per department, from the history."""
    lake = job_lake(spark, source_dir, lake, "history")
    return movement.headcount_movement(employee_history(spark, source_dir, lake=lake))


def anonymous_release(spark: SparkSession, source_dir: str, *, smallest: int = 10, lake: Lake | None = None,
                      as_of=REPORTING_DATE, run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Counts of current employees in groups of at least ``smallest``, to share outside HR."""
    lake = job_lake(spark, source_dir, lake, "current-silver")
    return anonymous_groups(current_silver(spark, source_dir, lake=lake, as_of=as_of, run_ts=run_ts), smallest)


def late_arrival_report(spark: SparkSession, source_dir: str, *, batch_hours: int = 6) -> DataFrame:
    """Records that landed in a later batch than their extraction time implies."""
    return H.late_arrivals(read_staff_records(spark, source_dir), batch_hours)
