"""Current state and versioned history of employees from repeated deliveries.

The feed delivers an employee again on every re-extraction, late rows
included, so order comes from ``ingestion_timestamp`` (then ``record_id``),
never from arrival. Exact re-deliveries share a ``record_id`` and count once.

* ``latest_records``: one row per employee with its newest record, by a ``max``
  over a struct. The records are moved once; a hot id is spread by time.
* ``build_history``: slowly changing dimension, type 2. A record opens a new
  version when any tracked column differs from the previous record. Neighbours
  and version numbers use the skew-safe helpers of ``hrlake.operators.sequence``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.operators.audits import utc_date
from hrlake.operators.keys import small_side
from hrlake.operators.lineage import checkpoint
from hrlake.operators.sequence import (DEFAULT_BUCKET_SECONDS, DEFAULT_HOT_ROWS, deal_timelines, number_and_next,
                                       with_previous)
from hrlake.sources.tables import BRONZE_FIELDS, STAFF_RECORDS_SCHEMA, TRACKED_COLUMNS

RECORD_COLUMNS = [f.name for f in STAFF_RECORDS_SCHEMA.fields]
CURRENT_COLUMNS = RECORD_COLUMNS + ["records"]
HISTORY_COLUMNS = ["employee_id", "version", "record_id"] + TRACKED_COLUMNS + ["valid_from", "valid_to", "is_current"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Each delivered record once: exact re-deliveries share their record_id."""
    return records.dropDuplicates(["record_id"])


def latest_records(records: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, stored_in: Column | None = None) -> DataFrame:
    """Per employee_id the record with the greatest (ingestion_timestamp, record_id),
    plus ``records``, the number of distinct record_ids of that employee.

    With ``stored_in`` the result can be stored in these buckets without moving it again.
    """
    newest = F.max(F.struct("ingestion_timestamp", "record_id", *[c for c in RECORD_COLUMNS
                                                                   if c not in ("ingestion_timestamp", "record_id",
                                                                                "employee_id")]))
    dealt, any_hot = deal_timelines(records.select(*RECORD_COLUMNS), "employee_id", "ingestion_timestamp", hot_rows, stored_in=stored_in)
    agg = dealt.groupBy("_place", "employee_id", "_bucket", "_hot").agg(newest.alias("r"), F.count_distinct("record_id").alias("records"))
    if any_hot:  # one row per time bucket of a hot id; copies of a record share its time, so they were counted once
        hot = agg.where("_hot").groupBy("employee_id").agg(F.max("r").alias("r"), F.sum("records").alias("records"))
        agg = agg.where("NOT _hot").select("employee_id", "r", "records").union(hot)
    return agg.select(*[F.col("employee_id") if c == "employee_id" else F.col(f"r.{c}").alias(c)
                        for c in RECORD_COLUMNS], F.col("records").cast("long"))


def latest_of_both(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Per employee_id the newest row of the extracted records and the landed feed, with its ``source``.

    Ties on the extraction time go to the extracted records, there to the
    greatest record_id, and in the feed to the last line of the last file. A
    missing time is older than any other.
    """
    fields = [f.name for f in BRONZE_FIELDS.fields if f.name not in ("employee_id", "ingestion_timestamp")]

    def rows(df: DataFrame, source: str, rank: int, file, number: str) -> DataFrame:
        newest = F.struct("ingestion_timestamp", F.lit(rank).alias("rank"), file.cast("string").alias("file"), F.col(number).alias("number"),
                          F.lit(source).alias("source"), *fields)
        return df.select("employee_id", newest.alias("r"))

    both = rows(records, "staff_records", 1, F.lit(None), "record_id").union(rows(feed, "staff_feed_lines", 0, F.col("file_path"), "line_number"))
    return both.groupBy("employee_id").agg(F.max("r").alias("r")).select("employee_id", "r.source", "r.ingestion_timestamp", *[f"r.{c}" for c in fields])


def merge_latest(current: DataFrame, incoming_latest: DataFrame, added: DataFrame) -> DataFrame:
    """Upsert newer records into a current-state table.

    ``incoming_latest`` holds one candidate row per employee (as from
    ``latest_records``); ``added`` holds (employee_id, new_records), the number
    of record_ids not seen before. A candidate replaces the stored row only when
    it is newer by (ingestion_timestamp, record_id).
    """
    cur = current.select(F.col("employee_id").alias("_k"),
                         F.struct(*[F.col(c) for c in RECORD_COLUMNS]).alias("cur"),
                         F.col("records").alias("cur_records"))
    inc = incoming_latest.select(F.col("employee_id").alias("_k"),
                                 F.struct(*[F.col(c) for c in RECORD_COLUMNS]).alias("inc"))
    add = added.select(F.col("employee_id").alias("_k"), F.col("new_records"))
    j = (cur.join(inc, cur["_k"].eqNullSafe(inc["_k"]), "full_outer")
         .select(F.coalesce(cur["_k"], inc["_k"]).alias("_k"), "cur", "inc", "cur_records"))
    j = j.join(add, j["_k"].eqNullSafe(add["_k"]), "left").drop(add["_k"])
    newer = (F.col("cur").isNull()
             | (F.col("inc").isNotNull()
                & ((F.col("inc.ingestion_timestamp") > F.col("cur.ingestion_timestamp"))
                   | ((F.col("inc.ingestion_timestamp") == F.col("cur.ingestion_timestamp"))
                      & (F.col("inc.record_id") > F.col("cur.record_id"))))))
    chosen = F.when(newer, F.col("inc")).otherwise(F.col("cur"))
    return j.select(*[chosen[c].alias(c) for c in RECORD_COLUMNS],
                    (F.coalesce(F.col("cur_records"), F.lit(0)) + F.coalesce(F.col("new_records"), F.lit(0)))
                    .cast("long").alias("records"))


def build_history(records: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  hot_rows: int = DEFAULT_HOT_ROWS, anchors: DataFrame | None = None) -> DataFrame:
    """Versions of every employee from its distinct records (type 2 history).

    A record opens a version when it is the employee's first or any tracked
    column differs from the previous record (NULLs compare equal). Versions
    are numbered in (ingestion_timestamp, record_id) order; each is valid
    until the next version starts.

    ``anchors`` continues stored timelines: per employee_id, ``_base_version``
    (the last version kept before these records) and ``_anchor`` (a struct of
    its tracked values). The first record is compared with the anchor and
    version numbers continue after the base.
    """
    recs = checkpoint(distinct_records(records).select("employee_id", "record_id", *TRACKED_COLUMNS, "ingestion_timestamp"))
    return versions_of(*deal_timelines(recs, "employee_id", "ingestion_timestamp", hot_rows, bucket_seconds), anchors)


def versions_of(recs: DataFrame, any_hot: bool, anchors: DataFrame | None = None) -> DataFrame:
    """The versions (see ``build_history``) of records dealt out by ``deal_timelines``.

    Copies of a record may be among them: they follow each other and differ in
    nothing, so they open no version.
    """
    order = ["ingestion_timestamp", "record_id"]
    with_prev = with_previous(recs, "employee_id", order, TRACKED_COLUMNS, "_prev", any_hot=any_hot)
    base = F.lit(0)
    if anchors is not None:
        a = small_side(anchors.select(F.col("employee_id").alias("_a_emp"), "_base_version", "_anchor"))
        with_prev = (with_prev.join(a, with_prev["employee_id"].eqNullSafe(a["_a_emp"]), "left").drop("_a_emp")
                     .withColumn("_prev", F.when(F.col("_prev_exists"), F.col("_prev")).otherwise(F.col("_anchor")))
                     .withColumn("_prev_exists", F.col("_prev_exists") | F.col("_anchor").isNotNull())
                     .drop("_anchor"))
        base = F.coalesce(F.col("_base_version"), F.lit(0))
    changed = F.lit(False)
    for c in TRACKED_COLUMNS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    versions = with_prev.filter(~F.col("_prev_exists") | changed).withColumn("_base", base).drop("_prev", "_prev_exists")
    # Numbering goes on in the same tasks, unless the records have to be merged with others.
    versions = versions if anchors is None else checkpoint(versions)
    numbered = number_and_next(versions.drop("_base_version") if anchors is not None else versions,
                               "employee_id", order, "ingestion_timestamp", "version", "_next_ts", any_hot=any_hot)
    return numbered.select(
        "employee_id", (F.col("_base") + F.col("version")).cast("int").alias("version"), "record_id",
        *TRACKED_COLUMNS,
        F.col("ingestion_timestamp").alias("valid_from"),
        F.col("_next_ts").alias("valid_to"),
        F.col("_next_ts").isNull().alias("is_current"),
    )


def consecutive_versions(history: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs of consecutive versions (v, v + 1) of each employee with ``columns`` of both.

    Matched with an equi-join on (employee_id, version), a unique key, so no
    employee's versions meet in one task. Columns come out as ``from_<c>`` and ``to_<c>``.
    Most employees have one version only; it is in no pair and isn't moved.
    """
    # A version without a time is followed by one that may have none either, so its end says nothing.
    followed = history.where("valid_to IS NOT NULL OR valid_from IS NULL") if "valid_to" in history.columns else history
    a = followed.select("employee_id", "version", *[F.col(c).alias(f"from_{c}") for c in columns])
    b = history.where("version > 1").select(F.col("employee_id").alias("_e"), (F.col("version") - 1).alias("_v"),
                                            F.col("valid_from").alias("changed_at"), *[F.col(c).alias(f"to_{c}") for c in columns])
    return a.join(b, a["employee_id"].eqNullSafe(b["_e"]) & (a["version"] == b["_v"])).drop("_e", "_v")


def status_transitions(history: DataFrame) -> DataFrame:
    """Status changes between consecutive versions, counted per (from, to) pair."""
    pairs = consecutive_versions(history, ["status"])
    return (pairs.filter(~F.col("from_status").eqNullSafe(F.col("to_status")))
            .groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("employee_id").alias("employees"))
            .select("from_status", "to_status", "transitions", F.col("employees").cast("long"))
            .orderBy(F.col("transitions").desc(), "from_status", "to_status"))


def department_transfers(history: DataFrame) -> DataFrame:
    """Department changes between consecutive versions, per (from, to) department pair."""
    pairs = consecutive_versions(history, ["department"])
    return (pairs.filter(~F.col("from_department").eqNullSafe(F.col("to_department")))
            .groupBy("from_department", "to_department")
            .agg(F.count(F.lit(1)).alias("transfers"), F.count_distinct("employee_id").alias("employees"))
            .select("from_department", "to_department", "transfers", F.col("employees").cast("long"))
            .orderBy(F.col("transfers").desc(), "from_department", "to_department"))


def salary_changes(history: DataFrame) -> DataFrame:
    """Pay changes between consecutive versions, per department of the later version.

    Only pairs with both salaries known and different count. ``avg_change_pct`` is
    the mean of (new - old) / old * 100, rounded half-up to 2 places, over the
    changes from a salary above 0; others have no percentage.
    """
    pairs = consecutive_versions(history, ["salary", "department"])
    changed = pairs.filter(F.col("from_salary").isNotNull() & F.col("to_salary").isNotNull()
                           & (F.col("from_salary") != F.col("to_salary")))
    pct = F.when(F.col("from_salary") > 0, (F.col("to_salary") - F.col("from_salary")) / F.col("from_salary") * F.lit(100.0))
    return (changed.groupBy(F.coalesce(F.col("to_department"), F.lit("Unknown")).alias("department"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count_if(F.col("to_salary") > F.col("from_salary")).alias("raises"),
                 F.count_if(F.col("to_salary") < F.col("from_salary")).alias("cuts"),
                 F.count_distinct("employee_id").alias("employees"),
                 F.round(F.avg(pct), 2).alias("avg_change_pct"))
            .select("department", "changes", "raises", "cuts", F.col("employees").cast("long"), "avg_change_pct")
            .orderBy(F.col("changes").desc(), "department"))


def headcount_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """Point-in-time headcount per department from the versions valid at ``at``."""
    at_col = F.lit(at).cast("timestamp")
    valid = history.filter((F.col("valid_from") <= at_col)
                           & (F.col("valid_to").isNull() | (F.col("valid_to") > at_col)))
    return (valid.groupBy(F.coalesce(F.col("department"), F.lit("Unknown")).alias("department"))
            .agg(F.count(F.lit(1)).alias("employees"),
                 F.count_if(F.lower(F.col("status")) == F.lit("active")).alias("active_employees"))
            .orderBy(F.col("employees").desc(), "department"))


def late_arrivals(records: DataFrame, batch_hours: int = 6) -> DataFrame:
    """Records that landed in a later batch than their extraction time implies.

    Landing batches are consecutive ``batch_hours``-long slots aligned to UTC
    midnight; a file ``.../<yyyy-MM-dd>/extract-<source>-<n>.json`` covers slot
    ``n mod (24 / batch_hours)`` of its date. One row per (extraction date,
    landing file) with late records: how many, and by how many batches at most.
    """
    per_day = 24 // batch_hours
    slot_us = batch_hours * 3600 * 1_000_000
    path_date = F.to_date(F.regexp_extract("source_file", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1))
    batch_no = F.regexp_extract("source_file", r"-([0-9]+)\.[A-Za-z]+$", 1).cast("long")
    file_slot = F.unix_date(path_date).cast("long") * per_day + (batch_no % per_day)
    record_slot = F.floor(F.unix_micros("ingestion_timestamp") / F.lit(slot_us))
    recs = distinct_records(records).withColumn("batches_late", (file_slot - record_slot).cast("long"))
    late = recs.filter(F.col("batches_late") > 0)
    return (late.withColumn("extract_date", utc_date("ingestion_timestamp"))
            .groupBy("extract_date", "source_file")
            .agg(F.count(F.lit(1)).alias("late_records"),
                 F.max("batches_late").alias("max_batches_late"),
                 F.min("batches_late").alias("min_batches_late"))
            .orderBy("extract_date", "source_file"))
