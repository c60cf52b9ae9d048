"""Jobs over landed JSON-lines feed files: ingestion, quarantine, audits, full refresh."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.operators import feed as FD
from hrlake.operators import history as H
from hrlake.operators import keys as K
from hrlake.operators.clean import SILVER_COLUMNS, clean_employees
from hrlake.plans import layers as L
from hrlake.plans.incremental import merge_until_published
from hrlake.sinks.lake import Lake, StagedTable, TableWrite
from hrlake.sources.tables import STAFF_RECORDS_SCHEMA, read_feed_lines, read_staff_records
from hrlake.plans.defaults import REPORTING_DATE, REPORTING_RUN_TS, job_lake

FEED_BRONZE = "feed_bronze"
FEED_QUARANTINE = "feed_quarantine"
FEED_REPAIRS = "feed_repairs"
UNIFIED = "unified_workforce"
ALL_BRONZE = "all_bronze"
KEY = ["file_path", "line_number"]
BRONZE_COMMENT = "Bronze rows parsed from landed feed files"
QUARANTINE_COMMENT = "Landed feed lines that cannot become bronze rows"


def _stage_classified(lake: Lake, lines: DataFrame, bronze: str, mode: str, commit_id: str, comment: str = BRONZE_COMMENT) -> list[StagedTable]:
    """Parse and classify the lines and write them once: valid ones as bronze, rejected ones as quarantine."""
    classified = FD.classify_lines(lines).where(F.col("klass").isin(FD.VALID, FD.REJECTED))
    text = F.when(F.col("klass") == FD.REJECTED, F.col("line")).alias("line")  # a valid line is stored as its fields only
    rows = classified.select(*[text if c == "line" else c for c in classified.columns])
    tables = {
        FD.VALID: (bronze, TableWrite(FD.valid_rows(classified), "bronze", {"quality": "bronze"}, comment, mode=mode)),
        FD.REJECTED: (FEED_QUARANTINE, TableWrite(FD.quarantine_rows(classified), "bronze", {"quality": "quarantine"},
                                                  QUARANTINE_COMMENT, mode=mode))}
    return lake.stage_split(rows, "klass", tables, commit_id)


def ingest_lines(lake: Lake, lines: DataFrame) -> None:
    """Append the valid lines of newly landed files to bronze and rejected ones to quarantine.

    Lines already ingested or quarantined (by file_path and line_number) are
    skipped, so a file that lands again adds nothing, and without new lines
    nothing is published. Both tables are published at once.
    """
    lines = FD.distinct_lines(lines.select("file_path", "line_number", "landed_at", "line"))
    versions = lake.versions()
    seen = [lake.read(t).select(*KEY) for t in (FEED_BRONZE, FEED_QUARANTINE) if lake.exists(t)]
    if seen:
        # Only keys of files present in this batch can collide.
        lines = K.unseen(lines, K.restrict_to(reduce(DataFrame.unionByName, seen), lines, ["file_path"]), KEY)
    staged = _stage_classified(lake, lines, FEED_BRONZE, "append", lake.new_commit_id())
    if not seen or any(s.parts for s in staged):
        lake.publish(staged, {s.name: versions.get(s.name) for s in staged})


def read_feed_bronze(lake: Lake) -> DataFrame:
    """Stored bronze rows parsed from the feed, in bronze column order."""
    return lake.read(FEED_BRONZE).select(*FD.BRONZE_FEED_COLUMNS)


def read_feed_quarantine(lake: Lake) -> DataFrame:
    """Stored quarantined feed lines with their reason and first bad field."""
    return lake.read(FEED_QUARANTINE).select(*FD.QUARANTINE_COLUMNS)


def ingest_feed_lines(spark: SparkSession, source_dir: str, *, lake: Lake | None = None) -> DataFrame:
    """Ingest every landed feed file once into bronze; invalid lines go to quarantine."""
    lake = job_lake(spark, source_dir, lake, "feed-ingest")
    merge_until_published(lambda: ingest_lines(lake, read_feed_lines(spark, source_dir)))
    return read_feed_bronze(lake)


def feed_quarantine(spark: SparkSession, source_dir: str, *, lake: Lake | None = None) -> DataFrame:
    """Landed lines that cannot become bronze rows, with the reason and first bad field."""
    lake = job_lake(spark, source_dir, lake, "feed-quarantine")
    merge_until_published(lambda: ingest_lines(lake, read_feed_lines(spark, source_dir)))
    return read_feed_quarantine(lake)


def repair_lines(lake: Lake) -> None:
    """Move quarantined lines that only write a salary or hire date in another known format to bronze.

    Bronze, quarantine and the record of repairs change together. Without a
    line to repair nothing is published.
    """
    seen = lake.versions()
    quarantined = read_feed_quarantine(lake)
    rejected = quarantined.where(F.col("reason") == FD.BAD_FIELD).select("file_path", "line_number", "landed_at", "line")
    valid = FD.classify_lines(rejected, repair=True).where(F.col("klass") == FD.VALID)
    repairs = lake.stage(FEED_REPAIRS, TableWrite(valid.select(*FD.BRONZE_FEED_COLUMNS, "salary_repaired", "hire_date_repaired"), "bronze",
                                                  {"quality": "bronze"}, "Feed lines repaired in quarantine, with what was repaired", mode="append"),
                         lake.new_commit_id())
    if lake.exists(FEED_REPAIRS) and not any(rows for _, rows in repairs.parts.values()):
        return
    rows = lake.read_staged(repairs)
    left = quarantined.join(rows.select(*KEY), KEY, "left_anti").select(*quarantined.columns)
    commit_id = lake.new_commit_id()
    bronze = lake.stage(FEED_BRONZE, TableWrite(rows.select(*FD.BRONZE_FEED_COLUMNS), "bronze", {"quality": "bronze"}, BRONZE_COMMENT, mode="append"), commit_id)
    quarantine = lake.stage(FEED_QUARANTINE, TableWrite(left, "bronze", {"quality": "quarantine"}, QUARANTINE_COMMENT), commit_id)
    lake.publish([bronze, quarantine, repairs], {name: seen.get(name) for name in (FEED_BRONZE, FEED_QUARANTINE, FEED_REPAIRS)})


def repair_quarantine(spark: SparkSession, source_dir: str, *, lake: Lake | None = None) -> DataFrame:
    """Ingest landed lines, recover rejected ones whose salary or hire date can be read after all, and return these."""
    lake = job_lake(spark, source_dir, lake, "feed-repair")
    merge_until_published(lambda: ingest_lines(lake, read_feed_lines(spark, source_dir)))
    merge_until_published(lambda: repair_lines(lake))
    return lake.read(FEED_REPAIRS)


def feed_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: lines, repeated landings, and skipped, valid and rejected lines."""
    return FD.feed_file_audit(read_feed_lines(spark, source_dir))


def feed_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily delay between extraction and landing of valid feed records."""
    lines = FD.distinct_lines(read_feed_lines(spark, source_dir))
    return FD.feed_lateness(FD.classify_lines(lines))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected feed lines per landing day, reason and first bad field, to spot a broken producer."""
    lines = FD.distinct_lines(read_feed_lines(spark, source_dir))
    return FD.quarantine_summary(FD.classify_lines(lines))


def unified_workforce(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                      run_ts=REPORTING_RUN_TS) -> DataFrame:
    """One current silver table from both sources: each employee's newest record, extracted or landed.

    A missing employee id in either source fails the run before anything is published.
    """
    lake = job_lake(spark, source_dir, lake, "unified")
    feed = FD.valid_rows(FD.classify_lines(FD.distinct_lines(read_feed_lines(spark, source_dir))))
    newest = H.latest_of_both(read_staff_records(spark, source_dir), feed)
    silver = clean_employees(newest, as_of, run_ts, keep=("source",)).select(*SILVER_COLUMNS, "source")
    lake.commit({UNIFIED: TableWrite(silver, "silver", {"quality": "silver"}, "Current workforce from extracted records and landed feed files")})
    return lake.read(UNIFIED)


def parallel_ingest(spark: SparkSession, source_dir: str, *, lake: Lake | None = None) -> DataFrame:
    """Load both sources into one bronze table by two jobs at the same time; returns the table with each row's source.

    Each load appends its rows at once when it ends, whichever ends first; one
    that fails leaves none.
    """
    lake = job_lake(spark, source_dir, lake, "all-bronze")
    columns = [f.name for f in STAFF_RECORDS_SCHEMA.fields if f.name not in ("record_id", "source_file")]
    feed = FD.classify_lines(FD.distinct_lines(read_feed_lines(spark, source_dir)))
    sources = {"staff_records": read_staff_records(spark, source_dir), "staff_feed_lines": FD.valid_rows(feed)}
    rows = {name: df.select(*columns, F.lit(name).alias("source")) for name, df in sources.items()}
    comment = "Bronze rows of the extracted records and the landed feed"
    lake.write(ALL_BRONZE, rows["staff_records"].limit(0), "bronze", properties={"quality": "bronze"}, comment=comment)

    def load(name: str) -> None:
        Lake(spark, lake.root, lake.database).write(ALL_BRONZE, rows[name], "bronze", properties={"quality": "bronze"}, comment=comment, mode="append")

    with ThreadPoolExecutor(len(rows)) as pool:
        list(pool.map(load, rows))
    lake.latest(refresh=True)
    return lake.read(ALL_BRONZE)


def feed_refresh_layers(spark: SparkSession, source_dir: str, *, lake: Lake | None = None, as_of=REPORTING_DATE,
                        run_ts=REPORTING_RUN_TS) -> DataFrame:
    """Landed files to bronze, silver and the five reports in one commit, with the quarantine."""
    lake = job_lake(spark, source_dir, lake, "feed")
    lines = FD.distinct_lines(read_feed_lines(spark, source_dir))
    commit_id = lake.new_commit_id()
    bronze, quarantine = _stage_classified(lake, lines, L.BRONZE, "replace", commit_id, "One row per valid line of the landed feed files")
    return L.refresh(spark, lake, bronze, as_of, run_ts, extra_staged=[quarantine], commit_id=commit_id).orderBy(
        F.array_position(F.array(*[F.lit(t) for t in L.LAYER_TABLES]), F.col("table_name")))
