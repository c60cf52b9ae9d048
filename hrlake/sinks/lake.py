"""Safe, versioned table storage on plain Parquet.

A lake is a folder on shared storage. Every write goes to a fresh folder
``<root>/tables/<table>/<version>``; nothing existing is overwritten. Once all
tables of one refresh are written, one small numbered pointer file (see
``pointers``) names the current folders of every table. Readers take the newest
one, so a refresh of several tables becomes visible at once, and a refresh that
fails part-way (a failed quality rule, a lost job) leaves every previous table
readable and unchanged. Of two jobs that publish at the same time one gets the
next number; the other adds its tables to what the first published.

A table is a set of parts, one folder each. Appending adds a part. A table that
is merged into is stored in buckets by a key: a merge reads and rewrites only the
buckets of its keys, and the other parts stay as they are.

The session catalog is kept in step: each published table is registered as an
external Parquet table ``<database>.<table>`` with its comment and properties,
so ``spark.table`` and ``SHOW TBLPROPERTIES`` work as usual.

Old versions are kept; they are what a reader of an earlier pointer still reads.
Removing them is a retention decision for the operator.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrlake.operators.sequence import BUCKET_SHARES
from hrlake.sinks.pointers import PointerFiles

# Layout of the tables and pointer files; part of every default lake path.
LAYOUT_VERSION = "v3"
# Appended parts of a table are stored together once there are more than this.
MAX_PARTS = 64
# Buckets of a merged table, unless the session setting says otherwise; it counts when the table is first stored.
BUCKETS, BUCKETS_SETTING = 16, "spark.hrlake.buckets"
BUCKET_COLUMN = "_bucket"
_CATALOG_LOCK = threading.Lock()


def storage_base(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, else the warehouse folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def _source_tag(source: str) -> str:
    norm = source.rstrip("/")
    if "://" not in norm and not norm.startswith("file:"):
        norm = os.path.abspath(norm)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


class Conflict(RuntimeError):
    """Another job has changed a table since a merge read it; nothing was published."""


@dataclass
class TableWrite:
    """One table of a commit."""
    df: DataFrame
    layer: str
    properties: dict[str, str] = field(default_factory=dict)
    comment: str = ""
    cluster_by: tuple[str, ...] = ()
    sort_within: tuple[str, ...] = ()
    mode: str = "replace"  # or "append"
    # Key column of a table stored in buckets, and the buckets that these rows replace (None: all).
    bucket_by: str | None = None
    replaces: list[int] | None = None
    # Rows of a table in buckets that are equal in this column are copies, of which one is stored.
    unique_by: str | None = None
    # Stream and micro-batch that produced appended rows: the part's name, so a replay replaces it.
    batch_id: str | None = None
    # Counters stored with the commit; a callable is evaluated after the write,
    # which is how metrics observed while writing are recorded.
    metrics: list | dict | Callable[[], list | dict] | None = None


@dataclass
class StagedTable:
    """Parts of a table that are written but not yet published; ``parts`` has (folder, rows) by name."""
    name: str
    path: str
    parts: dict[str, tuple[str, int]]
    write: TableWrite
    metrics: dict | list | None = None
    buckets: int = 0
    removes: list[str] | None = None  # parts that these replace; None: all


class Lake:
    """Versioned Parquet tables under ``root``, registered in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._pointers = PointerFiles(spark, f"{self.root}/_current")
        self._number = 0
        self._tables: dict[str, dict] | None = None

    @classmethod
    def for_source(cls, spark: SparkSession, source: str, purpose: str = "records") -> "Lake":
        """The default lake of one source folder, under the session's shared storage.

        Each source gets its own lake (and database), so state kept by
        incremental jobs never mixes two feeds.
        """
        tag = _source_tag(source)
        root = f"{storage_base(spark)}/hrlake/{LAYOUT_VERSION}/{purpose}-{tag}"
        database = re.sub(r"[^a-z0-9_]", "_", f"hr_{purpose}_{tag}".lower())
        return cls(spark, root, database)

    def area(self, name: str) -> str:
        """A folder of the lake for auxiliary state, such as stream checkpoints."""
        return f"{self.root}/{name}"

    # -- reading -------------------------------------------------------------
    def latest(self, refresh: bool = False) -> dict[str, dict]:
        """What is current of every table, by name: its parts, properties, comment, metrics and the number that published it.

        Read once per lake object and kept up to date by its own commits;
        ``refresh`` reads it again (for example after another writer).
        """
        if self._tables is None or refresh:
            newest = self._pointers.newest(self._number)
            if self._tables is None or newest != self._number:
                self._tables = self._pointers.read(newest) if newest else {}
                self._number = newest
        return dict(self._tables)

    def versions(self) -> dict[str, int]:
        """The number that made each table current, read afresh; a merge gives it back when it publishes."""
        return {name: info["number"] for name, info in self.latest(refresh=True).items()}

    def has_batch(self, table: str, batch_id: str) -> bool:
        """True when rows of micro-batch ``batch_id`` (see ``stream_batch``) are part of ``table``."""
        return batch_id in self.latest(refresh=True).get(table, {}).get("parts", {})

    def exists(self, table: str) -> bool:
        return table in self.latest()

    def _paths(self, table: str) -> list[str]:
        return [path for path, _ in self.latest()[table]["parts"].values()]

    def _read(self, paths: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise KeyError(f"table {table} was never published in {self.root}")
        return self._read(self._paths(table), T.StructType.fromJson(self.latest()[table]["schema"]))

    def read_folder(self, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
        """Rows of an auxiliary folder, none if it doesn't exist yet."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        found = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder)
        return self.spark.read.schema(schema).format(fmt).load(path) if found else self.spark.createDataFrame([], schema)

    def read_staged(self, staged: StagedTable) -> DataFrame:
        """The rows of a table that is written but not published yet."""
        return self._read([path for path, _ in staged.parts.values()], staged.write.df.schema)

    def read_or_empty(self, table: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
        """The stored rows, only those of some buckets if given."""
        parts = self.latest().get(table, {"parts": {}})["parts"]
        paths = [path for name, (path, _) in parts.items() if buckets is None or int(name) in buckets]
        return self._read(paths, schema)

    # -- buckets -------------------------------------------------------------
    def bucket(self, key: Column) -> Column:
        """The bucket in which rows with this key are stored."""
        return F.pmod(F.hash(key), F.lit(self.bucket_count()))

    def bucket_count(self) -> int:
        """Buckets of the lake's merged tables: what the first one was stored with."""
        stored = max((info["buckets"] for info in self.latest().values()), default=0)
        return stored or int(self.spark.conf.get(BUCKETS_SETTING, str(BUCKETS)))

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that the keys (a table of one column) belong to."""
        return sorted(r[0] for r in keys.select(self.bucket(F.col(keys.columns[0]))).distinct().collect())  # one row per bucket at most

    # -- writing -------------------------------------------------------------
    @staticmethod
    def new_commit_id() -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def stage(self, name: str, w: TableWrite, commit_id: str) -> StagedTable:
        """Write one table to a new version folder without publishing it."""
        path = f"{self.root}/tables/{name}/{commit_id}"
        df = w.df
        if w.bucket_by:
            df = df.withColumn(BUCKET_COLUMN, self.bucket(F.col(w.bucket_by)))
            if w.unique_by:  # copies meet where the bucket is written, so the rows are moved once
                spread = ["_bucket_share", BUCKET_COLUMN]
                df = df.withColumn("_bucket_share", F.pmod(F.xxhash64(w.unique_by), F.lit(BUCKET_SHARES)))
                df = df.repartition(*spread).dropDuplicates([*spread, w.unique_by]).drop("_bucket_share")
            else:
                df = df.hint("rebalance", BUCKET_COLUMN)
            parts = self._write_parts(df, BUCKET_COLUMN, list(range(self.bucket_count())), path)
            metrics = w.metrics() if callable(w.metrics) else w.metrics
            return StagedTable(name, path, parts, w, metrics, self.bucket_count(), None if w.replaces is None else [str(k) for k in w.replaces])
        if w.cluster_by:
            df = df.hint("rebalance", *w.cluster_by).sortWithinPartitions(*w.cluster_by)
        elif w.sort_within:
            df = df.sortWithinPartitions(*w.sort_within)
        # Counted in the final stage, so retried tasks are counted once.
        obs = Observation(f"rows_{name}_{commit_id}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        rows = int(obs.get.get("rows", 0))
        metrics = w.metrics() if callable(w.metrics) else w.metrics
        return StagedTable(name, path, {w.batch_id or commit_id: (path, rows)}, w, metrics, removes=[] if w.mode == "append" else None)

    def _write_parts(self, df: DataFrame, column: str, values: list, path: str) -> dict[str, tuple[str, int]]:
        """Write ``df`` to one folder per value of ``column``; (folder, rows) of those that have rows."""
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
        # The files know their number of rows, so nothing has to be counted while they are written.
        stored = self.spark.read.schema(T.StructType([T.StructField(column, T.StringType())])).parquet(path)
        rows = {r[0]: r[1] for r in stored.groupBy(column).count().collect()}  # one row per folder
        return {str(v): (f"{path}/{column}={v}", rows[str(v)]) for v in values if str(v) in rows}

    def stage_split(self, df: DataFrame, column: str, tables: dict[str, tuple[str, TableWrite]], commit_id: str) -> list[StagedTable]:
        """Write ``df`` once and stage the rows of each value of ``column`` as a table of their own.

        ``tables`` has the name and description of each value's table; its
        DataFrame says which of the columns the table has.
        """
        path = f"{self.root}/tables/{'_and_'.join(name for name, _ in tables.values())}/{commit_id}"
        parts = self._write_parts(df.hint("rebalance", column), column, list(tables), path)
        return [StagedTable(name, parts[value][0] if value in parts else path, {commit_id: parts[value]} if value in parts else {}, w,
                            removes=[] if w.mode == "append" else None) for value, (name, w) in tables.items()]

    def stage_in_place(self, tables: dict[str, TableWrite], commit_id: str) -> list[StagedTable]:
        """Write tables in buckets by one job, whose tasks write the rows that they have.

        For rows of which each task has few buckets: those dealt out by bucket, or
        read from a table in buckets. What the tables have in common is computed once.
        """
        path, buckets = f"{self.root}/tables/{'_and_'.join(tables)}/{commit_id}", range(self.bucket_count())
        rows = [w.df.withColumn(BUCKET_COLUMN, F.concat(F.lit(f"{name}-"), self.bucket(F.col(w.bucket_by)))) for name, w in tables.items()]
        parts = self._write_parts(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows), BUCKET_COLUMN,
                                  [f"{name}-{k}" for name in tables for k in buckets], path)
        return [StagedTable(name, path, {str(k): parts[f"{name}-{k}"] for k in buckets if f"{name}-{k}" in parts}, w, buckets=len(buckets),
                            removes=None if w.replaces is None else [str(k) for k in w.replaces]) for name, w in tables.items()]

    def publish(self, staged: list[StagedTable], based_on: dict[str, int] | None = None) -> dict[str, int]:
        """Make staged tables current, all at once; returns stored row counts.

        ``based_on`` (from ``versions``) is what a merge read: if another job has
        changed one of its tables since, nothing is published.
        """
        while True:
            tables = self.latest(refresh=True)
            if based_on is not None:
                changed = [st.name for st in staged if based_on.get(st.name) != tables.get(st.name, {}).get("number")]
                if changed:
                    raise Conflict(f"another job changed {', '.join(changed)} meanwhile; run the merge again")
            number = self._number + 1
            for st in staged:
                old = tables.get(st.name, {}).get("parts", {}) if st.removes is not None else {}
                parts = {k: v for k, v in old.items() if k not in st.removes} | st.parts
                tables[st.name] = {"number": number, "parts": parts, "buckets": st.buckets, "schema": st.write.df.schema.jsonValue(), "layer": st.write.layer,
                                   "properties": st.write.properties, "comment": st.write.comment, "metrics": st.metrics}
            if self._pointers.create(number, tables):
                break
        self._tables, self._number = tables, number
        self.sync_catalog(names=[st.name for st in staged])
        for st in staged:
            if not st.buckets and len(tables[st.name]["parts"]) > MAX_PARTS:
                self._join_parts(st.name)
        return {st.name: sum(n for _, n in tables[st.name]["parts"].values()) for st in staged}

    def _join_parts(self, name: str) -> None:
        """Store all appended parts but the last as one; that one may still be replayed."""
        info = self.latest()[name]
        *old, _ = info["parts"]
        rows = self._read([info["parts"][k][0] for k in old], T.StructType.fromJson(info["schema"]))
        joined = self.stage(name, TableWrite(rows, info["layer"], info["properties"], info["comment"], metrics=info["metrics"]), self.new_commit_id())
        joined.removes = old
        try:
            self.publish([joined], {name: info["number"]})
        except Conflict:  # a later append will do it
            pass

    def commit(self, writes: dict[str, TableWrite], based_on: dict[str, int] | None = None) -> dict[str, int]:
        """Write every table to a new version, then publish them all at once.

        Returns the stored row count of each table. Raises (and publishes
        nothing) if any write fails.
        """
        version = self.new_commit_id()
        staged = [self.stage(name, w, version) for name, w in writes.items()]
        return self.publish(staged, based_on)

    def write(self, name: str, df: DataFrame, layer: str, **kw) -> int:
        return self.commit({name: TableWrite(df, layer, **kw)})[name]

    # -- catalog -------------------------------------------------------------
    def sync_catalog(self, names: list[str] | None = None) -> None:
        """Register (or repoint) published tables in the session catalog; one of several parts is a view over all of them."""
        with _CATALOG_LOCK:  # several jobs of one session may publish at the same time
            self._register(names, self.latest(refresh=True))

    def _register(self, names: list[str] | None, tables: dict[str, dict]) -> None:
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for name, info in tables.items():
            paths = self._paths(name)
            if not paths or names is not None and name not in names:
                continue
            qualified = f"{self.database}.{name}"
            path = paths[0]
            props = dict(info["properties"])
            prop_sql = ", ".join(f"'{k}' = '{v}'" for k, v in sorted(props.items()))
            comment = info["comment"].replace("'", "\\'")
            existing = spark.catalog.getTable(qualified).tableType if spark.catalog.tableExists(qualified) else None
            if len(paths) > 1:
                if existing not in (None, "VIEW"):
                    spark.sql(f"DROP TABLE {qualified}")  # the entry only: the files are external
                folder = f"{self.root}/tables/"
                parts = ",".join(p.removeprefix(folder) for p in paths)
                columns = ", ".join(f"`{f['name']}`" for f in info["schema"]["fields"])
                spark.sql(f"CREATE OR REPLACE VIEW {qualified} COMMENT '{comment}' "
                          + (f"TBLPROPERTIES ({prop_sql}) " if prop_sql else "")
                          + f"AS SELECT {columns} FROM parquet.`{folder}{{{parts}}}`")
                continue
            if existing == "VIEW":
                spark.sql(f"DROP VIEW {qualified}")
                existing = None
            if existing:
                spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            else:
                columns = T.StructType.fromJson(info["schema"])
                spark.catalog.createTable(qualified, path=path, source="parquet", schema=columns)
            if prop_sql:
                spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({prop_sql})")
            if info["comment"]:
                spark.sql(f"COMMENT ON TABLE {qualified} IS '{comment}'")
            spark.catalog.refreshTable(qualified)

    def table_properties(self, name: str) -> dict[str, str]:
        """Properties stored on a catalog table, read back with SHOW TBLPROPERTIES."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.database}.{name}").collect()
        return {r["key"]: r["value"] for r in rows}
