"""Helpers shared by the corpus operators: table access, bounded text blocks, scratch folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

#: Text bytes that one call of a block function gets; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder name on storage that the whole cluster shares."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch folder and go on from the files.

    Like a checkpoint, this cuts the lineage. Unlike one, it also starts afresh
    with the size estimates, which otherwise multiply with every join of a loop.
    """
    folder = scratch_folder(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``size`` bytes of text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(lengths)]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def map_blocks(df: DataFrame, fn: Callable[[pa.RecordBatch], dict | None], schema: pa.Schema) -> DataFrame:
    """Map ``df`` (which has a ``text`` column) in blocks of bounded text volume.

    ``fn`` gets a record batch and returns the output columns by name, or None
    for no rows. Each task holds one block at a time, however long the table is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                if (out := fn(part)) is not None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(out[f.name], f.type) for f in schema], schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def texts_of(batch: pa.RecordBatch) -> list[str]:
    """The texts of a block; a null text counts as empty."""
    return pc.fill_null(batch.column("text"), "").to_pylist()


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each followed by a zero, and the start of each text."""
    points = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return points, np.cumsum(lengths) - lengths
