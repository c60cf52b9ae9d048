"""Joins of a small batch of keys against large stored tables.

An incremental run meets a stored ledger or state table that grows with all
history, while the batch of new keys is usually small. Broadcasting the batch
keys (after measuring them) lets the stored side be scanned, column-pruned, in
place instead of shuffled; above the limit the joins fall back to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

# Largest table, in bytes of its values, broadcast to every task; larger ones are joined by shuffle.
BROADCAST_BYTES = 128 << 20


def _width(value: Column, data_type: DataType) -> Column:
    """About how many bytes a value takes in memory."""
    if isinstance(data_type, StructType):
        return sum((_width(value[f.name], f.dataType) for f in data_type), F.lit(16))
    if isinstance(data_type, StringType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 16
    return F.lit(16)


def size_in_bytes(df: DataFrame) -> int:
    """About how many bytes the values of ``df`` take in memory."""
    row = sum((_width(F.col(f.name), f.dataType) for f in df.schema), F.lit(0))
    return df.agg(F.sum(row)).first()[0] or 0


def small_side(keys: DataFrame, known_bytes: int | None = None) -> DataFrame:
    """``keys`` marked for broadcast when it takes at most ``BROADCAST_BYTES``.

    ``known_bytes`` is an upper bound on the size already established (for
    example that of a table with the same keys), which saves measuring again.
    """
    size = size_in_bytes(keys) if known_bytes is None else known_bytes
    return F.broadcast(keys) if size <= BROADCAST_BYTES else keys


def _condition(left: DataFrame, right: DataFrame, columns: list[str]):
    cond = None
    for c in columns:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def restrict_to(stored: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``stored`` whose key (null-safe) is among ``keys``."""
    k = small_side(keys.select(*columns).distinct())
    return stored.join(k, _condition(stored, k, columns), "left_semi")


def exclude(stored: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``stored`` whose key (null-safe) is not among ``keys``."""
    k = small_side(keys.select(*columns).distinct())
    return stored.join(k, _condition(stored, k, columns), "left_anti")


def unseen(incoming: DataFrame, seen: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key does not occur in the large ``seen`` table.

    The stored side is first restricted to the incoming keys (a broadcast
    semi-join when the incoming keys are few), and only that small overlap is
    removed from the incoming rows.
    """
    overlap = restrict_to(seen.select(*columns), incoming, columns)
    return incoming.join(overlap, _condition(incoming, overlap, columns), "left_anti")
