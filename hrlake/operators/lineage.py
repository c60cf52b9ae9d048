"""Cutting long lineages on shared storage.

Multi-step operators (history building, merges) reuse an intermediate result
in several branches. ``checkpoint`` writes it once to the session's
checkpoint folder (``spark.checkpoint.dir``, shared by the cluster) and
continues from the stored copy, so a lost executor never forces the whole
chain to be recomputed and no branch recomputes its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint into the session's checkpoint folder.

    If the session names no checkpoint folder, one is set below the warehouse
    folder, which the cluster shares as well.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None) or (
            spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
        sc.setCheckpointDir(base)
    return df.checkpoint(eager=True)
