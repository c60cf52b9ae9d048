"""Connected components of a graph that is stored as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hrlake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (long columns ``a`` and ``b``), the root being the smallest node of its component.

    Each round takes the smallest label among the neighbours and then jumps to
    that label's own label, so the number of rounds follows the logarithm of the
    longest path. A node with very many edges is one key of a join, which
    adaptive execution splits, and its labels are combined before the shuffle.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("root")))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        closer = labels.join(near, "node").select("node", F.least("root", "near").alias("root"), F.col("root").alias("before"))
        heads = labels.select(F.col("node").alias("head"), F.col("root").alias("next"))
        moved = stored(closer.join(heads, closer.root == heads["head"]).select("node", F.least("root", "next").alias("root"), "before"))
        changed = moved.where("root <> before").limit(1).count()
        labels = moved.select("node", "root")
        if not changed:
            return labels
