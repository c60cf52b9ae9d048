r"""Mixing of document sources to target weights, by thresholds on hashes.

Every document has a fixed hash. A source that should give a part of its words gives
the documents whose hashes lie below a threshold, so a larger mix always holds all of
a smaller one and reruns agree. The thresholds come from histograms: words are added
up by source and hash bucket, the running total shows in which bucket a source's
budget ends, and only the documents of that bucket are added up again by finer
buckets, until it holds a single hash. Nothing is sorted, and a source with a third of
all documents is spread over as many keys as there are buckets.

Sources without enough words for their share are taken more than once, up to a limit.
What they still lack goes to the others by weight.

Only DataFrame functions are used. Ids, hashes and sizes are stored once in the
checkpoint folder, so that texts are read once.

Defined results: words are runs of characters other than the space and the ASCII
controls 9 to 13; a null or empty text has none. Documents without a source are one
source. Rows equal in id and text have one hash and are taken together. An empty table
gives no rows. Columns other than doc_id, text and source are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from hrlake.llm.common import stored

#: Bits of a hash, and how many of them each histogram tells apart.
HASH_BITS, STEP_BITS = 60, 12
_BLANKS = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Words in a text, null for a null one, without an array of them."""
    return F.length(F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x"), _BLANKS, "")).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """(source, weight): the distinct sources by code point, null last, with the weights dealt out in turn."""
    order = F.col("source").asc_nulls_last()
    names = sources.select(F.col("source").cast("string")).distinct().repartitionByRange(order).sortWithinPartitions(order)
    # Ids count up within a partition, so one row per partition is enough to number all sources.
    placed = stored(names.select("source", F.monotonically_increasing_id().alias("place")))
    part = F.shiftright("place", 33).alias("part")
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = placed.groupBy(part).agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    turn = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    return placed.join(parts, F.shiftright("place", 33) == parts.part).select("source", turn.cast("long").alias("weight"))


def source_targets(sources: DataFrame, percent: int, most: int) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): shares of ``percent`` of all sizes by weight, at most ``most`` times a source's size.

    Each round finds the sources that their share fills and deals what they can't
    take out to the others; few rounds are needed, each over one row per source.
    """
    level = 0.0  # words per unit of weight
    while True:
        full = F.col("weight") * level >= F.col("source_size") * most
        total, filled, weight = sources.agg(F.sum("source_size"), F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            break
        higher = ((total or 0) * percent / 100 - (filled or 0) * most) / weight
        if higher <= level:
            break
        level = higher
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), (F.col("source_size") * most).cast("double")))


def _histogram(members: DataFrame, depth: int) -> DataFrame:
    """Words by source and hash bucket; buckets of a depth are parts of one bucket of the depth before."""
    bucket = F.shiftright("hash", HASH_BITS - STEP_BITS * (depth + 1)).alias("bucket")
    return members.groupBy("source", bucket).agg(F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high"))


def _thresholds(sizes: DataFrame, histogram: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): documents with smaller hashes hold about ``budget`` words."""
    found, depth = [], 0
    while True:
        before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
        budget = budgets.select(F.col("source").alias("_source"), "budget")
        reached = (histogram.withColumn("before", before).join(budget, F.col("source").eqNullSafe(F.col("_source")))
                   .where("before <= budget AND budget < before + size").withColumn("budget", F.col("budget") - F.col("before")))
        reached = stored(reached.select("source", "bucket", "size", "low", "high", "budget"))
        # A single hash is taken if that comes closer to the budget than leaving it out.
        threshold = F.when(F.col("budget") == 0, 0).when(F.col("budget") * 2 >= F.col("size"), F.col("high") + 1).otherwise(F.col("low"))
        found.append(reached.where("low = high OR budget = 0").select("source", threshold.alias("threshold")))
        budgets = reached.where("low < high AND budget > 0")
        if budgets.isEmpty():
            return reduce(DataFrame.union, found)
        bucket = F.shiftright("hash", HASH_BITS - STEP_BITS * (depth + 1))
        edge = budgets.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"))
        sizes = stored(sizes.join(edge, F.col("source").eqNullSafe(F.col("_source")) & (bucket == F.col("_bucket"))).select("source", "hash", "size"))
        depth += 1
        histogram = _histogram(sizes, depth)


def mix_sources(docs: DataFrame, weights: DataFrame, percent: int = 100, most: int = 2) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target (words wanted of its source) and copies.

    ``weights`` has a whole-numbered weight per source; a source without one gives
    nothing. The mix holds ``percent`` of all words, and no document more than
    ``most`` times.
    """
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("hash")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("source").cast("string"))
    sizes = stored(texts.select("doc_id", "source", key, F.coalesce(word_count(F.col("text")), F.lit(0)).alias("size")))
    histogram = stored(_histogram(sizes, 0))
    weighted = weights.select(F.col("source").alias("_source"), F.col("weight").cast("long"))
    sources = (histogram.groupBy("source").agg(F.sum("size").alias("source_size"))
               .join(weighted, F.col("source").eqNullSafe(F.col("_source")), "left").select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")))
    targets = source_targets(stored(sources), percent, most)
    # Whole copies of everything first, and then a part.
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", copies.cast("long")).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    thresholds = _thresholds(sizes, histogram, targets).select(F.col("source").alias("_source"), "threshold")
    plan = (targets.join(thresholds, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("source").alias("_source"), "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")))
    # By bucket too, so that no task gets a whole source.
    plan = (histogram.select("source", "bucket").join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select("_source", F.col("bucket").alias("_bucket"), "source_size", "target", "whole", "threshold"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("hash", HASH_BITS - STEP_BITS) == F.col("_bucket"))
    return sizes.join(plan, same).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + (F.col("hash") < F.col("threshold")).cast("long")).alias("copies"))
