"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over consecutive words: ones are hashed, zeros are
ignored, so a hit survives a changed word. The seeds of the benchmark are
joined with those of every document; around each hit the two texts are laid
side by side and the words are compared, substitutions allowed. What counts is
the best stretch of that comparison.

Defined results: words are runs of ASCII letters, digits and any non-ASCII
bytes, compared without regard to ASCII case. Null and empty texts, on either
side, overlap with nothing, and so do benchmark items of fewer words than the
shortest mask: they are too short to tell a leak from chance. Repeated items
are each reported. Columns other than the ids and texts are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hrlake.llm.common import map_blocks
from hrlake.llm.words import FACTOR, word_hashes

#: Words that a seed compares (1) and ignores (0).
MASKS = ("111111", "1110111", "11011011", "101100111")
#: Matching words that make an overlap a leak; a shorter item counts from ITEM_SHARE of its words.
MIN_WORDS, ITEM_SHARE = 10, 0.8
#: What a substitution costs in the best stretch, in matching words.
SUBSTITUTION_COST = 2
#: Pairs of agreeing seeds that are looked at together.
HIT_PAIRS = 4_000_000
#: Benchmark words that one broadcast index may hold; a larger benchmark is searched for in blocks.
INDEX_WORDS = 500_000

OVERLAPS = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("n_matched", pa.int32()), ("first_word", pa.int32()), ("last_word", pa.int32())])

#: Bytes of words, lower-cased; 0 for what separates words.
_FOLD = np.array([i if i >= 128 else ord(chr(i).lower()) if chr(i).isalnum() else 0 for i in range(256)], np.uint64)


def seed_hashes(words: np.ndarray, number: int) -> np.ndarray:
    """The hash of mask ``number`` at each word where it fits."""
    mask = MASKS[number]
    n = max(0, len(words) - len(mask) + 1)
    out = np.full(n, number + 1, np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            out *= np.uint64(FACTOR)
            out += words[i : i + n]
    return out ^ (out >> np.uint64(31))


class SeedIndex:
    """The seeds of a bounded set of benchmark items, sorted for lookups."""

    FILTER_BITS = 22

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.words, self.first = word_hashes([t.encode() for _, t in items], _FOLD)
        self.seeds, self.filters = [], []
        owner = np.searchsorted(self.first, np.arange(len(self.words)), "right") - 1
        for k, mask in enumerate(MASKS):
            hashes = seed_hashes(self.words, k)
            whole = np.flatnonzero(owner[: len(hashes)] == owner[len(mask) - 1 :][: len(hashes)])
            order = whole[np.argsort(hashes[whole], kind="stable")]
            # Where the word before has the same seed, a hit there continues the same comparison.
            again = (hashes[order] == hashes[order - 1]) & (owner[order] == owner[order - 1]) & (order > 0)
            self.seeds.append([(hashes[x], x) for x in (order, order[~again])])
            seen = np.zeros(1 << self.FILTER_BITS, bool)
            seen[hashes[order] >> np.uint64(64 - self.FILTER_BITS)] = True
            self.filters.append(seen)

    def hits(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of the documents and of the items at which a seed agrees, at most about HIT_PAIRS at a time.

        In a run of one repeated seed, a pair is left out if the words before it are a pair too.
        """
        starts = np.zeros(len(words) + 1, bool)
        starts[first] = True
        for k, seeds in enumerate(self.seeds):
            own = seed_hashes(words, k)
            at = np.flatnonzero(self.filters[k][own >> np.uint64(64 - self.FILTER_BITS)])
            again = (own[at] == own[at - 1]) & (at > 0) & ~starts[at]
            for (hashes, places), at in zip(seeds, (at[~again], at[again])):
                low = np.searchsorted(hashes, own[at], "left")
                n = np.searchsorted(hashes, own[at], "right") - low
                parts = np.cumsum(n) // HIT_PAIRS
                for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(parts)) + 1):
                    m = n[part]
                    within = np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m)
                    yield np.repeat(at[part], m), places[np.repeat(low[part], m) + within]


def best_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """The stretch with the most matches after substitutions: its matches, start and end."""
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -SUBSTITUTION_COST))])
    gains = sums - np.minimum.accumulate(sums)
    end = int(gains.argmax())
    start = int(sums[: end + 1][::-1].argmin())
    start = end - start
    return int(same[start:end].sum()), start, end


def _overlaps(index: SeedIndex, batch: pa.RecordBatch) -> dict | None:
    words, first = word_hashes(batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist(), _FOLD)
    # One number for each way to lay an item beside a text.
    places, found = len(words) + len(index.words), np.empty(0, np.int64)
    for own, theirs in index.hits(words, first):
        text = np.searchsorted(first, own, "right") - 1
        item = np.searchsorted(index.first, theirs, "right") - 1
        found = np.union1d(found, (text * len(index.ids) + item) * places + own - theirs + len(index.words))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for t, i, shift in zip(*(x.tolist() for x in (found // places // max(1, len(index.ids)), found // places % max(1, len(index.ids)), found % places - len(index.words)))):
        start, end = max(first[t], index.first[i] + shift), min(first[t + 1], index.first[i + 1] + shift)
        matched, a, b = best_stretch(words[start:end] == index.words[start - shift : end - shift])
        if matched >= min(MIN_WORDS, math.ceil(ITEM_SHARE * (index.first[i + 1] - index.first[i]))):
            best[t, i] = max(best.get((t, i), (0, 0, 0)), (matched, int(start + a - first[t]), int(start + b - first[t] - 1)))
    if not best:
        return None
    ids = batch.column("doc_id").to_pylist()
    return {"doc_id": [ids[t] for t, _ in best], "item_id": [index.ids[i] for _, i in best]} | {
        name: [x[k] for x in best.values()] for k, name in enumerate(("n_matched", "first_word", "last_word"))}


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that overlap: matching words, and where they lie in the document."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.size(F.split("text", r"\s+"))).alias("words")).first().words or 0
    blocks = size // INDEX_WORDS + 1
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        index = spark.sparkContext.broadcast(SeedIndex([tuple(x) for x in block.collect()]))
        part = map_blocks(texts, lambda batch, index=index: _overlaps(index.value, batch), OVERLAPS)
        found = part if found is None else found.union(part)
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap with no benchmark item, with all their columns."""
    leaked = benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col("doc_id") == F.col("_leaked"), "left_anti")
