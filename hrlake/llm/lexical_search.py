r"""Ranked search of many items at once, with sums that items share computed once.

A document's score for an item adds up what each of the item's terms is worth in that
document. Items have terms in common, often the same ones together. These shared sets
are mined before the search: each item lists its terms with the most widely used ones
first and terms of exactly the same items side by side; wherever two neighbours occur
in several items, they become one new entry, level after level. The entries form a
graph in which an item is the sum of a few entries. For a block of documents each
entry is computed once from two earlier ones, and then each item from its entries.

The corpus is read once: the counts of the items' terms in every document are stored
in the checkpoint folder, and the corpus-wide statistics come from these. Each task
keeps the best documents per item, so little is shuffled for the final ranking.

Defined results: terms are runs of ASCII letters, digits and any non-ASCII characters,
with A to Z in lower case. Null and empty texts have none: such items find nothing,
such documents aren't found and don't count as documents. Repeated rows of documents
are ranked each; documents without an id count in the statistics but aren't ranked.
Equal rows of items are one item. Columns other than the ids and texts are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hrlake.llm.common import map_blocks, stored
from hrlake.llm.words import word_hashes

#: Bytes of the items that are searched for together; more are searched for in turns, each over the whole corpus.
ITEM_BYTES = 8 << 20
#: Values that the sums of a block of documents may hold.
BLOCK_VALUES = 2_000_000

#: Bytes of terms, lower-cased; 0 for what separates terms.
_FOLD = np.array([i if i >= 128 else ord(chr(i).lower()) if chr(i).isalnum() else 0 for i in range(256)], np.uint64)

POSTINGS = pa.schema([("doc_id", pa.list_(pa.int64())), ("n", pa.list_(pa.int64())), ("found", pa.list_(pa.int32())), ("term", pa.list_(pa.int32())),
                      ("times", pa.list_(pa.int32())), ("terms", pa.list_(pa.int32())), ("docs", pa.list_(pa.int32()))])
RANKED = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def shared_sums(items: list[list[int]], n_terms: int) -> tuple[list[np.ndarray], list[list[int]]]:
    """Replace neighbours that several items have in common by new entries, until there are none.

    Returns the levels of new entries, numbered on from ``n_terms``, as an array of
    two earlier entries per row, and the entries that remain of each item.
    """
    levels, size = [], n_terms
    while True:
        pairs = Counter(pair for item in items for pair in set(zip(item, item[1:])))
        number: dict[tuple[int, int], int] = {}
        shorter = []
        for item in items:
            row, i = [], 0
            while i < len(item):
                pair = tuple(item[i : i + 2])
                if pairs[pair] > 1:
                    row.append(number.setdefault(pair, size + len(number)))
                    i += 2
                else:
                    row.append(item[i])
                    i += 1
            shorter.append(row)
        if not number:
            return levels, items
        levels.append(np.array(list(number)))
        size += len(number)
        items = shorter


class ItemGraph:
    """The terms of some items, and the sums that lead from terms to items."""

    def __init__(self, texts: list[str]):
        words, first = word_hashes([t.encode() for t in texts], _FOLD)
        self.terms, place = np.unique(words, return_inverse=True)
        lists = [place[a:b] for a, b in zip(first.tolist(), first[1:].tolist())]
        used = Counter(t for row in lists for t in set(row.tolist()))
        # Terms of the same items get the same sum of random numbers, which puts them side by side.
        marks = np.zeros(len(self.terms), np.uint64)
        for row, mark in zip(lists, np.random.default_rng(1).integers(0, 1 << 63, len(lists), np.uint64)):
            marks[np.unique(row)] += mark
        rank = {t: (-used[t], mark, t) for t, mark in enumerate(marks.tolist())}
        self.levels, entries = shared_sums([sorted(row.tolist(), key=rank.__getitem__) for row in lists], len(self.terms))
        self.size = len(self.terms) + sum(map(len, self.levels))
        self.searched = np.array([i for i, row in enumerate(entries) if row], np.int32)
        rows = [row for row in entries if row]
        self.entries = np.array([e for row in rows for e in row], np.int64)
        self.starts = np.cumsum([0, *map(len, rows)])[:-1].astype(np.int64)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Scores by (searched item, document), from values by (term, document) in the first rows of ``values``."""
        at = len(self.terms)
        for level in self.levels:
            np.add(values[level[:, 0]], values[level[:, 1]], out=values[at : at + len(level)])
            at += len(level)
        return np.add.reduceat(values[self.entries], self.starts)


def _count_terms(batch: pa.RecordBatch, terms: np.ndarray) -> dict | None:
    """One row for a block of documents: the items' terms in each, and in how many documents each of these terms is."""
    words, first = word_hashes(batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist(), _FOLD)
    place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    at = np.flatnonzero(terms[place] == words)
    text = np.searchsorted(first, at, "right") - 1
    keys, times = np.unique(text * len(terms) + place[at], return_counts=True)
    text, term = np.divmod(keys, len(terms))
    held, docs = np.unique(term, return_counts=True)
    return {"doc_id": [batch.column("doc_id")], "n": [np.diff(first)], "found": [np.bincount(text, minlength=len(batch)).astype(np.int32)],
            "term": [term.astype(np.int32)], "times": [times.astype(np.int32)], "terms": [held.astype(np.int32)], "docs": [docs.astype(np.int32)]}


class _Best:
    """The highest-scoring documents per item so far; equal scores by document id."""

    def __init__(self, items: int, top: int):
        self.scores, self.docs, self.top = np.zeros((items, 0), np.int64), np.zeros((items, 0), np.int64), top

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        if self.scores.shape[1] == self.top:  # only documents that get into some item's best
            better = (scores >= self.scores[:, -1:]).any(0)
            scores, docs = scores[:, better], docs[better]
        scores = np.concatenate([self.scores, scores], 1)
        docs = np.concatenate([self.docs, np.broadcast_to(docs, (len(scores), len(docs)))], 1)
        order = np.lexsort((docs, -scores))[:, : self.top]
        self.scores, self.docs = np.take_along_axis(scores, order, 1), np.take_along_axis(docs, order, 1)


def _rank_blocks(batches: Iterator[pa.RecordBatch], graph: ItemGraph, weights: np.ndarray, documents: int, words: int, top: int) -> Iterator[pa.RecordBatch]:
    best = _Best(len(graph.searched), top)
    step = max(1, BLOCK_VALUES // graph.size)
    for batch in batches:
        for row in batch.to_pylist():
            ids, ends = row["doc_id"], np.cumsum([0, *row["found"]])
            lengths = np.array([75 + 25 * n * documents // words for n in row["n"]], np.int64)
            term, times = np.array(row["term"], np.int64), np.array(row["times"], np.int64)
            text = np.repeat(np.arange(len(ids)), row["found"])
            worth = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * lengths[text]))
            known = np.array([i is not None for i in ids])
            for lo in range(0, len(ids), step):
                hi = min(lo + step, len(ids))
                part = slice(ends[lo], ends[hi])
                values = np.zeros((graph.size, hi - lo), np.int64)
                values[term[part], text[part] - lo] = worth[part]
                best.add(graph.scores(values)[:, known[lo:hi]], np.array([i for i in ids[lo:hi] if i is not None], np.int64))
    item, place = np.nonzero(best.scores)
    yield pa.RecordBatch.from_arrays([pa.array(graph.searched[item]), pa.array(best.docs[item, place]), pa.array(best.scores[item, place])], schema=RANKED)


def _search(docs: DataFrame, items: list[tuple[int, str]], top: int) -> DataFrame:
    spark = docs.sparkSession
    graph = ItemGraph([text for _, text in items])
    if not len(graph.terms):
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    shared = spark.sparkContext.broadcast(graph)
    postings = stored(map_blocks(docs, lambda batch: _count_terms(batch, shared.value.terms), POSTINGS))
    documents, words = postings.select(F.explode("n").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    held = postings.select(F.explode(F.arrays_zip("terms", "docs")).alias("x")).groupBy("x.terms").agg(F.sum("x.docs").alias("docs"))
    weights = np.zeros(len(graph.terms), np.int64)  # as many rows as the items have terms
    for term, n in held.collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    ranked = postings.select("doc_id", "n", "found", "term", "times").mapInArrow(
        lambda batches: _rank_blocks(batches, shared.value, weights, documents, words or 1, top), from_arrow_schema(RANKED))
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item int, item_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def best_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: item_id, rank, doc_id and score."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select(F.col("item_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns, found = size // ITEM_BYTES + 1, None
    for k in range(turns):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == k).sort("item_id", "text")
        ranked = _search(texts, [tuple(x) for x in part.collect()], top)
        found = ranked if found is None else found.union(ranked)
    return found
