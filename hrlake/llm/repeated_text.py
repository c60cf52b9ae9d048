"""Removal of long passages that occur earlier in the corpus, exact to the byte.

A byte goes when some string of LENGTH bytes around it also starts earlier: in a
document of a smaller id, or further up in the same one.

1. Anchors: of the GRAM-byte strings inside any LENGTH-byte window, the one with
   the smallest hash is an anchor. Equal windows have the same anchor at the same
   place, so repeats can only be found among equal anchors.
2. The anchors are brought together by hash. Where all that surrounds an anchor
   (every window that holds it) is the same as at an earlier one, all of it is
   repeated. Most repeats end here, those within one block of texts before the
   shuffle, so that a line which a third of all documents share stays spread out.
3. Left are anchors whose surroundings differ in part: the ends of passages. The
   texts around them go through a logarithmic index family: each batch of their
   suffixes, cut to LENGTH bytes, is sorted, merge-scanned against the existing
   levels, and added as a level; levels of like size are merged. One anchor with
   more than LARGE_GROUP different surroundings would make an index too large for
   a task: its windows are sorted among all tasks instead.
4. What was found is joined with the documents, and the bytes are cut out.

Defined results: a null or empty text, and any of fewer than LENGTH bytes, loses
nothing; repeated passages stay where they occur first; ids are expected to be
unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hrlake.llm.common import map_blocks, stored
from hrlake.llm.words import mix, powers_to

LENGTH, GRAM = 100, 32
#: How far before an anchor a window that holds it may start.
REACH = LENGTH - GRAM
#: Surroundings of one anchor that a single index may hold.
LARGE_GROUP = 50_000

ANCHORS = pa.schema([("hash", pa.int64()), ("around", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int64())])
MARKS = pa.schema([("doc_id", pa.int64()), ("at", pa.int64()), ("hash", pa.int64())])
ENDS = pa.schema([("hash", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int64()), ("left", pa.int32()), ("around", pa.binary())])
SURROUNDINGS = ENDS.append(pa.field("large", pa.bool_()))
SPANS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


def _bytes_of(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()


def _sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any part follows."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers_to(len(data) + 1)[0][: len(data)], dtype=np.uint64)])


def _part_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * powers_to(len(sums))[1][start])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def find_anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor: its hash, the hash of its surroundings, the number of its text and its place there."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    sums = _sums(data)
    grams = np.arange(len(data) - GRAM + 1)
    hashes = _part_hash(sums, grams, grams + GRAM)
    least = _sliding(hashes, REACH + 1, np.minimum)
    # Windows that reach into the next text don't count.
    valid = np.zeros(len(data) + 1, np.int64)
    long = sizes >= LENGTH
    np.add.at(valid, (ends - sizes)[long], 1)
    np.add.at(valid, ends[long] - LENGTH + 1, -1)
    least[np.cumsum(valid)[: len(least)] == 0] = 0
    padding = np.zeros(REACH, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([padding, least, padding]), REACH + 1, np.maximum) == hashes)
    text = np.searchsorted(ends, at, "right")
    start, end = (ends - sizes)[text], ends[text]
    low, high = np.maximum(start, at - REACH), np.minimum(end, at + LENGTH)
    around = mix(_part_hash(sums, low, high) + (at - low).astype(np.uint64) * np.uint64(1009) + (high - at).astype(np.uint64))
    return hashes[at].view(np.int64), around.view(np.int64), text, at - start


def _anchor_rows(batch: pa.RecordBatch) -> dict | None:
    """The anchors of a block; one that repeats an earlier one of the block, surroundings included, has no hash any more."""
    hashes, around, text, at = find_anchors(_bytes_of(batch))
    if not len(at):
        return None
    docs = batch.column("doc_id").to_numpy(zero_copy_only=False)[text]
    order = np.lexsort((at, docs, around, hashes))
    again = (np.diff(hashes[order]) == 0) & (np.diff(around[order]) == 0)
    repeated = np.zeros(len(at), bool)
    repeated[order[1:][again]] = True
    return {"hash": pa.array(hashes, mask=repeated), "around": around, "doc_id": docs, "at": at}


def _apart(batch: pa.RecordBatch, column: str) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """The rows where the column is null, and the others."""
    null = pc.is_null(batch.column(column))
    return batch.filter(null), batch.filter(pc.invert(null))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From anchors sorted by hash, surroundings, document and place: repeated ones (hash null) and those that differ in part."""
    last_hash = last_around = None
    first: tuple[int, int] | None = None  # of the current hash, until it is given out
    for whole in batches:
        known, batch = _apart(whole, "hash")
        yield pa.RecordBatch.from_arrays([known.column(c) for c in ("doc_id", "at", "hash")], schema=MARKS)
        hashes, around, docs, at = (batch.column(i).to_numpy() for i in range(4))
        if not len(hashes):
            continue
        new_hash = np.diff(hashes, prepend=hashes[0]) != 0
        new_around = np.diff(around, prepend=around[0]) != 0
        new_hash[0], new_around[0] = hashes[0] != last_hash, around[0] != last_around
        repeated = ~new_hash & ~new_around
        other = ~new_hash & new_around
        run = np.cumsum(new_hash)
        starts = np.flatnonzero(new_hash)
        varied = np.unique(run[other])
        if len(varied) and varied[0] == 0:  # the hash began in an earlier batch
            if first:
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*first, int(hashes[0]))], schema=MARKS)
                first = None
            varied = varied[1:]
        differs = np.concatenate([np.flatnonzero(other), starts[varied - 1]])
        rows = np.concatenate([np.flatnonzero(repeated), differs])
        plain = np.arange(len(rows)) < len(rows) - len(differs)
        yield pa.RecordBatch.from_arrays([pa.array(docs[rows]), pa.array(at[rows]), pa.array(hashes[rows], mask=plain)], schema=MARKS)
        if len(starts):
            first = None if run[-1] in varied else (int(docs[starts[-1]]), int(at[starts[-1]]))
        last_hash, last_around = hashes[-1], around[-1]


class SuffixLevels:
    """Sorted arrays of suffixes, each cut to its first LENGTH bytes and held as a hash of them."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def seen(self, suffixes: np.ndarray) -> np.ndarray:
        """Which of the sorted suffixes are in a level."""
        found = np.zeros(len(suffixes), bool)
        for level in self.levels:
            found |= level[np.minimum(np.searchsorted(level, suffixes), len(level) - 1)] == suffixes
        return found

    def add(self, suffixes: np.ndarray) -> None:
        """Add sorted suffixes as a level, and merge levels until each is twice as long as the next."""
        while self.levels and len(self.levels[-1]) < 2 * len(suffixes):
            suffixes = np.sort(np.concatenate([self.levels.pop(), suffixes]), kind="stable")
        if len(suffixes):
            self.levels.append(suffixes)


def _windows(hashes: np.ndarray, left: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of the texts around anchors: its text, its place there, and a hash of it, the anchor and the distance between them."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    sums = _sums(np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64))
    counts = np.maximum(0, sizes - LENGTH + 1)
    row = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = starts[row] + offset
    return row, offset, mix(_part_hash(sums, place, place + LENGTH) + (left[row] - offset).astype(np.uint64)) ^ mix(hashes.view(np.uint64))[row]


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of large groups as one row per window, by the window's own hash and without the text."""
    for whole in batches:
        for lo in range(0, len(whole), 4000):
            batch = whole.slice(lo, 4000)
            yield batch.filter(pc.invert(batch.column("large"))).select(ENDS.names)
            batch = batch.filter(batch.column("large"))
            hashes, docs, at, left = (batch.column(i).to_numpy() for i in range(4))
            row, offset, windows = _windows(hashes, left, batch.column("around").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(windows.view(np.int64)), pa.array(docs[row]), pa.array(at[row] - left[row] + offset),
                                              pa.array(np.zeros(len(row), np.int32)), pa.nulls(len(row), pa.binary())], schema=ENDS)


def _passage_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows, as byte spans, from anchors and single windows that are sorted by hash, document and place."""
    index, current, last_window = SuffixLevels(), None, None
    for mixed in batches:
        single, whole = _apart(mixed, "around")
        if len(single):
            windows, docs, start = (single.column(i).to_numpy() for i in range(3))
            again = np.diff(windows, prepend=windows[0]) == 0
            again[0], last_window = windows[0] == last_window, windows[-1]
            yield pa.RecordBatch.from_arrays([pa.array(docs[again]), pa.array(start[again]), pa.array(start[again] + LENGTH)], schema=SPANS)
        for lo in range(0, len(whole), 4000):
            batch = whole.slice(lo, 4000)
            hashes, docs, at, left = (batch.column(i).to_numpy() for i in range(4))
            row, offset, windows = _windows(hashes, left, batch.column("around").to_pylist())
            if hashes[0] != current:
                index = SuffixLevels()
            order = np.argsort(windows, kind="stable")  # equal windows stay in order of document and place
            ordered = windows[order]
            again = np.diff(ordered, prepend=~ordered[:1]) == 0
            known = index.seen(ordered) if index.levels else np.zeros(len(ordered), bool)
            # Only the last hash can go on in the next batch.
            index.add(ordered[~again & ~known & (hashes[row[order]] == hashes[-1])])
            current = hashes[-1]
            hit = np.sort(order[again | known])
            if len(hit):
                begins = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0))
                stops = np.append(begins[1:], len(hit)) - 1
                start = at[row[hit]] - left[row[hit]] + offset[hit]
                yield pa.RecordBatch.from_arrays([pa.array(docs[row[hit[begins]]]), pa.array(start[begins]), pa.array(start[stops] + LENGTH)], schema=SPANS)


def repeated_spans(docs: DataFrame, large_group: int = LARGE_GROUP) -> DataFrame:
    """Byte spans (doc_id, start, end) that cover all repeated strings; they may overlap and reach past a text's end."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    anchors = map_blocks(texts, _anchor_rows, ANCHORS).repartition(F.coalesce("hash", "doc_id")).sortWithinPartitions("hash", "around", "doc_id", "at")
    marks = stored(anchors.mapInArrow(_mark, from_arrow_schema(MARKS)))
    whole = marks.where("hash IS NULL").select("doc_id", F.greatest(F.lit(0), F.col("at") - REACH).alias("start"), (F.col("at") + LENGTH).alias("end"))

    def surroundings(batch: pa.RecordBatch) -> dict:
        rows = [(p["hash"], doc, p["at"], min(p["at"], REACH), text[max(0, p["at"] - REACH) : p["at"] + LENGTH], p["large"])
                for doc, text, places in zip(batch.column("doc_id").to_pylist(), _bytes_of(batch), batch.column("places").to_pylist()) for p in places]
        return dict(zip(SURROUNDINGS.names, zip(*rows)))

    partial = marks.where("hash IS NOT NULL")
    large = stored(partial.groupBy(F.col("hash").alias("_large")).count().where(F.col("count") > large_group).select("_large"))
    some_large = not large.isEmpty()
    if some_large:
        partial = partial.join(large, F.col("hash") == F.col("_large"), "left").withColumn("large", F.col("_large").isNotNull())
    else:
        partial = partial.withColumn("large", F.lit(False))
    partial = partial.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("at", "hash", "large")).alias("places"))
    ends = map_blocks(texts.join(partial, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "places"), surroundings, SURROUNDINGS)
    ends = ends.mapInArrow(_spread, from_arrow_schema(ENDS)) if some_large else ends.drop("large")
    ends = ends.repartition("hash").sortWithinPartitions("hash", "doc_id", "at").mapInArrow(_passage_ends, from_arrow_schema(SPANS))
    return whole.union(ends)


def cut(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """What is left of a text without the spans, and the number of separate parts removed."""
    kept, at, removed = [], 0, 0
    last_end = -1
    for span in sorted(spans, key=lambda s: s["start"]):
        start, end = span["start"], min(span["end"], len(text))
        if start > last_end:
            removed += 1
            kept.append(text[at:start])
        at = last_end = max(last_end, end)
    return b"".join(kept) + text[at:], removed


def remove_repeated_text(docs: DataFrame, large_group: int = LARGE_GROUP) -> DataFrame:
    """Per document: its bytes, how many of them are repeated, in how many parts, and the SHA-256 of the rest."""
    by_doc = repeated_spans(docs, large_group).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def block(batch: pa.RecordBatch) -> dict:
        texts = _bytes_of(batch)
        rest = [cut(text, spans or []) for text, spans in zip(texts, batch.column("spans").to_pylist())]
        return {"doc_id": batch.column("doc_id"), "n_bytes": list(map(len, texts)), "n_removed": [len(t) - len(r) for t, (r, _) in zip(texts, rest)],
                "n_spans": [n for _, n in rest], "kept_sha256": [hashlib.sha256(r).hexdigest() for r, _ in rest]}

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_blocks(texts.join(by_doc, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "spans"), block, RESULT)
