"""Near-duplicate classes by n-gram Jaccard similarity, with a T-occurrence search.

1. Each text becomes its set of distinct word n-grams. Equal sets are one
   representative from here on, so exact copies cost nothing more.
2. Similar sets differ in few n-grams. Spread over enough segments by hash, some
   segments stay the same in both, so each set posts one key per segment. The
   postings are sorted in ranges of (key, document), which splits even a key
   that a third of all documents share, and neighbours with one key are linked.
   The connected groups hold every pair that can be similar. Large ones are
   split up by the rarest n-grams of each set, a prefix filter that loses no pair.
3. Within a group, an inverted index answers each document's query: which
   documents occur in at least T of my lists? DivideSkip merges the short lists
   and probes the longest T - 1 by binary search for what the merge found. What
   reaches the overlap is compared exactly. Documents already in one class
   aren't compared again.
4. A group above BLOCK_NGRAMS is searched in blocks: each by itself, then one
   representative per class against all blocks, and last whatever isn't in the
   group's largest class, so that no link between classes is missed.

The number of segments keeps the chance to miss a pair exactly at the threshold
below one in 10^8; the more similar the texts, the smaller it is.

Defined results: words are runs of characters other than the space and the ASCII
controls 9 to 13, in ASCII lower case. A text with fewer words than n has all of
them as its only n-gram; a null or empty text has none and stays alone. Ids are
expected to be unique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hrlake.llm.common import map_blocks, stored, text_slices
from hrlake.llm.components import connected_components
from hrlake.llm.words import FACTOR, mix, word_hashes
from hrlake.operators.lineage import checkpoint

#: N-grams that one index may hold.
BLOCK_NGRAMS = 1_500_000
#: Candidate groups with more n-grams are split up before they are searched.
SPLIT_NGRAMS = 500_000
#: The chance that a similar pair has no segment in common stays below this.
MISS_CHANCE = 1e-8
#: Each class of set sizes ends this many times above its start.
SIZE_STEP = 1.4

_FOLD = np.array([0 if i == 32 or 9 <= i <= 13 else i + 33 if 65 <= i <= 90 else i + 1 for i in range(256)], np.uint64)

SKETCH = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()), ("keys", pa.list_(pa.int64()))])
SETS = pa.schema([("doc_id", pa.int64()), ("grams", pa.binary())])
EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def ngram_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, sorted."""
    words, first = word_hashes(texts, _FOLD)
    grams = np.full(max(0, len(words) - n + 1), n, np.uint64)
    for i in range(n):
        grams *= np.uint64(FACTOR)
        grams += words[i : i + len(grams)]
    grams = mix(grams)
    for lo, hi in zip(first.tolist(), first[1:].tolist()):
        if hi - lo >= n:
            yield np.unique(grams[lo : hi - n + 1])
        elif hi > lo:
            short = np.uint64(hi - lo)
            for word in words[lo:hi]:
                short = (np.array([short]) * np.uint64(FACTOR) + word)[0]
            yield mix(np.array([short]))
        else:
            yield np.empty(0, np.uint64)


def _miss_chance(common: int, differ: int, segments: int) -> float:
    """An upper bound for the chance that each of the ``common`` n-grams shares its segment with one of ``differ`` others.

    The others fill ``differ`` segments at most, and all common ones have to fall
    into these. For large sets it is closer to take the segments as independent,
    which overstates the chance, as n-grams missing in one segment are in another.
    """
    empty = 1 - 1 / segments
    return min(min(1, differ / segments) ** common, (1 - empty**differ * (1 - empty**common)) ** segments)


@lru_cache(1000)
def _size_class(number: int, percent: int) -> tuple[int, int]:
    """The largest set of a size class, and its number of segments (0: only equal sets are similar)."""
    smallest, largest = math.ceil(4 * SIZE_STEP**number) if number else 1, math.ceil(4 * SIZE_STEP ** (number + 1)) - 1
    differ = (100 - percent) * largest // percent
    if not differ:
        return largest, 0
    # The fewest n-grams that two similar, but not equal, sets of this class have in common.
    common = max(-(-2 * percent * smallest // (100 + percent)), -(-percent // (100 - percent)))
    segments = 2
    while _miss_chance(common, differ, segments) > MISS_CHANCE:
        segments += 1 + segments // 20
    return largest, segments


def segment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """One key per segment that has n-grams, for each size class that the smaller of two similar sets may be in."""
    keys = [np.empty(0, np.uint64)]
    number = 0
    while _size_class(number, percent)[0] * 100 < percent * len(grams):
        number += 1
    while True:
        largest, segments = _size_class(number, percent)
        if segments:
            place = (grams >> np.uint64(20)) % np.uint64(segments)
            order = np.argsort(place, kind="stable")
            place, sorted_grams = place[order], grams[order]
            starts = np.flatnonzero(np.diff(place, prepend=np.uint64(segments)))
            sums = np.add.reduceat(mix(sorted_grams), starts)
            keys.append(mix(sums + place[starts] * np.uint64(FACTOR) + np.uint64(number)))
        if largest >= len(grams):
            return np.concatenate(keys)
        number += 1


def _sketches(docs: DataFrame, n: int, percent: int) -> DataFrame:
    def block(batch: pa.RecordBatch) -> dict:
        sets = list(ngram_sets(batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist(), n))
        return {"doc_id": batch.column("doc_id"), "n": [len(x) for x in sets], "h1": [x.sum(dtype=np.uint64).astype(np.int64) for x in sets],
                "h2": [mix(x + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64) for x in sets],
                "keys": [segment_keys(x, percent).view(np.int64) if len(x) else [] for x in sets]}

    return map_blocks(docs, block, SKETCH)


def _candidate_links(postings: DataFrame) -> DataFrame:
    """Edges that connect all documents with a common key, from ``postings`` (key, doc_id)."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(key, a, b): the documents of a key, linked to its first one here; each key's first one at either end of the task has b = null."""
        schema = pa.schema([("key", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])
        key = head = None
        for batch in batches:
            keys, docs = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(keys):
                continue
            if key is None:
                yield pa.RecordBatch.from_arrays([pa.array([keys[0]]), pa.array([docs[0]]), pa.array([None], pa.int64())], schema=schema)
            new = np.diff(keys, prepend=keys[0]) != 0
            new[0] = keys[0] != key
            starts = np.flatnonzero(new)
            heads = np.concatenate([[docs[0] if head is None else head], docs[starts]])[np.cumsum(new)]
            key, head = keys[-1], heads[-1]
            linked = heads != docs
            yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (keys, docs, heads)], schema=schema)
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([head]), pa.array([None], pa.int64())], schema=schema)

    found = postings.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").mapInArrow(runs, "key long, a long, b long")
    # A key that spans tasks is joined up by its first document in each.
    found = stored(found.select("a", "b", F.when(F.col("b").isNull(), F.col("key")).alias("key")).distinct())
    ends = found.where("b IS NULL").groupBy("key").agg(F.min("a").alias("b"), F.collect_set("a").alias("all")).select(F.explode("all").alias("a"), "b")
    links = found.where("b IS NOT NULL").select("a", "b").union(ends.where("a <> b"))
    # A document with links to several others keeps the one to the smallest, which the others are linked to instead:
    # these links repeat from document to document, so few are left.
    near = links.groupBy("a").agg(F.min("b").alias("near"), F.collect_set("b").alias("all")).select("a", "near", F.explode("all").alias("b"))
    return near.select(F.when(F.col("b") == F.col("near"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("near").alias("b")).distinct()


class OccurrenceIndex:
    """Inverted lists of a bounded set of documents, searched with DivideSkip."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        grams, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(grams, kind="stable")
        grams, self.owners = grams[order], owners[order]
        self.starts = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
        self.grams = grams[self.starts]
        self.starts = np.append(self.starts, len(grams))

    def similar(self, grams: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The documents among ``wanted`` (a mask) whose similarity to the set ``grams`` reaches the threshold."""
        needed = -(-self.percent * len(grams) // 100)
        at = np.searchsorted(self.grams, grams)
        at = at[(at < len(self.grams)) & (self.grams[np.minimum(at, len(self.grams) - 1)] == grams)]
        if len(at) < needed:
            return np.empty(0, np.int64)
        at = at[np.argsort(self.starts[at + 1] - self.starts[at])]
        lists = [self.owners[a:b] for a, b in zip(self.starts[at].tolist(), self.starts[at + 1].tolist())]
        short, long = lists[: len(lists) - needed + 1], lists[len(lists) - needed + 1 :]
        merged = np.concatenate(short)
        found, overlap = np.unique(merged[wanted[merged]], return_counts=True)
        for k, probed in enumerate(long):
            if not len(found):
                break
            place = np.searchsorted(probed, found)
            overlap += probed[np.minimum(place, len(probed) - 1)] == found
            if k % 16 == 15:  # drop what can't get there any more
                able = overlap + len(long) - k - 1 >= needed
                found, overlap = found[able], overlap[able]
        return found[100 * overlap >= self.percent * (len(grams) + self.sizes[found] - overlap)]


def _split_large(grouped: DataFrame, percent: int) -> DataFrame:
    """The candidate groups with those above SPLIT_NGRAMS split up, without documents that are similar to none.

    Of each set, so many n-grams are taken, the rarest of its group first, that
    the rest is too small to make another set similar. So two similar sets have
    one of these in common, and passages that many texts quote don't connect them.
    """
    weight = F.sum(F.length("grams")) / 8
    before = None
    while True:
        large = grouped.groupBy("group").agg(weight.alias("weight")).where(F.col("weight") > SPLIT_NGRAMS)
        total = large.agg(F.sum("weight")).first()[0] or 0
        if not total or before and total > 0.7 * before:
            return grouped
        before = total
        large = F.broadcast(large.select("group"))  # few, as each is large
        inside = grouped.join(large, "group")

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, "grams"):
                    sets = _read_sets(part.column("grams"))
                    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                    owner = [pa.array(np.repeat(part.column(c).to_numpy(), sizes)) for c in ("group", "doc_id")]
                    yield pa.RecordBatch.from_arrays([*owner, pa.array(np.repeat(sizes, sizes)), pa.array(np.concatenate(sets).view(np.int64))],
                                                     ["group", "doc_id", "n", "gram"])

        rows = inside.select("group", "doc_id", "grams").mapInArrow(unpack, "group long, doc_id long, n long, gram long")
        shared = rows.groupBy("group", "gram").agg(F.count("*").alias("sets")).where("sets > 1")
        ranked = (rows.join(shared, ["group", "gram"]).groupBy("group", "doc_id", "n")
                  .agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("shared")))
        # N-grams of no other set are the rarest.
        taken = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("shared"))
        keys = ranked.select("group", "doc_id", F.explode(F.slice("shared", 1, F.greatest(taken, F.lit(0)).cast("int"))["gram"]).alias("gram"))
        parts = connected_components(_candidate_links(keys.select(F.xxhash64("group", "gram").alias("key"), "doc_id")))
        split = inside.join(parts, F.col("doc_id") == F.col("node")).select("doc_id", "grams", F.col("root").alias("group"))
        grouped = stored(grouped.join(large, "group", "left_anti").select("doc_id", "grams", "group").union(split))


def _read_sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]


def _search_block(table: pa.Table, percent: int) -> pa.Table:
    """Classes within one block, as edges from each document to the first of its class (to itself for that one)."""
    table = table.sort_by("doc_id")
    ids, sets = table.column("doc_id").to_numpy(), _read_sets(table.column("grams"))
    index = OccurrenceIndex(sets, percent)
    label = np.arange(len(sets))
    for i, grams in enumerate(sets):
        other = label != label[i]
        if not other.any():
            break
        for k in np.unique(label[index.similar(grams, other)]):
            low, high = sorted((k, label[i]))
            label[label == high] = low
    return pa.table({"a": ids, "b": ids[label]}, schema=EDGES)


def _search_across(table: pa.Table, percent: int) -> pa.Table:
    """Edges between the classes of a block's documents and those of the queries sent to it."""
    is_query = table.column("query").to_numpy()
    roots, sets = table.column("root").to_numpy(), _read_sets(table.column("grams"))
    inside = np.flatnonzero(~is_query)
    links = set()
    if len(inside):
        index = OccurrenceIndex([sets[i] for i in inside], percent)
        for q in np.flatnonzero(is_query):
            hits = index.similar(sets[q], roots[inside] != roots[q])
            links |= {(int(roots[q]), int(x)) for x in np.unique(roots[inside][hits])}
    return pa.table({"a": [a for a, _ in links], "b": [b for _, b in links]}, schema=EDGES)


def _similar_links(grouped: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect the classes of similar documents; ``grouped`` has doc_id, grams and a candidate group."""
    edges = from_arrow_schema(EDGES)
    blocks = grouped.groupBy("group").agg(F.ceil(F.sum(F.length("grams")) / (8 * BLOCK_NGRAMS)).cast("int").alias("blocks"))
    members = stored(grouped.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")))
    links = stored(members.select("group", "block", "doc_id", "grams").groupBy("group", "block")
                       .applyInArrow(lambda table: _search_block(table, percent), edges))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    for everything in (False, True):
        roots = connected_components(links)
        labelled = stored(large.join(roots, large.doc_id == roots.node).drop("node"))
        if everything:
            sizes = labelled.groupBy("group", "root").count()
            largest = sizes.groupBy("group").agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
            queries = labelled.join(largest, "group").where("root <> largest").drop("largest")
        else:
            firsts = links.select(F.col("b").alias("doc_id")).distinct()
            queries = labelled.join(firsts, "doc_id")
        # A block meets the queries in parts, so that a task holds no more than two blocks.
        part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks")).cast("int")
        sent = queries.withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        parts = queries.select("group", part.alias("part")).distinct()
        columns = ["group", "block", "part", "root", "grams"]
        both = (labelled.join(parts, "group").select(*columns, F.lit(False).alias("query"))
                .union(sent.select(*columns, F.lit(True).alias("query"))))
        links = stored(links.union(both.groupBy("group", "block", "part").applyInArrow(lambda table: _search_across(table, percent), edges)))
    return links


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id that links lead to) of each document.

    Two documents are linked when their sets of ``n``-grams have a Jaccard
    similarity of ``percent`` or more.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = checkpoint(_sketches(texts, n, percent))
    firsts = checkpoint(sketches.where("n > 0").groupBy("h1", "h2", "n").agg(F.min(F.struct("doc_id", "keys")).alias("first"))
                        .select("h1", "h2", "n", F.col("first.doc_id").alias("first"), "first.keys"))
    groups = connected_components(_candidate_links(firsts.select(F.explode("keys").alias("key"), F.col("first").alias("doc_id"))))

    def as_sets(batch: pa.RecordBatch) -> dict:
        sets = ngram_sets(batch.column("text").cast(pa.binary()).to_pylist(), n)
        return {"doc_id": batch.column("doc_id"), "grams": [x.tobytes() for x in sets]}

    members = texts.join(groups, texts.doc_id == groups.node).select("doc_id", "text")
    grouped = map_blocks(members, as_sets, SETS).join(groups, F.col("doc_id") == F.col("node")).select("doc_id", "grams", F.col("root").alias("group"))
    classes = connected_components(_similar_links(_split_large(stored(grouped), percent), percent))
    copies = firsts.join(classes, firsts["first"] == classes.node, "left").select(
        F.col("h1").alias("_h1"), F.col("h2").alias("_h2"), F.col("n").alias("_n"), F.coalesce("root", "first").alias("class"))
    same = (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2")) & (F.col("n") == F.col("_n"))
    return sketches.select("doc_id", "n", "h1", "h2").join(copies, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("class", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are similar to one of a smaller id, with all their columns."""
    others = similar_documents(docs, n, percent).where("component_id <> doc_id").select(F.col("doc_id").alias("_other"))
    return docs.join(others, F.col("doc_id") == F.col("_other"), "left_anti")
