"""How the tokens of two tokenizers line up in the same texts.

Both tokenizers cut a text's bytes; where both end a token, a group of tokens that
cover the same bytes is complete. The ends of A and of B are two sorted lists, which
are merged by merge paths: equally spaced diagonals of the merge grid are searched
binarily for the place where the merged list crosses them, which gives pieces of
equal work, however the tokens are spread. All pieces advance side by side and mark
the ends they find in both lists; what lies around the border of two pieces becomes
one group as soon as the marks are put in a row.

Tokens of one group are linked. How many documents link two ids is counted over the
corpus in three steps, so that no row per link is ever shuffled: a block of documents
lists its distinct pairs, the pairs are added up, and each block gets the totals of
its own pairs back.

Defined results: a null or empty text has no tokens, and neither has one that a
tokenizer doesn't give back byte by byte, such as a text with U+2581 in it. Strings
of special tokens are ordinary text. Repeated rows each count as a document. An
empty table gives no rows; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from hrlake.llm.byte_bpe import PieceCache, encode_texts, piece_starts
from hrlake.llm.common import stored, text_slices, texts_of
from hrlake.llm.token_grammar import piece_cache

#: Steps of a merge between two diagonals.
PIECE_STEPS = 256
#: Linked pairs of ids, counted once per document, that a block of documents may hold.
BLOCK_PAIRS = 2_000_000
#: In an id pair, B's id takes the lower bits.
PAIR_SHIFT = 24

#: One row per block: its documents, the links of each, and its distinct pairs with the number of documents that hold them.
BLOCK = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("n_a", pa.list_(pa.int64())), ("n_b", pa.list_(pa.int64())),
    ("n_groups", pa.list_(pa.int64())), ("groups_sha256", pa.list_(pa.string())), ("n_pairs", pa.list_(pa.int64())),
    ("pair", pa.binary()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("docs", pa.list_(pa.int32()))])
ALIGNED = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), ("groups_sha256", pa.string())])


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(2)
def byte_level_tokenizer(path: str) -> tuple[PieceCache, list[bytes]]:
    """Piece ids and the bytes of each id for a byte-level BPE file of the tokenizers library."""
    byte_of = _printable_bytes()
    vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return piece_cache(path), tokens


@lru_cache(2)
def piece_tokenizer(path: str) -> tuple[PieceCache, list[bytes]]:
    """Piece ids and the bytes of each id for a sentencepiece model that puts a space in front of a text.

    No token of such a model goes on after a word into the next space, so words
    with the spaces before them are encoded by themselves, each once.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    if any(re.search("[^▁]▁", name) for name in names):
        raise ValueError(f"{path} has tokens that reach over the end of a word")
    space = [model.piece_to_id("▁")]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The model adds the first space itself, but not to an empty text.
        found = [ids or space for ids in model.encode([w[1:] for w in words], num_threads=1)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    return PieceCache(encode), tokens


def word_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where a run of spaces and the word after it begin; the zero that closes each text is a start too."""
    spaces = points == 32
    starts = spaces & ~np.concatenate([[False], spaces[:-1]])
    starts[text_starts] = True
    starts[np.append(text_starts[1:], len(points)) - 1] = True
    return np.flatnonzero(starts)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the increasing lists ``a`` and ``b`` that hold the same value."""
    n, m = len(a), len(b)
    if not n or not m:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Where the merged list crosses each diagonal: i of the values before it are from a, the others from b.
    diagonals = np.arange(0, n + m, PIECE_STEPS)
    low, high = np.maximum(diagonals - m, 0), np.minimum(diagonals, n)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        from_a = a[np.minimum(middle, n - 1)] <= b[np.clip(diagonals - middle - 1, 0, m - 1)]  # equal values: a's comes first
        low = np.where(open_ & from_a, middle + 1, low)
        high = np.where(open_ & ~from_a, middle, high)
    i, j = low, diagonals - low
    top = max(a[-1], b[-1]) + 1
    a_ends, b_ends = np.append(a, top), np.append(b, top)
    shared = np.full(n + 1, -1, np.int64)
    for _ in range(PIECE_STEPS):
        x, y = a_ends[i], b_ends[j]
        same = (x == y) & (i < n)
        shared[i[same]] = j[same]
        take_a = x <= y
        i = np.minimum(i + take_a, n)
        j = np.minimum(j + ~take_a, m)
    at = np.flatnonzero(shared[:n] >= 0)
    return at, shared[at]


def _by_group(ids: np.ndarray, group: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group in a row, how often each occurs in it, and how many distinct ones each group has."""
    key, times = (group << 32) | ids, np.ones(len(ids), np.int64)
    if (np.bincount(group, minlength=n_groups) > 1).any():
        key, times = np.unique(key, return_counts=True)
    return key & 0xFFFFFFFF, times, np.bincount(key >> 32, minlength=n_groups)


def linked_pairs(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id pair, links): every id of A with every id of B in the same group."""
    ids_a, times_a, size_a = _by_group(a, group_a, n_groups)
    ids_b, times_b, size_b = _by_group(b, group_b, n_groups)
    each = np.repeat(size_b, size_a)  # partners of each id of A
    left = np.repeat(np.arange(len(ids_a)), each)
    within = np.arange(len(left)) - np.repeat(np.cumsum(each) - each, each)
    right = np.repeat(np.repeat(np.cumsum(size_b) - size_b, size_a), each) + within
    return np.repeat(np.arange(n_groups), size_a * size_b), (ids_a[left] << PAIR_SHIFT) | ids_b[right], times_a[left] * times_b[right]


@lru_cache(2)
def _written(size_a: int, size_b: int) -> list[str]:
    """Every id of A, then of B, as written within its group and at its end."""
    return [f"{i}{mark}" for size, marks in ((size_a, ",|"), (size_b, ",;")) for i in range(size) for mark in marks]


def written_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, first_id_b: int) -> np.ndarray:
    """All groups in a row as places in the list of written ids: those of A in a group, then those of B."""
    places = np.empty(len(a) + len(b), np.int64)
    for ids, last, other, first in ((a, last_a, np.append(-1, last_b[:-1]), 0), (b, last_b, last_a, first_id_b)):
        at_end = np.zeros(len(ids), np.int64)
        at_end[last] = 1
        group = np.cumsum(at_end) - at_end
        places[np.arange(len(ids)) + other[group] + 1] = 2 * (ids + first) + at_end
    return places


def _tokens(texts: list[str], tokenizer: tuple[PieceCache, list[bytes]], starts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in a row, how many each text has, and which texts the ids give back exactly."""
    cache, tokens = tokenizer
    ids, sizes = encode_texts(texts, cache, starts)
    found, ends = [tokens[i] for i in ids.tolist()], np.cumsum(sizes).tolist()
    if b"".join(found) == "".join(texts).encode():
        return ids, sizes, np.ones(len(texts), bool)
    return ids, sizes, np.array([b"".join(found[e - n : e]) == t.encode() for t, n, e in zip(texts, sizes.tolist(), ends)])


def align(texts: list[str], a: tuple[PieceCache, list[bytes]], b: tuple[PieceCache, list[bytes]]) -> dict[str, np.ndarray | list]:
    """Tokens, groups and linked pairs of each text (with its leading space; an empty string has none)."""
    ids_a, n_a, whole_a = _tokens(texts, a, piece_starts)
    ids_b, n_b, whole_b = _tokens(texts, b, word_starts)
    whole = whole_a & whole_b
    ids_a, ids_b = ids_a[np.repeat(whole, n_a)].astype(np.int64), ids_b[np.repeat(whole, n_b)].astype(np.int64)
    n_a, n_b = n_a * whole, n_b * whole
    ends = [np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens))[ids]) for ids, (_, tokens) in ((ids_a, a), (ids_b, b))]
    # A text's last tokens end together, so no group reaches from one text into the next.
    last_a, last_b = common_ends(*ends)
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    text_of_group = np.searchsorted(np.cumsum(n_a), last_a, "right")
    n_groups = np.bincount(text_of_group, minlength=len(texts))
    groups = np.arange(len(last_a))
    group, pair, links = linked_pairs(ids_a, ids_b, np.repeat(groups, sizes_a), np.repeat(groups, sizes_b), len(groups))
    places = written_groups(ids_a, ids_b, last_a, last_b, len(a[1])) if len(last_a) else np.empty(0, np.int64)
    parts, borders = list(map(_written(len(a[1]), len(b[1])).__getitem__, places.tolist())), np.cumsum([0, *(n_a + n_b)]).tolist()
    written = ["".join(parts[i:j])[:-1] for i, j in zip(borders, borders[1:])]
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups": written, "text": text_of_group[group], "pair": pair, "links": links}


def _add_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[starts], np.add.reduceat(values[order], starts) if len(keys) else values


class _Block:
    """Documents of a block, collected until they hold enough pairs."""

    def __init__(self):
        self.columns: dict[str, list] = {f.name: [] for f in BLOCK if f.name not in ("block", "pair", "links", "pairs", "docs")}
        self.pairs: list[np.ndarray] = []
        self.links: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_ids: list[int], found: dict) -> None:
        pairs, inverse = np.unique(found["pair"], return_inverse=True)
        keys, links = _add_up(found["text"] * len(pairs) + inverse, found["links"])
        text, place = np.divmod(keys, max(1, len(pairs)))
        self.pairs.append(pairs[place])
        self.links.append(links)
        self.size += len(keys)
        self.columns["doc_id"] += doc_ids
        for name in ("n_a", "n_b", "n_groups"):
            self.columns[name] += found[name].tolist()
        self.columns["n_pairs"] += np.bincount(text, minlength=len(doc_ids)).tolist()
        self.columns["groups_sha256"] += [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in found["groups"]]

    def row(self, name: int) -> pa.RecordBatch:
        pairs, place, docs = np.unique(np.concatenate(self.pairs), return_inverse=True, return_counts=True)
        values = self.columns | {"block": name, "pair": place.astype("<u4").tobytes(), "links": np.concatenate(self.links).astype("<u4").tobytes(),
                                 "pairs": pairs, "docs": docs.astype(np.int32)}
        return pa.RecordBatch.from_arrays([pa.array([values[f.name]], f.type) for f in BLOCK], schema=BLOCK)


def _sum_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, the sums over its links from the totals of its block's pairs."""
    for batch in batches:
        for row in range(len(batch)):
            row = {name: batch.column(name)[row] for name in batch.schema.names}
            lists = {name: row[name].values for name in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_pairs")}
            place, links = (np.frombuffer(row[name].as_py(), "<u4").astype(np.int64) for name in ("pair", "links"))
            totals = np.zeros((2, len(row["pairs"].values) if row["pairs"].is_valid else 0), np.int64)
            if row["totals"].is_valid:
                fields = row["totals"].values
                at = np.searchsorted(row["pairs"].values.to_numpy(), fields.field("pair").to_numpy())
                totals[:, at] = fields.field("total").to_numpy(), fields.field("best").to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(lists["n_pairs"].to_numpy()))
            sums = [np.diff(np.append(0, np.cumsum(x))[ends]) for x in (links, links * totals[1, place], links * totals[0, place])]
            columns = {**lists, "n_links": sums[0], "n_best": sums[1], "count_sum": sums[2]}
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in ALIGNED], schema=ALIGNED)


def aligned_blocks(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Blocks of aligned documents with the id pairs that each links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, block = byte_level_tokenizer(file_a), piece_tokenizer(file_b), _Block()
        names = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in text_slices(batch):
                block.add(part.column("doc_id").to_pylist(), align([t and " " + t for t in texts_of(part)], a, b))
                if block.size >= BLOCK_PAIRS:
                    yield block.row(next(names))
                    block = _Block()
        if block.columns["doc_id"]:
            yield block.row(next(names))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, from_arrow_schema(BLOCK))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(pair, total, best): how many documents link an id pair, and whether no other pair of its A id is linked by more."""
    counts = (blocks.select(F.explode(F.arrays_zip("pairs", "docs")).alias("x")).groupBy(F.col("x.pairs").alias("pair"))
              .agg(F.sum("x.docs").alias("total")))
    of_a = Window.partitionBy(F.shiftright("pair", PAIR_SHIFT))  # as many rows as B has ids, at most
    return counts.withColumn("best", F.col("total") == F.max("total").over(of_a))


def align_tokenizers(docs: DataFrame, file_a: str | None = None, file_b: str | None = None) -> DataFrame:
    """Per document: tokens of A and B, groups, links, those that are their A id's most common ones, and the links' counts added up."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    blocks = stored(aligned_blocks(docs, file_a or os.path.join(folder, "byte_bpe_50k.json"), file_b or os.path.join(folder, "piece_bpe_32k.model")))
    own = blocks.select("block", F.explode("pairs").alias("pair"))
    totals = own.join(pair_counts(blocks), "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "total", "best")).alias("totals"))
    return blocks.drop("docs").join(totals, "block", "left").mapInArrow(_sum_links, from_arrow_schema(ALIGNED))
