"""Token ids in grammar-compressed shards (Re-Pair), with access to any part.

The documents are encoded in order of their ids and cut into shards. In each
shard, frequent pairs of neighbouring symbols are replaced by new symbols, round
after round; a rule says which pair a symbol stands for, and its expansion length
is kept, so that a reader finds any position without expanding what lies before.

A shard is one row of a Parquet table: the ids of its documents and their number
of tokens, the compressed symbols, and the rules. The rows are written by Spark,
so a repeated task replaces its own output only.

Defined results: each document ends with END_ID; a null or empty text has nothing
else; an empty table gives an empty one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hrlake.llm.byte_bpe import PieceCache, encode_texts
from hrlake.llm.common import text_slices, texts_of
from hrlake.llm.words import FACTOR

END_ID = 2
#: Ids in a shard; a longer document makes a longer one.
SHARD_IDS = 1 << 19
#: Pieces that a Python worker keeps the ids of, at about 150 bytes each.
CACHED_PIECES = 1_200_000
#: New symbols in a replacement round, and how often a pair must occur to be worth a rule.
ROUND_RULES, MIN_COUNT = 4000, 12
SLOT_BITS = 17

SHARD = pa.schema([("part", pa.int64()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())),
                   ("first_rule", pa.int64()), ("symbols", pa.binary()), ("rules", pa.binary()), ("lengths", pa.binary())])
READ_BACK = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def _slot(pairs: np.ndarray) -> np.ndarray:
    """A hash of SLOT_BITS bits for each pair."""
    bits = 8 * pairs.itemsize
    return ((pairs * pairs.dtype.type(FACTOR >> (64 - bits) | 1)) >> pairs.dtype.type(bits - SLOT_BITS)).astype(np.int64)


def _pairs(symbols: np.ndarray, at: np.ndarray, n_symbols: int) -> tuple[np.ndarray, int]:
    """The symbols at and after each place in one number, and by how many bits the first is shifted. Short numbers are sorted faster."""
    kind, shift = (np.uint32, 16) if n_symbols <= 1 << 16 else (np.uint64, 32)
    return (symbols[at].astype(kind) << kind(shift)) | symbols[at + 1].astype(kind), shift


class Grammar(NamedTuple):
    """Symbols, rules (a pair per row) and the rules' expansion lengths; symbols from ``first_rule`` on are rules."""
    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    first_rule: int


def compress(ids: np.ndarray) -> Grammar:
    """A grammar for the ids. Rules are numbered on from the largest id, so that symbols take few bits.

    A round replaces many pairs at once. They are taken by frequency, as long as
    no symbol ends one pair and begins another, so that occurrences never overlap
    except in runs of one symbol, where every other one counts. Rounds go on until
    no pair is frequent enough. A pair that isn't can't become so later, as only
    pairs with a new symbol are added; a round looks at the other places only.
    """
    symbols, rules, first_rule = ids.astype(np.int32), np.empty((0, 2), np.int64), int(ids.max(initial=0)) + 1
    sizes = np.ones(first_rule, np.int64)  # ids that each symbol stands for
    open_places = np.ones(len(symbols), bool)  # where a frequent pair may begin
    while True:
        open_places[-1:] = False
        places = np.flatnonzero(open_places)
        pairs, shift = _pairs(symbols, places, first_rule + len(rules))
        # A pair is no more frequent than all pairs of its hash slot together, which are quickly counted.
        slots = _slot(pairs)
        frequent = np.flatnonzero((np.bincount(slots, minlength=1 << SLOT_BITS) >= MIN_COUNT)[slots])
        places, pairs, slots = places[frequent], pairs[frequent], slots[frequent]
        found, counts = np.unique(pairs, return_counts=True)
        found, counts = found[counts >= MIN_COUNT], counts[counts >= MIN_COUNT]
        found = found[np.argsort(-counts, kind="stable")[: 4 * ROUND_RULES]]
        first: set[int] = set()
        second: set[int] = set()
        chosen = []
        for pair, a, b in zip(found.tolist(), (found >> shift).tolist(), (found & ((1 << shift) - 1)).tolist()):
            if a not in second and b not in first and (a != b or a not in first):
                first.add(a)
                second.add(b)
                chosen.append(pair)
                if len(chosen) == ROUND_RULES:
                    break
        if not chosen:
            break
        keys = np.sort(np.array(chosen, pairs.dtype))
        # A small table finds most pairs' rules; where two rules share a slot, a search does.
        slot_rule = np.full(1 << SLOT_BITS, -1, np.int32)
        slot_rule[_slot(keys)] = np.arange(len(keys))
        place = slot_rule[slots]
        at = np.flatnonzero(place >= 0)
        place, wanted = place[at], pairs[at]
        other = np.flatnonzero(keys[place] != wanted)
        place[other] = np.minimum(np.searchsorted(keys, wanted[other]), len(keys) - 1)
        same = np.flatnonzero(keys[place] == wanted)
        at, place = places[at[same]], place[same]
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        apart = (np.arange(len(at)) - run_start) % 2 == 0
        at, place = at[apart], place[apart]
        symbols[at] = first_rule + len(rules) + place
        open_places[:] = False
        open_places[places] = open_places[at] = open_places[np.maximum(at - 1, 0)] = True
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        left = np.flatnonzero(left)
        symbols, open_places = symbols[left], open_places[left]
        new = np.stack([keys >> shift, keys & ((1 << shift) - 1)], 1).astype(np.int64)
        rules, sizes = np.concatenate([rules, new]), np.concatenate([sizes, sizes[new].sum(1)])
    return Grammar(symbols.astype(np.int64), rules, sizes[first_rule:], first_rule)


def _stored_type(first_rule: int, rules: int) -> str:
    """Symbols take 16 bits where all of a shard's fit."""
    return "<u2" if first_rule + rules <= 1 << 16 else "<u4"


def _expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that the symbols stand for, in a row."""
    while (nested := symbols >= first_rule).any():
        width = 1 + nested
        at = np.cumsum(width) - width
        wider = np.empty(int(width.sum()), np.int64)
        wider[at] = np.where(nested, rules[np.where(nested, symbols - first_rule, 0), 0], symbols)
        wider[at[nested] + 1] = rules[symbols[nested] - first_rule, 1]
        symbols = wider
    return symbols


def read_ids(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``; only rules that reach into this part are expanded, each once."""
    symbols, rules, lengths, first_rule = grammar
    is_rule = symbols >= first_rule
    sizes = np.ones(len(symbols), np.int64)
    sizes[is_rule] = lengths[symbols[is_rule] - first_rule]
    ends = np.cumsum(sizes)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    lo, hi = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = start - int(ends[lo - 1] if lo else 0)
    part, sizes, is_rule = symbols[lo:hi], sizes[lo:hi], is_rule[lo:hi]
    used = np.zeros(len(rules), bool)
    used[part[is_rule] - first_rule] = True
    # The part itself, for its plain ids, and after it the expansions of its rules.
    source = np.concatenate([part, _expand(np.flatnonzero(used) + first_rule, rules, first_rule)])
    places = np.arange(len(part))
    places[is_rule] = (len(part) + np.cumsum(lengths * used) - lengths)[part[is_rule] - first_rule]
    ids = source[np.repeat(places - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))]
    return ids[skipped : skipped + stop - start]


@lru_cache(2)
def piece_cache(tokenizer_file: str) -> PieceCache:
    """Piece ids by a file of the tokenizers library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)  # it gets pieces already

    # A character of a token stands for a byte, so its length tells where it ends in the pieces' bytes.
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The faster call leaves out each token's place in the text.
        found = tokenizer.encode_batch_fast([pieces], is_pretokenized=True, add_special_tokens=False)[0]
        ids = np.array(found.ids, np.int32)
        piece_ends = np.cumsum(np.fromiter(map(len, map(str.encode, pieces)), np.int64, len(pieces)))
        return ids, np.diff(np.searchsorted(np.cumsum(token_bytes[ids]), piece_ends, "right"), prepend=0)

    return PieceCache(encode, CACHED_PIECES)


def write_shards(docs: DataFrame, path: str, tokenizer_file: str | None = None) -> None:
    """Encode the documents in order of doc_id and write their shards to ``path``."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        ids, doc_ids, sizes = [], [], []

        def shard() -> pa.RecordBatch:
            symbols, rules, lengths, first_rule = compress(np.concatenate(ids))
            kind = _stored_type(first_rule, len(rules))
            row = {"part": part, "start_in_part": start, "n_ids": sum(sizes), "doc_ids": doc_ids, "doc_sizes": sizes,
                   "first_rule": first_rule, "symbols": symbols.astype(kind).tobytes(), "rules": rules.astype(kind).tobytes(), "lengths": lengths.astype("<u4").tobytes()}
            return pa.RecordBatch.from_pylist([row], SHARD)

        for batch in batches:
            for block in text_slices(batch):
                found, counts = encode_texts(texts_of(block), piece_cache(tokenizer_file))
                ids.append(np.insert(found, np.cumsum(counts), END_ID))
                doc_ids += block.column("doc_id").to_pylist()
                sizes += (counts + 1).tolist()
                if sum(map(len, ids)) >= SHARD_IDS:
                    yield shard()
                    start += sum(sizes)
                    ids, doc_ids, sizes = [], [], []
        if ids:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, from_arrow_schema(SHARD)).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: where its ids start among all ids, how many there are, and their CRC-32."""
    stored = spark.read.schema(from_arrow_schema(SHARD)).parquet(path)
    # One row per writing task is enough to know how many ids lie before each task's own.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
                kind = _stored_type(row["first_rule"], len(lengths))
                symbols, rules = (np.frombuffer(row[x], kind).astype(np.int64) for x in ("symbols", "rules"))
                ids = read_ids(Grammar(symbols, rules.reshape(-1, 2), lengths, row["first_rule"])).astype("<u4")
                ends = np.cumsum(row["doc_sizes"])
                starts = ends - row["doc_sizes"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start_in_part"] + row["before"]),
                                                  pa.array(row["doc_sizes"], pa.int64()), pa.array(sums, pa.int64())], schema=READ_BACK)

    return stored.join(F.broadcast(parts), "part").mapInArrow(documents, from_arrow_schema(READ_BACK))
