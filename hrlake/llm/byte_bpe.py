"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Instead of a regular expression, a small state machine splits the texts. Each
character is mapped to a class (letter, digit, other sign, kinds of white space
and contractions, found by looking one or two characters ahead). A class is a
function from state to state, and such functions compose associatively: blocks
of characters are composed side by side, the block functions are scanned to get
each block's entry state, and a second pass marks where a new piece begins. The
pieces then go through a cache in front of the pair merging.

Defined results: a null text encodes like an empty one, to no ids; decoding the
ids gives the text's UTF-8 bytes exactly.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

from hrlake.llm.common import code_points, map_blocks, texts_of

#: Pieces that a Python worker keeps the ids of before it starts a new cache.
CACHE_PIECES = 600_000
#: Characters composed one after the other in each block of the scan.
SCAN_STEPS = 256

# Character classes.
OTHER, LETTER, DIGIT, SPACE_RUN, LAST_SPACE, LAST_BLANK, SHORT_CONTRACTION, LONG_CONTRACTION, TEXT_END = range(9)
# States: what the piece that holds the last character is made of.
DONE, IN_LETTERS, IN_DIGITS, IN_OTHER, IN_SPACES, LEADING_SPACE, ONE_MORE, TWO_MORE = range(8)

#: No letters or digits are assigned from this code point on.
ASSIGNED_END = 0x40000
#: White space beyond the ASCII characters 9 to 13 and 32.
WIDE_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """The next state and whether a new piece begins, by (state, class)."""
    to, new = np.zeros((8, 9), np.uint8), np.ones((8, 9), bool)
    to[:, [OTHER, LETTER, DIGIT, SPACE_RUN, LAST_SPACE, LAST_BLANK, SHORT_CONTRACTION, LONG_CONTRACTION, TEXT_END]] = [
        IN_OTHER, IN_LETTERS, IN_DIGITS, IN_SPACES, LEADING_SPACE, DONE, ONE_MORE, TWO_MORE, DONE]
    for state, kind in ((IN_LETTERS, LETTER), (IN_DIGITS, DIGIT), (IN_OTHER, OTHER), (IN_SPACES, SPACE_RUN),
                        (LEADING_SPACE, LETTER), (LEADING_SPACE, DIGIT), (LEADING_SPACE, OTHER)):
        new[state, kind] = False
    for state in (IN_OTHER, LEADING_SPACE):  # there an apostrophe goes on with the piece
        for kind in (SHORT_CONTRACTION, LONG_CONTRACTION):
            to[state, kind], new[state, kind] = IN_OTHER, False
    to[TWO_MORE, LETTER], new[TWO_MORE, LETTER] = ONE_MORE, False
    to[ONE_MORE, LETTER], new[ONE_MORE, LETTER] = DONE, False
    return to, new


NEXT_STATE, NEW_PIECE = _machine()


def _by_byte(values: np.ndarray) -> bytes:
    """A table of values by 16 * state + class, padded to all bytes."""
    table = np.zeros((16, 16), np.uint8)
    table[:8, :9] = values
    return table.tobytes()


#: The next state, times 16, and whether a new piece begins.
STEP, BEGINS = _by_byte(NEXT_STATE * 16), _by_byte(NEW_PIECE)


def _look_up(table: bytes, places: np.ndarray) -> np.ndarray:
    """``table[places]`` for places that are bytes, which translating does faster than indexing."""
    return np.frombuffer(places.tobytes().translate(table), np.uint8).reshape(places.shape)


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of each code point, before looking ahead.

    The libraries know newer characters than Python, so they are asked about those
    that Python has no category for, each after a letter and after a digit: what
    stays in one piece with it is of its class.
    """
    names = [unicodedata.category(chr(i)) for i in range(ASSIGNED_END)]
    kinds = np.full(0x110000, OTHER, np.uint8)
    kinds[:ASSIGNED_END] = [{"L": LETTER, "N": DIGIT}.get(x[0], OTHER) for x in names]
    unknown = np.array([i for i, x in enumerate(names) if x == "Cn"], np.uint32)
    # Bytes are tokens, and so is a letter or digit with the first byte of what follows it in its piece.
    ranks = {bytes([i]): i for i in range(256)} | {bytes([lead, i]): 256 * lead + i for lead in b"a1" for i in range(128, 256)}
    library = tiktoken.Encoding("classes", pat_str=r"\p{L}+|\p{N}+|[^\p{L}\p{N}]+", mergeable_ranks=ranks, special_tokens={})
    for lead, kind in ((ord("a"), LETTER), (ord("1"), DIGIT)):
        lines = np.stack([np.full_like(unknown, lead), unknown, np.full_like(unknown, ord("\n"))], 1)
        ids = np.array(library.encode_ordinary(lines.tobytes().decode("utf-32-le")))
        kinds[unknown[ids[(ids == lead) | (ids >= 256)] >= 256]] = kind
    kinds[[*range(9, 14), 32, *WIDE_SPACES]] = SPACE_RUN
    return kinds


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces begin, for texts that are each followed by one closing zero (which begins a piece too)."""
    kinds = _classes()[points]
    ends = np.append(text_starts[1:], len(points)) - 1
    kinds[ends] = TEXT_END
    after = np.append(kinds[1:], TEXT_END)
    last = (kinds == SPACE_RUN) & (after != SPACE_RUN) & (after != TEXT_END)
    kinds[last] = np.where(points[last] == 32, LAST_SPACE, LAST_BLANK)
    for i in np.flatnonzero(points == ord("'")):
        ahead = points[i + 1 : i + 3].tolist()
        if ahead and ahead[0] in (115, 116, 109, 100):  # s, t, m, d
            kinds[i] = SHORT_CONTRACTION
        elif tuple(ahead) in ((114, 101), (118, 101), (108, 108)):  # re, ve, ll
            kinds[i] = LONG_CONTRACTION

    n, width = len(kinds), -(-len(kinds) // SCAN_STEPS)
    steps = np.full(width * SCAN_STEPS, TEXT_END, np.uint8)
    steps[:n] = kinds
    steps = np.ascontiguousarray(steps.reshape(width, SCAN_STEPS).T)
    # The function of each block, as the end state (times 16) for every entry state.
    block = np.repeat(np.arange(0, 128, 16, dtype=np.uint8)[:, None], width, 1)
    for column in steps:
        block = _look_up(STEP, block | column)
    # Prefix scan: afterwards a column composes all blocks up to its own.
    block = block // 16
    span = 1
    while span < width:
        block[:, span:] = np.take_along_axis(block[:, span:], block[:, :-span].astype(np.intp), 0)
        span *= 2
    state = np.append(np.uint8(DONE), block[DONE, :-1] * 16)
    marks = np.empty((SCAN_STEPS, width), bool)
    for i, column in enumerate(steps):
        state = state | column
        marks[i] = _look_up(BEGINS, state)
        state = _look_up(STEP, state)
    return np.flatnonzero(marks.T.reshape(-1)[:n])


def cut(texts: list[str], starts: np.ndarray, in_text: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The distinct pieces of texts that are each followed by one closing zero, and the number of each piece in a row.

    Pieces begin at the characters ``starts`` (the first at 0) and count where ``in_text`` says so.
    """
    data = np.frombuffer(("\0".join(texts) + "\0").encode(), np.uint8)
    first_bytes = np.flatnonzero((data & 0xC0) != 0x80)
    offsets = np.append(first_bytes[starts], len(data))
    # Most pieces recur, so few of them become strings of their own.
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data), pa.py_buffer(np.packbits(in_text, bitorder="little")))
    pieces = pieces.dictionary_encode()
    return pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.drop_null().to_numpy()


def _runs(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ids that begin at ``starts``, in a row."""
    before = np.cumsum(sizes) - sizes
    return ids[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def _put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """The array with ``values`` from place ``at`` on, where its content ends. It doubles when it is full, so adding is cheap."""
    if at + len(values) > len(array):
        longer = np.empty(2 * (at + len(values)), array.dtype)
        longer[:at] = array[:at]  # what lies beyond takes no memory until it is written
        array = longer
    array[at : at + len(values)] = values
    return array


class PieceCache:
    """Ids of text pieces, each computed once until the cache is full.

    ``encode`` gets distinct pieces and returns all their ids in a row and how many each piece has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = CACHE_PIECES):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = defaultdict(count().__next__)  # a new piece gets the next number
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def look_up(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each piece has."""
        if len(self.number) > self.limit:
            self.clear()
        known = len(self.number)
        numbers = np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces))
        if missing := list(islice(reversed(self.number), len(self.number) - known)):
            ids, sizes = self.encode(missing[::-1])
            end = int(self.starts[known])
            self.starts = _put(self.starts, known + 1, end + np.cumsum(sizes))
            self.ids = _put(self.ids, end, ids)
        starts = self.starts[numbers]
        sizes = self.starts[numbers + 1] - starts
        return _runs(self.ids, starts, sizes), sizes


def encode_texts(texts: list[str], cache: PieceCache, find_starts: Callable[[np.ndarray, np.ndarray], np.ndarray] = piece_starts) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts into pieces and look their ids up: the ids of all texts in a row, and how many each text has."""
    points, text_starts = code_points(texts)
    starts = find_starts(points, text_starts)
    in_text = np.ones(len(points), bool)
    in_text[np.append(text_starts[1:], len(points)) - 1] = False  # the closing zeros
    in_text = in_text[starts]
    pieces, numbers = cut(texts, starts, in_text)
    ids, sizes = cache.look_up(pieces)
    first, sizes = (np.cumsum(sizes) - sizes)[numbers], sizes[numbers]
    so_far = np.zeros(len(starts), np.int64)
    so_far[in_text] = sizes
    # A closing zero has no ids, and the sum at it goes up to the end of its text.
    return _runs(ids, first, sizes), np.diff(np.cumsum(so_far)[~in_text], prepend=0)


class ByteBpe:
    """Encoder and decoder for a file of base64 tokens and their ranks."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        # The pattern takes all it gets as one piece: the library only merges pairs here.
        merging = tiktoken.Encoding("pieces", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={})

        def merge(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = [merging.encode_ordinary(x) for x in pieces]
            return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

        self.cache = PieceCache(merge)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        return encode_texts(texts, self.cache)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def byte_ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends in its text's bytes, so that any part can be decoded by itself."""
        return np.cumsum(np.fromiter((len(self.tokens[i]) for i in ids.tolist()), np.int32, len(ids)), dtype=np.int32)


@lru_cache(2)
def encoder(ranks_file: str) -> ByteBpe:
    return ByteBpe(ranks_file)


def ranks_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("byte_ends", pa.list_(pa.int32()))])
DIGEST = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def encode_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Ids of each document's whole text, with the byte offset at which each token ends."""
    path = ranks_file or ranks_path()

    def block(batch: pa.RecordBatch) -> dict:
        bpe = encoder(path)
        ids, sizes = bpe.encode(texts_of(batch))
        by_text = np.split(ids, np.cumsum(sizes)[:-1])
        return {"doc_id": batch.column("doc_id"), "ids": by_text, "byte_ends": [bpe.byte_ends(x) for x in by_text]}

    return map_blocks(_inputs(docs), block, ENCODED)


def token_digests(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Encode each document and decode the ids again; returns digests of the ids and of the decoded bytes."""
    path = ranks_file or ranks_path()

    def block(batch: pa.RecordBatch) -> dict:
        bpe = encoder(path)
        ids, sizes = bpe.encode(texts_of(batch))
        ids, at, written, decoded = ids.tolist(), 0, [], []
        for n in sizes.tolist():
            own = ids[at : at + n]
            at += n
            written.append(hashlib.sha256(",".join(map(str, own)).encode()).hexdigest())
            decoded.append(hashlib.sha256(bpe.decode(own)).hexdigest())
        return {"doc_id": batch.column("doc_id"), "n_tokens": sizes, "ids_sha256": written, "decoded_sha256": decoded}

    return map_blocks(_inputs(docs), block, DIGEST)
