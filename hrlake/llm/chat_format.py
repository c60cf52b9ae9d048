r"""Chat formatting with a grammar that can be read back exactly.

A conversation becomes ``### role: text</turn>`` turns, one after the other.
The grammar is deterministic: ``### `` opens a turn, the first bare ``:`` ends
the role, and a bare ``</turn>`` ends the text. A control string inside a role
or text is written behind an odd number of backslashes: a run of *n* backslashes
in front of it becomes *2n + 1*, and a run of *n* at the very end becomes *2n*.

Each turn is first written as it is and parsed again. Only where the recovered
turn differs from the source is the conflicting content escaped, and the result
is parsed once more, so that what is returned always reads back identically.

Defined results: a null role or text reads back as empty; turns are ordered by
turn, role and text, so repeated rows stay and ties are stable; an empty table
gives no rows; columns other than conv_id, turn, role and text are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

OPEN, ROLE_END, CLOSE = "### ", ":", "</turn>"
TRAINED_ROLE = "assistant"
#: A conversation longer than this many characters is returned in several pieces, cut between turns.
PIECE_CHARS = 4_000_000

_TEXT_CONTROL = re.compile(r"(\\*)(### |</turn>)")
_ROLE_CONTROL = re.compile(r"(\\*)(### |</turn>|:)")
_LAST = re.compile(r"\\+\Z")

FORMATTED = pa.schema([("conv_id", pa.int64()), ("piece", pa.int32()), ("n_turns", pa.int32()), ("formatted", pa.string()),
                       ("loss_start", pa.list_(pa.int32())), ("loss_end", pa.list_(pa.int32()))])
DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str, control: re.Pattern = _TEXT_CONTROL) -> str:
    text = _LAST.sub(lambda m: m[0] * 2, text)
    return control.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str, control: re.Pattern = _TEXT_CONTROL) -> str:
    text = control.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)
    return _LAST.sub(lambda m: m[0][: len(m[0]) // 2], text)


def _field(s: str, at: int, control: re.Pattern, end: str) -> tuple[int, int]:
    """Where the field that starts at ``at`` stops, and where the control string after it stops."""
    for m in control.finditer(s, at):
        if len(m[1]) % 2 == 0:
            if m[2] != end:
                break
            return m.start(2), m.end()
    raise ValueError("not in the grammar")


def parse(s: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, start and end of the escaped text) of each turn; ValueError outside the grammar."""
    at = 0
    while at < len(s):
        if not s.startswith(OPEN, at):
            raise ValueError("not in the grammar")
        role_end, text_at = _field(s, role_at := at + len(OPEN), _ROLE_CONTROL, ROLE_END)
        text_end, at = _field(s, text_at + 1, _TEXT_CONTROL, CLOSE)
        yield unescape(s[role_at:role_end], _ROLE_CONTROL), unescape(s[text_at + 1 : text_end]), text_at + 1, text_end
        at += 1


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn's formatted text and where its escaped text lies in it."""
    for r, t in ((role, text), (escape(role, _ROLE_CONTROL), escape(text))):
        start = len(OPEN) + len(r) + 2
        turn = f"{OPEN}{r}{ROLE_END} {t}{CLOSE}\n"
        try:
            if [x[:2] for x in parse(turn)] == [(role, text)]:
                return turn, start, start + len(t)
        except ValueError:
            pass
    raise AssertionError("an escaped turn must read back")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, piece, turns, size, starts, ends = None, 0, [], 0, [], []

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv_id": conv, "piece": piece, "n_turns": len(turns), "formatted": "".join(turns),
                                            "loss_start": starts, "loss_end": ends}], FORMATTED)

    for batch in batches:
        for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and (key != conv or size > PIECE_CHARS):
                yield flush()
                piece = piece + 1 if key == conv else 0
                turns, size, starts, ends = [], 0, [], []
            conv = key
            turn, start, end = render_turn(role or "", text or "")
            if role == TRAINED_ROLE:
                starts.append(size + start)
                ends.append(size + end)
            turns.append(turn)
            size += len(turn)
    if turns:
        yield flush()


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation (more for very long ones, numbered by ``piece``).

    ``loss_start`` and ``loss_end`` mark the assistant's texts in ``formatted``.
    One shuffle brings a conversation's turns together in order; a task streams
    them and holds one piece at a time, so no conversation is too long for it.
    """
    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(_format, from_arrow_schema(FORMATTED))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state = None

    def row() -> pa.RecordBatch:
        conv, n, source, chars, loss, formatted = state
        return pa.RecordBatch.from_pylist([{"conv_id": conv, "n_turns": n, "turns_sha256": source.hexdigest(), "loss_chars": chars,
                                            "loss_sha256": loss.hexdigest(), "formatted_chars": formatted}], DIGEST)

    for batch in batches:
        for piece in batch.to_pylist():
            if piece["piece"] == 0:
                if state:
                    yield row()
                state = [piece["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            text = piece["formatted"]
            for role, said, _, _ in parse(text):
                state[1] += 1
                state[2].update(f"{role}\n{said}\n".encode())
            for start, end in zip(piece["loss_start"], piece["loss_end"]):
                said = unescape(text[start:end])
                state[3] += len(said)
                state[4].update(said.encode())
            state[5] += len(text)
    if state:
        yield row()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read the output back and return digests of what it holds.

    A conversation's digest is sequential by nature, so one task reads all of
    its pieces, one after the other.
    """
    return format_conversations(turns).mapInArrow(_digest, from_arrow_schema(DIGEST))
