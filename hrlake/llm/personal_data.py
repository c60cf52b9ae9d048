r"""Personal data in texts: exact patterns, and a linear-chain CRF for what they miss.

E-mail and IP addresses, card and phone numbers follow fixed patterns with their
own checks. A conditional random field over all words of a text adds secrets,
national ids, bank accounts and phone numbers in local notation, with or without
digits. What a word adds to the scores of itself and its neighbours is worked out
once per distinct word, and the texts of a block are decoded together in numpy.

Defined results: positions count code points, end exclusive; a null or empty
text has no spans; a span of the model is dropped if those of the patterns cover
all of it, and otherwise kept whole; repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hrlake.llm.common import map_blocks, text_slices, texts_of
from hrlake.llm.pii_examples import labelled_lines

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by kind in the order of PATTERN_KINDS, then by start.

    Candidates are the leftmost non-overlapping matches of each pattern; one
    that fails its check is dropped, and the search goes on behind it.
    """
    found: list[Span] = []
    at = text.find("@")
    last = 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _MAIL_NAME:
            start -= 1
        if start < at and (host := _MAIL_HOST.match(text, at)):
            found.append(("email", start, host.end()))
            last = host.end()
        at = text.find("@", max(at + 1, last))
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x := part.lstrip("0")) < 4 and int(x or 0) < 256 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 13 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


# --- the model -----------------------------------------------------------------------------------------------------------

EDGE = re.compile(r"^[^\w(+]+|[^\w)]+$")
#: Words that a process keeps scored; when there are more, it starts afresh.
KEPT_WORDS = 300_000

_FORM = str.maketrans({c: "9" if c.isdigit() else "a" if c.islower() else "A" for c in map(chr, range(128)) if c.isalnum()} | {c: "é" for c in map(chr, range(128, 0x250)) if c.isalpha()})
_PART = re.compile(r"[\W_]")
_LONG_RUN = re.compile(r"(.)\1+")
_SPACED = re.compile(r"\S+")

#: Features by what they describe: the word itself, the one after it, the one before it, and the one behind a lone sign such as "=".
Features = tuple[tuple[str, ...], tuple[str, ...], tuple[str, ...], tuple[str, ...]]


def word_features(word: str) -> Features:
    """What a word says about itself and about its neighbours; "" stands for either end of a text."""
    if not word:
        return ("end",), ("before=",), ("after=",), ()
    name, assigned, value = word.rpartition("=")
    core = _inner(value)
    form = core.translate(_FORM)
    own = _shape(form, word[-1] in "\"'", assigned)
    if assigned:
        own = (*own, "name=" + _last_part(name.lower()))
    if len(core) >= 16:
        own = (*own, "start=" + core[:4])
    whole = (_inner(word) if assigned else core).lower()
    sign, name = "" if word[-1].isalnum() else word[-1], _last_part(whole)
    after, before = ("before=" + whole, "sign=" + sign, f"lead={name}{sign}"), ("after=" + whole[:12],)
    if len(form) <= 5 and "9" in form:
        after, before = (*after, "form before=" + form), (*before, "form after=" + form)
    return own, after, before, ("named=" + name,) if whole else ()


@lru_cache(100_000)
def _shape(form: str, quoted: bool, assigned: str) -> tuple[str, ...]:
    """Features of a word's form, length and mix of characters."""
    size, digits, capitals = len(form), form.count("9"), form.count("A")
    letters = form.count("a") + capitals
    mix = f"{capitals > 0:d}{letters > capitals:d}{digits > 0:d}{size > digits + letters:d}"
    short = form if size <= 14 and not ("a" in form and digits) else _LONG_RUN.sub(r"\1", form)[:6]
    return (f"form={short}", f"mix={mix}", f"mix={mix} length={min(size // 4, 9)}", f"share={10 * digits // max(1, size)} {min(size // 8, 4)}",
            f"quoted={quoted} {mix}", f"assigned={assigned} {mix}", f"bends={10 * form.count('aA') // max(1, size)} {min(size // 8, 4)}")


def _inner(word: str) -> str:
    """The word without signs at its ends."""
    return word if word.isalnum() else EDGE.sub("", word)


def _last_part(name: str) -> str:
    """``key`` of ``my_api_key``."""
    return name if name.isalnum() else _PART.split(_inner(name))[-1]


class ChainModel:
    """A linear-chain CRF: label scores by feature, and by pair of neighbouring labels.

    A text is the chain of all its words, with "" at both ends.
    """

    def __init__(self, kinds: Iterable[str]):
        self.labels = ["", *kinds]
        self.known: dict[str, int] = {}
        self.emit = np.zeros((1, len(self.labels)))
        self.move = np.zeros((len(self.labels), len(self.labels)))

    def fit(self, texts: list[list[str]], labels: list[list[int]], steps: int = 150, decay: float = 1e-3) -> ChainModel:
        """Maximise the regularised likelihood of the labels of each text's words by scaled gradient steps (forward-backward)."""
        rows: list[list[int]] = []
        for words in texts:
            parts = [word_features(w) for w in words]
            for t in range(len(words)):
                own = [*parts[t][0], *(parts[t - 1][1] if t else ()), *(parts[t + 1][2] if t + 1 < len(words) else ())]
                if t > 1 and words[t - 1] and not parts[t - 1][3]:
                    own += parts[t - 2][3]
                rows.append([self.known.setdefault(x, len(self.known) + 1) for x in own])
        features = _rectangle(rows)
        self.emit = np.zeros((len(self.known) + 1, len(self.labels)))
        truth = np.array([x for own in labels for x in own])
        width, k = max(map(len, texts)), len(self.labels)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        inside = np.arange(width) < sizes[:, None]
        pairs = np.zeros((k, k))
        for own in labels:
            np.add.at(pairs, (own[:-1], own[1:]), 1)
        squares = [np.full_like(self.emit, 1e-8), np.full_like(self.move, 1e-8)]
        for _ in range(steps):
            scores = np.zeros((len(texts), width, k))
            scores[inside] = self.emit[features].sum(1)
            forward, backward = [scores[:, 0]], [np.zeros((len(texts), k))]
            for t in range(1, width):
                forward.append(np.where(inside[:, t, None], _log_sum(forward[-1][:, :, None] + self.move, 1) + scores[:, t], forward[-1]))
            for t in range(width - 1, 0, -1):
                later = self.move + (scores[:, t] + backward[-1])[:, None, :]
                backward.append(np.where(inside[:, t, None], _log_sum(later, 2), backward[-1]))
            backward.reverse()
            total = _log_sum(forward[-1], 1)
            chance = np.exp(np.stack(forward, 1) + np.stack(backward, 1) - total[:, None, None])[inside]
            wrong = np.eye(k)[truth] - chance
            emit = np.stack([np.bincount(features.ravel(), np.repeat(column, features.shape[1]), len(self.emit)) for column in wrong.T], 1)
            emit -= decay * len(texts) * self.emit
            emit[0] = 0
            move = pairs - decay * len(texts) * self.move
            for t in range(1, width):
                joint = forward[t - 1][:, :, None] + self.move + (scores[:, t] + backward[t])[:, None, :] - total[:, None, None]
                move -= np.exp(joint[inside[:, t]]).sum(0)
            for weights, gradient, seen in zip((self.emit, self.move), (emit, move), squares):
                seen += gradient**2
                weights += 0.5 * gradient / np.sqrt(seen)
        return self

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best labels of a chain of words that begins and ends with "", given their label scores.

        A word whose lead for "no personal data" is more than its neighbours could
        make up for has that label in the best chain, and so its neighbours have
        less to add. Only what lies between such words is left to Viterbi, stretches
        of like length together; the result is the same as for the whole chain.
        """
        behind = scores[:, 1:] - scores[:, :1]
        from_any, to_any = (self.move - self.move[:, :1]).max(0)[1:], (self.move - self.move[:1]).max(1)[1:]
        from_none, to_none = self.move[0, 1:] - self.move[0, 0], self.move[1:, 0] - self.move[0, 0]
        unsure = (behind + (from_any + to_any) >= 0).any(1)
        unsure[[0, -1]] = False
        for _ in range(4):
            at = np.flatnonzero(unsure)
            most = np.where(unsure[at - 1, None], from_any, from_none) + np.where(unsure[at + 1, None], to_any, to_none)
            unsure[at] = (behind[at] + most >= 0).any(1)
        scores = np.where(unsure[:, None] | (np.arange(len(self.labels)) == 0), scores, -1e9)
        labels = np.zeros(len(scores), np.int64)
        # Each stretch has a sure word at either end, for the moves from and to it.
        near = unsure.copy()
        near[1:] |= unsure[:-1]
        near[:-1] |= unsure[1:]
        steps = np.diff(near.astype(np.int8), prepend=0, append=0)
        starts, stops = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
        order = np.argsort(stops - starts, kind="stable")
        while len(order):
            width = int(stops[order[-1]] - starts[order[-1]])
            part, order = order[-max(1, 50_000 // width) :], order[: -max(1, 50_000 // width)]
            sizes = stops[part] - starts[part]
            places = np.minimum(starts[part, None] + np.arange(width), len(scores) - 1)
            best, back = scores[places[:, 0]], []
            for t in range(1, width):
                moved = best[:, :, None] + self.move
                back.append(moved.argmax(1))
                best = np.where((t < sizes)[:, None], moved.max(1) + scores[places[:, t]], best)
            label = best.argmax(1)
            for t in range(width - 1, -1, -1):
                inside = t < sizes
                labels[places[inside, t]] = label[inside]
                if t:
                    label = np.where(inside, back[t - 1][np.arange(len(part)), label], label)
        return labels


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _rectangle(rows: list[list[int]]) -> np.ndarray:
    """The rows filled up with zeros."""
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    out = np.zeros((len(rows), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = [x for row in rows for x in row]
    return out


class WordScores(dict):
    """Numbers words as they are looked up, and keeps what each adds to the label scores around it."""

    def __init__(self, model: ChainModel):
        self.model = model
        self.new: list[str] = []
        self.parts = np.empty((4, KEPT_WORDS, len(model.labels)))
        self.signs = np.empty(KEPT_WORDS, bool)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def chain(self, words: list[str]) -> np.ndarray:
        """Label scores of each word in a chain of texts with "" before, between and after them."""
        if len(self) > KEPT_WORDS:
            self.clear()
        ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            known, flat, starts, signs = self.model.known, [], [], []
            for word in self.new:
                features = word_features(word)
                signs.append(word != "" and not features[3])
                for part in features:
                    starts.append(len(flat))
                    flat.append(0)
                    flat += [known[x] for x in part if x in known]
            if len(self) > len(self.signs):
                more = len(self)
                self.parts = np.concatenate([self.parts, np.empty((4, more, len(self.model.labels)))], 1)
                self.signs = np.concatenate([self.signs, np.empty(more, bool)])
            added = slice(len(self) - len(self.new), len(self))
            self.parts[:, added] = np.add.reduceat(self.model.emit[flat], starts).reshape(-1, 4, len(self.model.labels)).swapaxes(0, 1)
            self.signs[added] = signs
            self.new = []
        own, after, before, named = self.parts
        scores = own[ids]
        scores[1:] += after[ids[:-1]]
        scores[:-1] += before[ids[1:]]
        behind = np.flatnonzero(self.signs[ids[1:-1]])
        scores[behind + 2] += named[ids[behind]]
        scores[ids == self[""], 1:] = -1e9
        return scores


def train(lines: list[tuple[str, list[tuple[int, int, str]]]]) -> ChainModel:
    """Fit a model on labelled texts: (text, [(start, end, kind)]) rows."""
    model = ChainModel(sorted({kind for _, spans in lines for _, _, kind in spans}))
    texts, labels = [], []
    for text, spans in lines:
        places = [m.span() for m in _SPACED.finditer(text)]
        texts.append(["", *text.split(), ""])
        labels.append([0, *(next((model.labels.index(kind) for a, b, kind in spans if start < b and a < end), 0) for start, end in places), 0])
    return model.fit(texts, labels)


@lru_cache(1)
def _word_scores(model: ChainModel) -> WordScores:
    return WordScores(model)


def model_spans(model: ChainModel, texts: list[str]) -> list[list[Span]]:
    """The model's spans in each text; neighbouring words of one kind form one span, without signs at its ends."""
    words, firsts = [""], []
    for text in texts:
        firsts.append(len(words))
        words += text.split()
        words.append("")
    labels = model.decode(_word_scores(model).chain(words))
    found: list[list[Span]] = [[] for _ in texts]
    starts = np.flatnonzero((labels > 0) & (np.diff(labels, prepend=0) != 0))
    stops = np.flatnonzero((labels > 0) & (np.diff(labels, append=0) != 0)) + 1
    owners = np.searchsorted(firsts, starts, "right") - 1
    last, places = -1, []
    for i, at, end in zip(owners.tolist(), starts.tolist(), stops.tolist()):
        if i != last:
            last, places = i, [m.span() for m in _SPACED.finditer(texts[i])]
        start, stop = places[at - firsts[i]][0], places[end - 1 - firsts[i]][1]
        start += texts[i][start:stop].rfind("=") + 1 if end == at + 1 else 0
        raw = texts[i][start:stop]
        if core := EDGE.sub("", raw):
            start += raw.find(core)
            found[i].append((model.labels[labels[at]], start, start + len(core)))
    return found


def all_spans(model: ChainModel, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the patterns and those that the model adds."""
    out = []
    for text, added in zip(texts, model_spans(model, texts)):
        base = pattern_spans(text)
        if added and base:
            # Pattern spans that overlap or touch count as one.
            joined: list[list[int]] = []
            for a, b in sorted((a, b) for _, a, b in base):
                if joined and a <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], b)
                else:
                    joined.append([a, b])
            before = np.searchsorted([a for a, _ in joined], [a for _, a, _ in added], "right") - 1
            added = [x for x, k in zip(added, before.tolist()) if k < 0 or joined[k][1] < x[2]]
        out.append((base, sorted(added)))
    return out


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


REPORT = pa.schema([("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in PATTERN_KINDS),
                    ("base_sha256", pa.string()), ("spans", pa.string())])


@lru_cache(1)
def default_model() -> ChainModel:
    return train(labelled_lines())


def _broadcast_model(docs: DataFrame, model: ChainModel | None):
    return docs.sparkSession.sparkContext.broadcast(model or default_model())


def personal_data_report(docs: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """Per document: counts of the patterns' spans, a digest of them, and all spans as ``kind:start:end``."""
    shared = _broadcast_model(docs, model)

    def block(batch: pa.RecordBatch) -> dict:
        found = all_spans(shared.value, texts_of(batch))
        kinds = [[kind for kind, _, _ in base] for base, _ in found]
        return {"doc_id": batch.column("doc_id"), "base_sha256": [hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found],
                "spans": [_written(base + added) for base, added in found]} | {f"n_{kind}": [x.count(kind) for x in kinds] for kind in PATTERN_KINDS}

    return map_blocks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), block, REPORT)


def mask_text(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap are masked as one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_personal_data(docs: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """The documents with personal data masked in ``text``; a null text stays null, other columns are untouched."""
    shared = _broadcast_model(docs, model)

    @F.pandas_udf("string")
    def mask(texts):
        import pandas as pd

        masked: list[str | None] = []
        for part in text_slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])):  # a batch of rows may hold much text
            found = all_spans(shared.value, texts_of(part))
            masked += [None if t is None else mask_text(t, base + added) for t, (base, added) in zip(part.column("text").to_pylist(), found)]
        return pd.Series(masked, dtype=object)

    return docs.withColumn("text", mask("text"))
