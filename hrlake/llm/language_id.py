"""Language identification in two steps: the family first, then the languages within it.

Texts are read as frequencies of hashed character trigrams. Linear classifiers
with hinge loss tell the families apart (one against the rest), and one more for
each pair of languages of a family lets these vote. A linear score of
frequencies is the mean weight of a text's trigrams, so the whole text is scored
by table lookups, whatever its length.

The classifiers are fitted on at most SAMPLE_PER_LANGUAGE documents of each
language, drawn by a hash of the id; everything is predicted.

Defined results: a null text or one without a letter is ``und`` with score 0, and
so is every text if nothing was labelled; with a single language, all texts with
letters get it. Repeated rows are predicted alike.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hrlake.llm.common import code_points, map_blocks, texts_of

UNDETERMINED = "und"
#: Labelled documents of each language that training may use.
SAMPLE_PER_LANGUAGE = 600
FEATURE_BITS = 12
#: Related languages, by ISO 639-1 code; a language that isn't here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "uralic": "et fi hu".split(), "semitic": "am ar he mt".split(), "turkic": "az kk ky tr tt uz".split(),
    "indo-aryan": "bn gu hi mr ne pa ur".split(), "dravidian": "kn ml ta te".split(), "sinitic": "yue zh".split(),
}
SAMPLE = pa.schema([("lang", pa.string()), ("features", pa.binary())])
PREDICTED = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])


@lru_cache(1)
def _letters() -> np.ndarray:
    """Each code point's letter in lower case; 0 for what is no letter."""
    return np.fromiter(((ord(c.lower()) if len(c.lower()) == 1 else i) if unicodedata.category(c := chr(i))[0] == "L" else 0 for i in range(0x110000)), np.uint32, 0x110000)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row, each text's start, and whether it has a letter.

    Signs and spaces count as one kind of gap, and trigrams that begin in a run of gaps as feature 0.
    """
    points, starts = code_points(texts)
    letters = _letters()[points]
    padded = np.concatenate([letters, [0, 0]]).astype(np.uint32)
    hashed = (padded[:-2] * np.uint32(0x9E3779B1)) ^ (padded[1:-1] * np.uint32(0x85EBCA77)) ^ (padded[2:] * np.uint32(0xC2B2AE3D))
    hashed = (hashed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - FEATURE_BITS)
    hashed[(padded[:-2] == 0) & (padded[1:-1] == 0)] = 0
    return hashed, starts, np.add.reduceat(letters != 0, starts, dtype=np.int64) > 0


class LanguageModel:
    """Weights by feature, one column for each family and each pair of related languages."""

    def __init__(self, languages: list[str], features: np.ndarray, labels: np.ndarray):
        self.languages = languages
        family = {x: name for name, members in FAMILIES.items() for x in members}
        self.families = sorted({family.get(x, x) for x in languages})
        self.family_of = np.array([self.families.index(family.get(x, x)) for x in languages])
        self.pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if self.family_of[a] == self.family_of[b]]
        targets = [np.where(self.family_of[labels] == f, 1.0, -1.0) for f in range(len(self.families))]
        targets += [(labels == a) * 1.0 - (labels == b) for a, b in self.pairs]
        self.weights = self._fit(features, np.stack(targets, 1)) if len(labels) else np.zeros((1 << FEATURE_BITS, len(targets)))

    @staticmethod
    def _fit(features: np.ndarray, targets: np.ndarray, decay: float = 1e-4, steps: int = 200) -> np.ndarray:
        """Squared hinge loss with weight decay, minimised by accelerated gradient steps; a target of 0 takes no part."""
        scale = np.sqrt(np.mean(features**2, 0)) + 1e-5
        x = (features / scale / np.sqrt(features.shape[1])).astype(np.float32)
        counted = np.maximum(1, np.abs(targets).sum(0))
        probe = np.ones(x.shape[1], np.float32)
        for _ in range(8):
            probe = x.T @ (x @ (probe / np.linalg.norm(probe)))
        rate = 1 / (2 * np.linalg.norm(probe) / counted + decay)
        w = ahead = np.zeros((x.shape[1], targets.shape[1]), np.float32)
        for t in range(steps):
            slack = np.maximum(0, 1 - targets * (x @ ahead)) * targets
            new = ahead + rate * (2 * x.T @ slack.astype(np.float32) / counted - decay * ahead)
            w, ahead = new, new + t / (t + 3) * (new - w)
        return (w / scale[:, None] / np.sqrt(features.shape[1])).astype(np.float32)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        features, starts, has_letter = trigrams(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        sizes = np.diff(np.append(starts, len(features)))
        margins = np.stack([np.add.reduceat(column[features], starts, dtype=np.float64) for column in self.weights.T], 1) / sizes[:, None]
        by_family = margins[:, : len(self.families)]
        family = by_family.argmax(1)
        votes = np.zeros((len(texts), len(self.languages)))
        for k, (a, b) in enumerate(self.pairs, len(self.families)):
            strength = np.tanh(margins[:, k])  # whole votes decide, the margins break ties
            votes[:, a] += np.sign(strength) + strength / 1000
            votes[:, b] -= np.sign(strength) + strength / 1000
        votes[self.family_of != family[:, None]] = -np.inf
        best = votes.argmax(1)
        # How sure the least certain decision on the way was.
        ranked = np.sort(by_family, 1)
        surest = ranked[:, -1] - ranked[:, -2] if ranked.shape[1] > 1 else np.full(len(texts), 4.0)
        for k, (a, b) in enumerate(self.pairs, len(self.families)):
            surest = np.where((best == a) | (best == b), np.minimum(surest, 2 * np.abs(margins[:, k])), surest)
        score = np.where(has_letter, 1 / (1 + np.exp(-2 * surest)), 0.0)
        return [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best.tolist(), has_letter.tolist())], score


def train(labelled: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of ``labelled`` (doc_id, text, lang); only text and lang are learned from."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, SAMPLE_PER_LANGUAGE / n)).otherwise(share)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def block(batch: pa.RecordBatch) -> dict:
        features, starts, _ = trigrams(texts_of(batch))
        rows = [np.bincount(x, minlength=1 << FEATURE_BITS) / len(x) for x in np.split(features, starts[1:])]
        return {"lang": batch.column("lang"), "features": [x.astype(np.float32).tobytes() for x in rows]}

    rows = map_blocks(sample.select("lang", "text"), block, SAMPLE).collect()
    languages = sorted({r["lang"] for r in rows})
    features = np.stack([np.frombuffer(r["features"], np.float32) for r in rows]) if rows else np.empty((0, 1 << FEATURE_BITS), np.float32)
    return LanguageModel(languages, features, np.array([languages.index(r["lang"]) for r in rows], np.int64))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of each document's whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def block(batch: pa.RecordBatch) -> dict:
        languages, scores = shared.value.predict(texts_of(batch))
        return {"doc_id": batch.column("doc_id"), "lang_pred": languages, "score": scores}

    return map_blocks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), block, PREDICTED)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id, modulo 3, is 1."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def cross_checked_languages(docs: DataFrame) -> DataFrame:
    """Train on the documents that aren't held out, and predict all of them."""
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
