"""Hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(FACTOR, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers_to(n: int) -> list[np.ndarray]:
    """Powers of the hash factor and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((FACTOR, _INVERSE)):
            steps = np.full(n * 5 // 4 + 1, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread what differs in any bit over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(texts: list[bytes], fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts in a row, and the index of each text's first word (one more at the end).

    ``fold`` gives each byte's value in a word, or 0 for bytes that separate words (as the space must).
    """
    data = fold[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    edges = np.flatnonzero(np.diff(data != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = powers_to(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers[: len(data)], dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    text_starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)])
    return hashes, np.searchsorted(starts, text_starts)
