"""Hashes of words and of windows of words, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

from quarry.llm.tables import Recent, one_model

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
_INVERSE = pow(_FACTOR, -1, 2 ** 64)
KEPT_WORDS = 100_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(factor: int, n: int) -> np.ndarray:
    """factor ** 0 ... factor ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _word_hash(limit: int) -> Recent:
    return Recent(lambda word: xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace")), limit)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word; words are what white space separates."""
    words = text.split()
    return np.fromiter(map(one_model(_word_hash, KEPT_WORDS).__getitem__, words), np.uint64, len(words))


class _Powers:
    up = powers(_FACTOR, 1024)
    down = powers(_INVERSE, 1024)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every window of ``size`` words, by their position."""
    n = len(words)
    if n < size:
        return np.empty(0, np.uint64)
    if n > len(_Powers.up):
        _Powers.up, _Powers.down = powers(_FACTOR, 2 * n), powers(_INVERSE, 2 * n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words * _Powers.down[:n], out=total[1:])
    return mix((total[size:] - total[:-size]) * _Powers.up[:n - size + 1])
