"""Hashed words and word shingles of a text, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE = 5
ODD = np.uint64(0x9E3779B97F4A7C15)
KNOWN_WORDS = 300_000


class WordHashes(dict):
    """Stable 64-bit hashes of words, remembered up to ``KNOWN_WORDS``."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        if len(self) < KNOWN_WORDS:
            self[word] = value
        return value


_hashes = WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per white-space separated word."""
    words = (text or "").split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter, non-empty text is one shingle."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    hashes = np.full(count, size, np.uint64)
    for i in range(size):
        hashes = mix(hashes + words[i:i + count])
    return hashes


def label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Make repeats distinct: the n-th occurrence of a value gets a hash of its own."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    if fresh.all():
        return hashes
    place = np.arange(len(hashes))
    nth = place - np.maximum.accumulate(np.where(fresh, place, 0))
    labelled = hashes.copy()
    labelled[order] = np.where(nth > 0, mix(ranked + nth.astype(np.uint64) * ODD), ranked)
    return labelled
