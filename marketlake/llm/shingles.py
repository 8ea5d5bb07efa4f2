"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from .corpus import WordMemory

_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes() -> WordMemory:
    """Hashes of the words that one task meets. A hash is quick to work out again, so few are held."""
    return WordMemory(lambda words: map(xxhash.xxh3_64_intdigest, words), limit=60_000)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each number scrambled one to one, so that equal inputs stay equal and others look random."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _STEP
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes, width: int, words_hashed: WordMemory) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words, A-Z lower-cased; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(words_hashed.of([words]).__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        runs = mixed(runs + hashes[i : i + len(runs)])
    return np.unique(runs)
