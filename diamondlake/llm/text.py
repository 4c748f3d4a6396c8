"""Words, word hashes and shingles of whole texts, as arrays.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return, after lower-casing A-Z. Other letters keep their case.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)


# Only some C libraries have it.
TRIM_HEAP = getattr(ctypes.CDLL(None), "malloc_trim", lambda unused: None)


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    TRIM_HEAP(0)


def releasing(function: Callable) -> Callable:
    """``function``, followed by giving the memory it no longer uses back to the system.

    Python workers serve the tasks of many stages, and would else keep the most that any of
    them ever took.
    """
    @wraps(function)
    def call(*values):
        try:
            return function(*values)
        finally:
            release_memory()

    return call


def words(text: str | None) -> list[bytes]:
    """The words of a text; none for null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


class Memo:
    """Remembers what ``function`` gives for each of a list of keys.

    Once new entries have taken ``limit`` bytes, those not asked for since the last such moment
    are forgotten, so at most about twice that is held, however long the keys are.
    """

    ENTRY_BYTES = 200  # of a short key, its value and their place in the table

    def __init__(self, function: Callable[[list], Iterable], limit: int = 32 << 20):
        self.function, self.limit = function, limit
        self.recent, self.older, self.taken = {}, {}, 0

    def of(self, keys: list) -> Iterator:
        """The value of every key, in order."""
        if self.taken > self.limit:
            self.older, self.recent, self.taken = self.recent, {}, 0
        missing = set(keys).difference(self.recent)
        if missing:
            new = list(missing.difference(self.older))
            self.recent.update((key, self.older[key]) for key in missing.difference(new))
            self.recent.update(zip(new, self.function(new) if new else (), strict=True))
            self.taken += self.ENTRY_BYTES * len(missing) + 2 * sum(map(len, missing))
        return map(self.recent.__getitem__, keys)


def word_hashes(text: str | None) -> np.ndarray:
    """The 64-bit hash of every word of a text, in order."""
    found = words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    values = (values ^ (values >> SHIFT)) * MIX
    return values ^ (values >> SHIFT)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words, in order of its first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0]
    grams = hashes[:count]
    for k in range(1, n):
        grams = mix(grams) + hashes[k : k + count]
    return mix(grams)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct ``n``-word shingles of a text, as 64-bit hashes.

    A text of fewer than ``n`` words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    hashes = word_hashes(text)
    return np.unique(gram_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes
