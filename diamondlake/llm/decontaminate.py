"""Finds passages of benchmark items in documents, a few changed words included.

Spaced seeds are fixed masks over neighbouring words: the words under a 1 are hashed
together, those under a 0 may differ. A document and an item that share a seed are laid on
each other there, and their overlap is measured word by word around the hit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.text import mix, word_hashes

# With both masks, any 20 words of which 4 are changed, and any 12 of which 2 are, share a seed.
MASKS = ("110111", "11111")
# Items of fewer words also have seeds as long as the run of words that changes must leave.
SHORT_ITEM = 12
# A leak is this many neighbouring words (a whole item, if shorter) of which this share agrees.
WINDOW, SIMILARITY = 20, 0.8
# Benchmark items compared in one pass over the documents.
ITEM_BLOCK = 100_000
# Bits of the seed hash that a first, coarse test looks at.
COARSE_BITS = 20

OVERLAPS = "array<struct<item_id: long, position: int, words: int, matched: int>>"


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The hash under the mask at every position where the mask fits."""
    count = len(hashes) - len(mask) + 1
    if count <= 0:
        return hashes[:0]
    value = np.full(count, len(mask), np.uint64)
    for offset, sampled in enumerate(mask):
        if sampled == "1":
            value = mix(value) + hashes[offset : offset + count]
    return mix(value)


def clean_run(words: int, similarity: float) -> int:
    """How many neighbouring words of a passage agree at least, if that share of all does."""
    agree = math.ceil(similarity * words)
    return max(1, math.ceil(agree / (words - agree + 1)))


class Benchmark:
    """The words of benchmark items and an index of their seeds."""

    def __init__(
        self, items: Iterable[tuple[int | None, str | None]], masks: tuple[str, ...], window: int,
        similarity: float,
    ):
        self.items = [(item, word_hashes(text)) for item, text in items]
        self.window, self.similarity = window, similarity
        runs = [clean_run(min(window, len(words)), similarity) if 0 < len(words) < SHORT_ITEM else 0
                for _, words in self.items]
        kinds = [(mask, None) for mask in masks] + [("1" * run, run) for run in sorted({*runs} - {0})]
        self.masks = [mask for mask, _ in kinds]
        self.tables = []
        for mask, run in kinds:
            own = [seeds(words if run in (None, short) else words[:0], mask)
                   for (_, words), short in zip(self.items, runs, strict=True)]
            found = np.concatenate([*own, np.zeros(0, np.uint64)])
            item = np.repeat(np.arange(len(own)), list(map(len, own)))
            at = np.concatenate([*map(np.arange, map(len, own)), np.zeros(0, int)]).astype(int)
            order = np.argsort(found, kind="stable")
            coarse = np.zeros(1 << COARSE_BITS, bool)
            coarse[found >> np.uint64(64 - COARSE_BITS)] = True
            self.tables.append((coarse, found[order], item[order], at[order]))

    def overlaps(self, text: str | None) -> list[dict]:
        """The best overlap with every item that the text holds a passage of."""
        words = word_hashes(text)
        tried, best = set(), {}
        for mask, (coarse, found, items, places) in zip(self.masks, self.tables, strict=True):
            own = seeds(words, mask)
            at = np.flatnonzero(coarse[own >> np.uint64(64 - COARSE_BITS)])
            low = np.searchsorted(found, own[at], "left")
            high = np.searchsorted(found, own[at], "right")
            for position, a, b in zip(*(x[low < high].tolist() for x in (at, low, high)), strict=True):
                for k in range(a, b):
                    tried.add((int(items[k]), position - int(places[k])))
        for item, shift in tried:
            item_id, other = self.items[item]
            first, last = max(0, -shift), min(len(other), len(words) - shift)
            length = min(self.window, len(other))
            if last - first < length:
                continue
            agree = np.cumsum(np.append(0, words[first + shift : last + shift] == other[first:last]))
            most = int((agree[length:] - agree[:-length]).max())
            if most >= self.similarity * length and agree[-1] > best.get(item, (0,))[0]:
                best[item] = (int(agree[-1]), first + shift, last - first, item_id)
        return [
            {"item_id": item_id, "position": position, "words": size, "matched": matched}
            for matched, position, size, item_id in (best[item] for item in sorted(best))
        ]


def _search(index: Broadcast) -> Callable[[F.Column], F.Column]:
    kind = pa.list_(pa.struct({"item_id": pa.int64(), "position": pa.int32(),
                               "words": pa.int32(), "matched": pa.int32()}))

    def search(texts: pa.Array) -> pa.Array:
        found = (index.value.overlaps(text.as_py()) for text in texts)
        return pa.array(found, kind)

    return F.arrow_udf(search, OVERLAPS)


def benchmark_overlaps(
    df: DataFrame, benchmark: DataFrame, text: str = "text", output: str = "overlaps",
    item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
    similarity: float = SIMILARITY, masks: tuple[str, ...] = MASKS, item_block: int = ITEM_BLOCK,
) -> DataFrame:
    """Add the benchmark items that every whole text holds a passage of, as column ``output``.

    Each entry has the item's id, the word of the document where the overlap starts, its
    length in words and how many of them agree. A text leaks an item if, laid on each
    other at a shared seed, ``similarity`` of some ``window`` neighbouring words agree; an
    item shorter than the window counts whole, so one of a few words is found wherever they
    stand together. Items without a word are never found. Null or empty texts hold no passage (an empty list). All rows pass
    through, repeated ones included; an existing column ``output`` is replaced.

    The benchmark is sent to all tasks in blocks of about ``item_block`` items, each
    compared with every document.
    """
    spark = df.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"))
    blocks = -(-items.count() // item_block)
    found = []
    for block in range(blocks):
        number = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
        rows = [tuple(row) for row in items.where(number == block).distinct().collect()]
        index = spark.sparkContext.broadcast(Benchmark(sorted(rows, key=str), masks, window, similarity))
        found.append(_search(index)(F.col(text)))
    return df.withColumn(output, F.concat(*found) if found else F.array().cast(OVERLAPS))
