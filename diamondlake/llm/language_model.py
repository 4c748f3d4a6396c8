"""Document likelihood by prediction by partial matching over bytes, and by single words.

For every context of up to five bytes it is counted how often each byte followed. A byte that
never followed a context is predicted by the next shorter one, reached by an escape whose
probability is estimated from the number of different bytes that did follow (half a count
each); bytes that the longer contexts have ruled out are excluded there. The code length of a
document is the sum over its bytes and its end, so the probabilities of all texts add up to one.

The word model beside it gives each word its smoothed share of all training words.

Training counts cover all training documents and no context is left out. The probability of
every byte run that occurs is worked out once, in tasks that hold all contexts with the same
last bytes. The most frequent runs and words, up to a fixed number, are sent to every task;
rarer ones are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from diamondlake.llm.text import word_hashes
from diamondlake.session import cut_lineage

# Bytes in the longest context; counts of contexts shorter than SPLIT bytes are sent to all tasks.
ORDER, SPLIT = 5, 3
# Byte runs and words known to every task, at most.
MAX_RUNS, MAX_WORDS = 1 << 21, 1 << 21
# Bits of a place in the table of byte runs, and the factor that spreads runs over it.
PLACE_BITS, SPREAD = 22, np.uint64(0x9E3779B97F4A7C15)
# Contexts whose distributions are worked out at a time.
CONTEXT_BLOCK = 2048
# Ends every document. No word has a space, so the hash stands for nothing else.
END = np.uint64(0x5350414345454E44)
END_BYTE = b"\xff"
# Bytes of text that are counted at a time.
SLICE_BYTES = 2 << 20
# Kinds of counts.
WORD, BYTES = 0, 1
COUNTS = "kind int, item long, trained long, total long"
SCORED = (
    "row long, doc_id long, n_tokens long, n_known long, base double, score double,"
    " rare array<long>, rare_runs array<long>"
)
LOGS = "item long, total long, log float"


def byte_runs(text: str | None) -> np.ndarray:
    """For each byte of a text and its end, the ``ORDER`` bytes before it and itself, as one integer.

    Zero bytes stand before the start. The end is a byte that no text has.
    """
    data = b"\0" * ORDER + (text or "").encode("utf-8", "replace") + END_BYTE
    data = np.frombuffer(data, np.uint8)
    runs = np.zeros(len(data) - ORDER, np.int64)
    for k in range(ORDER + 1):
        runs <<= 8
        runs |= data[k : k + len(runs)]
    return runs


def tokens(text: str | None) -> np.ndarray:
    """The hashes of a text's words and of its end."""
    return np.append(word_hashes(text), END)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct items and their counts, from several lists of both."""
    items, counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(items, kind="stable")
    items = items[order]
    starts = np.flatnonzero(np.append(True, items[1:] != items[:-1]))
    return items[starts], np.add.reduceat(counts[order], starts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and byte runs per batch of documents (text, trained), by slices of text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(), dtype=np.int64)
        found = {(kind, taught): [] for kind in (WORD, BYTES) for taught in (0, 1)}
        for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1):
            part = batch.slice(rows[0], len(rows)) if len(rows) else batch
            texts, trained = part.column(0).to_pylist(), part.column(1).to_pylist()
            for (kind, taught), held in found.items():
                own = [text for text, known in zip(texts, trained, strict=True) if known == taught]
                if own:
                    split = np.concatenate(list(map(byte_runs if kind == BYTES else tokens, own)))
                    held.append(np.unique(split, return_counts=True))
        for (kind, taught), held in found.items():
            if held:
                items, counts = _summed(held)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(items), kind, np.int32)), pa.array(items.astype(np.int64)),
                     pa.array(counts * taught), pa.array(counts)],
                    names=["kind", "item", "trained", "total"],
                )


def distributions(levels: list[np.ndarray]) -> np.ndarray:
    """The probability of every byte in each context, escapes and exclusions included.

    ``levels`` has one array per context length, longest first, with the counts of all 256
    bytes for the context (or its shorter end) in each row.
    """
    left = np.ones(levels[0].shape, bool)
    escape = np.ones((len(left), 1))
    found = np.zeros(left.shape)
    for counts in levels:
        counts = counts * left
        total, distinct = (x.sum(axis=1, keepdims=True) for x in (counts, counts > 0))
        # Half a count of each byte goes to the escape, unless nothing is left to escape to.
        given = np.where(distinct < left.sum(axis=1, keepdims=True), 0.5, 0)
        found += escape * (counts - given * (counts > 0)) / np.maximum(total, 1)
        escape = escape * np.where(total > 0, given * distinct / np.maximum(total, 1), 1)
        left &= counts == 0
    return found + escape * left / np.maximum(left.sum(axis=1, keepdims=True), 1)


def ends(runs: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each run."""
    return runs & ((1 << 8 * length) - 1)


def _level(runs: np.ndarray, seen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of a context of ``length`` bytes and one more, and their counts."""
    found, row = np.unique(ends(runs, length + 1), return_inverse=True)
    return found, np.bincount(row, seen, len(found))


def _followers(runs: np.ndarray, seen: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """How often each of the 256 bytes followed each context; ``runs`` are sorted."""
    low, high = np.searchsorted(runs, contexts << 8), np.searchsorted(runs, (contexts + 1) << 8)
    size = high - low
    at = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
    found = np.zeros((len(contexts), 256), np.float32)
    found[np.repeat(np.arange(len(contexts)), size), runs[at] & 255] = seen[at]
    return found


def _run_logs(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The log10 probability of each run's last byte after the others (item, trained, total).

    All runs whose contexts end in the same ``SPLIT`` bytes have to be there.
    """
    parts = [[column.to_numpy() for column in batch.columns] for batch in batches]
    if not parts:
        return
    runs, seen, total = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(runs)
    runs, seen, total = runs[order], seen[order], total[order]
    levels = shared.value + [_level(runs, seen, length) for length in range(SPLIT, ORDER + 1)]
    contexts, first = np.unique(runs >> 8, return_index=True)
    first = np.append(first, len(runs))
    for start in range(0, len(contexts), CONTEXT_BLOCK):
        block = contexts[start : start + CONTEXT_BLOCK]
        own = slice(first[start], first[start + len(block)])
        chances = distributions([
            _followers(*levels[length], ends(block, length)) for length in range(ORDER, -1, -1)
        ])
        found = chances[np.searchsorted(block, runs[own] >> 8), runs[own] & 255]
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs[own]), pa.array(total[own]), pa.array(np.log10(found).astype(np.float32))],
            names=["item", "total", "log"],
        )


class ByteModel:
    """Code lengths of texts by the log10 probabilities of byte runs, given rarest first."""

    def __init__(self, runs: np.ndarray, logs: np.ndarray):
        # Of runs with the same place the most frequent has it; the others are searched for.
        self.runs, self.logs = np.full(1 << PLACE_BITS, -1), np.zeros(1 << PLACE_BITS, np.float32)
        places = self.places(runs)
        self.runs[places], self.logs[places] = runs, logs
        other = np.flatnonzero(self.runs[places] != runs)
        other = other[np.argsort(runs[other])]
        self.other_runs = np.append(runs[other], np.iinfo(np.int64).max)
        self.other_logs = np.append(logs[other], np.float32(0))

    @staticmethod
    def places(runs: np.ndarray) -> np.ndarray:
        return (runs.astype(np.uint64) * SPREAD >> np.uint64(64 - PLACE_BITS)).astype(np.int64)

    def score(self, text: str | None) -> tuple[float, np.ndarray]:
        """The log10 probability of a text's bytes, and the runs left out as they are not known."""
        runs = byte_runs(text)
        places = self.places(runs)
        known = self.runs[places] == runs
        rest = runs[~known]
        at = np.searchsorted(self.other_runs, rest)
        found = self.other_runs[at] == rest
        score = self.logs[places[known]].sum(dtype=np.float64)
        return float(score + self.other_logs[at[found]].sum(dtype=np.float64)), rest[~found]


@lru_cache(maxsize=1)
def _byte_model(shared: Broadcast) -> ByteModel:
    return ByteModel(*shared.value["bytes"])


def _train_bytes(counts: DataFrame) -> DataFrame:
    """The log10 probability of every byte run that occurs: item, total and log."""
    runs = counts.where(f"kind = {BYTES}").select("item", "trained", "total")
    run = F.col("item").bitwiseAND((1 << 8 * SPLIT) - 1)
    short = runs.groupBy(run.alias("run")).agg(F.sum("trained").alias("seen")).toArrow()
    short = short["run"].to_numpy(), short["seen"].to_numpy()
    shared = counts.sparkSession.sparkContext.broadcast(
        [_level(*short, length) for length in range(SPLIT)]
    )
    last = F.shiftright("item", 8).bitwiseAND((1 << 8 * SPLIT) - 1)
    return cut_lineage(
        runs.repartition(last).mapInArrow(lambda batches: _run_logs(shared, batches), LOGS)
    )


def _least_common(logs: DataFrame) -> int:
    """The power of two from which on at most ``MAX_RUNS`` runs occur that often."""
    bits = F.length(F.bin("total")).alias("bits")
    sizes = {row.bits: row["count"] for row in logs.groupBy(bits).count().collect()}
    least, held = max(sizes, default=0) + 1, 0
    while least > 1 and held + sizes.get(least - 1, 0) <= MAX_RUNS:
        least -= 1
        held += sizes.get(least, 0)
    return 1 << least - 1


def _score(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model, words, logs = _byte_model(shared), shared.value["words"], shared.value["logs"]
    known = shared.value["known"]
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        rows = []
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            found = tokens(text)
            at = np.searchsorted(words, found)
            at[at == len(words)] = 0
            common = words[at] == found
            score, rare_runs = model.score(text)
            at = at[common]
            rows.append({
                "row": row, "doc_id": doc_id, "n_tokens": len(found),
                "n_known": int(known[at].sum()), "base": float(logs[at].sum()),
                "score": score, "rare": found[~common].astype(np.int64), "rare_runs": rare_runs,
            })
            row += 1
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                 pa.list_(pa.int64()), pa.list_(pa.int64()))
        names = ("row", "doc_id", "n_tokens", "n_known", "base", "score", "rare", "rare_runs")
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[name] for r in rows], kind) for name, kind in zip(names, kinds, strict=True)],
            names=names,
        )


def document_likelihoods(
    df: DataFrame, trained: F.Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every whole text by models learnt from the rows where ``trained`` is true.

    Returns one row per row of ``df``: doc_id, n_tokens (words and one end), n_known (those
    that occur in training), train_tokens, base_score (log10 probability under the word
    model: each token has (c + 1) / (N + V + 1), with its count c among the N training
    tokens, V of them distinct) and score (log10 probability of the text by partial matching,
    its end included).

    Null and empty texts are one end token and no bytes. A null
    ``trained`` counts as false. Repeated rows and rows without an id are scored like any
    other. Without training rows every byte is equally likely. Other columns are ignored.
    """
    spark = df.sparkSession
    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                      F.coalesce(trained, F.lit(False)).alias("trained"))
    counts = cut_lineage(
        texts.select("text", "trained").mapInArrow(_count, COUNTS).groupBy("kind", "item").agg(
            F.sum("trained").alias("trained"), F.sum("total").alias("total"))
    )
    words = counts.where(f"kind = {WORD}").drop("kind")
    sums = words.agg(F.sum("trained"), F.sum("total"), F.sum((F.col("trained") > 0).cast("long")))
    n, total, distinct = (value or 0 for value in sums.first())
    common = words.where(F.col("total") * MAX_WORDS >= total)
    held = common.select("item", "trained").toArrow()
    items, seen = held["item"].to_numpy().astype(np.uint64), held["trained"].to_numpy()
    order = np.argsort(items)
    if not len(order):  # no documents
        items, seen, order = np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, int)
    runs = _train_bytes(counts)
    least = _least_common(runs)
    frequent = runs.where(F.col("total") >= least).toArrow()
    frequent = frequent.take(np.argsort(frequent["total"].to_numpy(), kind="stable"))
    shared = spark.sparkContext.broadcast({
        "words": items[order], "logs": np.log10(seen[order] + 1.0), "known": seen[order] > 0,
        "bytes": (frequent["item"].to_numpy(), frequent["log"].to_numpy()),
    })
    scored = cut_lineage(
        texts.select("doc_id", "text").mapInArrow(lambda batches: _score(shared, batches), SCORED)
    )
    # No rare word makes up more than 1 / MAX_WORDS of all tokens, so no key is hot.
    rare = scored.select("row", F.explode("rare").alias("item")).groupBy("row", "item").agg(
        F.count("*").alias("times")
    ).join(words.where(F.col("total") * MAX_WORDS < total), "item").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("trained") + 1)).alias("more"),
        F.sum(F.when(F.col("trained") > 0, F.col("times"))).alias("found"),
    )
    # Nor does a rare run make up more than 2 / MAX_RUNS of all bytes.
    rest = scored.select("row", F.explode("rare_runs").alias("item")).groupBy("row", "item").agg(
        F.count("*").alias("times")
    ).join(runs.where(F.col("total") < least), "item").groupBy("row").agg(
        F.sum(F.col("times") * F.col("log")).alias("rest")
    )
    base = F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * F.log10(
        F.lit(float(n + distinct + 1))
    )
    return scored.join(rare, "row", "left").join(rest, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"),
    )
