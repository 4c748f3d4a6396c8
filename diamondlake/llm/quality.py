"""Text quality by Naive Bayes support vectors.

A text is the set of its n-grams, hashed into a fixed number of buckets. Each bucket is
scaled by the log ratio of its frequencies in good and bad texts, and a linear model with
hinge loss is fitted to the scaled indicators by dual coordinate descent. Its margin is
turned into a probability by a logistic curve fitted to labelled texts held back for that.

The n-grams are single words, and runs of up to four word shapes: letters, digits and
signs in the order they occur in a word, with a sign of its own for a repeated word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.text import gram_hashes, releasing

BUCKET_BITS = 18
SHAPE_GRAMS = 4
# Labelled texts that the model is fitted to, at most.
MAX_LABELLED = 20_000
# Every fifth labelled text is held back to fit the logistic curve.
HELD_BACK = 5
SMOOTHING, PENALTY, EPOCHS = 1.0, 1.0, 10

SHAPES = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b > 127 else
    ord("0") if 48 <= b <= 57 else b
    for b in range(256)
)
RUNS = re.compile(rb"(.)\1+", re.DOTALL)
SHAPE_HASH = partial(xxhash.xxh3_64_intdigest, seed=1)
REPEATED = np.uint64(xxhash.xxh3_64_intdigest(b"repeated word", seed=2))


def ngrams(text: str | None) -> np.ndarray:
    """The sorted distinct n-gram buckets of a whole text; none for null or empty texts."""
    data = text.encode("utf-8", "replace") if text else b""
    raw, shown = data.split(), RUNS.sub(rb"\1", data.translate(SHAPES)).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))
    shapes = np.fromiter(map(SHAPE_HASH, shown), np.uint64, len(raw))
    shapes[1:][hashes[1:] == hashes[:-1]] = REPEATED
    found = [hashes, *(gram_hashes(shapes, n) for n in range(1, SHAPE_GRAMS + 1))]
    buckets = np.concatenate(found) >> np.uint64(64 - BUCKET_BITS)
    return np.unique(buckets.astype(np.int32))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each bucket, the log ratio of its share in good and in bad texts."""
    shares = []
    for wanted in (True, False):
        own = [row for row, is_good in zip(rows, good, strict=True) if is_good == wanted]
        held = np.concatenate([*own, np.zeros(0, np.int32)])
        counts = SMOOTHING + np.bincount(held, minlength=1 << BUCKET_BITS)
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def dual_coordinate_descent(
    rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, epochs: int = EPOCHS
) -> np.ndarray:
    """Weights of the hinge-loss model over scaled indicators, each text scaled to length 1.

    The last weight is the constant term.
    """
    weights = np.zeros(len(ratios) + 1)
    # All texts in a few large arrays, the constant term last in each text.
    columns = np.concatenate([np.append(row, np.int32(len(ratios))) for row in rows] or [np.zeros(0, np.int32)])
    sizes = np.array([len(row) + 1 for row in rows], int)
    ends = np.cumsum(sizes)
    values = np.append(ratios, 1.0)[columns]
    lengths = np.sqrt(np.bincount(np.repeat(np.arange(len(rows)), sizes), values**2, len(rows)))
    values /= np.repeat(lengths, sizes)
    sides = np.where(good, 1.0, -1.0)
    shares = np.zeros(len(rows))
    generator = np.random.default_rng(0)
    for _ in range(epochs):
        for i in generator.permutation(len(rows)):
            own = slice(ends[i] - sizes[i], ends[i])
            slope = sides[i] * (weights[columns[own]] @ values[own]) - 1
            share = min(max(shares[i] - slope, 0.0), PENALTY)
            if share != shares[i]:
                weights[columns[own]] += (share - shares[i]) * sides[i] * values[own]
                shares[i] = share
    return weights


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best maps margins to being good."""
    # Targets short of 0 and 1 keep the curve finite when the margins separate the classes.
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        curve = curve - np.linalg.solve(bend, x.T @ (p - target) + 1e-3 * (curve - [1.0, 0.0]))
    return float(curve[0]), float(curve[1])


@dataclass
class QualityModel:
    """Weight per bucket (ratios included), constant term and logistic curve."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, row: np.ndarray) -> float:
        scaled = self.ratios[row]
        total = self.weights[row] @ scaled + self.weights[-1]
        return float(total / np.sqrt((scaled**2).sum() + 1))

    def score(self, text: str | None) -> float:
        """The probability that a text is good, from 0 to 1."""
        at = self.slope * self.margin(ngrams(text)) + self.offset
        return float(1 / (1 + np.exp(-np.clip(at, -30, 30))))


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit a model to the n-grams of labelled texts; without both labels all texts score alike."""
    back = np.arange(len(rows)) % HELD_BACK == 0
    kept = [row for row, held in zip(rows, back, strict=True) if not held]
    ratios = log_count_ratios(kept, good[~back])
    model = QualityModel(ratios, dual_coordinate_descent(kept, good[~back], ratios), 1.0, 0.0)
    margins = np.array([model.margin(row) for row, held in zip(rows, back, strict=True) if held])
    model.slope, model.offset = logistic_curve(margins, good[back])
    return model


def _fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if not held:
        return
    labelled = pa.Table.from_batches(held)
    order = np.lexsort((labelled["order"].to_numpy(), labelled["good"].to_numpy()))
    rows = [np.frombuffer(row, np.int32) for row in labelled["ngrams"].take(order).to_pylist()]
    model = fit(rows, labelled["good"].to_numpy()[order])
    yield pa.RecordBatch.from_pydict({
        "ratios": [model.ratios.tobytes()], "weights": [model.weights.tobytes()],
        "slope": [model.slope], "offset": [model.offset],
    })


def train(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
    label: str = "quality", max_labelled: int = MAX_LABELLED,
) -> QualityModel:
    """Fit a model to labelled documents, at most ``max_labelled`` of them.

    With more labels, those whose hashed id is smallest are taken, the same on every run.
    Null labels and labels of unknown documents teach nothing.
    """
    spark = documents.sparkSession
    chosen = (
        labels.select(F.col(id_column).alias("id"), (F.col(label) == 1).alias("good"))
        .dropna().withColumn("order", F.xxhash64("id")).orderBy("order", "good").limit(max_labelled)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))

    @releasing
    def extract(values: pa.Array) -> pa.Array:
        return pa.array((ngrams(value.as_py()).tobytes() for value in values), pa.binary())

    found = texts.join(F.broadcast(chosen), "id").select(
        F.arrow_udf(extract, "binary")("text").alias("ngrams"), "good", "order"
    )
    schema = "ratios binary, weights binary, slope double, offset double"
    rows = found.repartition(1).mapInArrow(_fit_in_task, schema).collect()
    if not rows:
        return fit([], np.zeros(0, bool))
    (row,) = rows
    arrays = (np.frombuffer(bytes(data)) for data in (row.ratios, row.weights))
    return QualityModel(*arrays, row.slope, row.offset)


def score(
    df: DataFrame, model: QualityModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add the probability that every whole text is good as double column ``output``.

    Null and empty texts are scored by the constant term alone. All rows pass through,
    repeated ones included; an existing column ``output`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @releasing
    def judge(values: pa.Array) -> pa.Array:
        return pa.array((shared.value.score(value.as_py()) for value in values), pa.float64())

    return df.withColumn(output, F.arrow_udf(judge, "double")(F.col(text)))
