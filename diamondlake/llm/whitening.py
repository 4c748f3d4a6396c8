"""Whitening of vectors: their leading components, each scaled to variance one.

1. Distinct vectors are counted and summed, then the products of their centred components
   are summed over all tasks into one covariance matrix.
2. Householder reflections turn the matrix into a tridiagonal one. How many of its
   eigenvalues lie below a number follows from the signs of a Sturm sequence, so bisection
   finds the leading ones; inverse iteration finds their vectors, each made orthogonal to
   those whose eigenvalues lie close by.
3. The few components are sent to all tasks, which project every vector on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.product_search import finite_vector
from diamondlake.session import cut_lineage

# Eigenvalues this close, as a share of the largest, count as one cluster.
CLUSTER_GAP = 1e-3
# Vectors worked on at a time.
BLOCK = 4096
# Scaled components count as at most this, so that their sums fit into 64 bits.
LARGEST = 1 << 40


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonals of a similar tridiagonal matrix, and the reflections that lead to it."""
    rest, mirrors = matrix.astype(float), []
    for k in range(len(rest) - 2):
        mirror = np.zeros(len(rest))
        mirror[k + 1 :] = rest[k + 1 :, k]
        mirror[k + 1] += np.copysign(np.linalg.norm(mirror), mirror[k + 1])
        size = np.linalg.norm(mirror)
        if size == 0:
            continue
        mirror /= size
        # H M H for H = I - 2 v v', without forming H.
        along = rest @ mirror
        along -= (mirror @ along) * mirror
        rest -= 2 * (np.outer(along, mirror) + np.outer(mirror, along))
        mirrors.append(mirror)
    return np.diag(rest).copy(), np.diag(rest, 1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot, below = np.ones(len(values)), np.zeros(len(values), int)
    for at, square in zip(diagonal, np.append(0, beside) ** 2, strict=True):
        pivot = at - values - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, largest first, bisected to the last digit."""
    reach = np.abs(diagonal) + np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    low, high = np.full(count, -reach.max()), np.full(count, np.nextafter(reach.max(), np.inf))
    wanted = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return high
        above = count_below(diagonal, beside, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix and, as columns, their unit eigenvectors."""
    diagonal, beside, mirrors = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = np.abs(values).max() or 1.0
    generator, vectors = np.random.default_rng(0), np.zeros((len(matrix), count))
    for k, value in enumerate(values):
        near = [j for j in range(k) if values[j] - value <= CLUSTER_GAP * scale]
        # Slightly beside the eigenvalue, and differently for each of a cluster, so that the
        # system can be solved.
        shifted = band - (value + (k + 1) * 4 * np.finfo(float).eps * scale) * np.eye(len(matrix))
        vector = generator.normal(size=len(matrix))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= vectors[:, near] @ (vectors[:, near].T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    for mirror in reversed(mirrors):
        vectors -= 2 * np.outer(mirror, mirror @ vectors)
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """Components fitted on ``count`` distinct vectors with the given sums per dimension."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = float("nan")

    def project(self, codes: np.ndarray) -> np.ndarray:
        return (codes - self.sums / self.count) @ self.vectors / np.sqrt(self.values)

    def deviations(self, codes: np.ndarray) -> list[int | None]:
        """Exact squared distances from the mean, times count squared; null beyond 64 bits."""
        rough = ((codes.astype(float) * self.count - self.sums) ** 2).sum(axis=1)
        if rough.max(initial=0) < 1 << 62:
            return ((codes * self.count - self.sums) ** 2).sum(axis=1).tolist()
        sums = self.sums.tolist()
        exact = (sum((self.count * x - s) ** 2 for x, s in zip(row, sums, strict=True)) for row in codes.tolist())
        return [total if total < 1 << 63 else None for total in exact]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows in small blocks with their last column, lists of equal length, as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            flat = part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False)
            yield part, flat.reshape(part.num_rows, -1)


def _product_sums(df: DataFrame, width: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The matrix of summed products of centred components, over all vectors."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, codes in _blocks(batches):
            rows = centred(codes)
            total += rows.T @ rows
        upper = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*upper, total[upper])], names=["i", "j", "part"])

    found = np.zeros((width, width))
    sums = df.mapInArrow(partial, "i long, j long, part double").groupBy("i", "j").agg(F.sum("part").alias("part"))
    table = sums.toArrow()
    i, j, part = (table.column(name).to_numpy() for name in ("i", "j", "part"))
    found[i, j] = found[j, i] = part
    return found


def fit(codes: DataFrame, components: int) -> Whitening | None:
    """Fit components on integer vectors of one length, one column, each vector counted once.

    Components along which the vectors do not vary are left out. None without any vector.
    """
    distinct = cut_lineage(codes.distinct())
    name = codes.columns[0]
    rows = distinct.select(F.posexplode(name).alias("at", "x")).groupBy("at").agg(
        F.count("x").alias("count"), F.sum("x").alias("total")
    ).orderBy("at").collect()
    if not rows:
        return None
    count, sums, width = rows[0]["count"], np.array([row.total for row in rows]), len(rows)
    covariance = _product_sums(distinct, width, lambda x: x - sums / count) / count
    values, vectors = leading_components(covariance, min(components, width))
    trace = float(np.trace(covariance))
    varies = values > max(trace, 1) * width * np.finfo(float).eps
    fitted = Whitening(count, sums, values[varies], vectors[:, varies], trace)
    size = int(varies.sum())
    if not size:
        return fitted
    spread = _product_sums(distinct, size, fitted.project) / count
    return Whitening(count, sums, fitted.values, fitted.vectors, trace, float(np.abs(spread - np.eye(size)).max()))


def whiten(
    df: DataFrame, components: int = 4, scale: float = 256.0, id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Every vector's leading whitened components.

    A component x counts as the integer floor(``scale`` * x), at most 2**40 in size. The components are the unit
    eigenvectors of the covariance of all distinct integer vectors, by falling eigenvalue.
    Returns a row for each vector and component: vec_id, component (from 1), n (distinct
    vectors), deviation (the squared distance from the mean, times n squared; null if it
    takes more than 64 bits), whitened, explained (the eigenvalue's share of the variance)
    and identity_error (the largest error of the whitened covariance).

    Vectors that are null, empty or hold a null or non-finite component take no part, nor do
    those whose length is not the most common one (of equally common ones the longest).
    Repeated rows are returned as often as they occur. Directions in which the vectors do
    not vary have no component: vectors that are all equal give no rows.

    The driver holds one matrix of the vectors' length squared, and sends the components to
    all tasks.
    """
    spark = df.sparkSession
    limit = F.lit(LARGEST)
    codes = F.transform(
        vector_column, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), limit), -limit)
    )
    usable = df.where(finite_vector(vector_column)).select(F.col(id_column).cast("long").alias("vec_id"), codes.alias("x"))
    widths = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    most = widths.first()
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    chosen = usable.where(F.size("x") == (most.width if most else 0))
    fitted = fit(chosen.select("x"), components)
    if fitted is None:
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        size = len(model.values)
        for part, x in _blocks(batches):
            count = part.num_rows
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(np.repeat(np.arange(count), size))),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), count)),
                pa.array(np.full(count * size, model.count)),
                pa.array(model.deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(count), size))),
                pa.array(model.project(x).ravel()),
                pa.array(np.tile(model.values / model.trace, count)),
                pa.array(np.full(count * size, model.identity_error)),
            ], names=[field.split()[0] for field in schema.split(", ")])

    return chosen.mapInArrow(project, schema)
