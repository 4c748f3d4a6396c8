"""Exact nearest neighbours of a query set by blocks of int8 products.

Vectors are scaled to int8 with one scale per vector. Blocks of query and candidate
vectors are multiplied as small integers; the product and the rounding error of both
sides bound each distance from below and above. Only pairs whose lower bound does not
exceed the k-th smallest upper bound are measured again on the original vectors in double
precision, so nothing that belongs in the result is lost. Each task keeps its k best ids per
query on a heap, and the heaps of all tasks are merged per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.session import cut_lineage

# Queries held in memory at a time, on the driver and in each task.
QUERY_BLOCK = 4096
# Candidate vectors compared at a time.
CANDIDATE_BLOCK = 2048


class Tile:
    """Vectors with their int8 codes, scales and rounding errors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.scale = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / self.scale[:, None])
        self.codes = codes.astype(np.int8)
        self.norm2 = (codes**2).sum(axis=1) * self.scale**2
        self.error = np.sqrt(((vectors - codes * self.scale[:, None]) ** 2).sum(axis=1))

    def bounds(self, other: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the distance between every row here and there.

        Products of up to 1,000 int8 pairs are whole numbers that single precision holds
        exactly, so longer vectors are multiplied in pieces of that length.
        """
        product = np.zeros((len(self.ids), len(other.ids)))
        for k in range(0, self.codes.shape[1], 1000):
            piece = slice(k, k + 1000)
            product += self.codes[:, piece].astype(np.float32) @ other.codes[:, piece].astype(
                np.float32
            ).T
        product *= 2 * self.scale[:, None] * other.scale[None, :]
        total = self.norm2[:, None] + other.norm2[None, :]
        # What rounding in double precision may add, far above its true size.
        slack = 1e-12 * total
        middle = total - product
        error = self.error[:, None] + other.error[None, :]
        low = (np.sqrt(np.maximum(middle - slack, 0)) - error) * (1 - 1e-12)
        high = (np.sqrt(np.maximum(middle, 0) + slack) + error) * (1 + 1e-12)
        # Sums beyond the range of doubles bound nothing.
        return np.nan_to_num(low, nan=-np.inf, posinf=np.inf, neginf=-np.inf), np.nan_to_num(
            high, nan=np.inf, posinf=np.inf, neginf=np.inf
        )


def usable(vector: str) -> F.Column:
    """Whether a vector takes part: not null or empty, all components finite, not all zero."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _tile(ids: pa.Array, vectors: pa.Array, width: int) -> Tile:
    keep = np.diff(vectors.offsets.to_numpy()) == width
    ids, vectors = ids.filter(pa.array(keep)), vectors.filter(pa.array(keep))
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return Tile(ids.to_numpy(), flat.reshape(len(ids), width))


def _smallest(high: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """An upper bound, per row, of the distance to the ``k``-th nearest of the distinct ids."""
    order = np.argsort(ids, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(ids[order]) != 0))
    if len(starts) < len(ids):
        high = np.minimum.reduceat(high[:, order], starts, axis=1)
    if len(starts) <= k:
        return np.full(len(high), np.inf)
    return np.partition(high, k - 1, axis=1)[:, k - 1]


def _keep(heap: list[tuple[float, int]], entry: tuple[float, int], k: int) -> None:
    """Put an entry on a heap of the ``k`` best, where an id stands once with its best entry."""
    for at, (_, item) in enumerate(heap):
        if item == entry[1]:
            if entry > heap[at]:
                heap[at] = entry
                heapq.heapify(heap)
            return
    if len(heap) < k:
        heapq.heappush(heap, entry)
    else:
        heapq.heappushpop(heap, entry)


def _best(queries: Tile, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    limit = np.full(len(queries.ids), np.inf)
    for batch in batches:
        for start in range(0, batch.num_rows, CANDIDATE_BLOCK):
            part = batch.slice(start, CANDIDATE_BLOCK)
            there = _tile(part.column(0), part.column(1), queries.vectors.shape[1])
            if not len(there.ids):
                continue
            low, high = queries.bounds(there)
            own = queries.ids[:, None] == there.ids[None, :]
            low[own] = high[own] = np.inf
            limit = np.minimum(limit, _smallest(high, there.ids, k))
            for q, c in zip(*np.nonzero((low <= limit[:, None]) & ~own), strict=True):
                gap = queries.vectors[q] - there.vectors[c]
                entry = (-float(np.sqrt((gap * gap).sum())), -int(there.ids[c]))
                _keep(heaps[q], entry, k)
                if len(heaps[q]) == k:
                    limit[q] = min(limit[q], -heaps[q][0][0])
    rows = [(int(q), -i, -d) for q, heap in zip(queries.ids, heaps, strict=True) for d, i in heap]
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
        names=["query_id", "vec_id", "score"],
    )


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 10, id_column: str = "vec_id",
    vector_column: str = "embedding", query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The ``k`` nearest vectors of every query by Euclidean distance, ties to the smaller id.

    Returns query_id, rank (from 1), vec_id and score (the distance on the original
    vectors, in double precision). A query is never its own neighbour. Rows without an id,
    and vectors that are null, empty, zero or hold a null or non-finite component, take no
    part; vectors of different lengths are not compared. An id that occurs in several rows
    counts once, with its nearest vector. With fewer than ``k`` candidates all are returned.

    Queries are taken in blocks of ``query_block`` rows. One block at a time passes through
    the driver and is sent to all tasks; its partial results are stored before the next.
    """
    spark = vectors.sparkSession
    pick = [F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).cast("array<double>").alias("vector")]
    there = vectors.select(*pick).where(F.col("id").isNotNull() & usable("vector"))
    asked = queries.select(*pick).where(F.col("id").isNotNull() & usable("vector"))
    sizes = asked.groupBy(F.size("vector").alias("width")).count().collect()
    schema = "query_id long, vec_id long, score double"
    found = spark.createDataFrame([], schema)
    blocks = [(row.width, -(-row["count"] // query_block)) for row in sizes]
    several = sum(count for _, count in blocks) > 1
    for width, count in blocks:
        # Hashing spreads the ids evenly, so a block stays near its size.
        number = F.pmod(F.xxhash64("id"), F.lit(count))
        for block in range(count):
            chosen = asked.where((F.size("vector") == width) & (number == block))
            table = chosen.toArrow().combine_chunks()
            if not table.num_rows:
                continue
            batch = table.to_batches()[0]
            tile = spark.sparkContext.broadcast(_tile(batch.column(0), batch.column(1), width))
            part = there.mapInArrow(
                lambda batches, tile=tile: _best(tile.value, k, batches), schema
            )
            found = found.unionByName(cut_lineage(part) if several else part)
    # A repeated id or query may come from several tasks: its nearest vector counts.
    single = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = single.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
