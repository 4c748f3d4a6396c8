"""Exact search for the largest inner products of integer vectors, by MaxScore.

Vectors are spread over shards. A shard keeps two posting lists for each dimension: its
vectors that are positive there, and those that are negative. For a query, only one of the
two can add to a score, and the largest value on it bounds how much. Lists whose bounds
together stay below the query's k-th best score so far are not essential: a vector found
on no other list cannot be among the best. The essential lists are traversed; the other
dimensions are probed one after the other, for vectors that can still reach the k-th best.

A task searches many shards for one block of queries, one shard after the other, so that
what earlier shards gave rules out vectors of later ones. Its k best per query are merged
with those of the other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.session import cut_lineage

# Queries of one block, components held by one shard, and shards searched by one task.
QUERY_BLOCK = 512
SHARD_COMPONENTS = 1 << 19
TASK_SHARDS = 32


def finite_vector(vector: str) -> F.Column:
    """Whether a vector has components, all of them neither null, infinite nor NaN."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


class Shard:
    """Vectors with a posting list per dimension and sign."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.columns = ids, np.ascontiguousarray(codes.T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)
        self.lists = [(np.flatnonzero(column < 0), np.flatnonzero(column > 0)) for column in self.columns]

    def search(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of all vectors that score at least ``least``, and maybe others."""
        bounds = np.maximum(np.maximum(query * self.low, query * self.high), 0)
        order = np.argsort(bounds)
        sums = np.cumsum(bounds[order])
        split = np.searchsorted(sums, least) if least > 0 else 0
        essential, others = order[split:], order[:split][::-1]
        if split:
            listed = np.zeros(len(self.ids), bool)
            for k in essential:
                listed[self.lists[k][int(query[k] > 0)]] = True
            found = np.flatnonzero(listed)
            scores = query[essential] @ self.columns[np.ix_(essential, found)]
        else:
            found, scores = np.arange(len(self.ids)), query @ self.columns
        left = sums[split - 1] if split else 0
        for k in others:
            competitive = scores + left >= least
            found, scores = found[competitive], scores[competitive]
            scores = scores + query[k] * self.columns[k, found]
            left -= bounds[k]
        return self.ids[found], scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to smaller ids; an id counts once, with its highest."""
    if len(ids) > 4 * k:
        # Only what reaches the k-th highest score of distinct ids can stay.
        high = np.argpartition(-scores, 2 * k)[: 2 * k]
        if len(np.unique(ids[high])) >= k:
            reach = scores >= scores[high].min()
            ids, scores = ids[reach], scores[reach]
    order = np.lexsort((ids, -scores))
    first = np.sort(np.unique(ids[order], return_index=True)[1])[:k]
    return ids[order][first], scores[order][first]


def _codes(table: pa.Table, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids and integer vectors of each row's list of vectors."""
    for rows in table.column("rows"):
        ids, vectors = rows.values.flatten()
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        codes = np.floor(flat * scale).reshape(len(ids), -1)
        # Doubles hold whole numbers of up to 53 bits exactly.
        largest = np.floor(np.sqrt(2.0**53 / codes.shape[1]))
        yield ids.to_numpy(), np.clip(codes, -largest, largest)


def _search(queries: pa.Table, shards: pa.Table, k: int, scale: float) -> pa.Table:
    asked = [(i, query) for ids, codes in _codes(queries, scale) for i, query in zip(ids, codes, strict=True)]
    best = [(np.zeros(0, np.int64), np.zeros(0))] * len(asked)
    for ids, codes in _codes(shards, scale):
        shard = Shard(ids, codes)
        for at, (own, query) in enumerate(asked):
            kept, scores = best[at]
            found, gained = shard.search(query, scores[-1] if len(kept) == k else -np.inf)
            other = found != own
            best[at] = _best(
                np.append(kept, found[other]), np.append(scores, gained[other]), k
            )
    counts = [len(ids) for ids, _ in best]
    none = np.zeros(0, np.int64)
    return pa.table({
        "query_id": np.repeat(np.array([own for own, _ in asked], np.int64), counts),
        "vec_id": np.concatenate([none, *(ids for ids, _ in best)]),
        "score": np.concatenate([none, *(scores.astype(np.int64) for _, scores in best)]),
    })


def largest_products(
    queries: DataFrame, vectors: DataFrame, k: int = 20, scale: float = 64.0,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, ties to the smaller id.

    Every component x counts as the integer floor(``scale`` * x). Beyond 2**26.5 by the square
    root of the vectors' length it counts as that, which keeps all scores exact.
    Returns query_id, rank (from 1), vec_id and score. A query never finds its own id. Rows
    without an id, and vectors that are null, empty or hold a null or non-finite component,
    take no part; vectors of different lengths are not compared. Repeated rows count once,
    an id with several vectors by its highest score. With fewer than ``k`` other vectors all
    are returned.

    Queries and vectors are packed into blocks and shards of bounded size by a hash, so
    equal vectors spread evenly. Each task gets one block of queries and up to
    ``TASK_SHARDS`` shards.
    """
    def usable(df: DataFrame, asked: bool) -> DataFrame:
        picked = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
        return picked.where(F.col("id").isNotNull() & finite_vector("vector")).distinct().select(
            "id", "vector", F.size("vector").alias("width"), F.lit(asked).alias("asked")
        )

    rows = cut_lineage(usable(queries, True).unionByName(usable(vectors, False)))
    size = rows.agg(
        F.count_if("asked").alias("queries"), F.count_if(~F.col("asked")).alias("vectors"),
        F.coalesce(F.max("width"), F.lit(1)).alias("width"),
    ).first()
    blocks = max(1, -(-size.queries // QUERY_BLOCK))
    shards = max(1, -(-size.vectors * size.width // SHARD_COMPONENTS))
    parts = -(-shards // TASK_SHARDS)

    def packed(asked: bool, count: int) -> DataFrame:
        chosen = rows.where(F.col("asked") == asked)
        # An integer like the numbers it is matched with: equal longs would hash differently.
        number = F.pmod(F.xxhash64("id", "vector"), F.lit(count)).cast("int").alias("number")
        return chosen.groupBy("width", number).agg(F.collect_list(F.struct("id", "vector")).alias("rows"))

    def numbers(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # Whole blocks and shards are paired, never single rows.
    asked = packed(True, blocks).select("width", F.col("number").alias("block"), numbers(parts).alias("part"), "rows")
    there = packed(False, shards).select("width", numbers(blocks).alias("block"), (F.col("number") % parts).alias("part"), "rows")
    tile = ["width", "block", "part"]
    found = asked.groupBy(*tile).cogroup(there.groupBy(*tile)).applyInArrow(
        lambda left, right: _search(left, right, k, scale), "query_id long, vec_id long, score long"
    )
    single = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = single.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
