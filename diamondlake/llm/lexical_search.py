"""Ranked search of documents by their terms, by Block-Max MaxScore.

**Index.** Documents are cut into shards of a few megabytes. A term's posting list in a shard
is split into blocks of 256 neighbouring documents. The head of a block holds how often the
term occurs in one of its documents at most, and how long the shortest of them is; both
together bound what the term can add to a score. The postings themselves stay packed.

**Search.** The posting lists of all terms in the items meet their items by a join, and each
task searches a region of shards for a block of items, one shard after the other. For an
item, lists whose bounds together stay below the k-th best score so far are not essential: a
document found on no other list cannot be among the best. Essential lists are unpacked where
a block's bounds reach that score. Of the other lists, a block is unpacked only if one of its
documents can still reach it. The k best of all regions are merged.

Terms are runs of letters and digits, where every character outside ASCII counts as a letter
and only A-Z are lower-cased. All scores are whole numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondlake.session import DEFAULT_BROADCAST_ROWS, cut_lineage

# Bytes of text in one shard, and of a text that is split into terms at a time.
SHARD_BYTES, PIECE_BYTES = 16 << 20, 4 << 20
# Neighbouring documents of one block of postings.
BLOCK = 256
# Items of one block.
ITEM_BLOCK = 4096

TERM_BYTES = bytes(
    32 if c < 128 and not chr(c).isalnum() else c + 32 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c
    for c in range(256)
)
INDEX_SCHEMA = "shard long, term binary, documents long, occurrences long, heads binary, postings binary"
# The row of a shard's own list of documents; no term is empty.
DIRECTORY = b""


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, some megabytes of text at a time."""
    start = 0
    while start < len(text):
        piece = text[start : start + PIECE_BYTES].translate(TERM_BYTES)
        # A piece ends behind a separator; a term longer than a piece is taken whole.
        end = len(piece)
        if start + end < len(text):
            end = piece.rfind(b" ") + 1
            while not end:
                piece += text[start + len(piece) : start + len(piece) + PIECE_BYTES].translate(TERM_BYTES)
                end = piece.find(b" ") + 1 or (len(piece) if start + len(piece) == len(text) else 0)
        yield piece[:end].split()
        start += end


def _binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Consecutive pieces of an array as binary values."""
    offsets = (starts * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _index_shard(shard: int, ids: np.ndarray, texts: list[bytes]) -> pa.RecordBatch | None:
    """The directory and all posting lists of one shard."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    found, lengths = [], np.zeros(len(texts), np.int64)
    for at, text in enumerate(texts):
        for piece in terms(text):
            found.append(np.fromiter(map(numbers.__getitem__, piece), np.int64, len(piece)))
            lengths[at] += len(piece)
    if not numbers:
        return None
    held = np.flatnonzero(lengths)
    ids, lengths = ids[held], lengths[held]
    places = np.repeat(np.arange(len(held)), lengths)
    keys, times = np.unique(np.concatenate(found) * len(held) + places, return_counts=True)
    term, document = np.divmod(keys, len(held))

    # A block starts with a term, and wherever its documents do.
    block = document // BLOCK
    starts = np.flatnonzero(np.append(True, (np.diff(term) != 0) | (np.diff(block) != 0)))
    most = np.maximum.reduceat(times, starts)
    heads = np.stack([
        block[starts], np.diff(np.append(starts, len(term))), most, np.minimum.reduceat(lengths[document], starts)
    ], axis=1).astype(np.int32)
    packed, sizes = _pack(document % BLOCK, times, starts, most)

    lists = np.searchsorted(term[starts], np.arange(len(numbers) + 1))
    ends = np.append(0, np.cumsum(sizes))[lists]
    postings = np.searchsorted(term, np.arange(len(numbers) + 1))
    directory = pa.RecordBatch.from_arrays([
        pa.array([shard]), pa.array([DIRECTORY], pa.binary()), pa.array([len(held)]), pa.array([int(lengths.sum())]),
        pa.array([lengths.tobytes()], pa.binary()), pa.array([ids.tobytes()], pa.binary()),
    ], names=_names())
    rows = pa.RecordBatch.from_arrays([
        pa.array(np.full(len(numbers), shard)), pa.array(list(numbers), pa.binary()), pa.array(np.diff(postings)),
        pa.array(np.add.reduceat(times, postings[:-1])),
        _binary(heads.ravel(), lists * heads.shape[1]), _binary(packed, ends),
    ], names=_names())
    return pa.Table.from_batches([directory, rows]).combine_chunks().to_batches()[0]


def _names() -> list[str]:
    return [field.split()[0] for field in INDEX_SCHEMA.split(", ")]


def _width(most: np.ndarray) -> np.ndarray:
    """Bytes that a count takes in a block whose largest count is given."""
    return 1 + (most > 0xFF) + (most > 0xFFFF) + (most > 0xFFFFFF)


def _pack(low: np.ndarray, times: np.ndarray, starts: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each posting as its place in the block and its count, and the bytes each block takes."""
    counts = np.diff(np.append(starts, len(low)))
    width = np.repeat(_width(most), counts)
    at = np.cumsum(width + 1) - width - 1
    packed = np.zeros(int((width + 1).sum()), np.uint8)
    packed[at] = low
    for k in range(int(width.max())):
        wide = width > k
        packed[at[wide] + k + 1] = times[wide] >> (8 * k) & 0xFF
    return packed, counts * (_width(most) + 1)


def index_documents(df: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the search index of all texts to a folder.

    Every row is a document of its own, repeated ones too. Null texts and those without
    terms are not in the index, nor are rows without an id.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1)
            sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
            groups = (np.cumsum(sizes) - sizes) // SHARD_BYTES
            edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(ids)]
            for a, b in pairwise(edges):
                rows = _index_shard(next(number), ids[a:b], texts.slice(a, b - a).to_pylist())
                if rows is not None:
                    yield rows

    rows = df.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).dropna()
    rows.mapInArrow(build, INDEX_SCHEMA).write.parquet(path)


class Shard:
    """The posting lists of one shard that a block of items asks for."""

    def __init__(self, rows: pa.Table, total_documents: int, total_terms: int):
        directory = rows.column("term").to_pylist().index(DIRECTORY)
        self.ids = np.frombuffer(rows.column("postings")[directory].as_py(), np.int64)
        lengths = np.frombuffer(rows.column("heads")[directory].as_py(), np.int64)
        self.totals = total_documents, total_terms
        self.damping = self.damp(lengths)
        self.weights = rows.column("weight").to_numpy()
        self.postings = [value.as_buffer() for value in rows.column("postings")]
        sizes = [len(value.as_buffer()) // 16 for value in rows.column("heads")]
        sizes[directory] = 0
        heads = b"".join(v.as_buffer() for k, v in enumerate(rows.column("heads")) if k != directory)
        self.heads = np.frombuffer(heads, np.int32).reshape(-1, 4).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        block, _, most, shortest = self.heads.T
        row = np.repeat(np.arange(len(sizes)), sizes)
        # The most that a list can add to a document of each block.
        self.tops = np.zeros((len(sizes), -(-len(self.ids) // BLOCK)), np.int64)
        self.tops[row, block] = self.weights[row] * self.gain(most, self.damp(shortest))
        # Items by the rows of their terms.
        items = rows.column("items").combine_chunks()
        row = np.repeat(np.arange(len(sizes)), np.diff(items.offsets.to_numpy()))
        items = items.flatten().to_numpy()
        order = np.argsort(items, kind="stable")
        edges = np.flatnonzero(np.diff(items[order], prepend=-1, append=-1))
        self.items = {int(items[order[a]]): row[order[a:b]] for a, b in pairwise(edges.tolist())}

    def damp(self, lengths: np.ndarray) -> np.ndarray:
        documents, occurrences = self.totals
        return 50 + 50 * lengths * documents // occurrences

    @staticmethod
    def gain(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * times // (1000 * times + 20 * damping)

    def read(self, row: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the wanted blocks on a list, and what the list adds to them."""
        block, size, most, _ = self.heads[self.starts[row] : self.starts[row + 1]].T
        width = _width(most) + 1
        ends = np.cumsum(size * width)
        picked = np.flatnonzero(wanted[block])
        size, width, most, first = size[picked], width[picked], most[picked], (ends - size * width)[picked]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        at = np.repeat(first, size) + within * np.repeat(width, size)
        data = np.frombuffer(self.postings[row], np.uint8)
        documents = np.repeat(block[picked] * BLOCK, size) + data[at]
        times = data[at + 1].astype(np.int64)
        for k in range(2, int(width.max(initial=0))):
            wide = np.repeat(width > k, size)
            times[wide] += data[at[wide] + k].astype(np.int64) << (8 * (k - 1))
        return documents, self.weights[row] * self.gain(times, self.damping[documents])

    def search(self, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that score at least ``least``, for a set of lists."""
        tops = self.tops[rows]
        bounds = tops.max(axis=1)
        order = np.argsort(bounds)
        split = int(np.searchsorted(np.cumsum(bounds[order]), least))
        reachable = tops.sum(axis=0) >= least
        scores = np.zeros(len(self.ids), np.int64)
        for k in order[split:]:
            documents, gained = self.read(rows[k], reachable)
            scores[documents] += gained
        found = np.flatnonzero(scores)
        rest = tops[order[:split]].sum(axis=0)
        for k in order[:split][::-1]:
            found = found[scores[found] + rest[found // BLOCK] >= least]
            if not len(found):
                break
            wanted = np.zeros(len(reachable), bool)
            wanted[found // BLOCK] = True
            documents, gained = self.read(rows[k], wanted)
            scores[documents] += gained
            rest -= tops[k]
        found = found[scores[found] >= least]
        return self.ids[found], scores[found]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block of items and one shard at a time, however they are batched."""
    held, current = [], None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in ("block", "shard")], axis=1)
        cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(keys)] if len(keys) else []):
            key = keys[a].tolist()
            if held and key != current:
                yield pa.Table.from_batches(held)
                held = []
            current = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _search(batches: Iterator[pa.RecordBatch], k: int, documents: int, occurrences: int) -> Iterator[pa.RecordBatch]:
    best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for rows in _shards(batches):
        shard = Shard(rows, documents, occurrences)
        for item, lists in shard.items.items():
            ids, scores = best.get(item, (np.zeros(0, np.int64),) * 2)
            found, gained = shard.search(lists, int(scores[-1]) if len(ids) == k else 1)
            if len(found):
                ids, scores = np.append(ids, found), np.append(scores, gained)
                order = np.lexsort((ids, -scores))[:k]
                best[item] = ids[order], scores[order]
    for item, (ids, scores) in best.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"]
        )


def item_terms(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The distinct terms of every item."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (item, term) for item, text in zip(*(column.to_pylist() for column in batch.columns), strict=True)
                for term in {term for piece in terms(text) for term in piece}
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([item for item, _ in found], pa.int64()), pa.array([term for _, term in found], pa.binary())],
                names=["item_id", "term"],
            )

    rows = items.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).dropna()
    return rows.mapInArrow(split, "item_id long, term binary").distinct()


def search(spark: SparkSession, path: str, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of an index with the highest score above 0 for every item.

    ``items`` has item_id and text. Returns item_id, rank (from 1), doc_id and score, equal
    scores by ascending doc_id; all documents that score, if fewer. Rows without an id or
    text take no part; several texts of one item_id count as one. A document that was indexed
    twice may be listed twice.

    With N documents of L terms in all, a term found in df of them weighs
    w = floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms that holds it tf times
    gets w * (10^9 tf div (1000 tf + 20 m)), where m = 50 + 50 n N div L.

    A list of postings moves once for each block of ``ITEM_BLOCK`` items that asks for it. As
    many regions are searched at a time as the session has shuffle partitions.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)
    directory = index.where(F.col("term") == F.lit(DIRECTORY))
    size = directory.agg(F.sum("documents").alias("n"), F.sum("occurrences").alias("terms"), F.count("*").alias("shards")).first()
    if not size.n:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    wanted = cut_lineage(item_terms(items))
    pairs, asking = wanted.agg(F.count("*"), F.count_distinct("item_id")).first()
    blocks = max(1, -(-asking // ITEM_BLOCK))
    regions = min(size.shards, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def small(df: DataFrame) -> DataFrame:
        """A table no larger than the pairs of items and terms, sent to all tasks if those are few."""
        return F.broadcast(df) if pairs <= DEFAULT_BROADCAST_ROWS else df

    weight = F.floor(1000 * F.log(F.lit(2.0 * size.n + 2) / (2.0 * F.sum("documents") + 1)))
    held = index.join(small(wanted.select("term").distinct()), "term", "left_semi")
    asked = (
        wanted.join(held.groupBy("term").agg(weight.alias("weight")), "term")
        .groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"), "term", "weight")
        .agg(F.collect_list("item_id").alias("items"))
    )
    everywhere = spark.range(blocks).select(
        F.col("id").alias("block"), F.lit(DIRECTORY).alias("term"), F.lit(0).cast("long").alias("weight"),
        F.array().cast("array<long>").alias("items"),
    )
    # Shards are numbered within the task that wrote them.
    region = (F.shiftright("shard", 32) + F.col("shard").bitwiseAND(0xFFFFFFFF)) % regions
    found = (
        index.join(small(cut_lineage(asked.unionByName(everywhere))), "term")
        .select("block", "shard", "term", "weight", "items", "heads", "postings")
        .repartitionById(regions * blocks, (F.col("block") * regions + region).cast("int"))
        .sortWithinPartitions("block", "shard")
        .mapInArrow(lambda batches: _search(batches, k, size.n, size.terms), "item_id long, doc_id long, score long")
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
