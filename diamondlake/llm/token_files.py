"""Token ids stored as directly addressable codes.

An id is split into 8-bit chunks, lowest first. Level 0 holds the first chunk of every id,
level 1 the second chunk of those ids that have one, and so on. A bitmap per level marks
the ids that continue, and a directory of counts, one per 512 bits, tells how many
continue before any position. The id at any position is found by one read per level:
nothing before it has to be decoded.

A token file is a Parquet table of segments. A segment holds whole documents in ascending
order of their id, with the codes of all their tokens as one binary value.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from diamondlake.llm.text import Memo

# Bits and bytes of the bitmap that one count of the rank directory covers.
RANK_BITS, RANK_BYTES = 512, 64
# A segment is closed once it holds this many tokens.
SEGMENT_TOKENS = 1 << 20
# Lower-case letters and numbers of Latin-1, and the pieces that plain text is cut into.
LETTERS, NUMBERS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u00ff", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
PIECES = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[{NUMBERS}]|[^{LETTERS}{NUMBERS}\t-\r ]+"
).findall
CHUNKS = re.compile(r"[^\t-\r ]+").findall
# Printable Latin-1 and white space, without what may start the name of a special token.
PLAIN = re.compile(r"(?:[\t-\r -;=-~\u00a1-\u00ac\u00ae-\u00ff]++|<(?!\|))*+").fullmatch
# What the last token of a word ends with in the vocabulary.
WORD_END = "</w>"

SEGMENTS = (
    "part int, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>,"
    " codes binary"
)


def is_plain(text: str) -> bool:
    """Whether the pieces of a text are known without asking the model."""
    return PLAIN(text) is not None


def pack_codes(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids.

    Layout: number of levels, then for each level its number of chunks (unsigned 64-bit),
    the chunks, the continuation bitmap filled up to whole 64-byte blocks, and one unsigned
    64-bit count per block.
    """
    levels = []
    rest = np.asarray(ids, np.uint32)
    while len(rest) or not levels:
        chunks, higher = (rest & 255).astype(np.uint8), rest >> 8
        more = higher > 0
        bitmap = np.zeros(-(-len(rest) // RANK_BITS) * RANK_BYTES, np.uint8)
        packed = np.packbits(more, bitorder="little")
        bitmap[: len(packed)] = packed
        counts = np.bitwise_count(bitmap.reshape(-1, RANK_BYTES)).sum(axis=1, dtype="<u8")
        ranks = np.concatenate([np.zeros(1, "<u8"), np.cumsum(counts, dtype="<u8")])[:-1]
        levels.append(
            struct.pack("<Q", len(rest)) + chunks.tobytes() + bitmap.tobytes() + ranks.tobytes()
        )
        rest = higher[more]
    return struct.pack("<Q", len(levels)) + b"".join(levels)


class DirectCodes:
    """Reads ids at any position of packed codes."""

    def __init__(self, codes: bytes):
        (count,), at = struct.unpack_from("<Q", codes), 8
        self.levels = []
        for _ in range(count):
            (length,), at = struct.unpack_from("<Q", codes, at), at + 8
            blocks = -(-length // RANK_BITS)
            parts = []
            for kind, size in (("u1", length), ("u1", blocks * RANK_BYTES), ("<u8", blocks)):
                parts.append(np.frombuffer(codes, kind, size, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _rank(self, level: int, position: int) -> int:
        """How many ids before ``position`` of a level continue on the next."""
        _, bitmap, ranks = self.levels[level]
        block, bit = divmod(position, RANK_BITS)
        if block == len(ranks):  # the end of a level that fills its last block
            return len(self.levels[level + 1][0]) if level + 1 < len(self.levels) else 0
        start = block * RANK_BYTES
        bits = np.unpackbits(bitmap[start : start + RANK_BYTES], count=bit, bitorder="little")
        return int(ranks[block]) + int(bits.sum())

    def read(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """The ids at positions ``start`` to ``stop``, as unsigned 32-bit integers."""
        chunks, bitmap, _ = self.levels[level]
        ids = chunks[start:stop].astype("<u4")
        first = start // 8
        bits = np.unpackbits(bitmap[first : -(-stop // 8)], bitorder="little")
        more = np.flatnonzero(bits[start - 8 * first :][: stop - start])
        if len(more):
            low = self._rank(level, start)
            ids[more] |= self.read(low, low + len(more), level + 1) << 8
        return ids

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, position + 1)[0])


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` model that marks where words end.

    Text of plain characters is cut into the pieces that the model encodes one by one, and
    each different piece is encoded once. Chunks with other characters are left to the model.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary
        vocabulary = self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known = Memo(self._encode_pieces)

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, "<u4")

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Encode all plain pieces in one call: each has one word end, as its last token."""
        plain = [piece for piece in pieces if is_plain(piece)]
        ids = self._ids(" ".join(plain))
        ends = (np.flatnonzero(self.is_end[ids]) + 1) * ids.itemsize
        data, ends = ids.tobytes(), ends.tolist()
        known = dict(zip(plain, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        return (known[piece] if piece in known else self._ids(piece).tobytes() for piece in pieces)

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if is_plain(text):
            pieces = PIECES(text.lower())
        else:
            cut = (PIECES(chunk.lower()) if is_plain(chunk) else [chunk] for chunk in CHUNKS(text))
            pieces = list(chain.from_iterable(cut))
        return np.frombuffer(b"".join(self.known.of(pieces)), "<u4")


@lru_cache(maxsize=2)
def _tokenizer(model: str) -> WordTokenizer:
    return WordTokenizer(model)


def _segments(
    tokenizer: WordTokenizer, end_id: int, batches: Iterator[pa.RecordBatch], segment_tokens: int
) -> Iterator[pa.RecordBatch]:
    part, first, held = TaskContext.get().partitionId(), 0, 0
    documents: list[int | None] = []
    pieces: list[np.ndarray] = []

    def segment() -> pa.RecordBatch:
        lengths = list(map(len, pieces))
        row = (part, first, held, documents, lengths, pack_codes(np.concatenate(pieces)))
        types = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                 pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([value], kind) for value, kind in zip(row, types, strict=True)],
            names=["part", "first_token", "n_tokens", "doc_ids", "lengths", "codes"],
        )

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            ids = np.append(tokenizer.encode(text.as_py()), np.uint32(end_id))
            documents.append(doc_id.as_py())
            pieces.append(ids)
            held += len(ids)
            if held >= segment_tokens:
                yield segment()
                first, held, documents, pieces = first + held, 0, [], []
    if pieces:
        yield segment()


def write_token_file(
    df: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
    text_column: str = "text", segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Encode every whole text and store the ids at ``path``, in ascending order of document id.

    ``end_id`` follows each document; a null or empty text is that id alone. Documents
    without an id come first, and rows that share an id are all kept, in order of their
    text. Other columns are ignored. An empty table gives an empty token file.
    """
    spark = df.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = texts.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(
        lambda batches: _segments(_tokenizer(model.value), end_id, batches, segment_tokens),
        SEGMENTS,
    ).write.parquet(path)


def open_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a token file, ``first_token`` counted over the whole file."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row per part the file was written in.
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start")
    )
    joined = segments.join(F.broadcast(starts), "part")
    return joined.withColumn("first_token", F.col("first_token") + F.col("part_start")).drop(
        "part_start"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: doc_id, start (tokens before it) and its packed ids."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = DirectCodes(row["codes"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                spans = zip(starts.tolist(), ends.tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first_token"]),
                     pa.array([codes.read(a, b).tobytes() for a, b in spans], pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    return open_token_file(spark, path).select(
        "first_token", "doc_ids", "lengths", "codes"
    ).mapInArrow(unpack, "doc_id long, start long, ids binary")


def read_tokens(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """The ids at token positions ``start`` to ``stop`` of the whole file.

    Only the segments that hold them are read, and only the ids asked for are decoded.
    """
    first, size = F.col("first_token"), F.col("n_tokens")
    held = open_token_file(spark, path).where((first < stop) & (first + size > start))
    found = []
    for row in held.orderBy("first_token").select("first_token", "codes").toLocalIterator():
        codes, offset = DirectCodes(bytes(row.codes)), row.first_token
        found.append(codes.read(max(0, start - offset), min(len(codes), stop - offset)))
    return np.concatenate(found) if found else np.zeros(0, "<u4")
