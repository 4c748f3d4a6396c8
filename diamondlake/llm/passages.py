"""Repeated passages across documents, by induced sorting of sampled suffixes.

Of every window of ``length`` bytes one suffix is sampled: the one that starts with the
smallest hashed run of bytes in the window. Which one that is depends on the window's
bytes alone, so equal windows sample equal suffixes, and one sampled suffix serves on
average some sixteen neighbouring windows. Only the sampled suffixes are moved and sorted;
what holds for them is induced on the windows they serve.

A suffix travels as a tuple of names, as suffixes do in induced sorting: the name of the
bytes it starts with, and the name of the common text of all windows it serves. Spark's
external sort brings equal names together, spilling to disk as needed, so the corpus may
be far larger than memory:

1. Tuples that agree in both names serve equal windows. All but those of the smallest
   document are repeats, down to the last window.
2. Where starts agree but the common text differs (near a change), the windows of the first
   document of each such text are named one by one and sorted again in the same way.

Names are 64-bit hashes. A document that a third of all others copy from, or a line that
most of them hold, does not gather in one task: each batch of documents sends on only its
smallest document for each text, and spreads what it has already settled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.text import mix, releasing
from diamondlake.session import cut_lineage

LENGTH = 50
# Bytes of the run by which suffixes are sampled.
RUN = 20
# Windows of a text that are worked on at a time, and the longest window.
BLOCK = 1 << 18
PLACE = np.uint64((1 << 21) - 1)
# Bytes of text whose tuples are held at a time.
SLICE_BYTES = 4 << 20
# Tasks' share of the tuples: groups per shuffle partition.
GROUPS_PER_PARTITION = 2

BASE = 0x9E3779B97F4A7C15 | 5
BYTE_VALUES = mix(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)))


def _powers(base: int) -> np.ndarray:
    steps = np.full(2 * BLOCK + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class Names:
    """Names for any stretch of a piece of text: equal bytes have equal names."""

    UP, DOWN = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.UP[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix(mix((self.sums[ends] - self.sums[starts]) * self.DOWN[starts]))


def sampled_suffixes(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Sampled suffixes of a text: start name, common name, first window served and how many."""
    found = []
    for begin in range(0, len(data) - length + 1, BLOCK):
        piece = data[begin : begin + BLOCK + length - 1]
        names = Names(piece)
        count = len(piece) - RUN + 1
        runs = names(slice(0, count), slice(RUN, RUN + count))
        # The smallest run of each window; the place in the low bits tells ties apart.
        low = (runs & ~PLACE) | np.arange(count, dtype=np.uint64)
        width, wanted = 1, length - RUN + 1
        while width < wanted:
            step = min(width, wanted - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        place = (low & PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        served = np.diff(np.append(first, len(place)))
        common = names(first, first + served + length - 1)
        found.append((runs[place[first]], common, first + begin, served))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def named_windows(data: np.ndarray, length: int, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The windows at ``starts`` as tuples that serve one window each."""
    found = np.zeros(len(starts), np.uint64)
    for begin in range(0, len(data) - length + 1, BLOCK):
        here = (starts >= begin) & (starts < begin + BLOCK)
        if here.any():
            own = starts[here] - begin
            found[here] = Names(data[begin : begin + BLOCK + length - 1])(own, own + length)
    return found, found, starts, np.ones(len(starts), np.int64)


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers from 0, in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max()))).tobytes()


def _widen(data: bytes, count: int) -> np.ndarray:
    if not data:
        return np.zeros(count, np.uint8)
    return np.frombuffer(data, f"<u{len(data) // count}")


TUPLES = "group long, n int, first_doc long, docs binary, name binary, common binary, start binary, served binary"
SPANS = "doc_id long, start long, served long, open boolean"


def _pack(
    docs: list[np.ndarray], tuples: list[tuple[np.ndarray, ...]], groups: int
) -> Iterator[pa.RecordBatch]:
    """Tuples of some documents, one row per group; the documents' ids ascend.

    Tuples that a smaller document among them settles are marked by an empty name pair
    and go to a group picked by their document.
    """
    if not sum(map(len, docs)):
        return
    docs = np.concatenate(docs)
    name, common, start, served = map(np.concatenate, zip(*tuples, strict=True))
    one_name = tuples[0][0] is tuples[0][1]
    order = np.argsort(common, kind="stable")
    head = np.append(True, common[order][1:] != common[order][:-1])
    smallest = docs[order][np.flatnonzero(head)[np.cumsum(head) - 1]]
    settled = np.zeros(len(docs), bool)
    settled[order] = docs[order] != smallest
    key = np.where(settled, mix(docs.astype(np.uint64) + np.uint64(1)), name)
    group = (key % np.uint64(groups)).astype(np.int64)
    # No name that is kept is zero, in its upper half either.
    name = np.where(settled, np.uint64(0), np.maximum(name, np.uint64(1 << 32)))
    common = np.where(settled, np.uint64(0), np.maximum(common, np.uint64(1)))
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(group[order]) != 0))
    rows = []
    for part in np.split(order, cuts[1:]):
        rows.append((
            int(group[part[0]]), len(part), int(docs[part[0]]),
            _narrow(np.diff(docs[part], prepend=docs[part[0]])),
            b"" if one_name else (name[part] >> np.uint64(32)).astype("<u4").tobytes(),
            common[part].tobytes(),
            _narrow(start[part]), _narrow(served[part]),
        ))
    kinds = [pa.int64(), pa.int32(), pa.int64(), *[pa.binary()] * 5]
    names = [field.split()[0] for field in TUPLES.split(", ")]
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names
    )


@releasing
def _settle(group: pa.Table) -> pa.Table:
    """Tuples that repeat a smaller document, and open ones whose windows need names."""
    parts = []
    for row in group.to_pylist():
        n = row["n"]
        docs = row["first_doc"] + np.cumsum(_widen(row["docs"], n).astype(np.int64))
        columns = [_widen(row[c], n) for c in ("name", "common", "start", "served")]
        parts.append((docs, *columns))
    docs, name, common, start, served = map(np.concatenate, zip(*parts, strict=True))
    settled = (name == 0) & (common == 0)
    order = np.lexsort((docs, common, name))
    name, common, by_doc = name[order], common[order], docs[order]
    new_name = np.append(True, name[1:] != name[:-1])
    new_text = new_name | np.append(True, common[1:] != common[:-1])
    smallest = by_doc[np.flatnonzero(new_text)[np.cumsum(new_text) - 1]]
    repeat = (by_doc != smallest) | settled[order]
    texts = np.add.reduceat(new_text, np.flatnonzero(new_name))[np.cumsum(new_name) - 1]
    wanted = repeat | ((texts > 1) & (name > 0))
    chosen = order[wanted]
    return pa.table({
        "doc_id": docs[chosen], "start": start[chosen].astype(np.int64),
        "served": served[chosen].astype(np.int64), "open": ~repeat[wanted],
    })


def _sort_tuples(texts: DataFrame, tuples: Callable, length: int) -> DataFrame:
    """Send the tuples of all documents (doc_id, text, further columns) to their groups."""
    groups = GROUPS_PER_PARTITION * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("doc_id")
            docs, found, held = [], [], 0
            for doc_id, text, *more in zip(*batch.columns, strict=True):
                data = np.frombuffer(_unpack(text), np.uint8)
                if len(data) >= length:
                    found.append(tuples(data, length, *more))
                    docs.append(np.full(len(found[-1][0]), doc_id.as_py(), np.int64))
                    held += len(data)
                if held >= SLICE_BYTES:
                    yield from _pack(docs, found, groups)
                    docs, found, held = [], [], 0
            yield from _pack(docs, found, groups)

    packed = texts.mapInArrow(pack, TUPLES)
    return packed.groupBy("group").applyInArrow(lambda group: _settle(group), SPANS)


def _windows_of(spans: pa.Scalar) -> np.ndarray:
    """The starts of all windows in a list of (start, served)."""
    start, served = (spans.values.field(k).to_numpy() for k in (0, 1))
    ends = np.cumsum(served)
    return np.repeat(start - ends + served, served) + np.arange(ends[-1] if len(ends) else 0)


@releasing
def _squeeze(texts: pa.Array) -> pa.Array:
    """Compressed texts. They move in this form, since a shuffle compresses less well."""
    codec = pa.Codec("zstd")
    rows = ((text.as_py() or "").encode("utf-8", "replace") for text in texts)
    return pa.array(
        ({"size": len(row), "data": codec.compress(row, asbytes=True)} if row else None for row in rows),
        pa.struct({"size": pa.int64(), "data": pa.binary()}),
    )


def _unpack(text: pa.Scalar) -> bytes:
    """The bytes of a plain or compressed text; empty for null."""
    row = text.as_py()
    if isinstance(row, dict):
        return pa.Codec("zstd").decompress(row["data"], row["size"], asbytes=True)
    return row or b""


def _expand(texts: pa.Array) -> pa.Array:
    return pa.array(map(_unpack, texts), pa.binary())


SQUEEZED = "struct<size: long, data: binary>"


def repeated_spans(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH
) -> DataFrame:
    """Per document, the windows of ``length`` bytes that also occur in one with a smaller id.

    Returns doc_id and windows, a list of (start, served): the windows that start at
    ``start`` and at the ``served - 1`` bytes after it. Documents without such a window have
    no row. Rows without an id or a text take no part.
    """
    if not RUN < length <= BLOCK:
        raise ValueError(f"passages have to be longer than {RUN} bytes, and {BLOCK} at most")
    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).dropna()
    raw = texts.withColumn("text", F.encode("text", "UTF-8"))
    first = cut_lineage(_sort_tuples(raw, sampled_suffixes, length))
    unsettled = first.where("open").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "served")).alias("windows")
    )
    squeezed = texts.select("doc_id", F.arrow_udf(_squeeze, SQUEEZED)("text").alias("text"))

    def windows(data: np.ndarray, length: int, spans: pa.Scalar) -> tuple[np.ndarray, ...]:
        return named_windows(data, length, _windows_of(spans))

    asked = squeezed.join(unsettled, "doc_id").select("doc_id", "text", "windows")
    second = _sort_tuples(asked, windows, length)
    found = first.where("not open").unionByName(second.where("not open"))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "served")).alias("windows"))


def cut_text(text: bytes, windows: pa.Scalar, length: int, whole_characters: bool) -> dict:
    """A text's bytes without those that the windows cover."""
    data = np.frombuffer(text, np.uint8)
    edges = np.zeros(len(data) + 1, np.int32)
    if windows.is_valid:
        start, served = (windows.values.field(k).to_numpy() for k in (0, 1))
        np.add.at(edges, np.minimum(start, len(data)), 1)
        np.add.at(edges, np.minimum(start + served + length - 1, len(data)), -1)
    covered = np.cumsum(edges[:-1], dtype=np.int32) > 0
    kept = data[~covered].tobytes()
    return {
        "n_bytes": len(data), "n_removed": int(covered.sum()),
        "n_spans": int((covered & ~np.append(False, covered[:-1])[: len(covered)]).sum()),
        "kept": kept.decode("utf-8", "ignore").encode() if whole_characters else kept,
    }


def remove_repeated_passages(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH,
    output: str = "passages", whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte that a passage of ``length`` bytes shares with a smaller document.

    Adds struct column ``output``: n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept (the other bytes, in order). A character may be cut in two; with ``whole_characters``
    what is left of it goes too, so that kept is text again. A byte goes if any
    string of ``length`` bytes over it also starts in a document with a smaller id;
    passages may overlap, and all are judged on the texts as given.

    Null texts are empty. Texts shorter than ``length`` and rows without an id keep all their
    bytes. Repeated rows are the same document and do not repeat each other. All rows and
    other columns pass through; an existing column ``output`` is replaced.
    """
    spans = repeated_spans(df, id_column, text_column, length).toDF("document", "windows")
    kind = pa.struct({"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
                      "kept": pa.binary()})

    @releasing
    def cut(texts: pa.Array, windows: pa.Array) -> pa.Array:
        pairs = zip(map(_unpack, texts), windows, strict=True)
        return pa.array((cut_text(text, own, length, whole_characters) for text, own in pairs), kind)

    # The other columns travel inside one, so that their names are free.
    others = [name for name in df.columns if name not in (text_column, output)]
    squeezed = df.select(
        F.col(id_column).cast("long").alias("document"), F.struct(*others).alias("others"),
        F.arrow_udf(_squeeze, SQUEEZED)(F.col(text_column)).alias("text"),
        F.col(text_column).isNotNull().alias("known"),
    )
    joined = squeezed.join(spans, "document", "left")
    column = F.arrow_udf(
        cut, "struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>"
    )(F.col("text"), F.col("windows"))
    text = F.decode(F.arrow_udf(_expand, "binary")("text"), "UTF-8")
    # An empty text has nothing to compress either; only null stays null.
    columns = {text_column: F.when(F.col("known"), text), output: column}
    names = [name for name in df.columns if name != output] + [output]
    return joined.select(*[
        (columns[name] if name in columns else F.col("others").getField(name)).alias(name) for name in names
    ])
