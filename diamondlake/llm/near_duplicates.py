"""Near-duplicate documents: those whose word shingles mostly agree, and all they lead to.

1. The minima of many universal hash functions over a text's shingles form its signature;
   groups of minima (bands) name buckets. Texts with the same shingle set are one from here.
2. Texts that share a bucket and half of their minima are joined into families. Every text
   is compared with the first text of each of its buckets; where that leaves a bucket with
   several families, all its texts are compared. Two texts that are similar enough to be
   linked share several buckets, so they end up in one family.
3. Within a family the full shingle sets are compared, all against all, as products of
   blocks of 0/1 matrices. A block reports only which texts it connects, never its pairs.
4. Links make components, found by alternating large-star and small-star steps.

Large families and buckets are cut into tiles and each pair of tiles is a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.components import connected_components
from diamondlake.llm.text import mix, releasing, shingle_set
from diamondlake.operators.skew import join_splitting_hot_keys
from diamondlake.session import cut_lineage

BANDS, ROWS = 24, 5
# Share of equal minima from which two texts of a bucket belong to one family.
FAMILY_AGREEMENT = 0.5
# A tile of a family holds about this many texts and shingles at most.
TILE_TEXTS, TILE_SHINGLES = 2_000, 1_000_000
# A tile of a bucket, and small buckets compared in one go, hold about this many signatures.
BUCKET_TEXTS = 4_000
# Size of the map of ids that thins out a join: 16 MB.
BITMAP_BITS = 1 << 27
# Shingles compared at a time, when signing texts and in a block product.
SIGN_BLOCK, PRODUCT_BLOCK = 512, 4096

FACTORS, OFFSETS = (
    mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(step)) | np.uint64(1)
    for step in (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)
)
SIGNED = "struct<n_shingles: long, digest: binary, signature: binary, bands: array<long>>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over the shingles."""
    found = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), SIGN_BLOCK):
        values = shingles[start : start + SIGN_BLOCK, None] * FACTORS + OFFSETS
        np.minimum(found, values.min(axis=0), out=found)
    return (found >> np.uint64(32)).astype(np.uint32)


@releasing
def _sign(texts: pa.Array, words: int) -> pa.Array:
    rows = []
    for text in texts:
        shingles = shingle_set(text.as_py(), words)
        lowest = minima(shingles)
        bands = [
            xxhash.xxh3_64_intdigest(lowest[k * ROWS : (k + 1) * ROWS].tobytes(), seed=k)
            for k in range(BANDS)
        ]
        rows.append({
            "n_shingles": len(shingles),
            "digest": xxhash.xxh3_128_digest(shingles.tobytes()),
            # Half of each minimum tells two texts apart well enough.
            "signature": lowest.astype("<u2").tobytes(),
            "bands": np.array(bands, np.uint64).astype(np.int64).tolist() if len(shingles) else [],
        })
    return pa.array(rows, pa.struct({"n_shingles": pa.int64(), "digest": pa.binary(),
                                     "signature": pa.binary(), "bands": pa.list_(pa.int64())}))


def agreement(one: pa.Array, other: pa.Array) -> pa.Array:
    """The share of equal minima in each pair of signatures."""
    pairs = zip(one, other, strict=True)
    return pa.array((
        float((np.frombuffer(a.as_py(), "<u2") == np.frombuffer(b.as_py(), "<u2")).mean())
        for a, b in pairs
    ), pa.float64())


def common_shingles(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many shingles each text on one side has in common with each on the other."""
    left, right = np.concatenate(one), np.concatenate(other)
    shared = np.intersect1d(left, right)
    common = np.zeros((len(one), len(other)), np.float32)
    sides = []
    for rows, values in ((one, left), (other, right)):
        row = np.repeat(np.arange(len(rows)), list(map(len, rows)))
        at = np.searchsorted(shared, values)
        known = at < len(shared)
        known[known] = shared[at[known]] == values[known]
        order = np.argsort(at[known], kind="stable")
        sides.append((row[known][order], at[known][order]))
    for start in range(0, len(shared), PRODUCT_BLOCK):
        blocks = []
        for rows, (row, at) in zip((one, other), sides, strict=True):
            a, b = np.searchsorted(at, (start, start + PRODUCT_BLOCK))
            block = np.zeros((len(rows), min(PRODUCT_BLOCK, len(shared) - start)), np.float32)
            block[row[a:b], at[a:b] - start] = 1
            blocks.append(block)
        common += blocks[0] @ blocks[1].T
    return common.astype(np.int64)


def connect(links: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a symmetric link matrix leads to."""
    lowest = np.arange(len(links))
    for row in range(len(links)):
        if lowest[row] != row:
            continue
        front = np.flatnonzero(links[row] & (lowest >= row))
        while len(front):
            lowest[front] = row
            reached = links[front].any(axis=0) & (lowest > row)
            front = np.flatnonzero(reached)
    return lowest


@releasing
def _link_tiles(group: pa.Table, percent: int) -> pa.Table:
    """Edges that connect the linked texts of one pair of tiles."""
    ids = group["doc_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, tiles = ids[order], group["tile"].to_numpy()[order]
    sets = [np.frombuffer(row, np.uint64) for row in group["shingles"].take(order).to_pylist()]
    sizes = np.array(list(map(len, sets)))
    linked = np.zeros((len(ids), len(ids)), bool)
    rows, columns = (np.flatnonzero(tiles == tile) for tile in (tiles.min(), tiles.max()))
    common = common_shingles([sets[k] for k in rows], [sets[k] for k in columns])
    union = sizes[rows][:, None] + sizes[columns][None, :] - common
    linked[np.ix_(rows, columns)] = 100 * common >= percent * union
    lowest = connect(linked | linked.T)
    found = lowest != np.arange(len(ids))
    return pa.table({"a": ids[found], "b": ids[lowest[found]]})


@releasing
def _join_families(group: pa.Table) -> pa.Table:
    """Edges that connect the families with texts alike in one pair of tiles, or in small buckets."""
    order = np.lexsort((group["doc_id"].to_numpy(), group["bucket"].to_numpy()))
    buckets, ids, families, tiles = (
        group[name].to_numpy()[order] for name in ("bucket", "doc_id", "family", "tile")
    )
    signatures = np.frombuffer(b"".join(group["signature"].take(order).to_pylist()), "<u2")
    signatures = signatures.reshape(len(ids), -1)
    one_tile = tiles.min() == tiles.max()
    edges = []
    ends = np.append(np.flatnonzero(np.diff(buckets)) + 1, len(buckets))
    for start, end in zip(np.append(0, ends[:-1]), ends, strict=True):
        family = families[start:end].copy()
        for row in range(end - start - 1):
            other = family[row + 1 :] != family[row]
            if not one_tile:
                other &= tiles[start + row + 1 : end] != tiles[start + row]
            rest = np.flatnonzero(other) + row + 1
            equal = signatures[start + rest] == signatures[start + row]
            near = rest[np.count_nonzero(equal, axis=1) >= FAMILY_AGREEMENT * equal.shape[1]]
            for found in near:
                if family[found] != family[row]:
                    edges.append((ids[start + row], ids[start + found]))
                    family[family == family[found]] = family[row]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _bucket_links(signed: DataFrame, found: DataFrame) -> DataFrame:
    """Edges between families that have texts alike in a bucket. ``found``: doc_id, family."""
    entries = signed.select("doc_id", "bands").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("family", "doc_id").alias("family"), F.explode("bands").alias("bucket")
    )
    # In a bucket of two, the first text was compared with all others.
    mixed = cut_lineage(
        entries.groupBy("bucket").agg(
            F.count("*").alias("n"), F.min("family").alias("low"), F.max("family").alias("high")
        ).where("n > 2 and low < high").select(
            "bucket", "n", F.ceil(F.col("n") / BUCKET_TEXTS).alias("tiles")
        )
    )
    small = mixed.where("tiles = 1").agg(F.sum("n")).first()[0] or 0
    packs = F.lit(-(-small // BUCKET_TEXTS) or 1)
    rows = join_splitting_hot_keys(
        entries, mixed, ["bucket"], "n", how="inner", spread_by=["doc_id"]
    ).join(signed.select("doc_id", "signature"), "doc_id").withColumn(
        "tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    ).withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    return rows.select(
        "bucket", "doc_id", "family", "tile", "signature",
        F.when(F.col("tiles") > 1, F.col("bucket")).otherwise(F.pmod("bucket", packs)).alias("pack"),
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
    ).groupBy("pack", "low", "high").applyInArrow(lambda group: _join_families(group), "a long, b long")


def _families(signed: DataFrame) -> DataFrame:
    """Texts that are near enough to be compared in full: doc_id, family and n_shingles."""
    buckets = signed.select("doc_id", F.explode("bands").alias("bucket"))
    first = buckets.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    pairs = join_splitting_hot_keys(
        buckets, first.where("n > 1"), ["bucket"], "n", how="inner", spread_by=["doc_id"]
    ).where("doc_id > first").select("doc_id", "first").distinct()
    own = signed.select("doc_id", "signature")
    there = signed.select(F.col("doc_id").alias("first"), F.col("signature").alias("other"))
    near = F.arrow_udf(agreement, "double")("signature", "other") >= FAMILY_AGREEMENT
    edges = pairs.join(own, "doc_id").join(there, "first").where(near).select("doc_id", "first")
    found = cut_lineage(connected_components(edges))
    more = _bucket_links(signed, found.toDF("doc_id", "family"))
    found = cut_lineage(connected_components(found.toDF("a", "b").unionByName(more)))
    heads = found.select(F.col("component").alias("node"), "component").distinct()
    members = found.unionByName(heads).toDF("doc_id", "family")
    return members.join(signed.select("doc_id", "n_shingles"), "doc_id")


def likely_among(df: DataFrame, members: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows whose id is among the members', and a few others.

    The members' hashed ids set bits in a map of fixed size, which is sent to all tasks, so
    most rows that a join would drop are not shuffled for it.
    """
    place = F.pmod(F.xxhash64(column), F.lit(BITMAP_BITS))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = members.select(bucket.alias("_bucket"), bit.alias("_bit")).groupBy("_bucket").agg(
        F.bitmap_construct_agg("_bit").alias("_bits")
    )
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    is_set = F.expr("shiftright(_byte, cast(_place % 8 as int)) % 2 = 1")
    return df.withColumn("_place", bit).join(F.broadcast(bitmap), bucket == F.col("_bucket")).withColumn(
        "_byte", byte.cast("int")
    ).where(is_set).select(*df.columns)


def _links(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges that connect all linked texts of every family."""
    tiles = members.groupBy("family").agg(
        F.greatest(
            F.ceil(F.count("*") / TILE_TEXTS), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)
        ).alias("tiles")
    )

    @releasing
    def extract(values: pa.Array) -> pa.Array:
        return pa.array((shingle_set(v.as_py(), words).tobytes() for v in values), pa.binary())

    own = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    placed = members.join(tiles, "family").select("doc_id", "family", "tiles", own.alias("tile"))
    rows = placed.join(likely_among(texts, members), "doc_id").select(
        "doc_id", "family", "tile", "tiles", F.arrow_udf(extract, "binary")("text").alias("shingles")
    ).withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    return rows.select(
        "doc_id", "tile", "shingles", "family",
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
    ).groupBy("family", "low", "high").applyInArrow(
        lambda group: _link_tiles(group, percent), "a long, b long"
    )


def near_duplicates(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """The near-duplicate component of every document.

    Two documents are linked if the distinct shingles of ``words`` lower-cased words they
    share are at least ``percent`` percent of those either has; a shorter text is one
    shingle. Returns doc_id, n_shingles, component_id (the smallest id reachable over
    links, the document's own included) and kept (whether that is its own id).

    Documents without a word are linked with nothing. Rows without an id are left out.
    Ids are expected to be unique: a repeated row gives a repeated result, and rows that
    share an id but not their text are judged one by one. Other columns are ignored.

    Links are confirmed on full sets. A link is missed only if its ends share no bucket and
    no chain of similar texts joins them: less than one in a million at 85 percent, one in 10,000 at 80.
    """
    texts = df.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
    )
    sign = F.arrow_udf(lambda values: _sign(values, words), SIGNED)
    signed = cut_lineage(texts.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"))
    some = signed.where("n_shingles > 0")
    copies = cut_lineage(
        some.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    )
    single = copies.select(F.col("first").alias("doc_id"))
    families = cut_lineage(_families(some.join(single, "doc_id", "left_semi").dropDuplicates(["doc_id"])))
    found = connected_components(_links(families, texts, words, percent))
    reached = copies.join(found.toDF("first", "component"), "first", "left").select(
        "digest", "copies", F.coalesce("component", "first").alias("component")
    )
    joined = join_splitting_hot_keys(
        signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")),
        reached, ["digest"], "copies", spread_by=["doc_id"],
    )
    component = F.coalesce("component", "doc_id")
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )
