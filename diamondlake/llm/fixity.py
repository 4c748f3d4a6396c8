"""Finds damage between two replicas of an archive by comparing hash trees.

Every record of an archive file is hashed with its offset. Ordered ranges of offsets are
hashed over the records in them, ranges are hashed together ``FANOUT`` at a time, and so on
up to one root per file. Replicas with equal roots are equal. Where roots differ, only the
branches that differ are followed down to the records that changed, are missing or are new.

A tree is stored once and can be kept beside its archive: a later audit reads one small
row per file and the branches that lead to damage, not the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.session import cut_lineage

# Bytes of a file that the lowest ranges cover, and nodes hashed together above them.
RANGE_BYTES, FANOUT = 1 << 16, 16
RECORD = -1  # the level of single records; ranges have levels from 0


def hash_tree(
    records: DataFrame, archive: str = "archive", offset: str = "offset", record: str = "record",
    range_bytes: int = RANGE_BYTES, fanout: int = FANOUT,
) -> DataFrame:
    """The hash tree of every archive file: archive, level, node, parent and digest.

    ``records`` has the name of the file, the offset in it and the bytes of each record. The
    node of a record is its offset. All files have as many levels as the longest needs, so a
    replica's tree has to be built with the same ``range_bytes`` and ``fanout``; trees of
    different height are compared from the lower top. Rows without a file name or an offset
    are left out, a null record counts as empty, and repeated rows count once. Records that
    differ at one offset are hashed together. Other columns are ignored.
    """
    content = F.coalesce(F.col(record).cast("binary"), F.lit("").cast("binary"))
    leaves = records.select(
        F.col(archive).cast("string").alias("archive"), F.col(offset).cast("long").alias("node"),
        F.sha2(content, 256).alias("digest"),
    ).dropna()
    # Copies of a record collapse before anything is gathered.
    single = leaves.distinct().groupBy("archive", "node").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list("digest")), " "), 256).alias("digest")
    )
    levels = [cut_lineage(single.withColumn("parent", F.floor(F.col("node") / range_bytes)))]
    last = levels[0].agg(F.max("parent")).first()[0] or 0
    while True:
        children = F.array_sort(F.collect_list(F.struct("node", "digest")))
        above = levels[-1].groupBy("archive", F.col("parent").alias("above")).agg(
            F.sha2(F.to_json(children), 256).alias("digest")
        ).select("archive", F.col("above").alias("node"), "digest",
                 F.floor(F.col("above") / fanout).alias("parent"))
        levels.append(cut_lineage(above))
        if last == 0:
            break
        last //= fanout
    found = levels[0].withColumn("level", F.lit(RECORD))
    for level, nodes in enumerate(levels[1:]):
        found = found.unionByName(nodes.withColumn("level", F.lit(level)))
    return found.select("archive", "level", "node", "parent", "digest")


def _differing(one: DataFrame, other: DataFrame) -> DataFrame:
    sides = one.select("archive", "node", F.col("digest").alias("here")).join(
        other.select("archive", "node", F.col("digest").alias("there")), ["archive", "node"], "full"
    )
    return sides.where(~F.col("here").eqNullSafe(F.col("there")))


def find_damage(tree: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which a replica differs: archive, offset and damage.

    ``damage`` is ``changed``, ``missing`` (from the replica) or ``added`` (only there).
    ``tree`` and ``replica`` are hash trees of the two copies.
    """
    tops = [side.agg(F.max("level")).first()[0] for side in (tree, replica)]
    top = min((level for level in tops if level is not None), default=RECORD)
    wrong = _differing(tree.where(F.col("level") == top), replica.where(F.col("level") == top))
    for level in range(top - 1, RECORD - 1, -1):
        branches = cut_lineage(wrong.select("archive", F.col("node").alias("parent")))
        below = [
            side.where(F.col("level") == level).join(branches, ["archive", "parent"], "left_semi")
            for side in (tree, replica)
        ]
        wrong = _differing(*below)
    damage = F.when(F.col("there").isNull(), "missing").when(F.col("here").isNull(), "added")
    return wrong.select(
        "archive", F.col("node").alias("offset"), damage.otherwise("changed").alias("damage")
    )
