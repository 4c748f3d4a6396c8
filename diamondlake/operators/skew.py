"""Joining many rows to one row per key, kept balanced when a key holds a large share.

A shuffle join sends every row of a key to one task. When a single key (a half-inning, a
pitcher) may hold a large share of all rows, that task holds them all. Here the rows of
a *hot* key are spread over several salt values and the key's one row on the other side
is copied once per salt value, so several tasks share the hot key. Keys below the
threshold join as they are, so the copies cost nothing for the common case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.session import cut_lineage

SALT = "_salt"
PIECES = "_pieces"

# A key with more rows than this is split.
DEFAULT_HOT_ROWS = 2_000_000
# Hot keys are broadcast; with more of them than this, only the largest are split.
DEFAULT_MAX_HOT_KEYS = 1_000_000

SUPPORTED = ("left", "inner", "left_semi", "left_anti")


def join_splitting_hot_keys(
    large: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    rows: str,
    how: str = "left",
    spread_by: Sequence[str] = (),
    hot_rows: int | None = None,
    max_hot_keys: int | None = None,
) -> DataFrame:
    """Join ``large`` to ``per_key`` (at most one row per key) on ``keys``.

    ``rows`` names the column of ``per_key`` that counts the rows of ``large`` holding
    the key; an upper bound will do. It is not part of the result. A key with more than
    ``hot_rows`` rows is hot: its rows in ``large`` are spread over as many salt values as
    ``hot_rows`` goes into them, rounded up, by a hash of ``spread_by`` (columns that tell its rows apart; a hash, not a
    random number, so a retried task sends every row where the first attempt did), and
    its row in ``per_key`` is copied once per salt value.

    ``per_key`` is stored once in the shared checkpoint folder, since it is read twice:
    to count the hot keys and to be joined. With no hot key this is the plain join. The
    hot keys (at most all rows / ``hot_rows`` of them) are broadcast; while they are more
    than ``max_hot_keys``, ``hot_rows`` is doubled, so the largest keys are always split.

    Every row of ``large`` meets its key's row exactly once, so ``left``, ``inner``,
    ``left_semi`` and ``left_anti`` give what the plain join gives. Unset sizes take
    the module defaults.
    """
    hot_rows = DEFAULT_HOT_ROWS if hot_rows is None else hot_rows
    max_hot_keys = DEFAULT_MAX_HOT_KEYS if max_hot_keys is None else max_hot_keys
    if how not in SUPPORTED:
        raise ValueError(f"join type {how!r} is not one of {SUPPORTED}")
    if not spread_by:
        raise ValueError("name the columns that spread the rows of a hot key")
    keys = list(keys)
    per_key = cut_lineage(per_key)
    while (hot_keys := per_key.where(F.col(rows) > hot_rows).count()) > max_hot_keys:
        hot_rows *= 2
    if hot_keys == 0:
        return large.join(per_key.drop(rows), keys, how)
    pieces = F.ceil(F.col(rows) / F.lit(hot_rows)).cast("int").alias(PIECES)
    hot = F.broadcast(per_key.where(F.col(rows) > hot_rows).select(*keys, pieces))

    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.col(PIECES)).cast("int")
    salted = (
        large.join(hot, keys, "left")
        .withColumn(SALT, F.when(F.col(PIECES).isNotNull(), spread).otherwise(F.lit(0)))
        .select(*large.columns, SALT)
    )
    copies = F.when(
        F.col(PIECES).isNotNull(), F.sequence(F.lit(0), F.col(PIECES) - 1)
    ).otherwise(F.array(F.lit(0)))
    values = [c for c in per_key.columns if c not in keys and c != rows]
    side = per_key.join(hot, keys, "left").select(*keys, *values, F.explode(copies).alias(SALT))
    return salted.join(side, [*keys, SALT], how).drop(SALT)
