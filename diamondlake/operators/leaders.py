"""Pitcher leaderboards for opening half-innings with two strikeout outs, and run value totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.functions.columns import display_name
from diamondlake.operators import expectancy as E
from diamondlake.operators.two_k import two_strikeout_starts
from diamondlake.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def pitcher_start_counts(starts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``n``: two-K starts credited to each pitcher; two 0-out strikeout plays count twice.

    A pitcher who throws a large share of all pitches is no problem here: the count is
    partially aggregated in every map task before the shuffle.
    """
    return starts.groupBy(*by, "pitcherid").agg(F.count(F.lit(1)).alias("n"))


def leader_order(measure: str = "n", id_col: str = "pitcherid") -> list[Column]:
    """Most starts first; equal counts go to the lower pitcher id."""
    return [F.col(measure).desc_nulls_last(), F.col(id_col).asc_nulls_last()]


def named_leader_order() -> list[Column]:
    """The same with names, should several people claim one id."""
    return [*leader_order(), F.col("Name").asc_nulls_last()]


def attach_player_names(
    df: DataFrame,
    register: DataFrame,
    id_col: str = "pitcherid",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``name_first`` and ``name_last`` through ``id_col = key_mlbam``.

    Unmatched ids keep one row with NULL names; an id held by two register rows gives two
    rows. Register rows without an id never match. The register is broadcast when its
    size is within the bound.
    """
    names = register.where(F.col("key_mlbam").isNotNull()).select(
        "key_mlbam", "name_first", "name_last"
    )
    names = broadcast_if_small(names, max_broadcast_rows)
    return df.join(names, F.col(id_col) == names["key_mlbam"], "left").drop("key_mlbam")


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in the given order; ties at the boundary are cut."""
    return df.orderBy(*order).limit(k)


def two_k_leaders(plays: DataFrame, register: DataFrame, k: int = 10) -> DataFrame:
    """Top pitchers by two-K starts, with register names: ``pitcherid, n, Name``.

    Counts are aggregated per pitcher before names are joined, so a pitcher with many
    pitches is one row on the join.
    """
    counts = pitcher_start_counts(two_strikeout_starts(plays))
    named = attach_player_names(counts, register).withColumn(
        "Name", display_name("name_first", "name_last")
    )
    return top_k(named, named_leader_order(), k).select("pitcherid", "n", "Name")


def two_k_leaders_by_season(plays: DataFrame, k: int = 10) -> DataFrame:
    """Top pitchers of each season by two-K starts: ``season, rank, pitcherid, n``.

    Written as ``row_number() <= k`` per season, which Spark plans with a partial group
    limit, so each map task forwards at most ``k`` rows per season to the final ranking.
    """
    seasons = plays.withColumn("season", F.year("game_date"))
    counts = pitcher_start_counts(two_strikeout_starts(seasons, by=["season"]), by=["season"])
    return (
        ranked_within(counts, ["season"], leader_order(), k)
        .select("season", "rank", "pitcherid", "n")
        .orderBy("season", "rank")
    )


def ranked_within(df: DataFrame, by: Sequence[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def run_value_totals(
    plays: DataFrame,
    keys: Sequence[str],
    values: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Per key: plays and the sum of their events' run values.

    ``plays`` are qualifying plays. They are first counted per key and event type
    (partial aggregation absorbs a hot key such as a pitcher with a large share of all
    pitches), then weighted by the small per-event value table, broadcast within bound.
    """
    counts = plays.groupBy(*keys, "event_type").agg(F.count(F.lit(1)).alias("_plays"))
    weights = broadcast_if_small(values, max_broadcast_rows)
    return (
        counts.join(weights, "event_type", "left")
        .groupBy(*keys)
        .agg(
            F.sum("_plays").alias("plays"),
            F.sum(F.col("_plays") * F.col("run_value")).alias("run_value_total"),
        )
    )
