"""The two-strikeout rule: what if a half-inning ended when each of its first two outs was a strikeout?

A *strikeout* here is a regular-season pitch whose event is exactly ``strikeout`` (a
``strikeout_double_play`` does not count) with none or one out, in any inning or park.
A *two-K half-inning* holds a 0-out strikeout and a 1-out strikeout; batters and pitchers
need not match, and others may reach base in between. Truncation removes every pitch
thrown with two outs in a two-K half-inning, so its closing score is recomputed from the
pitches that remain.

Summaries read half-inning quantities (closing score before and after the cut, the two
strikeout flags) off half-inning cells (see ``diamondlake.operators.expectancy``), so standard
and two-K results come from one pass over the pitches. Pitch-level results take them from a
window over each half-inning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.columns import state_key
from diamondlake.operators import expectancy as E
from diamondlake.operators.skew import join_splitting_hot_keys
from diamondlake.schema import HALF_INNING, STATE
from diamondlake.session import cut_lineage

STRIKEOUT = "strikeout"


def is_strikeout(outs: int | None = None, game_type: str = E.REGULAR_SEASON) -> Column:
    """Regular-season pitch whose event is exactly ``strikeout``, optionally at given outs."""
    cond = (F.col("game_type") == game_type) & (F.col("event_type") == STRIKEOUT)
    if outs is not None:
        cond = cond & (F.col("outs_before") == outs)
    return cond


def _flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (NULL counts as false); aggregate with ``max``."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def _not_two_outs() -> Column:
    return F.coalesce(F.col("outs_before") != 2, F.lit(True))


def strikeout_plays(plays: DataFrame, outs: int) -> DataFrame:
    """Regular-season pitches whose event is exactly ``strikeout``, thrown at ``outs`` outs."""
    return plays.where(is_strikeout(outs))


def join_run_values(standard: DataFrame, variant: DataFrame, suffix: str = "_2K") -> DataFrame:
    """``event_type, run_value, run_value{suffix}`` from two run value tables.

    A full join on the event type: an event missing on one side gets NULL there. Both
    tables hold one row per event type.
    """
    left = standard.select("event_type", "run_value")
    right = variant.select("event_type", F.col("run_value").alias(f"run_value{suffix}"))
    return left.join(right, "event_type", "full").orderBy(
        F.col("run_value").desc_nulls_last(), "event_type"
    )


def half_inning_context(plays: DataFrame) -> DataFrame:
    """One row per half-inning: ``inning_max_score``, ``two_k``, ``inning_max_score_2k``
    and ``pitches`` (its number of pitch rows).

    Partial aggregation keeps a half-inning with many pitches from piling up in one task.
    """
    return (
        plays.groupBy(*HALF_INNING)
        .agg(
            F.count(F.lit(1)).alias(E.PITCHES),
            F.max("post_bat_score").alias("inning_max_score"),
            ((F.max(_flag(is_strikeout(0))) == 1) & (F.max(_flag(is_strikeout(1))) == 1)).alias(
                "two_k"
            ),
            F.max(F.when(_not_two_outs(), F.col("post_bat_score"))).alias("_close_before_two_outs"),
        )
        .select(
            *HALF_INNING,
            E.PITCHES,
            "inning_max_score",
            "two_k",
            F.when(F.col("two_k"), F.col("_close_before_two_outs"))
            .otherwise(F.col("inning_max_score"))
            .alias("inning_max_score_2k"),
        )
    )


def strikeout_matchups(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each strikeout at 0 and 1 out, one row per outs, half-inning, batter and pitcher.

    ``strikeout_pitch`` is the least ``pitch_number`` of the group's rows. ``by`` adds
    grouping columns such as ``season``.
    """
    return (
        plays.where(is_strikeout() & F.col("outs_before").isin(0, 1))
        .groupBy(*by, "outs_before", *HALF_INNING, "batterid", "pitcherid")
        .agg(F.min("pitch_number").alias("strikeout_pitch"))
    )


def two_strikeout_starts(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """0-out strikeout matchups of half-innings that also hold a 1-out strikeout.

    A semi join against the half-innings of the 1-out matchups keeps each 0-out matchup
    once however many a 1-out strikeout may follow it. The 1-out side is one row per
    half-inning with its number of 0-out matchups, so a half-inning with very many of
    them is split over several tasks.
    """
    matchups = cut_lineage(strikeout_matchups(plays, by))
    first = matchups.where(F.col("outs_before") == 0)
    sizes = first.groupBy(*HALF_INNING).agg(F.count(F.lit(1)).alias("_first"))
    second = (
        matchups.where(F.col("outs_before") == 1)
        .select(*HALF_INNING)
        .distinct()
        .join(sizes, HALF_INNING, "left")
        .fillna(0, ["_first"])
    )
    starts = join_splitting_hot_keys(
        first, second, HALF_INNING, "_first", "left_semi", spread_by=["batterid", "pitcherid"]
    )
    return starts.select(*by, *HALF_INNING, "batterid", "pitcherid", "strikeout_pitch")


def truncate_innings(plays: DataFrame) -> DataFrame:
    """Pitches left after cutting every two-K half-inning short, with their ``ident``.

    Whether a half-inning is cut is known from a window over its pitches, some dozens with one
    row per pitch, so the plays are read once; plays stored by game are not shuffled for it.
    ``ident`` runs ``gameid, inning, inning_topbot, outs_before`` together as text. It is
    ambiguous across games (game 1, inning 11 and game 11, inning 1 read alike), so the
    cut itself matches on the half-inning columns, never on ``ident``.
    """
    w = E.over_half_inning()
    two_k = (F.max(_flag(is_strikeout(0))).over(w) == 1) & (F.max(_flag(is_strikeout(1))).over(w) == 1)
    kept = plays.withColumn("_two_k", two_k).where(~F.col("_two_k") | _not_two_outs()).drop("_two_k")
    return kept.withColumn("ident", state_key("gameid", "inning", "inning_topbot", "outs_before"))


def comparison_summary(plays: DataFrame, by: Sequence[str] = (), **sample) -> DataFrame:
    """State-event summary with a standard variant (suffix ``""``) and a two-K one (``_2K``).

    Half-inning cells carry the strikeout flags and the highest score before two outs;
    a window over each half-inning's cells (a bounded number of rows) combines them.
    """
    extra = {
        "k0": F.max(_flag(is_strikeout(0))),
        "k1": F.max(_flag(is_strikeout(1))),
        "max_score_before_two_outs": F.max(F.when(_not_two_outs(), F.col("post_bat_score"))),
    }
    w = E.over_half_inning()
    cells = (
        E.half_inning_cells(plays, by, extra, **sample)
        .withColumns(
            {
                "inning_max_score": F.max("max_score").over(w),
                "two_k": (F.max("k0").over(w) == 1) & (F.max("k1").over(w) == 1),
                "_close_before_two_outs": F.max("max_score_before_two_outs").over(w),
            }
        )
        .withColumn(
            "inning_max_score_2k",
            F.when(F.col("two_k"), F.col("_close_before_two_outs")).otherwise(
                F.col("inning_max_score")
            ),
        )
    )
    variants = {
        "": (F.lit(True), F.col("inning_max_score")),
        "_2K": (~F.col("two_k") | _not_two_outs(), F.col("inning_max_score_2k")),
    }
    return E.summarize_cells(cells, by, variants)


def two_k_run_expectancy(plays: DataFrame, by: Sequence[str] = (), **sample) -> DataFrame:
    """Run expectancy matrix over truncated pitches, closing scores recomputed."""
    summary = comparison_summary(plays, by, **sample)
    return E.run_expectancy_from_summary(summary, by, "_2K").orderBy(*by, *STATE)


def two_k_run_values(plays: DataFrame, by: Sequence[str] = (), **sample) -> DataFrame:
    """Run values per event type under the two-K rule, measured against its own RE matrix."""
    values = E.run_values_from_summary(comparison_summary(plays, by, **sample), by, "_2K")
    return values.where(F.col("n") > 0)


def run_value_comparison(plays: DataFrame, by: Sequence[str] = (), **sample) -> DataFrame:
    """Standard run value beside the two-K run value per event type, highest standard first.

    Every two-K play is also a standard play, so each event appears on the standard side;
    an event whose plays were all cut has a NULL ``run_value_2K``.
    """
    return comparison_from_summary(comparison_summary(plays, by, **sample), by)


def comparison_from_summary(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Standard and two-K run values from a comparison summary, highest standard first."""
    values = E.event_values_from_summary(summary, by, ["", "_2K"])
    return values.select(*by, "event_type", "run_value", "run_value_2K").orderBy(
        *by, F.col("run_value").desc_nulls_last(), "event_type"
    )


def two_k_half_innings(plays: DataFrame) -> DataFrame:
    """One row per half-inning with its season, flags and closing scores.

    ``first_pitch`` holds the date and pitcher of its first pitch.
    ``low_score`` is the lowest ``bat_score_before``; ``close`` and ``close_2k`` are the
    closing scores before and after truncation. Partial aggregation keeps a large
    half-inning from concentrating in one task.
    """
    not_two_outs = _not_two_outs()

    def any_of(cond: Column) -> Column:
        return F.coalesce(F.max(_flag(cond)), F.lit(0)) == 1

    return (
        plays.groupBy(*HALF_INNING)
        .agg(
            F.min(F.year("game_date")).alias("season"),
            F.min_by(
                F.struct("game_date", "pitcherid"), F.struct("pa_number", "pitch_number")
            ).alias("first_pitch"),
            any_of(F.col("game_type") == E.REGULAR_SEASON).alias("regular"),
            any_of(is_strikeout(0)).alias("_k0"),
            any_of(is_strikeout(1)).alias("_k1"),
            F.min("bat_score_before").alias("low_score"),
            F.max("post_bat_score").alias("close"),
            F.max(F.when(not_two_outs, F.col("post_bat_score"))).alias("_close_before_two_outs"),
        )
        .withColumn("two_k", F.col("_k0") & F.col("_k1"))
        .withColumn(
            "close_2k",
            F.when(F.col("two_k"), F.col("_close_before_two_outs")).otherwise(F.col("close")),
        )
        .drop("_k0", "_k1", "_close_before_two_outs")
    )


def two_k_runs_removed_by_season(plays: DataFrame) -> DataFrame:
    """Per season: two-K half-innings and the runs they scored before and after the cut."""
    halves = two_k_half_innings(plays).where(F.col("two_k"))
    return (
        halves.groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("two_k"),
            F.sum(F.col("close") - F.col("low_score")).alias("runs_before"),
            F.sum(F.col("close_2k") - F.col("low_score")).alias("runs_after"),
        )
        .orderBy("season")
    )


def two_k_start_rate_by_season(plays: DataFrame) -> DataFrame:
    """Per season: regular-season half-innings, how many are two-K, and the share."""
    halves = two_k_half_innings(plays).where(F.col("regular"))
    return (
        halves.groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("half_innings"),
            F.count(F.when(F.col("two_k"), F.lit(1))).alias("two_k"),
        )
        .withColumn("share", F.col("two_k") / F.col("half_innings"))
        .orderBy("season")
    )
