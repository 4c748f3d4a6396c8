"""What a play or pitch changed: run expectancy or win expectancy after it, minus before.

A *move* is a pitch with the state it was thrown in and the state of the pitch that follows.
Moves are found by windows over half-innings or games. Current pitches hold each pitch once,
so such a group has at most a few hundred rows however large the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.operators import expectancy as E
from diamondlake.schema import HALF_INNING, STATE
from diamondlake.session import broadcast_if_small, cut_lineage

PITCH_ORDER = ["pa_number", "pitch_number"]
COUNT_STATE = [*STATE, "balls", "strikes"]
WIN_STATE = ["inning", "inning_topbot", *STATE, "home_lead"]

ON_BASE_EVENTS = ["single", "double", "triple", "home_run", "walk", "hit_by_pitch"]
NOT_AN_APPEARANCE = ["caught_stealing", "pickoff", "truncated_pa"]


def half_inning_moves(plays: DataFrame, state: Sequence[str] = STATE) -> DataFrame:
    """Add ``state``, ``next_state`` (NULL after the last pitch), ``rest`` and ``scored``.

    The next pitch is that of the half-inning, with or without an event.
    """
    half = Window.partitionBy(*HALF_INNING)
    here = F.struct(*state)
    return plays.withColumns(
        {
            "state": here,
            "next_state": F.lead(here).over(half.orderBy(*PITCH_ORDER)),
            "rest": F.max("post_bat_score").over(half) - F.col("bat_score_before"),
            "scored": F.col("post_bat_score") - F.col("bat_score_before"),
        }
    )


def summarize_moves(moves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Moves counted per key, state and next state; run values need nothing more."""
    return moves.groupBy(*keys, "state", "next_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("scored").alias("runs"),
        F.count("scored").alias("scored_known"),
        F.sum("rest").alias("rest"),
        F.count("rest").alias("rest_known"),
    )


def attach_before_and_after(moves: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: the ``value`` of the state and of the next state.

    ``values`` holds ``state, value``, one row per state; states are few, so the table is
    broadcast when it is within the size bound.
    """
    values = broadcast_if_small(values)
    before = values.select("state", F.col("value").alias("before"))
    after = values.select(F.col("state").alias("next_state"), F.col("value").alias("after"))
    return moves.join(before, "state", "left").join(after, "next_state", "left")


def run_changes(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``n``, ``runs``, ``total`` change in run expectancy plus runs, and ``known``.

    ``known`` counts the moves whose change is known. Nothing is expected after the last
    pitch of a half-inning. ``total`` is NULL when no change is known.
    """
    summary = cut_lineage(summary)
    re = summary.groupBy("state").agg(F.try_divide(F.sum("rest"), F.sum("rest_known")).alias("value"))
    after = F.when(F.col("next_state").isNull(), F.lit(0.0)).otherwise(F.col("after"))
    change = after - F.col("before")
    return (
        attach_before_and_after(summary, re)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.sum("runs").alias("runs"),
            F.sum(change * F.col("scored_known") + F.col("runs")).alias("total"),
            F.sum(F.when(change.isNotNull(), F.col("scored_known"))).alias("known"),
        )
    )


def re24_run_values(plays: DataFrame) -> DataFrame:
    """Per event type: mean run expectancy after its plays, minus before, plus runs scored."""
    moves = half_inning_moves(plays).where(E.qualifying())
    changes = run_changes(summarize_moves(moves, ["event_type"]), ["event_type"])
    return changes.select(
        "event_type", "n", "runs", F.try_divide("total", "known").alias("run_value")
    ).orderBy(F.col("run_value").desc_nulls_last(), "event_type")


def pitch_type_run_values(plays: DataFrame) -> DataFrame:
    """Per pitcher and pitch type: pitches, and the runs they cost (saved, if negative).

    Run expectancy is per count and base-out state, over every pitch of the sample.
    """
    keys = ["pitcherid", "pitch_type"]
    moves = half_inning_moves(plays, COUNT_STATE).where(E.qualifying_pitch())
    changes = run_changes(summarize_moves(moves, keys), keys)
    return changes.select(*keys, F.col("n").alias("pitches"), F.col("total").alias("run_value"))


def game_moves(plays: DataFrame) -> DataFrame:
    """Plays of decided regular-season games: ``batterid, state, next_state, result``.

    ``result`` is 1 when the home side won, 0 when it lost and 0.5 for a level score. A game
    without a known score of either side is left out.
    """
    game = Window.partitionBy("gameid")
    home_bats = F.col("inning_topbot") == "Bot"

    def final(batting: Column) -> Column:
        return F.max(F.when(batting, F.col("post_bat_score"))).over(game)

    lead = F.col("bat_score_before") - F.col("field_score")
    result = (F.signum(F.col("_home") - F.col("_away")) + 1) / 2
    return (
        plays.where(F.col("game_type") == E.REGULAR_SEASON)
        .withColumns({"_home": final(home_bats), "_away": final(F.col("inning_topbot") == "Top")})
        .withColumns({"result": result, "home_lead": F.when(home_bats, lead).otherwise(-lead)})
        .where(F.col("result").isNotNull() & (F.col("event_type") != E.MISSING_EVENT_TEXT))
        .withColumn("state", F.struct(*WIN_STATE))
        .withColumn("next_state", F.lead("state").over(game.orderBy(*PITCH_ORDER)))
        .select("batterid", "state", "next_state", "result")
    )


def win_expectancy(moves: DataFrame) -> DataFrame:
    """Share of games the home side won from each state, one column per part of the state."""
    return moves.groupBy("state").agg(F.avg("result").alias("value")).select("state.*", "value")


def win_probability_added(moves: DataFrame, expectancy: DataFrame) -> DataFrame:
    """Per batter: plays, and by how much they moved the chance of the batter's side to win."""
    values = expectancy.select(F.struct(*WIN_STATE).alias("state"), "value")
    after = F.when(F.col("next_state").isNull(), F.col("result")).otherwise(F.col("after"))
    gain = after - F.col("before")
    gain = F.when(F.col("state.inning_topbot") == "Top", -gain).otherwise(gain)
    return (
        attach_before_and_after(moves, values)
        .groupBy("batterid")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum(gain).alias("wpa"))
    )


def batter_woba_by_season(plays: DataFrame) -> DataFrame:
    """Weighted on-base average per season and batter: ``season, batterid, appearances, woba``.

    An on-base event weighs its run value of that season above the mean appearance that did
    not reach base; other appearances weigh nothing. The mean weight of a batter is scaled so
    that the season's average equals its share of appearances that reached base. Case and
    outer spaces of event names are ignored. Plays of half-innings without a known score
    are left out. The pitches are read once, into counts per season, batter, event and state.
    """
    event = F.lower(F.trim("event_type"))
    plays = plays.withColumns(
        {
            "season": F.year("game_date"),
            "event_type": F.when(event == "na", E.MISSING_EVENT_TEXT).otherwise(event),
        }
    )
    by_batter = ["season", "batterid"]
    close = F.col("inning_max_score")
    cells = E.half_inning_cells(plays, by_batter).withColumn(
        "inning_max_score", F.max("max_score").over(E.over_half_inning())
    )
    counts = cut_lineage(E.summarize_cells(cells, by_batter, {"": (close.isNotNull(), close)}))
    summary = counts.groupBy("season", "event_type", *STATE).agg(
        *[F.sum(c).alias(c) for c in ("n", "runs", "rested")]
    )
    values = E.event_values_from_summary(summary, ["season"]).where(F.col("n") > 0)
    other = F.lit(False)
    for text in NOT_AN_APPEARANCE:
        other = other | F.col("event_type").contains(text)
    season = Window.partitionBy("season")
    reached = F.col("event_type").isin(ON_BASE_EVENTS)

    def season_sum(value: Column) -> Column:
        return F.sum(value).over(season)

    missed = F.when(~reached, F.col("n"))
    weights = (
        values.where(~other)
        .withColumn("_base", season_sum(missed * F.col("run_value")) / season_sum(missed))
        .withColumn("_weight", F.when(reached, F.col("run_value") - F.col("_base")).otherwise(0.0))
        .withColumn(
            "_scale",
            F.try_divide(
                season_sum(F.when(reached, F.col("n")).otherwise(0)).cast("double"),
                season_sum(F.col("n") * F.col("_weight")),
            ),
        )
        .select("season", "event_type", "_weight", "_scale")
    )
    return (
        counts.where((F.col("n") > 0) & ~other)
        .join(broadcast_if_small(weights), ["season", "event_type"])
        .groupBy(*by_batter)
        .agg(
            F.sum("n").alias("appearances"),
            (F.sum(F.col("n") * F.col("_weight")) / F.sum("n") * F.first("_scale")).alias("woba"),
        )
    )
