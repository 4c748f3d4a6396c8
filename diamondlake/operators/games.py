"""Results per game: park factors, and scores as they would be under the two-strikeout rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondlake.operators import expectancy as E
from diamondlake.operators.two_k import two_k_half_innings


def regular_season(plays: DataFrame) -> DataFrame:
    """Pitches of regular-season games."""
    return plays.where(F.col("game_type") == E.REGULAR_SEASON)


def park_run_factors(plays: DataFrame) -> DataFrame:
    """Per home team: mean runs of its home games over mean runs of its road games.

    Columns: ``team, home_games, road_games, factor``. The factor is NULL for a team without
    road games or without runs in them. A game's teams are those of its first pitch.
    """
    first = F.struct("pa_number", "pitch_number")

    def score(half: str) -> Column:
        closing = F.max(F.when(F.col("inning_topbot") == half, F.col("post_bat_score")))
        return F.coalesce(closing, F.lit(0))

    games = regular_season(plays).groupBy("gameid").agg(
        F.min_by(F.struct("home_team", "vis_team"), first).alias("teams"),
        (score("Top") + score("Bot")).alias("runs"),
    )
    sides = games.select(
        "runs",
        F.explode(
            F.array(
                F.struct(F.col("teams.home_team").alias("team"), F.lit(True).alias("home")),
                F.struct(F.col("teams.vis_team").alias("team"), F.lit(False).alias("home")),
            )
        ).alias("side"),
    ).select("side.*", "runs")
    home = F.col("home")
    return (
        sides.groupBy("team")
        .agg(
            F.count_if(home).alias("home_games"),
            F.count_if(~home).alias("road_games"),
            F.try_divide(
                F.avg(F.when(home, F.col("runs"))), F.avg(F.when(~home, F.col("runs")))
            ).alias("factor"),
        )
        .where(F.col("home_games") > 0)
        .orderBy(F.col("factor").desc_nulls_last(), "team")
    )


def two_k_game_results(plays: DataFrame) -> DataFrame:
    """Score and winner of every regular-season game, as played and under the two-K rule.

    A half-inning's runs are its closing score minus its lowest score before a pitch, and 0
    where no closing score is known. Half-innings are neither added nor taken away.
    """
    halves = two_k_half_innings(regular_season(plays))

    def runs(half: str, close: str) -> Column:
        scored = F.coalesce(F.col(close) - F.col("low_score"), F.lit(0))
        return F.sum(F.when(F.col("inning_topbot") == half, scored).otherwise(0))

    def winner(home: str, visitor: str) -> Column:
        return (
            F.when(F.col(home) > F.col(visitor), "home")
            .when(F.col(home) < F.col(visitor), "visitor")
            .otherwise("tie")
        )

    return (
        halves.groupBy("gameid")
        .agg(
            runs("Bot", "close").alias("home_runs"),
            runs("Top", "close").alias("vis_runs"),
            runs("Bot", "close_2k").alias("home_runs_2K"),
            runs("Top", "close_2k").alias("vis_runs_2K"),
        )
        .withColumn("winner", winner("home_runs", "vis_runs"))
        .withColumn("winner_2K", winner("home_runs_2K", "vis_runs_2K"))
    )


def two_k_rate_by_pitcher_season(plays: DataFrame) -> DataFrame:
    """Per season and pitcher: half-innings started, how many are two-K, and the share.

    The pitcher of a half-inning's first pitch starts it, whoever pitches later; the date of
    that pitch gives the season.
    """
    return (
        two_k_half_innings(regular_season(plays))
        .groupBy(F.year("first_pitch.game_date").alias("season"), "first_pitch.pitcherid")
        .agg(F.count(F.lit(1)).alias("half_innings"), F.count_if("two_k").alias("two_k"))
        .withColumn("share", F.col("two_k") / F.col("half_innings"))
    )
