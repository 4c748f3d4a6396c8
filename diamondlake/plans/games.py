"""Queries about whole games and who started their half-innings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diamondlake.operators import games as G
from diamondlake.plans.common import CURRENT_PITCHES_CTE, TWO_K_CTE, current_plays, with_ctes


def park_run_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each home park raises or lowers scoring."""
    return G.park_run_factors(current_plays(spark, data_dir))


def two_k_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regular-season game's score and winner, as played and under the two-K rule."""
    return G.two_k_game_results(current_plays(spark, data_dir))


def two_k_rate_by_pitcher_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the half-innings each pitcher started that open with two strikeout outs."""
    return G.two_k_rate_by_pitcher_season(current_plays(spark, data_dir))


# Reference SQL (DuckDB) stating what each query above returns.

PARK_RUN_FACTORS_SQL = with_ctes(
    CURRENT_PITCHES_CTE,
    """
codes AS (SELECT * FROM (VALUES ('FLA', 'MIA'), ('KC', 'KCR'), ('SD', 'SDP'), ('SF', 'SFG'),
                                ('TB', 'TBR')) AS t(old, new))""",
    """
games AS (
  SELECT game_pk, arg_min(home_team, at_bat_number * 1000 + pitch_number) AS home,
         arg_min(away_team, at_bat_number * 1000 + pitch_number) AS away,
         coalesce(max(post_bat_score) FILTER (inning_topbot = 'Top'), 0)
         + coalesce(max(post_bat_score) FILTER (inning_topbot = 'Bot'), 0) AS runs
  FROM cur WHERE game_type = 'R' GROUP BY game_pk)""",
    """
sides AS (
  SELECT coalesce(new, team) AS team, at_home, runs FROM (
    SELECT home AS team, true AS at_home, runs FROM games
    UNION ALL SELECT away, false, runs FROM games) LEFT JOIN codes ON team = old)""",
) + """
SELECT team, count(*) FILTER (at_home) AS home_games, count(*) FILTER (NOT at_home) AS road_games,
       avg(runs) FILTER (at_home) / nullif(avg(runs) FILTER (NOT at_home), 0) AS factor
FROM sides GROUP BY team HAVING home_games > 0"""

TWO_K_GAME_RESULTS_SQL = with_ctes(
    CURRENT_PITCHES_CTE,
    TWO_K_CTE,
    """
low AS (SELECT game_pk, inning, inning_topbot, min(bat_score) AS low, max(post_bat_score) AS close
        FROM cur WHERE game_type = 'R' GROUP BY ALL)""",
    """
cut AS (SELECT game_pk, inning, inning_topbot, max(post_bat_score) AS close_2k
        FROM trunc WHERE game_type = 'R' GROUP BY ALL)""",
    """
scores AS (
  SELECT game_pk AS gameid,
    CAST(sum(CASE WHEN inning_topbot = 'Bot' THEN coalesce(close - low, 0) ELSE 0 END) AS BIGINT) AS home_runs,
    CAST(sum(CASE WHEN inning_topbot = 'Top' THEN coalesce(close - low, 0) ELSE 0 END) AS BIGINT) AS vis_runs,
    CAST(sum(CASE WHEN inning_topbot = 'Bot' THEN coalesce(close_2k - low, 0) ELSE 0 END) AS BIGINT) AS home_runs_2K,
    CAST(sum(CASE WHEN inning_topbot = 'Top' THEN coalesce(close_2k - low, 0) ELSE 0 END) AS BIGINT) AS vis_runs_2K
  FROM low LEFT JOIN cut USING (game_pk, inning, inning_topbot) GROUP BY game_pk)""",
) + """
SELECT *, CASE WHEN home_runs > vis_runs THEN 'home' WHEN home_runs < vis_runs THEN 'visitor'
               ELSE 'tie' END AS winner,
       CASE WHEN home_runs_2K > vis_runs_2K THEN 'home' WHEN home_runs_2K < vis_runs_2K
            THEN 'visitor' ELSE 'tie' END AS winner_2K
FROM scores"""

TWO_K_RATE_BY_PITCHER_SEASON_SQL = with_ctes(
    CURRENT_PITCHES_CTE,
    TWO_K_CTE,
    """
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY game_pk, inning, inning_topbot
                               ORDER BY at_bat_number, pitch_number) AS place
  FROM cur WHERE game_type = 'R')""",
) + """
SELECT year(game_date) AS season, pitcher AS pitcherid, count(*) AS half_innings,
       count(t.game_pk) AS two_k, count(t.game_pk) / count(*) AS share
FROM firsts f LEFT JOIN twok t
  ON f.game_pk = t.game_pk AND f.inning = t.inning AND f.inning_topbot = t.inning_topbot
WHERE place = 1 GROUP BY ALL"""
