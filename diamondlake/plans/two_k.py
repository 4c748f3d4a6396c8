"""Queries of the two-strikeout rule and the pitchers who open half-innings that way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diamondlake.functions.columns import lump_event_type
from diamondlake.operators import leaders as L
from diamondlake.operators import two_k as K
from diamondlake.plans.common import (
    CURRENT_PITCHES_CTE,
    TWO_K_CTE,
    current_plays,
    lumped_events_sql,
    plays_ctes,
    register,
    with_ctes,
    with_season,
)


def strikeout_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each strikeout with none or one out, per half-inning, batter and pitcher."""
    return K.strikeout_matchups(current_plays(spark, data_dir))


def two_strikeout_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-out strikeout matchups of half-innings that also hold a 1-out strikeout."""
    return K.two_strikeout_starts(current_plays(spark, data_dir))


def truncate_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitches left after cutting two-K half-innings at two outs, with their ``ident``."""
    return K.truncate_innings(current_plays(spark, data_dir)).select(
        "gameid", "pa_number", "pitch_number", "inning", "inning_topbot", "outs_before", "ident"
    )


def two_k_run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run expectancy matrix under the two-K rule."""
    return K.two_k_run_expectancy(current_plays(spark, data_dir))


def two_k_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run values per event type under the two-K rule."""
    return K.two_k_run_values(current_plays(spark, data_dir))


def two_k_run_values_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run values per event type under the two-K rule, every season separately.

    Each season is measured against its own two-K run expectancy; the two strikeout outs and
    the cut are decided per half-inning, as for the pooled table.
    """
    values = K.two_k_run_values(with_season(current_plays(spark, data_dir)), by=["season"])
    return values.select("season", "event_type", "n", "ave_runs", "starting_re", "run_value")


def run_value_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard and two-K run values per event type."""
    return K.run_value_comparison(current_plays(spark, data_dir))


def run_value_comparison_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard and two-K run values per event type, every season separately."""
    return K.run_value_comparison(with_season(current_plays(spark, data_dir)), by=["season"])


def lumped_run_value_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard and two-K run values per merged event group.

    Detailed events are merged first (caught stealing, pickoffs, batted-ball outs), so
    run expectancy, starting RE and run values are computed over the broader groups.
    The strikeout test is unaffected: no merging rule matches a plain ``strikeout``.
    """
    plays = current_plays(spark, data_dir)
    lumped = plays.withColumn("event_type", lump_event_type("event_type"))
    return K.run_value_comparison(lumped).withColumnRenamed("event_type", "event_group")


def pitcher_two_k_start_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-K starts per pitcher."""
    return L.pitcher_start_counts(K.two_strikeout_starts(current_plays(spark, data_dir)))


def two_k_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten pitchers by two-K starts, with register names."""
    leaders = L.two_k_leaders(current_plays(spark, data_dir), register(spark, data_dir))
    return leaders.select("n", "Name")


def two_k_leaders_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten pitchers of each season by two-K starts."""
    return L.two_k_leaders_by_season(current_plays(spark, data_dir))


def two_k_runs_removed_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the two-K rule removes per season."""
    return K.two_k_runs_removed_by_season(current_plays(spark, data_dir))


def two_k_start_rate_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of regular-season half-innings per season that are two-K half-innings."""
    return K.two_k_start_rate_by_season(current_plays(spark, data_dir))


# Reference SQL (DuckDB) stating what each query above returns.

MATCHUPS_CTE = """
ks AS (
  SELECT outs_when_up AS outs_before, game_pk AS gameid, inning, inning_topbot,
         batter AS batterid, pitcher AS pitcherid, year(game_date) AS season,
         pitch_number
  FROM cur WHERE game_type = 'R' AND events = 'strikeout' AND outs_when_up IN (0, 1)),
matchups AS (
  SELECT outs_before, gameid, inning, inning_topbot, batterid, pitcherid,
         min(pitch_number) AS strikeout_pitch
  FROM ks GROUP BY ALL),
starts AS (
  SELECT m.gameid, m.inning, m.inning_topbot, m.batterid, m.pitcherid, m.strikeout_pitch
  FROM matchups m
  WHERE m.outs_before = 0 AND EXISTS (
    SELECT 1 FROM matchups s WHERE s.outs_before = 1 AND s.gameid = m.gameid
      AND s.inning = m.inning AND s.inning_topbot = m.inning_topbot))"""

STRIKEOUT_MATCHUPS_SQL = with_ctes(CURRENT_PITCHES_CTE, MATCHUPS_CTE) + """
SELECT * FROM matchups"""

TWO_STRIKEOUT_STARTS_SQL = with_ctes(CURRENT_PITCHES_CTE, MATCHUPS_CTE) + """
SELECT * FROM starts"""

PITCHER_TWO_K_START_COUNTS_SQL = with_ctes(CURRENT_PITCHES_CTE, MATCHUPS_CTE) + """
SELECT pitcherid, count(*) AS n FROM starts GROUP BY ALL"""

TRUNCATE_INNINGS_SQL = with_ctes(CURRENT_PITCHES_CTE, TWO_K_CTE) + """
SELECT game_pk AS gameid, at_bat_number AS pa_number, pitch_number, inning, inning_topbot,
       outs_when_up AS outs_before,
       CAST(game_pk AS VARCHAR) || CAST(inning AS VARCHAR) || inning_topbot
         || CAST(outs_when_up AS VARCHAR) AS ident
FROM trunc"""

TWO_K_RUN_EXPECTANCY_SQL = with_ctes(CURRENT_PITCHES_CTE, TWO_K_CTE, plays_ctes("trunc", "_2k")) + """
SELECT outs_before, basecode_before, re FROM re_2k"""

TWO_K_RUN_VALUES_SQL = with_ctes(CURRENT_PITCHES_CTE, TWO_K_CTE, plays_ctes("trunc", "_2k")) + """
SELECT event_type, n, runs, ave_runs, starting_re, run_value FROM vals_2k"""

TWO_K_RUN_VALUES_BY_SEASON_SQL = with_ctes(
    CURRENT_PITCHES_CTE, TWO_K_CTE, plays_ctes("trunc", "_2k", by="season,")
) + """
SELECT CAST(season AS INTEGER) AS season, event_type, n, ave_runs, starting_re, run_value
FROM vals_2k"""

RUN_VALUE_COMPARISON_SQL = with_ctes(
    CURRENT_PITCHES_CTE, TWO_K_CTE, plays_ctes("cur"), plays_ctes("trunc", "_2k")
) + """
SELECT coalesce(s.event_type, t.event_type) AS event_type, s.run_value,
       t.run_value AS run_value_2K
FROM vals s FULL JOIN vals_2k t ON s.event_type = t.event_type"""

RUN_VALUE_COMPARISON_BY_SEASON_SQL = with_ctes(
    CURRENT_PITCHES_CTE,
    TWO_K_CTE,
    plays_ctes("cur", by="season,"),
    plays_ctes("trunc", "_2k", by="season,"),
) + """
SELECT CAST(coalesce(s.season, t.season) AS INTEGER) AS season,
       coalesce(s.event_type, t.event_type) AS event_type, s.run_value,
       t.run_value AS run_value_2K
FROM vals s FULL JOIN vals_2k t ON s.season = t.season AND s.event_type = t.event_type"""

TWO_K_LEADERS_SQL = with_ctes(CURRENT_PITCHES_CTE, MATCHUPS_CTE) + """
, counts AS (SELECT pitcherid, count(*) AS n FROM starts GROUP BY ALL),
named AS (
  SELECT c.n, c.pitcherid,
         coalesce(r.name_first, 'NA') || ' ' || coalesce(r.name_last, 'NA') AS Name
  FROM counts c LEFT JOIN person_register r ON r.key_mlbam = c.pitcherid)
SELECT n, Name FROM named ORDER BY n DESC, pitcherid, Name LIMIT 10"""

TWO_K_LEADERS_BY_SEASON_SQL = with_ctes(CURRENT_PITCHES_CTE) + """
, ks AS (
  SELECT outs_when_up AS outs_before, game_pk, inning, inning_topbot, batter, pitcher,
         year(game_date) AS season
  FROM cur WHERE game_type = 'R' AND events = 'strikeout' AND outs_when_up IN (0, 1)),
m AS (SELECT DISTINCT * FROM ks),
starts AS (
  SELECT * FROM m WHERE outs_before = 0 AND EXISTS (
    SELECT 1 FROM m s WHERE s.outs_before = 1 AND s.game_pk = m.game_pk
      AND s.inning = m.inning AND s.inning_topbot = m.inning_topbot)),
counts AS (SELECT season, pitcher AS pitcherid, count(*) AS n FROM starts GROUP BY ALL),
ranked AS (
  SELECT CAST(season AS INTEGER) AS season,
         CAST(row_number() OVER (PARTITION BY season ORDER BY n DESC, pitcherid) AS INTEGER) AS rank,
         pitcherid, n
  FROM counts)
SELECT * FROM ranked WHERE rank <= 10"""

TWO_K_HALVES_CTE = """
halves AS (
  SELECT game_pk, inning, inning_topbot, min(year(game_date)) AS season,
         bool_or(game_type = 'R') AS regular,
         bool_or(game_type = 'R' AND events = 'strikeout' AND outs_when_up = 0)
           AND bool_or(game_type = 'R' AND events = 'strikeout' AND outs_when_up = 1) AS two_k,
         min(bat_score) AS low_score, max(post_bat_score) AS close
  FROM cur GROUP BY ALL),
trunc_close AS (
  SELECT game_pk, inning, inning_topbot, max(post_bat_score) AS close_2k
  FROM trunc GROUP BY ALL)"""

TWO_K_RUNS_REMOVED_BY_SEASON_SQL = with_ctes(CURRENT_PITCHES_CTE, TWO_K_CTE, TWO_K_HALVES_CTE) + """
SELECT CAST(h.season AS INTEGER) AS season, count(*) AS two_k,
       CAST(sum(h.close - h.low_score) AS BIGINT) AS runs_before,
       CAST(sum(t.close_2k - h.low_score) AS BIGINT) AS runs_after
FROM halves h LEFT JOIN trunc_close t USING (game_pk, inning, inning_topbot)
WHERE h.two_k GROUP BY 1"""

TWO_K_START_RATE_BY_SEASON_SQL = with_ctes(CURRENT_PITCHES_CTE, TWO_K_CTE, TWO_K_HALVES_CTE) + """
SELECT CAST(season AS INTEGER) AS season, count(*) AS half_innings,
       count(*) FILTER (WHERE two_k) AS two_k,
       count(*) FILTER (WHERE two_k) / count(*) AS share
FROM halves WHERE regular GROUP BY 1"""

LUMPED_RUN_VALUE_COMPARISON_SQL = with_ctes(
    CURRENT_PITCHES_CTE.replace("cur AS (", "cur_detail AS ("),
    f"cur AS (SELECT * REPLACE ({lumped_events_sql('events')} AS events) FROM cur_detail)",
    TWO_K_CTE,
    plays_ctes("cur"),
    plays_ctes("trunc", "_2k"),
) + """
SELECT coalesce(s.event_type, t.event_type) AS event_group, s.run_value,
       t.run_value AS run_value_2K
FROM vals s FULL JOIN vals_2k t ON s.event_type = t.event_type"""
