"""Run expectancy and run value queries over the current plays of a data folder.

Each function takes a session and the folder holding ``pitch_log``, ``fetch_log`` and
``person_register`` and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.functions.columns import lump_event_type
from diamondlake.operators import expectancy as E
from diamondlake.operators import leaders as L
from diamondlake.plans.common import (
    BASECODE_SQL,
    CURRENT_PITCHES_CTE,
    SAMPLE_SQL,
    current_plays,
    lumped_events_sql,
    plays_ctes,
    with_ctes,
    with_season,
)
from diamondlake.schema import HALF_INNING, STATE
from diamondlake.session import broadcast_if_small, cut_lineage


def half_inning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing score of every half-inning of the current pitches."""
    return E.half_inning_scores(current_plays(spark, data_dir))


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run expectancy matrix: mean runs to the end of the half-inning per base-out state."""
    return E.run_expectancy(current_plays(spark, data_dir))


def starting_run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean starting run expectancy of the plays of each event type."""
    return E.starting_run_expectancy(current_plays(spark, data_dir))


def event_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, total and mean runs to the end of the half-inning per event type."""
    return E.event_runs(current_plays(spark, data_dir))


def run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run value of each event type, highest first."""
    return E.run_values(current_plays(spark, data_dir))


def run_expectancy_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run expectancy matrix of every season separately."""
    return E.run_expectancy(with_season(current_plays(spark, data_dir)), by=["season"])


def run_values_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run values per event type of every season separately."""
    values = E.run_values(with_season(current_plays(spark, data_dir)), by=["season"])
    return values.select("season", "event_type", "n", "ave_runs", "starting_re", "run_value")


def event_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each event type ends a play from each base-out state."""
    return E.event_state_counts(current_plays(spark, data_dir))


def plays_per_half_inning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying plays per half-inning."""
    return E.plays_per_half_inning(current_plays(spark, data_dir))


def lumped_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying plays per merged event group."""
    plays = E.qualifying_plays(current_plays(spark, data_dir))
    return plays.groupBy(lump_event_type("event_type").alias("event_group")).agg(
        F.count(F.lit(1)).alias("n")
    )


def half_inning_run_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sampled half-innings end with each number of runs."""
    return E.half_inning_run_distribution(current_plays(spark, data_dir))


def play_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every qualifying play with its rest, state, state RE and its event's run value.

    Each play gets its half-inning's closing score by a window over the half-inning.
    The per-play rows are stored once in the shared checkpoint folder, because they are
    read twice: to build the (small) state and event tables, and to be returned with
    them. Both tables are broadcast behind a size check.
    """
    plays = E.play_rest(current_plays(spark, data_dir)).select(
        "gameid", "pa_number", "pitch_number", "event_type", *STATE, "rest"
    )
    plays = cut_lineage(plays)
    summary = E.rest_summary(plays)
    re = E.run_expectancy_from_summary(summary)
    values = broadcast_if_small(E.event_values_from_summary(summary).select("event_type", "run_value"))
    return E.attach_run_expectancy(plays, re).join(values, "event_type", "left").select(
        "gameid", "pa_number", "pitch_number", "event_type", *STATE, "rest", "re", "run_value"
    )


def _run_value_totals(plays: DataFrame, keys: list[str]) -> DataFrame:
    """Plays and summed event run values per key. The plays' few columns are stored once.

    The event run values come from the half-inning cell summary and are stored once
    (a table of one row per event type); the plays are then counted per key and event
    type and weighted by them, so no step needs a play's own rest.
    """
    needed = dict.fromkeys([
        *keys, *HALF_INNING, *STATE, "event_type", "game_type", "home_team", "bat_score_before", "post_bat_score"
    ])
    plays = cut_lineage(plays.select(*needed))
    summary = E.state_event_summary(plays)
    values = cut_lineage(E.event_values_from_summary(summary).select("event_type", "run_value"))
    return L.run_value_totals(E.qualifying_plays(plays), keys, values)


def pitcher_run_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total run value of the plays each pitcher faced."""
    return _run_value_totals(current_plays(spark, data_dir), ["pitcherid"])


def batter_run_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total run value each batter produced."""
    return _run_value_totals(current_plays(spark, data_dir), ["batterid"])


def team_run_values_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run value produced by each batting team per season, team codes as stored."""
    stored_team = (
        F.when(F.col("inning_topbot") == "Top", F.col("away_team"))
        .when(F.col("inning_topbot") == "Bot", F.col("home_team"))
    )
    plays = with_season(current_plays(spark, data_dir, extra={"team": stored_team}))
    return _run_value_totals(plays, ["season", "team"])


# Reference SQL (DuckDB) stating what each query above returns.

HALF_INNING_SCORES_SQL = with_ctes(CURRENT_PITCHES_CTE) + """
SELECT game_pk AS gameid, inning, inning_topbot, max(post_bat_score) AS inning_max_score
FROM cur GROUP BY ALL"""

RUN_EXPECTANCY_SQL = with_ctes(CURRENT_PITCHES_CTE, plays_ctes("cur")) + """
SELECT outs_before, basecode_before, re FROM re"""

STARTING_RUN_EXPECTANCY_SQL = with_ctes(CURRENT_PITCHES_CTE, plays_ctes("cur")) + """
SELECT event_type, starting_re FROM vals"""

EVENT_RUNS_SQL = with_ctes(CURRENT_PITCHES_CTE, plays_ctes("cur")) + """
SELECT event_type, n, runs, ave_runs FROM vals"""

RUN_VALUES_SQL = with_ctes(CURRENT_PITCHES_CTE, plays_ctes("cur")) + """
SELECT event_type, n, runs, ave_runs, starting_re, run_value FROM vals"""

RUN_EXPECTANCY_BY_SEASON_SQL = with_ctes(CURRENT_PITCHES_CTE, plays_ctes("cur", by="season,")) + """
SELECT CAST(season AS INTEGER) AS season, outs_before, basecode_before, re FROM re"""

RUN_VALUES_BY_SEASON_SQL = with_ctes(CURRENT_PITCHES_CTE, plays_ctes("cur", by="season,")) + """
SELECT CAST(season AS INTEGER) AS season, event_type, n, ave_runs, starting_re, run_value FROM vals"""

EVENT_STATE_COUNTS_SQL = with_ctes(CURRENT_PITCHES_CTE) + f"""
SELECT outs_when_up AS outs_before, {BASECODE_SQL} AS basecode_before, events AS event_type,
       count(*) AS n
FROM cur WHERE {SAMPLE_SQL} GROUP BY ALL"""

PLAYS_PER_HALF_INNING_SQL = with_ctes(CURRENT_PITCHES_CTE) + f"""
SELECT game_pk AS gameid, inning, inning_topbot, count(*) AS n
FROM cur WHERE {SAMPLE_SQL} GROUP BY ALL"""

LUMPED_EVENT_COUNTS_SQL = with_ctes(CURRENT_PITCHES_CTE) + f"""
SELECT {lumped_events_sql("events")} AS event_group, count(*) AS n
FROM cur WHERE {SAMPLE_SQL} GROUP BY ALL"""

HALF_INNING_RUN_DISTRIBUTION_SQL = with_ctes(CURRENT_PITCHES_CTE) + f"""
, halves AS (
  SELECT game_pk, inning, inning_topbot,
         max(post_bat_score) - min(bat_score) AS runs,
         bool_or(coalesce({SAMPLE_SQL}, false)) AS sampled
  FROM cur GROUP BY ALL)
SELECT runs, count(*) AS half_innings FROM halves WHERE sampled GROUP BY ALL"""

PLAY_RUN_VALUES_SQL = with_ctes(CURRENT_PITCHES_CTE, plays_ctes("cur")) + """
SELECT p.game_pk AS gameid, p.at_bat_number AS pa_number, p.pitch_number, p.events AS event_type,
       p.outs_before, p.basecode_before, p.rest, r.re, v.run_value
FROM plays p JOIN re r USING (outs_before, basecode_before)
JOIN vals v ON v.event_type = p.events"""


def _totals_sql(keys: str, group: str) -> str:
    return with_ctes(CURRENT_PITCHES_CTE, plays_ctes("cur")) + f"""
SELECT {keys}, count(*) AS plays, sum(v.run_value) AS run_value_total
FROM plays p JOIN vals v ON v.event_type = p.events GROUP BY {group}"""


PITCHER_RUN_VALUE_TOTALS_SQL = _totals_sql("p.pitcher AS pitcherid", "p.pitcher")
BATTER_RUN_VALUE_TOTALS_SQL = _totals_sql("p.batter AS batterid", "p.batter")
TEAM_RUN_VALUES_BY_SEASON_SQL = _totals_sql(
    "CAST(p.season AS INTEGER) AS season, "
    "CASE p.inning_topbot WHEN 'Top' THEN p.away_team WHEN 'Bot' THEN p.home_team END AS team",
    "1, 2",
)
