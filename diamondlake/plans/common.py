"""Inputs shared by the query plans: the landed tables and the current cleaned plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators.dedup import current_pitches
from diamondlake.operators.normalize import normalize_pitches
from diamondlake.sources.tables import (
    FETCH_LOG,
    PERSON_REGISTER,
    PITCH_LOG,
    load_tables,
    read_fetch_log,
    read_pitch_log,
    read_player_register,
    table_path,
)


def current_plays(spark: SparkSession, data_dir: str, extra: dict | None = None) -> DataFrame:
    """Cleaned plays of the current version of every landed pitch.

    ``extra`` adds raw-column expressions before cleaning (for example the batting team
    under its stored code); they pass through the cleaning unchanged.
    """
    pitches = read_pitch_log(spark, table_path(data_dir, PITCH_LOG))
    downloads = read_fetch_log(spark, table_path(data_dir, FETCH_LOG))
    current = current_pitches(pitches, downloads)
    if extra:
        current = current.withColumns(extra)
    return normalize_pitches(current)


def with_season(plays: DataFrame) -> DataFrame:
    """Add ``season``, the year of the play's date."""
    return plays.withColumn("season", F.year("game_date"))


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id-to-name lookup of the data folder's person register."""
    return read_player_register(spark, table_path(data_dir, PERSON_REGISTER))


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return load_tables(spark, data_dir)


# Reference SQL (DuckDB) for tests. Tables are views named pitch_log, fetch_log and
# person_register. The fragments below follow the analysis step by step (closing scores,
# then joins, then means), independently of the single-pass plans above.

CURRENT_PITCHES_CTE = """
cur AS (
  SELECT * EXCLUDE (version_rank, requested_at) FROM (
    SELECT p.*, f.requested_at,
           row_number() OVER (
             PARTITION BY p.game_pk, p.at_bat_number, p.pitch_number
             ORDER BY f.requested_at DESC NULLS LAST, p.fetch_id DESC) AS version_rank
    FROM pitch_log p LEFT JOIN fetch_log f ON p.fetch_id = f.fetch_id)
  WHERE version_rank = 1)"""

def basecode_sql(alias: str = "") -> str:
    """Base state text from the three runner columns, optionally qualified."""
    a = f"{alias}." if alias else ""
    return "(" + " || ".join(
        f"CASE WHEN coalesce({a}on_{b}b, 0) <> 0 THEN '1' ELSE '0' END" for b in (1, 2, 3)
    ) + ")"


BASECODE_SQL = basecode_sql()

def sample_sql(alias: str = "") -> str:
    """The run expectancy sample as a SQL predicate, columns optionally qualified."""
    a = f"{alias}." if alias else ""
    return (
        f"{a}game_type = 'R' AND {a}inning < 9 AND {a}events <> 'NA' AND {a}home_team <> 'COL'"
    )


SAMPLE_SQL = sample_sql()

TWO_K_CTE = """
k0 AS (SELECT DISTINCT game_pk, inning, inning_topbot FROM cur
       WHERE game_type = 'R' AND events = 'strikeout' AND outs_when_up = 0),
k1 AS (SELECT DISTINCT game_pk, inning, inning_topbot FROM cur
       WHERE game_type = 'R' AND events = 'strikeout' AND outs_when_up = 1),
twok AS (SELECT * FROM k0 INTERSECT SELECT * FROM k1),
trunc AS (
  SELECT c.* FROM cur c
  WHERE NOT (c.outs_when_up = 2 AND EXISTS (
    SELECT 1 FROM twok t WHERE t.game_pk = c.game_pk AND t.inning = c.inning
      AND t.inning_topbot = c.inning_topbot)))"""


def plays_ctes(pitches: str, tag: str = "", by: str = "") -> str:
    """CTEs ``closing{tag}``, ``plays{tag}``, ``re{tag}`` and ``vals{tag}`` over a pitch set.

    ``by`` is an extra grouping column expression list such as ``season,`` (with comma).
    """
    return f"""
closing{tag} AS (
  SELECT game_pk, inning, inning_topbot, max(post_bat_score) AS close
  FROM {pitches} GROUP BY game_pk, inning, inning_topbot),
plays{tag} AS (
  SELECT p.*, year(p.game_date) AS season, c.close - p.bat_score AS rest,
         p.outs_when_up AS outs_before, {basecode_sql("p")} AS basecode_before
  FROM {pitches} p LEFT JOIN closing{tag} c
    ON p.game_pk = c.game_pk AND p.inning = c.inning AND p.inning_topbot = c.inning_topbot
  WHERE {sample_sql("p")}),
re{tag} AS (
  SELECT {by} outs_before, basecode_before, avg(rest) AS re
  FROM plays{tag} GROUP BY ALL),
vals{tag} AS (
  SELECT {by} p.events AS event_type, count(*) AS n, CAST(sum(p.rest) AS BIGINT) AS runs,
         sum(p.rest) / count(*) AS ave_runs, avg(r.re) AS starting_re,
         sum(p.rest) / count(*) - avg(r.re) AS run_value
  FROM plays{tag} p JOIN re{tag} r USING ({by} outs_before, basecode_before)
  GROUP BY ALL)"""


def lumped_events_sql(column: str) -> str:
    """The event merging rules as a SQL expression over ``column``."""
    def has(text: str) -> str:
        return f"contains({column}, '{text}')"

    outs = " OR ".join(has(t) for t in (
        "fielders_choice", "field_out", "force_out", "double_play", "other_out"
    ))
    return (
        f"CASE WHEN {has('caught_stealing')} THEN 'caught_stealing' "
        f"WHEN {has('pickoff')} THEN 'pickoff' "
        f"WHEN {outs} THEN 'Out (on batted ball)' ELSE {column} END"
    )


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)
