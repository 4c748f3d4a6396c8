"""What plays, pitches and batters added: run expectancy, win expectancy and on-base average."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diamondlake.operators import value_added as V
from diamondlake.plans.common import (
    BASECODE_SQL,
    CURRENT_PITCHES_CTE,
    SAMPLE_SQL,
    current_plays,
    with_ctes,
)
from diamondlake.session import cut_lineage, scratch_path
from diamondlake.sources.writers import read_table


def re24_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run value per event type: run expectancy after the play minus before, plus runs."""
    return V.re24_run_values(current_plays(spark, data_dir))


def pitch_type_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that each pitcher's pitch types cost or saved."""
    return V.pitch_type_run_values(current_plays(spark, data_dir))


def win_probability_added(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """How much each batter's plays moved the chance of winning.

    The win expectancy table is stored at ``path`` (a new folder of the shared scratch space
    if unset).
    """
    moves = cut_lineage(V.game_moves(current_plays(spark, data_dir)))
    path = path or scratch_path(spark, "win_expectancy")
    expectancy = V.win_expectancy(moves)
    expectancy.write.mode("overwrite").parquet(path)
    return V.win_probability_added(moves, read_table(spark, path, schema=expectancy.schema))


def batter_woba_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted on-base average per season and batter, weights from that season's run values."""
    return V.batter_woba_by_season(current_plays(spark, data_dir))


# Reference SQL (DuckDB), play by play.


def _moves_ctes(state: str) -> tuple[str, str]:
    """CTEs ``re_moves`` (pitches with ``st``, the next ``st`` and ``rest``) over ``cur``."""
    return (
        f"""
stated AS (SELECT *, struct_pack({state}) AS st FROM cur)""",
        """
re_moves AS (
  SELECT *, lead(st) OVER (half ORDER BY at_bat_number, pitch_number) AS next_st,
         lead(1) OVER (half ORDER BY at_bat_number, pitch_number) IS NULL AS last_pitch,
         max(post_bat_score) OVER half - bat_score AS rest, post_bat_score - bat_score AS scored
  FROM stated WINDOW half AS (PARTITION BY game_pk, inning, inning_topbot))""",
    )


_CHANGES_CTES = """
re AS (SELECT st, avg(rest) AS re FROM sampled GROUP BY st),
changes AS (
  SELECT m.*, CASE WHEN last_pitch THEN 0 ELSE a.re END - b.re + scored AS change
  FROM sampled m LEFT JOIN re b ON m.st IS NOT DISTINCT FROM b.st
  LEFT JOIN re a ON m.next_st IS NOT DISTINCT FROM a.st)"""

RE24_RUN_VALUES_SQL = with_ctes(
    CURRENT_PITCHES_CTE,
    *_moves_ctes(f"outs := outs_when_up, bases := {BASECODE_SQL}"),
    f"\nsampled AS (SELECT * FROM re_moves WHERE {SAMPLE_SQL})",
    _CHANGES_CTES,
) + """
SELECT events AS event_type, count(*) AS n, CAST(sum(scored) AS BIGINT) AS runs,
       avg(change) AS run_value
FROM changes GROUP BY events"""

PITCH_TYPE_RUN_VALUES_SQL = with_ctes(
    CURRENT_PITCHES_CTE,
    *_moves_ctes(
        f"outs := outs_when_up, bases := {BASECODE_SQL}, balls := balls, strikes := strikes"
    ),
    "\nsampled AS (SELECT * FROM re_moves"
    " WHERE game_type = 'R' AND inning < 9 AND home_team <> 'COL')",
    _CHANGES_CTES,
) + """
SELECT pitcher AS pitcherid, CASE WHEN pitch_type = '' THEN 'UN' ELSE pitch_type END AS pitch_type,
       count(*) AS pitches, sum(change) AS run_value
FROM changes GROUP BY ALL"""

WIN_PROBABILITY_ADDED_SQL = with_ctes(
    CURRENT_PITCHES_CTE,
    """
finals AS (
  SELECT game_pk, max(post_bat_score) FILTER (inning_topbot = 'Bot') AS home,
         max(post_bat_score) FILTER (inning_topbot = 'Top') AS away
  FROM cur WHERE game_type = 'R' GROUP BY game_pk)""",
    f"""
game_plays AS (
  SELECT c.*, CASE WHEN home > away THEN 1.0 WHEN home < away THEN 0.0 ELSE 0.5 END AS result,
         struct_pack(i := inning, h := inning_topbot, o := outs_when_up, b := {BASECODE_SQL},
           d := CASE WHEN inning_topbot = 'Bot' THEN bat_score - fld_score
                     ELSE fld_score - bat_score END) AS st
  FROM cur c JOIN finals USING (game_pk)
  WHERE game_type = 'R' AND events <> 'NA' AND home IS NOT NULL AND away IS NOT NULL)""",
    """
we AS (SELECT st, avg(result) AS we FROM game_plays GROUP BY st)""",
    """
chances AS (
  SELECT p.*, we, lead(we) OVER (PARTITION BY game_pk ORDER BY at_bat_number, pitch_number) AS nxt
  FROM game_plays p JOIN we ON p.st IS NOT DISTINCT FROM we.st)""",
) + """
SELECT batter AS batterid, count(*) AS plays,
       sum((coalesce(nxt, result) - we) * CASE WHEN inning_topbot = 'Top' THEN -1 ELSE 1 END) AS wpa
FROM chances GROUP BY batter"""

BATTER_WOBA_BY_SEASON_SQL = with_ctes(
    CURRENT_PITCHES_CTE,
    """
closed AS (
  SELECT * REPLACE (lower(trim(events)) AS events), year(game_date) AS season,
         max(post_bat_score) OVER (PARTITION BY game_pk, inning, inning_topbot) - bat_score AS rest
  FROM cur)""",
    f"""
sampled AS (
  SELECT *, avg(rest) OVER (PARTITION BY season, outs_when_up, {BASECODE_SQL}) AS re FROM closed
  WHERE game_type = 'R' AND inning < 9 AND events <> 'na' AND home_team <> 'COL'
    AND rest IS NOT NULL)""",
    """
valued AS (
  SELECT *, avg(rest - re) OVER (PARTITION BY season, events) AS value,
         events IN ('single', 'double', 'triple', 'home_run', 'walk', 'hit_by_pitch') AS reached
  FROM sampled)""",
    """
appearances AS (
  SELECT *, avg(value) FILTER (NOT reached) OVER (PARTITION BY season) AS base FROM valued
  WHERE NOT (contains(events, 'caught_stealing') OR contains(events, 'pickoff')
             OR contains(events, 'truncated_pa')))""",
    """
weighted AS (
  SELECT *, CASE WHEN reached THEN value - base ELSE 0 END AS weight FROM appearances)""",
    """
seasons AS (
  SELECT season, avg(CAST(reached AS INT)) / nullif(avg(weight), 0) AS scale
  FROM weighted GROUP BY season)""",
) + """
SELECT season, batter AS batterid, count(*) AS appearances, avg(weight) * any_value(scale) AS woba
FROM weighted JOIN seasons USING (season) GROUP BY season, batter"""
