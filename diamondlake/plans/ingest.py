"""Ingest queries: download grid, season table, current pitches, cleaning and archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from diamondlake.operators.dedup import current_pitches as current_pitch_rows
from diamondlake.operators.normalize import normalize_pitches as clean
from diamondlake.operators.normalize import sort_pitches as in_time_order
from diamondlake.functions.columns import GAME_TYPE_LABELS, TEAM_CODE_UPDATES
from diamondlake.plans.common import BASECODE_SQL, raw_tables, register
from diamondlake.schema import LANDED_PITCH_COLUMNS, PLAY_COLUMNS, RAW_PITCH_COLUMNS, RAW_PITCH_TYPES, RENAMES
from diamondlake.session import scratch_path
from diamondlake.sources import windows as W
from diamondlake.sources.csv_archive import read_pitches_csv, write_pitches_csv
from diamondlake.sources.tables import FETCH_LOG, PITCH_LOG
from diamondlake.sources.writers import read_table, write_by_season

SEASON_TABLE_COLUMNS = [
    "game_pk", "game_date", "game_type", "home_team", "away_team", "inning",
    "inning_topbot", "at_bat_number", "pitch_number", "batter", "pitcher", "events",
    "fetch_id", "season", "week",
]


def season_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly download windows of each season present in the pitch log."""
    return W.season_windows(raw_tables(spark, data_dir)[PITCH_LOG])


def load_season_table(pitches: DataFrame, path: str) -> DataFrame:
    """Write the windowed season table partitioned by season and return the stored copy.

    The key columns come first, then every other landed column, unchanged.
    """
    windowed = W.assign_windows(pitches)
    write_by_season(windowed, path)
    stored = read_table(pitches.sparkSession, path, schema=windowed.schema)
    others = [c for c in windowed.columns if c not in SEASON_TABLE_COLUMNS]
    return stored.select(*SEASON_TABLE_COLUMNS, *others)


def load_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pitches dated inside a weekly window, tagged with season and week."""
    pitches = raw_tables(spark, data_dir)[PITCH_LOG]
    return load_season_table(pitches, scratch_path(spark, "season_table"))


def window_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows per season and week, weeks without rows shown as 0."""
    return W.window_row_counts(raw_tables(spark, data_dir)[PITCH_LOG])


def current_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pitch once, from its latest download; stored partitioned by season."""
    t = raw_tables(spark, data_dir)
    path = scratch_path(spark, "current_pitches")
    current = W.with_season(current_pitch_rows(t[PITCH_LOG], t[FETCH_LOG]))
    write_by_season(current, path)
    return read_table(spark, path, schema=current.schema).select(*LANDED_PITCH_COLUMNS)


def normalize_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed pitch row cleaned and enriched, copies kept, the play columns first."""
    return clean(raw_tables(spark, data_dir)[PITCH_LOG])


def sort_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned pitch rows in time order, the play columns first."""
    return in_time_order(clean(raw_tables(spark, data_dir)[PITCH_LOG]))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the used pitch columns as CSV and read them back with declared types."""
    path = scratch_path(spark, "pitch_archive")
    write_pitches_csv(raw_tables(spark, data_dir)[PITCH_LOG], path, RAW_PITCH_COLUMNS)
    return read_pitches_csv(spark, path)


def read_player_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person register as an id-to-name lookup."""
    return register(spark, data_dir)


# Reference SQL (DuckDB) stating what each query above returns.

SEASON_WINDOWS_SQL = """
WITH seasons AS (SELECT DISTINCT CAST(year(game_date) AS INTEGER) AS season FROM pitch_log),
weeks AS (SELECT CAST(w AS INTEGER) AS week FROM range(1, 41) t(w))
SELECT season, week,
       CAST(make_date(season, 3, 1) + (week - 1) * 7 AS DATE) AS start_date,
       CAST(make_date(season, 3, 1) + (week - 1) * 7 + 6 AS DATE) AS end_date
FROM seasons CROSS JOIN weeks"""

WINDOWED_CTE = """
WITH windows AS (""" + SEASON_WINDOWS_SQL + """),
tagged AS (
  SELECT p.*, w.season, w.week FROM pitch_log p
  JOIN windows w ON p.game_date BETWEEN w.start_date AND w.end_date)"""

_SEASON_TABLE_LIST = ", ".join(SEASON_TABLE_COLUMNS)
LOAD_SEASON_SQL = WINDOWED_CTE + f"""
SELECT {_SEASON_TABLE_LIST}, * EXCLUDE ({_SEASON_TABLE_LIST})
FROM tagged"""

WINDOW_ROW_COUNTS_SQL = WINDOWED_CTE + """
SELECT w.season, w.week, count(t.game_pk) AS number_rows
FROM windows w LEFT JOIN tagged t ON t.season = w.season AND t.week = w.week
GROUP BY w.season, w.week"""

CURRENT_PITCHES_SQL = """
SELECT game_pk, game_date, game_type, home_team, away_team, inning, inning_topbot,
       at_bat_number, pitch_number, batter, pitcher, stand, p_throws, pitch_type, type,
       events, des, description, outs_when_up, on_1b, on_2b, on_3b, hit_location,
       fielder_2, fielder_3, fielder_4, fielder_5, fielder_6, fielder_7, fielder_8,
       fielder_9, hc_x, hc_y, hit_distance_sc, release_spin_rate, bat_score,
       post_bat_score, fld_score, fetch_id
FROM (
  SELECT p.*, row_number() OVER (
           PARTITION BY p.game_pk, p.at_bat_number, p.pitch_number
           ORDER BY f.requested_at DESC NULLS LAST, p.fetch_id DESC) AS version_rank
  FROM pitch_log p LEFT JOIN fetch_log f ON p.fetch_id = f.fetch_id)
WHERE version_rank = 1"""

READ_PLAYER_REGISTER_SQL = """
SELECT key_mlbam, name_first, name_last FROM person_register WHERE key_mlbam IS NOT NULL"""

def _csv_text_sql(name: str, kind) -> str:
    if isinstance(kind, T.StringType):
        return f"CASE WHEN {name} IN ('', 'NA') THEN NULL ELSE {name} END AS {name}"
    return name


CSV_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    _csv_text_sql(c, t) for c, t in RAW_PITCH_TYPES.items()
) + " FROM pitch_log"


def _recode_sql(column: str, mapping: dict[str, str], keep_others: bool) -> str:
    cases = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in mapping.items())
    other = f" ELSE {column}" if keep_others else ""
    return f"CASE {column} {cases}{other} END"


def _fielder_sql() -> str:
    cases = " ".join(f"WHEN {k} THEN fielder_{k}" for k in range(2, 10))
    return f"CAST(CASE hit_location WHEN 1 THEN pitcher {cases} END AS BIGINT)"


def _flag_sql(column: str, value: str) -> str:
    return f"CAST(CAST({column} = '{value}' AS INTEGER) AS VARCHAR)"


SPRAY_ANGLE_SQL = """round(CASE
    WHEN hc_x - 125.42 = 0 AND 198.27 - hc_y = 0 THEN NULL
    WHEN 198.27 - hc_y = 0 THEN sign(hc_x - 125.42) * 67.5
    ELSE atan((hc_x - 125.42) / (198.27 - hc_y)) * 180.0 / pi() * 0.75 END, 1)"""

# Landed columns that the plays hold under a new name or with a new value.
_PLAY_SOURCES = ", ".join(
    c for c in LANDED_PITCH_COLUMNS if c in RENAMES or c in PLAY_COLUMNS
)
NORMALIZE_PITCHES_SQL = f"""
SELECT game_pk AS gameid, game_date,
       {_recode_sql("game_type", GAME_TYPE_LABELS, False)} AS game_type,
       {_recode_sql("home_team", TEAM_CODE_UPDATES, True)} AS home_team,
       {_recode_sql("away_team", TEAM_CODE_UPDATES, True)} AS vis_team,
       inning, inning_topbot, at_bat_number AS pa_number, pitch_number,
       batter AS batterid, pitcher AS pitcherid,
       CASE WHEN pitch_type = '' THEN 'UN' ELSE pitch_type END AS pitch_type,
       events AS event_type, description AS pitch_description, des AS event_description,
       outs_when_up AS outs_before, hit_distance_sc AS hit_distance,
       bat_score AS bat_score_before, post_bat_score, fld_score AS field_score,
       release_spin_rate AS release_spin, fetch_id,
       {_flag_sql("stand", "L")} AS is_lhb, {_flag_sql("p_throws", "L")} AS is_lhp,
       {_fielder_sql()} AS fielderid, {_flag_sql("inning_topbot", "Bot")} AS is_bottom,
       {SPRAY_ANGLE_SQL} AS spray_angle,
       nullif(on_1b, 0) AS run_on_1b, nullif(on_2b, 0) AS run_on_2b, nullif(on_3b, 0) AS run_on_3b,
       CAST(type = 'X' AS INTEGER) AS is_bip, CAST(type = 'S' AS INTEGER) AS is_stk,
       {BASECODE_SQL} AS basecode_before,
       * EXCLUDE ({_PLAY_SOURCES})
FROM pitch_log"""
