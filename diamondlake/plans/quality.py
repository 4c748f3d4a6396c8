"""Data quality queries over the landed tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from diamondlake.operators import quality as Q
from diamondlake.plans.common import raw_tables
from diamondlake.session import cut_lineage, scratch_path
from diamondlake.sources.tables import FETCH_LOG, PERSON_REGISTER, PITCH_LOG


def quarantine_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pitch rows that break a rule the analysis relies on, one row per rule.

    The valid rows are stored as the clean table and the broken ones as the quarantine
    table (in a fresh folder of the shared scratch space); the stored quarantine table is
    returned.
    """
    root = scratch_path(spark, "validated_pitches")
    clean, quarantine = os.path.join(root, "clean"), os.path.join(root, "quarantine")
    Q.write_validated(raw_tables(spark, data_dir)[PITCH_LOG], clean, quarantine)
    return spark.read.parquet(quarantine)


def unregistered_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitchers the register does not know, with their landed rows."""
    t = raw_tables(spark, data_dir)
    return Q.unregistered_pitchers(t[PITCH_LOG], t[PERSON_REGISTER])


def register_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ids held by more than one person."""
    return Q.register_conflicts(raw_tables(spark, data_dir)[PERSON_REGISTER])


def refetch_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitches whose outcome changed between downloads."""
    t = raw_tables(spark, data_dir)
    return Q.refetch_corrections(t[PITCH_LOG], t[FETCH_LOG])


def duplicate_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads whose rows landed more than once."""
    return Q.duplicate_downloads(raw_tables(spark, data_dir)[PITCH_LOG])


def pitcher_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register names of every pitcher in the pitch log."""
    t = raw_tables(spark, data_dir)
    return Q.pitcher_names(t[PITCH_LOG], t[PERSON_REGISTER])


def window_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download attempts per season, week and team."""
    t = raw_tables(spark, data_dir)
    return Q.window_fetch_status(t[FETCH_LOG], t[PITCH_LOG])


def quarantine_incomplete_downloads(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """What each download returned against what landed; short ones are set aside whole.

    Stores the pitch rows as ``accepted`` and ``quarantine`` under ``path`` (a fresh folder
    of the shared scratch space if unset) and returns the verdict of every download.
    """
    t = raw_tables(spark, data_dir)
    path = path or scratch_path(spark, "checked_downloads")
    verdicts = cut_lineage(Q.landed_against_expected(t[PITCH_LOG], t[FETCH_LOG]))
    accepted, quarantined = Q.split_incomplete(t[PITCH_LOG], verdicts)
    accepted.write.mode("overwrite").parquet(os.path.join(path, "accepted"))
    quarantined.write.mode("overwrite").parquet(os.path.join(path, "quarantine"))
    return verdicts


# Reference SQL (DuckDB) stating what each query above returns.

QUARANTINE_PITCHES_SQL = """
SELECT game_pk, at_bat_number, pitch_number, fetch_id, rule FROM (
  SELECT *, 'game_type' AS rule FROM pitch_log
    WHERE game_type IS NULL OR game_type NOT IN ('E', 'S', 'R', 'F', 'D', 'L', 'W')
  UNION ALL
  SELECT *, 'post_bat_score' FROM pitch_log
    WHERE post_bat_score IS NULL OR post_bat_score < bat_score
  UNION ALL
  SELECT *, 'outs_when_up' FROM pitch_log
    WHERE outs_when_up IS NULL OR outs_when_up NOT BETWEEN 0 AND 2
  UNION ALL
  SELECT *, 'inning_topbot' FROM pitch_log
    WHERE inning_topbot IS NULL OR inning_topbot NOT IN ('Top', 'Bot'))"""

UNREGISTERED_PITCHERS_SQL = """
SELECT pitcher, count(*) AS pitches FROM pitch_log p
WHERE NOT EXISTS (SELECT 1 FROM person_register r WHERE r.key_mlbam = p.pitcher)
GROUP BY pitcher"""

REGISTER_CONFLICTS_SQL = """
SELECT key_mlbam, count(*) AS persons FROM person_register
WHERE key_mlbam IS NOT NULL GROUP BY key_mlbam HAVING count(*) >= 2"""

REFETCH_CORRECTIONS_SQL = """
WITH stamped AS (
  SELECT p.game_pk, p.at_bat_number, p.pitch_number, p.events, p.fetch_id, f.requested_at
  FROM pitch_log p LEFT JOIN fetch_log f ON p.fetch_id = f.fetch_id),
changed AS (
  SELECT game_pk, at_bat_number, pitch_number FROM stamped GROUP BY ALL
  HAVING count(DISTINCT events) + max(CASE WHEN events IS NULL THEN 1 ELSE 0 END) > 1),
ordered AS (
  SELECT s.*,
    row_number() OVER (PARTITION BY s.game_pk, s.at_bat_number, s.pitch_number
                       ORDER BY requested_at, fetch_id) AS first_rank,
    row_number() OVER (PARTITION BY s.game_pk, s.at_bat_number, s.pitch_number
                       ORDER BY requested_at DESC, fetch_id DESC) AS last_rank,
    count(DISTINCT fetch_id) OVER (PARTITION BY s.game_pk, s.at_bat_number, s.pitch_number)
      AS downloads
  FROM stamped s JOIN changed USING (game_pk, at_bat_number, pitch_number))
SELECT game_pk, at_bat_number, pitch_number,
       max(events) FILTER (WHERE first_rank = 1) AS first_events,
       max(events) FILTER (WHERE last_rank = 1) AS current_events,
       max(downloads) AS downloads
FROM ordered GROUP BY ALL"""

DUPLICATE_DOWNLOADS_SQL = """
WITH copies AS (SELECT *, count(*) AS copies FROM pitch_log GROUP BY ALL)
SELECT fetch_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM copies GROUP BY fetch_id HAVING max(copies) >= 2"""

PITCHER_NAMES_SQL = """
WITH pitchers AS (SELECT DISTINCT pitcher AS pitcherid FROM pitch_log)
SELECT p.pitcherid, coalesce(r.name_first, 'NA') || ' ' || coalesce(r.name_last, 'NA') AS Name
FROM pitchers p LEFT JOIN person_register r ON r.key_mlbam = p.pitcherid"""

WINDOW_FETCH_STATUS_SQL = """
WITH landed AS (SELECT fetch_id, count(*) AS n FROM pitch_log GROUP BY fetch_id),
ranked AS (
  SELECT f.*, row_number() OVER (PARTITION BY season, week, team
                                 ORDER BY requested_at DESC, fetch_id DESC) AS latest
  FROM fetch_log f)
SELECT r.season, r.week, r.team, count(*) AS attempts,
       count(*) FILTER (WHERE r.status = 'error') AS errors,
       max(r.status) FILTER (WHERE r.latest = 1) AS last_status,
       CAST(coalesce(sum(l.n), 0) AS BIGINT) AS rows_landed
FROM ranked r LEFT JOIN landed l ON l.fetch_id = r.fetch_id
GROUP BY r.season, r.week, r.team"""

QUARANTINE_INCOMPLETE_DOWNLOADS_SQL = """
WITH landed AS (
  SELECT fetch_id, count(*) AS landed
  FROM (SELECT DISTINCT fetch_id, game_pk, at_bat_number, pitch_number FROM pitch_log)
  GROUP BY fetch_id),
ids AS (
  SELECT fetch_id FROM fetch_log WHERE status = 'ok' UNION SELECT fetch_id FROM pitch_log)
SELECT i.fetch_id, f.rows_returned AS expected, coalesce(l.landed, 0) AS landed,
       CASE WHEN f.rows_returned IS NULL THEN 'unknown'
            WHEN coalesce(l.landed, 0) = f.rows_returned THEN 'complete'
            WHEN coalesce(l.landed, 0) < f.rows_returned THEN 'short' ELSE 'excess' END AS verdict
FROM ids i LEFT JOIN fetch_log f USING (fetch_id) LEFT JOIN landed l USING (fetch_id)"""
