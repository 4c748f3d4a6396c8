"""Season reports in two editions: as first downloaded, and as corrected since."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import expectancy as E
from diamondlake.operators.dedup import FIRST, LATEST, first_and_latest_pitches
from diamondlake.operators.normalize import normalize_pitches
from diamondlake.plans.common import plays_ctes, with_ctes, with_season
from diamondlake.schema import FETCH_ID, PITCH_KEY, RAW_HALF_INNING, RAW_PITCH_TYPES
from diamondlake.session import cut_lineage, scratch_path
from diamondlake.sources.publishing import publish, read_published
from diamondlake.sources.tables import FETCH_LOG, PITCH_LOG, load_tables

# The pitch columns that run values depend on.
USED = list(dict.fromkeys([
    *PITCH_KEY, *RAW_HALF_INNING, FETCH_ID, "game_date", "game_type", "home_team", "events", "outs_when_up",
    "on_1b", "on_2b", "on_3b", "bat_score", "post_bat_score",
]))


def _store(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def season_editions(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Publish run expectancy and run values of every season in both editions under ``root``.

    The four tables are published as one set (``diamondlake.sources.publishing``), so a run that
    stops halfway leaves the earlier set readable. Returns a row per season and event type:
    n_first, run_value_first, n_latest and run_value_latest; an event without plays in an
    edition has n 0 and no run value there.
    """
    tables = load_tables(spark, data_dir)
    editions = cut_lineage(first_and_latest_pitches(tables[PITCH_LOG].select(*USED), tables[FETCH_LOG]))
    # Cleaning expects every declared column; the others play no part in run values.
    unused = {name: F.lit(None).cast(kind) for name, kind in RAW_PITCH_TYPES.items() if name not in USED}
    editions = editions.withColumns(unused)
    writers = {}
    for edition in (FIRST, LATEST):
        plays = with_season(normalize_pitches(editions.where(F.col("edition") == edition).drop("edition")))
        summary = cut_lineage(E.state_event_summary(plays, by=["season"]))
        writers[f"run_expectancy_{edition}"] = partial(_store, E.run_expectancy_from_summary(summary, ["season"]))
        writers[f"run_values_{edition}"] = partial(_store, E.run_values_from_summary(summary, ["season"]))
    publish(spark, root, writers)

    def values(edition: str) -> DataFrame:
        return read_published(spark, root, f"run_values_{edition}").select(
            "season", "event_type", F.col("n").alias(f"n_{edition}"), F.col("run_value").alias(f"run_value_{edition}")
        )

    joined = values(FIRST).join(values(LATEST), ["season", "event_type"], "full")
    return joined.fillna(0, [f"n_{FIRST}", f"n_{LATEST}"])


def publish_season_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How scorer corrections moved the run values, with all reports in a fresh scratch folder."""
    return season_editions(spark, data_dir, scratch_path(spark, "season_editions"))


def _edition_sql(name: str, order: str) -> str:
    return f"""
{name} AS (
  SELECT * EXCLUDE (version_rank, requested_at) FROM (
    SELECT p.*, f.requested_at, row_number() OVER (
      PARTITION BY p.game_pk, p.at_bat_number, p.pitch_number ORDER BY {order}) AS version_rank
    FROM pitch_log p LEFT JOIN fetch_log f ON p.fetch_id = f.fetch_id)
  WHERE version_rank = 1)"""


PUBLISH_SEASON_EDITIONS_SQL = with_ctes(
    _edition_sql("early", "f.requested_at NULLS LAST, p.fetch_id"),
    _edition_sql("late", "f.requested_at DESC NULLS LAST, p.fetch_id DESC"),
    plays_ctes("early", "_first", "season,"), plays_ctes("late", "_latest", "season,"),
) + """
SELECT CAST(season AS INTEGER) AS season, event_type, coalesce(a.n, 0) AS n_first,
       a.run_value AS run_value_first, coalesce(b.n, 0) AS n_latest, b.run_value AS run_value_latest
FROM vals_first a FULL JOIN vals_latest b USING (season, event_type)"""
