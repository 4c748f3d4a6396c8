"""Report queries: labelled tables stored for reporting, and the whole season job."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import expectancy as E
from diamondlake.operators import leaders as L
from diamondlake.operators import reports as R
from diamondlake.operators import two_k as K
from diamondlake.operators.dedup import current_pitches
from diamondlake.operators.normalize import normalize_pitches
from diamondlake.plans.common import (
    CURRENT_PITCHES_CTE,
    current_plays,
    plays_ctes,
    register,
    with_ctes,
)
from diamondlake.plans.two_k import RUN_VALUE_COMPARISON_SQL, TWO_K_RUN_VALUES_SQL
from diamondlake.session import broadcast_if_small, cut_lineage, scratch_path
from diamondlake.sources.publishing import publish
from diamondlake.sources.tables import FETCH_LOG, PITCH_LOG, load_tables
from diamondlake.sources.windows import assign_windows, with_season
from diamondlake.sources.writers import read_table, write_by_season


def re_order() -> list:
    """State order: outs, then base state."""
    return [F.col("outs_before"), F.col("basecode_before")]


def rv_order() -> list:
    """Highest run value first, then highest mean runs, then event name."""
    return E.run_value_order("run_value", "ave_runs", "event_type")


def comparison_order() -> list:
    """Highest standard run value first, then event name."""
    return [F.col("run_value").desc_nulls_last(), F.col("event_type")]


def _stored(
    spark: SparkSession, values: DataFrame, preset: list, order: list, name: str, path: str | None
) -> DataFrame:
    """Write a report to ``path`` (a new folder of the shared scratch space if unset) and read it."""
    path = path or scratch_path(spark, name)
    R.write_report(values, preset, path, order=order)
    return read_table(spark, path)


def run_expectancy_report_query(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Labelled run expectancy matrix, stored and read back in state order."""
    values = E.run_expectancy(current_plays(spark, data_dir))
    return _stored(spark, values, R.RUN_EXPECTANCY_REPORT, re_order(), "run_expectancy_report", path)


def run_values_report_query(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Labelled run value table, stored and read back highest value first."""
    values = E.run_values(current_plays(spark, data_dir))
    return _stored(spark, values, R.RUN_VALUES_REPORT, rv_order(), "run_values_report", path)


def two_k_run_values_report_query(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Labelled run value table under the two-strikeout rule, stored, highest value first."""
    values = K.two_k_run_values(current_plays(spark, data_dir))
    return _stored(spark, values, R.RUN_VALUES_REPORT, rv_order(), "two_k_run_values_report", path)


def run_value_comparison_report_query(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Labelled standard against two-K run values, stored and read back."""
    values = K.run_value_comparison(current_plays(spark, data_dir))
    return _stored(
        spark, values, R.COMPARISON_REPORT, comparison_order(), "run_value_comparison_report", path
    )


def two_k_leaders_query(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Top ten two-K pitchers (``n, Name``); the labelled report is stored as well."""
    plays = current_plays(spark, data_dir)
    leaders = cut_lineage(L.two_k_leaders(plays, register(spark, data_dir)))
    path = path or scratch_path(spark, "two_k_leaders_report")
    R.write_report(leaders, R.LEADERS_REPORT, path, order=L.named_leader_order())
    return leaders.orderBy(*L.named_leader_order()).select("n", "Name")


def season_analysis(
    spark: SparkSession, data_dir: str, out_dir: str, season: int | None = None
) -> DataFrame:
    """The whole season job, every output stored under ``out_dir``.

    With ``season``, only its pitches (1 March to 5 December) are analysed, else all. Only
    games that any download dates inside the season are deduplicated; the season itself is chosen
    afterwards, since a later download may correct a pitch's date.

    1. Landed pitches are reduced to their latest download and cleaned, and the play
       table is stored partitioned by season (``plays``).
    2. One pass over the stored table builds the small summary per event type and state
       for both the standard and the two-K analysis; it is checkpointed, and the run
       expectancy, run value and comparison reports all derive from it. The leaders
       report reads the stored table once more for its strikeout plays. Deduplication runs
       once, and a lost executor costs only its own tasks.
    3. All reports are published together (``diamondlake.sources.publishing``), so after a
       stop halfway the earlier ones are still read as a set. The play table is replaced.

    Returns the comparison: ``event_type, run_value, run_value_2K``.
    """
    tables = load_tables(spark, data_dir)
    plays_path = os.path.join(out_dir, "plays")
    if season is None:
        current = current_pitches(tables[PITCH_LOG], tables[FETCH_LOG])
        plays = normalize_pitches(with_season(current))
    else:
        # Only games with a pitch in the season in any download can have one in the end.
        landed = assign_windows(tables[PITCH_LOG], [season])
        games = broadcast_if_small(landed.select("game_pk").distinct())
        pitches = tables[PITCH_LOG].join(games, "game_pk", "left_semi")
        current = current_pitches(pitches, tables[FETCH_LOG])
        plays = normalize_pitches(assign_windows(current, [season]))
    write_by_season(plays, plays_path)
    stored = read_table(spark, plays_path, schema=plays.schema)
    summary = cut_lineage(K.comparison_summary(stored))
    leaders = L.two_k_leaders(stored, register(spark, data_dir))
    reports = {
        "run_expectancy_report": (
            E.run_expectancy_from_summary(summary), R.RUN_EXPECTANCY_REPORT, re_order()
        ),
        "run_values_report": (
            E.run_values_from_summary(summary), R.RUN_VALUES_REPORT, rv_order()
        ),
        "two_k_run_values_report": (
            E.run_values_from_summary(summary, suffix="_2K").where(F.col("n") > 0),
            R.RUN_VALUES_REPORT,
            rv_order(),
        ),
        "run_value_comparison_report": (
            K.comparison_from_summary(summary), R.COMPARISON_REPORT, comparison_order()
        ),
        "two_k_leaders_report": (leaders, R.LEADERS_REPORT, L.named_leader_order()),
    }
    publish(spark, out_dir, {
        name: partial(R.write_report, values, preset, order=order)
        for name, (values, preset, order) in reports.items()
    })
    return K.comparison_from_summary(summary)


def season_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole season job with its outputs in a fresh folder of the shared scratch space."""
    return season_analysis(spark, data_dir, scratch_path(spark, "season_analysis"))


def one_season_analysis(
    spark: SparkSession, data_dir: str, season: int = 2021, out_dir: str | None = None
) -> DataFrame:
    """The season job for one season, stored under ``out_dir`` (a fresh scratch folder if unset)."""
    out_dir = out_dir or scratch_path(spark, f"season_{season}")
    return season_analysis(spark, data_dir, out_dir, season)


# Reference SQL (DuckDB) stating what each stored report holds. Rounding is half to even.

RUN_EXPECTANCY_REPORT_SQL = with_ctes(CURRENT_PITCHES_CTE, plays_ctes("cur")) + """
SELECT outs_before AS Outs_Before, basecode_before AS Base_State,
       round_even(re, 2) + 0.0 AS Run_Expectancy
FROM re"""

RUN_VALUES_REPORT_SQL = with_ctes(CURRENT_PITCHES_CTE, plays_ctes("cur")) + """
SELECT event_type AS Event, n, runs AS Runs, round_even(ave_runs, 2) + 0.0 AS Average_Runs,
       round_even(starting_re, 2) + 0.0 AS Starting_RE, round_even(run_value, 2) + 0.0 AS Run_Value
FROM vals"""

TWO_K_RUN_VALUES_REPORT_SQL = """
SELECT event_type AS Event, n, runs AS Runs, round_even(ave_runs, 2) + 0.0 AS Average_Runs,
       round_even(starting_re, 2) + 0.0 AS Starting_RE, round_even(run_value, 2) + 0.0 AS Run_Value
FROM (""" + TWO_K_RUN_VALUES_SQL + ")"

RUN_VALUE_COMPARISON_REPORT_SQL = """
SELECT event_type AS Event, round_even(run_value, 2) + 0.0 AS Run_Value,
       round_even(run_value_2K, 2) + 0.0 AS Run_Value_End_at_2K
FROM (""" + RUN_VALUE_COMPARISON_SQL + ")"

ONE_SEASON_ANALYSIS_SQL = RUN_VALUE_COMPARISON_SQL.replace(
    "WHERE version_rank = 1",
    "WHERE version_rank = 1 AND game_date BETWEEN DATE '2021-03-01' AND DATE '2021-12-05'",
)
