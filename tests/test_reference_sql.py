"""Every query against its reference SQL, on the small tables and on the odd-row copy."""

import pytest

from diamondlake.plans import analysis as A
from diamondlake.plans import games as G
from diamondlake.plans import ingest as I
from diamondlake.plans import quality as Q
from diamondlake.plans import reports as R
from diamondlake.plans import two_k as K
from diamondlake.plans import value_added as V
from diamondlake.streaming import jobs as S
from tests.sql_compare import assert_same, duck

CASES = {
    "normalize_pitches": (I.normalize_pitches, I.NORMALIZE_PITCHES_SQL),
    "quarantine_pitches": (Q.quarantine_pitches, Q.QUARANTINE_PITCHES_SQL),
    "unregistered_pitchers": (Q.unregistered_pitchers, Q.UNREGISTERED_PITCHERS_SQL),
    "register_conflicts": (Q.register_conflicts, Q.REGISTER_CONFLICTS_SQL),
    "refetch_corrections": (Q.refetch_corrections, Q.REFETCH_CORRECTIONS_SQL),
    "duplicate_downloads": (Q.duplicate_downloads, Q.DUPLICATE_DOWNLOADS_SQL),
    "pitcher_names": (Q.pitcher_names, Q.PITCHER_NAMES_SQL),
    "window_fetch_status": (Q.window_fetch_status, Q.WINDOW_FETCH_STATUS_SQL),
    "lumped_event_counts": (A.lumped_event_counts, A.LUMPED_EVENT_COUNTS_SQL),
    "plays_per_half_inning": (A.plays_per_half_inning, A.PLAYS_PER_HALF_INNING_SQL),
    "season_windows": (I.season_windows, I.SEASON_WINDOWS_SQL),
    "load_season": (I.load_season, I.LOAD_SEASON_SQL),
    "window_row_counts": (I.window_row_counts, I.WINDOW_ROW_COUNTS_SQL),
    "current_pitches": (I.current_pitches, I.CURRENT_PITCHES_SQL),
    "stream_ingest_pitches": (S.stream_ingest_pitches, I.CURRENT_PITCHES_SQL),
    "csv_round_trip": (I.csv_round_trip, I.CSV_ROUND_TRIP_SQL),
    "read_player_register": (I.read_player_register, I.READ_PLAYER_REGISTER_SQL),
    "play_run_values": (A.play_run_values, A.PLAY_RUN_VALUES_SQL),
    "stream_run_values": (S.stream_run_values, S.STREAM_RUN_VALUES_SQL),
    "two_k_leaders_by_season": (K.two_k_leaders_by_season, K.TWO_K_LEADERS_BY_SEASON_SQL),
    "two_k_runs_removed_by_season": (K.two_k_runs_removed_by_season, K.TWO_K_RUNS_REMOVED_BY_SEASON_SQL),
    "half_inning_scores": (A.half_inning_scores, A.HALF_INNING_SCORES_SQL),
    "run_expectancy": (A.run_expectancy, A.RUN_EXPECTANCY_SQL),
    "starting_run_expectancy": (A.starting_run_expectancy, A.STARTING_RUN_EXPECTANCY_SQL),
    "event_runs": (A.event_runs, A.EVENT_RUNS_SQL),
    "run_values": (A.run_values, A.RUN_VALUES_SQL),
    "run_expectancy_report": (R.run_expectancy_report_query, R.RUN_EXPECTANCY_REPORT_SQL),
    "run_values_report": (R.run_values_report_query, R.RUN_VALUES_REPORT_SQL),
    "two_k_run_values_report": (R.two_k_run_values_report_query, R.TWO_K_RUN_VALUES_REPORT_SQL),
    "run_expectancy_by_season": (A.run_expectancy_by_season, A.RUN_EXPECTANCY_BY_SEASON_SQL),
    "run_values_by_season": (A.run_values_by_season, A.RUN_VALUES_BY_SEASON_SQL),
    "event_state_counts": (A.event_state_counts, A.EVENT_STATE_COUNTS_SQL),
    "strikeout_matchups": (K.strikeout_matchups, K.STRIKEOUT_MATCHUPS_SQL),
    "two_strikeout_starts": (K.two_strikeout_starts, K.TWO_STRIKEOUT_STARTS_SQL),
    "truncate_innings": (K.truncate_innings, K.TRUNCATE_INNINGS_SQL),
    "two_k_run_expectancy": (K.two_k_run_expectancy, K.TWO_K_RUN_EXPECTANCY_SQL),
    "two_k_run_values": (K.two_k_run_values, K.TWO_K_RUN_VALUES_SQL),
    "two_k_run_values_by_season": (K.two_k_run_values_by_season, K.TWO_K_RUN_VALUES_BY_SEASON_SQL),
    "run_value_comparison_by_season": (
        K.run_value_comparison_by_season, K.RUN_VALUE_COMPARISON_BY_SEASON_SQL
    ),
    "run_value_comparison": (K.run_value_comparison, K.RUN_VALUE_COMPARISON_SQL),
    "pitcher_two_k_start_counts": (K.pitcher_two_k_start_counts, K.PITCHER_TWO_K_START_COUNTS_SQL),
    "two_k_leaders": (R.two_k_leaders_query, K.TWO_K_LEADERS_SQL),
    "run_value_comparison_report": (R.run_value_comparison_report_query, R.RUN_VALUE_COMPARISON_REPORT_SQL),
    "two_k_start_rate_by_season": (K.two_k_start_rate_by_season, K.TWO_K_START_RATE_BY_SEASON_SQL),
    "season_analysis_job": (R.season_analysis_job, K.RUN_VALUE_COMPARISON_SQL),
    "pitcher_run_value_totals": (A.pitcher_run_value_totals, A.PITCHER_RUN_VALUE_TOTALS_SQL),
    "batter_run_value_totals": (A.batter_run_value_totals, A.BATTER_RUN_VALUE_TOTALS_SQL),
    "team_run_values_by_season": (A.team_run_values_by_season, A.TEAM_RUN_VALUES_BY_SEASON_SQL),
    "half_inning_run_distribution": (A.half_inning_run_distribution, A.HALF_INNING_RUN_DISTRIBUTION_SQL),
    "lumped_run_value_comparison": (K.lumped_run_value_comparison, K.LUMPED_RUN_VALUE_COMPARISON_SQL),
    "re24_run_values": (V.re24_run_values, V.RE24_RUN_VALUES_SQL),
    "pitch_type_run_values": (V.pitch_type_run_values, V.PITCH_TYPE_RUN_VALUES_SQL),
    "win_probability_added": (V.win_probability_added, V.WIN_PROBABILITY_ADDED_SQL),
    "batter_woba_by_season": (V.batter_woba_by_season, V.BATTER_WOBA_BY_SEASON_SQL),
    "park_run_factors": (G.park_run_factors, G.PARK_RUN_FACTORS_SQL),
    "two_k_game_results": (G.two_k_game_results, G.TWO_K_GAME_RESULTS_SQL),
    "two_k_rate_by_pitcher_season": (G.two_k_rate_by_pitcher_season, G.TWO_K_RATE_BY_PITCHER_SEASON_SQL),
    "quarantine_incomplete_downloads": (Q.quarantine_incomplete_downloads, Q.QUARANTINE_INCOMPLETE_DOWNLOADS_SQL),
    "one_season_analysis": (R.one_season_analysis, R.ONE_SEASON_ANALYSIS_SQL),
}


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, small_con, name):
    query, sql = CASES[name]
    assert_same(query(spark, small_dir), small_con, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, odd_con, name):
    query, sql = CASES[name]
    assert_same(query(spark, odd_dir), odd_con, sql)


def test_sorted_plays_come_in_time_order(spark, small_dir):
    rows = I.sort_pitches(spark, small_dir).select(
        "game_date", "gameid", "pa_number", "pitch_number"
    ).collect()
    keys = [tuple(r) for r in rows]
    assert keys == sorted(keys, key=lambda k: tuple((v is None, v) for v in k))
    assert len(keys) == spark.read.parquet(f"{small_dir}/pitch_log.parquet").count()


def test_reports_come_in_report_order(spark, small_dir):
    values = [r["Run_Value"] for r in R.run_values_report_query(spark, small_dir).collect()]
    assert values == sorted(values, reverse=True)
    states = [tuple(r) for r in R.run_expectancy_report_query(spark, small_dir).select(
        "Outs_Before", "Base_State").collect()]
    assert states == sorted(states)


def test_validation_splits_rows_exactly(spark, odd_dir, scratch):
    from diamondlake.operators.quality import write_validated
    from diamondlake.sources.tables import PITCH_LOG, load_tables

    pitches = load_tables(spark, odd_dir)[PITCH_LOG]
    clean, quarantine = f"{scratch}/clean", f"{scratch}/quarantine"
    write_validated(pitches, clean, quarantine)
    broken = spark.read.parquet(quarantine)
    kept = spark.read.parquet(clean)
    broken_rows = broken.select("game_pk", "at_bat_number", "pitch_number", "fetch_id").distinct()
    assert kept.count() + pitches.join(broken_rows, list(broken_rows.columns), "left_semi").count() == pitches.count()


def test_reports_are_ordered_before_rounding(spark, scratch):
    from diamondlake.operators import reports

    # The two round to the same value, where their mean runs would turn them round.
    rows = [("b", 1, 1, 0.1, 0.0, -0.1764), ("a", 1, 1, 0.9, 0.0, -0.1824), ("c", 1, 1, 0.1, 0.0, 0.5)]
    values = spark.createDataFrame(rows, "event_type string, n long, runs long, ave_runs double, starting_re double, run_value double")
    reports.write_report(values, reports.RUN_VALUES_REPORT, f"{scratch}/report", order=R.rv_order())
    stored = spark.read.parquet(f"{scratch}/report").collect()
    assert [(row.Event, row.Run_Value) for row in stored] == [("c", 0.5), ("b", -0.18), ("a", -0.18)]


def test_season_without_rows_in_a_window(spark, small_dir, scratch):
    pitches = spark.read.parquet(f"{small_dir}/pitch_log.parquet")
    season = I.load_season_table(pitches.limit(0), f"{scratch}/season")
    assert season.count() == 0
    assert set(season.columns) == {*pitches.columns, "season", "week"}
