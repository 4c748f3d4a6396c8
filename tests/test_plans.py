"""Physical plan checks: no Python in the data path, no Cartesian products, pruned scans,
copies collapsed before the shuffle, and bounded broadcasts."""

import contextlib
import io
import re

import pytest

from diamondlake.operators import expectancy, two_k
from diamondlake.plans import analysis as A
from diamondlake.plans import common
from diamondlake.plans import quality as Q
from diamondlake.plans import two_k as K
from diamondlake.session import broadcast_if_small
from diamondlake.sources import writers

QUERIES = [
    A.run_expectancy, A.run_values, A.event_runs, A.half_inning_scores,
    A.half_inning_run_distribution, K.run_value_comparison, K.two_k_run_values,
    K.truncate_innings, K.two_k_leaders, K.two_k_leaders_by_season, Q.refetch_corrections,
    Q.window_fetch_status, Q.unregistered_pitchers,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_cartesian(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_only_used_columns(spark, small_dir):
    text = formatted(K.run_value_comparison(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    pitch_scan = max(schemas, key=len)
    columns = [part.split(":")[0] for part in pitch_scan.split(",")]
    assert len(columns) == 15
    assert "release_speed" not in columns and "des" not in columns


def test_copies_collapse_before_the_shuffle(spark, small_dir):
    text = plan_text(A.run_values(spark, small_dir))
    assert text.count("WindowGroupLimit") == 2
    partial = text.rfind("WindowGroupLimit")
    assert "Exchange" in text[:partial]


def test_broadcast_only_within_bound(spark):
    small = spark.range(10)
    assert "broadcast" in str(broadcast_if_small(small, 10)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(broadcast_if_small(small, 9)._jdf.queryExecution().logical()).lower()


def test_cluster_settings_scale_with_input():
    from diamondlake.session import cluster_settings

    small = cluster_settings(10 * 1024**3, total_cores=8)
    large = cluster_settings(100 * 1024**4, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == 102400
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def _half_inning_windows(text):
    """Lines of the plan that open a window partitioned by the half-inning key."""
    lines = text.splitlines()
    return [i for i, line in enumerate(lines) if "Window [" in line and "windowspecdefinition(gameid" in line], lines


@pytest.mark.parametrize("query", [A.run_expectancy, A.run_values, K.run_value_comparison, K.two_k_run_values])
def test_half_inning_window_runs_over_aggregated_cells(spark, small_dir, query):
    """The half-inning window sees per-cell aggregates, never the pitches themselves."""
    starts, lines = _half_inning_windows(plan_text(query(spark, small_dir)))
    assert starts
    for i in starts:
        below = lines[i + 1 : i + 4]
        assert "Sort" in below[0] and "Exchange hashpartitioning(gameid" in below[1]
        assert "HashAggregate(keys=[gameid" in below[2] and "event_type" in below[2]
        assert "partial_" not in below[2]


@pytest.mark.parametrize(
    "query", [K.two_strikeout_starts, K.two_k_leaders, A.pitcher_run_value_totals]
)
def test_no_window_over_half_innings(spark, small_dir, query):
    starts, _ = _half_inning_windows(plan_text(query(spark, small_dir)))
    assert not starts


@pytest.mark.parametrize("query", [A.play_run_values, K.truncate_innings, A.pitcher_run_value_totals, K.two_k_leaders])
def test_the_pitch_log_is_read_once(spark, small_dir, query):
    text = formatted(query(spark, small_dir))
    assert len(re.findall(r"Location: .*pitch_log", text)) <= 1


def test_plays_stored_by_game_are_not_shuffled_for_half_innings(spark, small_dir, scratch):
    plays = common.current_plays(spark, small_dir)
    writers.write_by_game(plays, f"{scratch}/plays", "plays_by_game", buckets=4)
    try:
        stored = spark.table("plays_by_game")
        for operator in (expectancy.play_rest, two_k.truncate_innings, expectancy.half_inning_scores):
            assert "Exchange" not in plan_text(operator(stored))
            assert operator(stored).exceptAll(operator(plays)).count() == 0
    finally:
        spark.sql("DROP TABLE plays_by_game")
    again = writers.register_by_game(spark, f"{scratch}/plays", "plays_by_game", buckets=4)
    assert "Exchange" not in plan_text(expectancy.play_rest(again))
    assert again.count() == plays.count()
    spark.sql("DROP TABLE plays_by_game")
