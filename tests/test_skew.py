"""Joins that split hot keys give exactly the rows of the plain join."""

import pytest
from pyspark.sql import functions as F

from diamondlake.operators import expectancy as E
from diamondlake.operators import two_k as K
from diamondlake.operators.skew import join_splitting_hot_keys

COLUMNS = (
    "gameid long, game_type string, home_team string, inning int, inning_topbot string, "
    "pa_number int, pitch_number int, batterid long, pitcherid long, outs_before int, "
    "basecode_before string, event_type string, bat_score_before int, post_bat_score int"
)


@pytest.fixture
def plays(spark):
    """Half-inning (7, 1, Top) holds a third of the pitches; a few other keys are odd."""
    events = ["strikeout", None, "single", "field_out", None, "walk", "strikeout", "home_run"]
    rows = []
    for i in range(600):
        hot = i % 3 == 0
        game, inning, half = (7, 1, "Top") if hot else (10 + i % 20, 1 + i % 8, ("Top", "Bot")[i % 2])
        rows.append((game, "Regular Season", "NYY", inning, half, i // 4, i % 4, i % 11, i % 13,
                     (i // 3) % 3, "000", events[i % len(events)], i % 5, i % 5 + (i % 7 == 0)))
    rows.append((7, "Regular Season", "NYY", 1, "Top", 999, 1, 1, 1, 2, "000", None, 0, None))
    rows.append((7, "Regular Season", "NYY", 1, "Top", 999, 1, 1, 1, 2, "000", None, 0, None))
    return spark.createDataFrame(rows, COLUMNS).repartition(12)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(spark, plays, how):
    keys = ["gameid", "inning", "inning_topbot"]
    sizes = plays.groupBy(*keys).agg(F.max("post_bat_score").alias("close"), F.count(F.lit(1)).alias("n"))
    sizes = sizes.where(F.col("gameid") != 11)  # a key with no row on the small side
    split = join_splitting_hot_keys(
        plays, sizes, keys, "n", how, spread_by=["pa_number", "pitch_number"], hot_rows=50
    )
    plain = plays.join(sizes.drop("n"), keys, how)
    assert split.columns == plain.columns
    assert same_rows(split, plain)
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan


def test_without_hot_keys_the_plain_join_is_used(spark, plays):
    keys = ["gameid", "inning", "inning_topbot"]
    sizes = plays.groupBy(*keys).agg(F.max("post_bat_score").alias("close"), F.count(F.lit(1)).alias("n"))
    split = join_splitting_hot_keys(plays, sizes, keys, "n", "left", spread_by=["pa_number"])
    assert "_salt" not in split._jdf.queryExecution().executedPlan().toString()
    assert same_rows(split, plays.join(sizes.drop("n"), keys, "left"))


def test_the_largest_keys_are_split_when_hot_keys_are_many(plays):
    keys = ["gameid", "inning", "inning_topbot"]
    sizes = plays.groupBy(*keys).agg(F.max("post_bat_score").alias("close"), F.count(F.lit(1)).alias("n"))
    split = join_splitting_hot_keys(
        plays, sizes, keys, "n", "left", spread_by=["pa_number"], hot_rows=2, max_hot_keys=1
    )
    assert "_salt" in split._jdf.queryExecution().executedPlan().toString()
    assert same_rows(split, plays.join(sizes.drop("n"), keys, "left"))


def test_split_join_rejects_unsupported_types(plays):
    with pytest.raises(ValueError):
        join_splitting_hot_keys(plays, plays, ["gameid"], "inning", "full", spread_by=["pa_number"])


def test_closing_scores_and_truncation_with_a_hot_half_inning(spark, plays, monkeypatch):
    from diamondlake.operators import skew

    plain_rest = E.play_rest(plays)
    plain_cut = K.truncate_innings(plays)
    plain_starts = K.two_strikeout_starts(plays)
    assert plain_starts.count() > 0
    monkeypatch.setattr(skew, "DEFAULT_HOT_ROWS", 5)
    assert same_rows(E.play_rest(plays), plain_rest)
    assert same_rows(K.truncate_innings(plays), plain_cut)
    split_starts = K.two_strikeout_starts(plays)
    assert "_salt" in split_starts._jdf.queryExecution().executedPlan().toString()
    assert same_rows(split_starts, plain_starts)
