"""Hand-worked results on 25 invented clean pitches (made up for the test).

Half-innings of game 100001: 1 Top loses a home run to truncation; 1 Bot has one
strikeout only; 2 Top has two 0-out strikeout plays and a change of pitcher; 2 Bot scores on
a pitch without an event and is unfinished. 100001 inning 9 and game 100002 (home team
COL) lie outside the run expectancy sample but inside the leaderboard; game 100003 is
spring training and outside both.
"""

import pytest
from pyspark.sql import functions as F

from diamondlake.operators import expectancy as E
from diamondlake.operators import leaders as L
from diamondlake.operators import two_k as K

COLUMNS = (
    "gameid long, game_type string, home_team string, inning int, inning_topbot string, "
    "pa_number int, pitch_number int, batterid long, pitcherid long, outs_before int, "
    "basecode_before string, event_type string, bat_score_before int, post_bat_score int"
)
RS, ST = "Regular Season", "Spring Training"
PITCHES = [
    (100001, RS, "NYY", 1, "Top", 1, 1, 101, 11, 0, "000", None, 0, 0),
    (100001, RS, "NYY", 1, "Top", 1, 3, 101, 11, 0, "000", "strikeout", 0, 0),
    (100001, RS, "NYY", 1, "Top", 2, 4, 102, 11, 1, "000", "strikeout", 0, 0),
    (100001, RS, "NYY", 1, "Top", 3, 1, 103, 11, 2, "000", "home_run", 0, 1),
    (100001, RS, "NYY", 1, "Top", 4, 2, 104, 11, 2, "000", "field_out", 1, 1),
    (100001, RS, "NYY", 1, "Bot", 5, 1, 201, 21, 0, "000", "single", 0, 0),
    (100001, RS, "NYY", 1, "Bot", 6, 2, 202, 21, 0, "100", "double", 0, 1),
    (100001, RS, "NYY", 1, "Bot", 7, 5, 203, 21, 0, "010", "strikeout", 1, 1),
    (100001, RS, "NYY", 1, "Bot", 8, 1, 204, 21, 1, "010", "field_out", 1, 1),
    (100001, RS, "NYY", 1, "Bot", 9, 2, 205, 21, 2, "010", "field_out", 1, 1),
    (100001, RS, "NYY", 2, "Top", 10, 3, 105, 11, 0, "000", "strikeout", 1, 1),
    (100001, RS, "NYY", 2, "Top", 11, 6, 106, 11, 0, "100", "strikeout", 1, 1),
    (100001, RS, "NYY", 2, "Top", 12, 3, 107, 12, 1, "100", "strikeout", 1, 1),
    (100001, RS, "NYY", 2, "Top", 13, 1, 108, 12, 2, "100", "force_out", 1, 1),
    (100001, RS, "NYY", 2, "Bot", 14, 2, 206, 21, 0, "000", "triple", 1, 1),
    (100001, RS, "NYY", 2, "Bot", 15, 1, 207, 21, 0, "001", None, 1, 2),
    (100001, RS, "NYY", 9, "Top", 70, 3, 101, 12, 0, "000", "strikeout", 1, 1),
    (100001, RS, "NYY", 9, "Top", 71, 3, 102, 12, 1, "000", "strikeout", 1, 1),
    (100001, RS, "NYY", 9, "Top", 72, 1, 103, 12, 2, "000", "field_out", 1, 1),
    (100002, RS, "COL", 1, "Top", 1, 4, 301, 31, 0, "000", "strikeout", 0, 0),
    (100002, RS, "COL", 1, "Top", 2, 3, 302, 31, 1, "000", "strikeout", 0, 0),
    (100002, RS, "COL", 1, "Top", 3, 1, 303, 31, 2, "000", "field_out", 0, 0),
    (100003, ST, "SFG", 1, "Top", 1, 3, 401, 41, 0, "000", "strikeout", 0, 0),
    (100003, ST, "SFG", 1, "Top", 2, 3, 402, 41, 1, "000", "strikeout", 0, 0),
    (100003, ST, "SFG", 1, "Top", 3, 1, 403, 41, 2, "000", "field_out", 0, 0),
]
# Invented register: pitcher 31 is left out on purpose.
REGISTER = [(11, "Ada", "Stone"), (12, "Bo", "Reed"), (21, "Cy", "Marsh")]


@pytest.fixture(scope="module")
def plays(spark):
    return spark.createDataFrame(PITCHES, COLUMNS)


def as_map(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_row_counts(plays):
    assert E.half_inning_scores(plays).count() == 7
    assert E.qualifying_plays(plays).count() == 14
    matchups = K.strikeout_matchups(plays)
    assert matchups.where("outs_before = 0").count() == 6
    assert matchups.where("outs_before = 1").count() == 4
    assert K.two_strikeout_starts(plays).count() == 5
    kept = K.truncate_innings(plays)
    assert kept.count() == 20
    assert E.qualifying_plays(kept).count() == 11


def test_run_expectancy_tables(plays):
    standard = as_map(E.run_expectancy(plays), ["outs_before", "basecode_before"], "re")
    two_k = as_map(K.two_k_run_expectancy(plays), ["outs_before", "basecode_before"], "re")
    assert standard == pytest.approx(
        {(0, "000"): 0.75, (0, "010"): 0.0, (0, "100"): 0.5, (1, "000"): 1.0, (1, "010"): 0.0,
         (1, "100"): 0.0, (2, "000"): 0.5, (2, "010"): 0.0, (2, "100"): 0.0}
    )
    assert two_k == pytest.approx(
        {(0, "000"): 0.5, (0, "010"): 0.0, (0, "100"): 0.5, (1, "000"): 0.0, (1, "010"): 0.0,
         (1, "100"): 0.0, (2, "010"): 0.0}
    )


def test_run_values(plays):
    rows = {r["event_type"]: r for r in E.run_values(plays).collect()}
    expected = {
        "double": (1, 1, 1.0, 0.5, 0.5),
        "home_run": (1, 1, 1.0, 0.5, 0.5),
        "single": (1, 1, 1.0, 0.75, 0.25),
        "triple": (1, 1, 1.0, 0.75, 0.25),
        "force_out": (1, 0, 0.0, 0.0, 0.0),
        "strikeout": (6, 2, 1 / 3, 0.5, -1 / 6),
        "field_out": (3, 0, 0.0, 1 / 6, -1 / 6),
    }
    assert set(rows) == set(expected)
    for event, (n, runs, ave, start, value) in expected.items():
        r = rows[event]
        assert (r["n"], r["runs"]) == (n, runs)
        assert (r["ave_runs"], r["starting_re"], r["run_value"]) == pytest.approx((ave, start, value))


def test_comparison(plays):
    got = as_map(K.run_value_comparison(plays), ["event_type"], "run_value_2K")
    assert got.pop(("home_run",)) is None
    assert got.pop(("force_out",)) is None
    assert got == pytest.approx(
        {("double",): 0.5, ("single",): 0.5, ("triple",): 0.5, ("strikeout",): -0.25,
         ("field_out",): 0.0}
    )


def test_start_counts_and_leaders(spark, plays):
    counts = as_map(L.pitcher_start_counts(K.two_strikeout_starts(plays)), ["pitcherid"], "n")
    assert counts == {(11,): 3, (12,): 1, (31,): 1}
    register = spark.createDataFrame(REGISTER, "key_mlbam long, name_first string, name_last string")
    leaders = [tuple(r) for r in L.two_k_leaders(plays, register).collect()]
    assert leaders == [(11, 3, "Ada Stone"), (12, 1, "Bo Reed"), (31, 1, "NA NA")]


def test_plays_per_half_inning(plays):
    got = as_map(E.plays_per_half_inning(plays), ["gameid", "inning", "inning_topbot"], "n")
    assert got == {
        (100001, 1, "Top"): 4, (100001, 1, "Bot"): 5, (100001, 2, "Top"): 4, (100001, 2, "Bot"): 1,
    }


def test_missing_score_is_ignored_in_closing_score(spark, plays):
    with_null = plays.withColumn(
        "post_bat_score",
        F.when((F.col("inning") == 1) & (F.col("pa_number") == 3), None).otherwise(
            F.col("post_bat_score")
        ),
    )
    got = as_map(E.half_inning_scores(with_null), ["gameid", "inning", "inning_topbot"], "inning_max_score")
    assert got[(100001, 1, "Top")] == 1


def test_null_half_on_both_sides_is_one_half_inning(spark):
    rows = [
        (1, RS, "NYY", 1, None, 1, 1, 1, 1, 0, "000", "single", 0, 0),
        (1, RS, "NYY", 1, None, 2, 1, 2, 1, 0, "100", None, 0, 2),
    ]
    plays = spark.createDataFrame(rows, COLUMNS)
    assert [r["inning_max_score"] for r in E.half_inning_scores(plays).collect()] == [2]


def test_projection_and_run_value_helpers(spark, plays):
    from diamondlake.operators.normalize import project_columns

    assert project_columns(plays, keep=["inning", "gameid"]).columns == ["inning", "gameid"]
    assert "event_type" not in project_columns(plays, drop=["event_type"]).columns
    events = spark.createDataFrame([("single", 1.0, 0.75)], "event_type string, ave_runs double, starting_re double")
    assert E.with_run_value(events).first()["run_value"] == pytest.approx(0.25)


def test_equal_leaders_come_by_pitcher_id(spark, scratch):
    """The lower id comes first even where its name is later in the alphabet."""
    rows = [
        (1, "Regular Season", inning, "Top", 1, 1, inning, pitcher, outs, "strikeout")
        for inning, pitcher in ((1, 7), (2, 5)) for outs in (0, 1)
    ]
    plays = spark.createDataFrame(
        rows, "gameid long, game_type string, inning int, inning_topbot string, pa_number int, pitch_number int,"
        " batterid long, pitcherid long, outs_before int, event_type string"
    )
    register = spark.createDataFrame([(5, "Zoe", "Zell"), (7, "Abe", "Ash")], "key_mlbam long, name_first string, name_last string")
    leaders = L.two_k_leaders(plays, register)
    assert [row.Name for row in leaders.orderBy(*L.named_leader_order()).collect()] == ["Zoe Zell", "Abe Ash"]
