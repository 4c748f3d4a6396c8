"""Small named operators, each checked on a handful of rows built here."""

import pytest

from diamondlake.operators import expectancy as E
from diamondlake.operators import two_k as K

COLUMNS = (
    "gameid long, game_type string, home_team string, inning int, inning_topbot string, "
    "pa_number int, pitch_number int, batterid long, pitcherid long, outs_before int, "
    "basecode_before string, event_type string, bat_score_before int, post_bat_score int"
)


def row(game, outs, event, before, after, *, game_type="Regular Season", inning=1, pa=1, pitch=1,
        home="NYY", state="000"):
    return (game, game_type, home, inning, "Top", pa, pitch, 10 + pa, 20, outs, state, event,
            before, after)


@pytest.fixture
def plays(spark):
    rows = [
        row(1, 0, "strikeout", 0, 0, pa=1),
        row(1, 1, "strikeout_double_play", 0, 0, pa=2),
        row(1, 1, "strikeout", 0, 0, pa=3, state="100"),
        row(1, 2, None, 0, 2, pa=4, state="110"),  # a run scores on a pitch without an event
        row(1, 2, "single", 2, 2, pa=4, pitch=2, state="110"),
        row(2, 0, "strikeout", 0, 0, game_type="Spring Training"),
        row(3, 0, "walk", 1, None, pa=1),  # closing score unknown
        row(3, 0, "single", 1, 1, pa=2, state="100"),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_strikeout_plays(plays):
    got = {(r.gameid, r.pa_number) for r in K.strikeout_plays(plays, 0).collect()}
    assert got == {(1, 1)}
    assert {(r.gameid, r.pa_number) for r in K.strikeout_plays(plays, 1).collect()} == {(1, 3)}


def test_attach_inning_score_keeps_every_pitch(plays):
    scored = E.with_closing_score(plays)
    assert scored.count() == plays.count()
    closing = {(r.gameid, r.pa_number, r.pitch_number): r.inning_max_score for r in scored.collect()}
    assert closing[(1, 1, 1)] == 2 and closing[(1, 4, 2)] == 2
    assert closing[(3, 1, 1)] == 1  # NULL scores are ignored by the maximum
    assert closing[(2, 1, 1)] == 0


def test_attach_run_expectancy_leaves_unseen_states_null(spark, plays):
    re = spark.createDataFrame([(0, "000", 0.5)], "outs_before int, basecode_before string, re double")
    got = {(r.gameid, r.pa_number, r.pitch_number): r.re for r in E.attach_run_expectancy(plays, re).collect()}
    assert got[(1, 1, 1)] == 0.5 and got[(1, 3, 1)] is None


def test_event_summary_equals_run_values(plays):
    summary = E.event_summary(E.event_runs(plays), E.starting_run_expectancy(plays))
    want = E.run_values(plays).collect()
    got = summary.select(*want[0].asDict()).collect()
    assert [r.event_type for r in got] == [r.event_type for r in want]
    for g, w in zip(got, want):
        assert g.n == w.n and g.runs == w.runs
        assert g.run_value == pytest.approx(w.run_value)


def test_join_run_values_is_a_full_join(spark):
    schema = "event_type string, run_value double"
    standard = spark.createDataFrame([("single", 0.4), ("walk", 0.3)], schema)
    variant = spark.createDataFrame([("single", 0.2), ("balk", 0.1)], schema)
    got = [tuple(r) for r in K.join_run_values(standard, variant).collect()]
    assert got == [("single", 0.4, 0.2), ("walk", 0.3, None), ("balk", None, 0.1)]


def test_rank_by_puts_missing_last_and_breaks_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 7), (0, 5)], "pitcherid long, n long")
    got = [r.pitcherid for r in E.rank_by(df, "n", "pitcherid").collect()]
    assert got == [3, 0, 1, 2]
