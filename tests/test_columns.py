"""Edge cases of the scalar column functions, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from diamondlake.functions import columns as X


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_default_pitch_type(spark):
    assert values(spark, [("",), ("FF",), (None,)], "c string", X.default_pitch_type("c")) == [
        "UN", "FF", None,
    ]


def test_game_type_label(spark):
    codes = ["E", "S", "R", "F", "D", "L", "W", "A", None]
    got = values(spark, [(c,) for c in codes], "c string", X.game_type_label("c"))
    assert got == [
        "Exhibition", "Spring Training", "Regular Season", "Wild Card", "Divisional Series",
        "League Championship Series", "World Series", None, None,
    ]


@pytest.mark.parametrize(
    "fn, hit",
    [(X.left_handed_flag, "L"), (X.bottom_half_flag, "Bot")],
)
def test_text_flags(spark, fn, hit):
    assert values(spark, [(hit,), ("other",), (None,)], "c string", fn("c")) == ["1", "0", None]


def test_fielder_id(spark):
    rows = [(loc, 100, *[k * 10 for k in range(2, 10)]) for loc in (1, 9, 0, 10, None)]
    schema = "loc int, pitcher long, " + ", ".join(f"f{k} long" for k in range(2, 10))
    expr = X.fielder_id("loc", "pitcher", [f"f{k}" for k in range(2, 10)])
    assert values(spark, rows, schema, expr) == [100, 90, None, None, None]


def test_spray_angle(spark):
    rows = [
        (125.42, 100.0), (225.42, 148.27), (25.42, 148.27), (225.42, 248.27),
        (130.0, 198.27), (120.0, 198.27), (125.42, 198.27), (None, 100.0),
    ]
    got = values(spark, rows, "x double, y double", X.spray_angle("x", "y"))
    assert got == [0.0, 47.6, -47.6, -47.6, 67.5, -67.5, None, None]


def test_team_code(spark):
    codes = ["FLA", "KC", "SD", "SF", "TB", "NYY", None]
    assert values(spark, [(c,) for c in codes], "c string", X.team_code("c")) == [
        "MIA", "KCR", "SDP", "SFG", "TBR", "NYY", None,
    ]


def test_runners_and_base_code(spark):
    rows = [(0, None, 0), (7, 0, None), (None, 7, 8), (1, 2, 3), (None, None, 5)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    got = df.select(X.runner_id("a"), X.base_code("a", "b", "c")).collect()
    assert [tuple(r) for r in got] == [
        (None, "000"), (7, "100"), (None, "011"), (1, "111"), (None, "001"),
    ]


def test_all_eight_base_codes(spark):
    rows = [(a, b, c) for a in (0, 5) for b in (None, 6) for c in (0, 7)]
    got = values(spark, rows, "a long, b long, c long", X.base_code("a", "b", "c"))
    assert sorted(got) == ["000", "001", "010", "011", "100", "101", "110", "111"]


def test_pitch_result_flags(spark):
    df = spark.createDataFrame([("X",), ("S",), ("B",), (None,)], "t string")
    got = df.select(X.pitch_result_flag("t", "X"), X.pitch_result_flag("t", "S")).collect()
    assert [tuple(r) for r in got] == [(1, 0), (0, 1), (0, 0), (None, None)]


def test_state_key_is_ambiguous_text(spark):
    rows = [(1, 11, "Top", 2), (11, 1, "Top", 2), (None, 1, "Bot", 0)]
    got = values(spark, rows, "g long, i int, h string, o int", X.state_key("g", "i", "h", "o"))
    assert got == ["111Top2", "111Top2", "NA1Bot0"]


def test_display_name(spark):
    rows = [("Ada", None), (None, None), (" ANA ", "Ruiz ")]
    got = values(spark, rows, "f string, l string", X.display_name("f", "l"))
    assert got == ["Ada NA", "NA NA", " ANA  Ruiz "]


def test_lump_event_type(spark):
    events = [
        "pickoff_caught_stealing_2b", "pickoff_1b", "strikeout_double_play",
        "fielders_choice_out", "triple_play", "single", None,
    ]
    got = values(spark, [(e,) for e in events], "e string", X.lump_event_type("e"))
    assert got == [
        "caught_stealing", "pickoff", "Out (on batted ball)", "Out (on batted ball)",
        "triple_play", "single", None,
    ]


def test_flags_do_not_coalesce_missing(spark):
    df = spark.createDataFrame([(None,)], "c string")
    assert df.select(X.left_handed_flag("c").isNull()).first()[0] is True
    assert df.select(F.lit(1)).count() == 1
