"""Properties on generated plays, checked against a brute-force computation in Python."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from diamondlake.operators import expectancy as E
from diamondlake.operators import two_k as K
from diamondlake.operators.dedup import current_pitches
from diamondlake.operators.normalize import normalize_pitches
from diamondlake.sources.tables import FETCH_LOG, PITCH_LOG, load_tables

COLUMNS = (
    "gameid long, game_type string, home_team string, inning int, inning_topbot string, "
    "pa_number int, pitch_number int, batterid long, pitcherid long, outs_before int, "
    "basecode_before string, event_type string, bat_score_before int, post_bat_score int"
)
EVENTS = [None, "strikeout", "single", "field_out", "walk", "home_run", "NA", "strikeout "]

pitch = st.tuples(
    st.integers(1, 3),  # game
    st.sampled_from(["Regular Season", "Spring Training"]),
    st.sampled_from(["NYY", "COL"]),
    st.integers(1, 10),  # inning
    st.sampled_from(["Top", "Bot"]),
    st.integers(1, 5),  # plate appearance
    st.integers(1, 4),  # pitch
    st.integers(1, 3),  # batter
    st.integers(1, 3),  # pitcher
    st.integers(0, 2),  # outs
    st.sampled_from(["000", "100", "011"]),
    st.sampled_from(EVENTS),
    st.integers(0, 3),  # score before
    st.integers(0, 2),  # runs on the pitch
)


def as_rows(raw):
    return [r[:13] + (r[12] + r[13],) for r in raw]


def brute_force_run_values(rows, two_k=False):
    """Run values by the definition, with plain Python loops over the rows."""

    def half(r):
        return (r[0], r[3], r[4])

    if two_k:
        k0 = {half(r) for r in rows if r[1] == "Regular Season" and r[11] == "strikeout" and r[9] == 0}
        k1 = {half(r) for r in rows if r[1] == "Regular Season" and r[11] == "strikeout" and r[9] == 1}
        rows = [r for r in rows if not (half(r) in k0 & k1 and r[9] == 2)]
    close = defaultdict(lambda: None)
    for r in rows:
        close[half(r)] = r[13] if close[half(r)] is None else max(close[half(r)], r[13])
    plays = [
        (r[11], (r[9], r[10]), close[half(r)] - r[12])
        for r in rows
        if r[1] == "Regular Season" and r[3] < 9 and r[11] is not None and r[11] != "NA"
        and r[2] != "COL"
    ]
    by_state = defaultdict(list)
    for _, state, rest in plays:
        by_state[state].append(rest)
    re = {s: sum(v) / len(v) for s, v in by_state.items()}
    by_event = defaultdict(list)
    for event, state, rest in plays:
        by_event[event].append((rest, re[state]))
    return {
        e: sum(x for x, _ in v) / len(v) - sum(y for _, y in v) / len(v)
        for e, v in by_event.items()
    }


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(pitch, min_size=1, max_size=40))
def test_run_values_match_brute_force(spark, raw):
    rows = as_rows(raw)
    plays = spark.createDataFrame(rows, COLUMNS)
    got = {r.event_type: r.run_value for r in E.run_values(plays).collect()}
    assert got == pytest.approx(brute_force_run_values(rows))
    got_2k = {r.event_type: r.run_value for r in K.two_k_run_values(plays).collect()}
    assert got_2k == pytest.approx(brute_force_run_values(rows, two_k=True))


@SETTINGS
@given(st.lists(pitch, min_size=1, max_size=40))
def test_laws(spark, raw):
    rows = as_rows(raw)
    plays = spark.createDataFrame(rows, COLUMNS)
    sample = E.qualifying_plays(plays).count()
    values = E.run_values(plays).collect()
    assert sum(r.n for r in values) == sample
    assert sum(r.n * r.run_value for r in values) == pytest.approx(0.0, abs=1e-9)
    assert sum(r.n for r in E.plays_per_half_inning(plays).collect()) == sample
    assert sum(r.n for r in E.event_state_counts(plays).collect()) == sample
    kept = K.truncate_innings(plays).drop("ident")
    assert K.truncate_innings(kept).count() == kept.count()
    removed = plays.exceptAll(kept.select(*plays.columns))
    assert removed.where("outs_before <> 2").count() == 0
    comparison = K.run_value_comparison(plays).collect()
    assert {r.event_type for r in comparison} == {r.event_type for r in values}


def test_normalize_keeps_every_row(spark, small_dir):
    raw = load_tables(spark, small_dir)[PITCH_LOG]
    assert normalize_pitches(raw).count() == raw.count()


def test_current_pitches_ignore_order_partitioning_and_repeats(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    pitches, fetch_log = tables[PITCH_LOG], tables[FETCH_LOG]
    base = current_pitches(pitches, fetch_log)
    shuffled = pitches.union(pitches.sample(fraction=0.3, seed=3)).repartition(13).orderBy("pitcher")
    other = current_pitches(shuffled, fetch_log)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    keys = base.select("game_pk", "at_bat_number", "pitch_number")
    assert keys.distinct().count() == keys.count()


def test_one_half_inning_with_a_third_of_all_pitches(spark):
    """A half-inning holding a third of the pitches, spread over many partitions, gives the
    same run values as the brute-force definition."""
    events = ["strikeout", None, "single", "field_out", None, "walk", "strikeout", "home_run"]
    rows = []
    for i in range(900):
        hot = i % 3 == 0
        game, inning, half = (7, 1, "Top") if hot else (10 + i % 40, 1 + i % 8, ("Top", "Bot")[i % 2])
        score = i % 5
        rows.append(
            (
                game, "Regular Season", "NYY", inning, half, i, 1, i % 11, i % 13, (i // 3) % 3,
                ("000", "100", "011")[i % 3], events[i % len(events)], score, score + (i % 7 == 0),
            )
        )
    plays = spark.createDataFrame(rows, COLUMNS).repartition(24)
    got = {r.event_type: r.run_value for r in E.run_values(plays).collect()}
    assert got == pytest.approx(brute_force_run_values(rows))
    got_2k = {r.event_type: r.run_value for r in K.two_k_run_values(plays).collect()}
    assert got_2k == pytest.approx(brute_force_run_values(rows, two_k=True))


def test_run_values_ignore_order_and_partitioning(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    pitches, fetch_log = tables[PITCH_LOG], tables[FETCH_LOG]

    def comparison(raw):
        rows = K.run_value_comparison(normalize_pitches(current_pitches(raw, fetch_log))).collect()
        return {r.event_type: (r.run_value, r.run_value_2K) for r in rows}

    base = comparison(pitches)
    other = comparison(pitches.repartition(17, "pitcher").sortWithinPartitions("game_date"))
    assert set(base) == set(other)
    for event, (value, value_2k) in base.items():
        assert other[event] == pytest.approx((value, value_2k), nan_ok=True)
