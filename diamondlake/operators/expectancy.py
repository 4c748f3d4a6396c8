"""Run expectancy per base-out state and run value per event type.

Terms, in cleaned column names:

* a *half-inning* is ``(gameid, inning, inning_topbot)``;
* a *state* is ``(outs_before, basecode_before)``, at most 3 x 8 = 24 values;
* a *play* is a pitch of the run expectancy sample: a regular-season game, inning below
  9, an event present and not the text ``NA``, and a home team other than ``COL``;
* *rest* is the half-inning's closing score minus the play's ``bat_score_before``: the
  runs scored from that play to the end of the half-inning.

The closing score is taken over all pitches of the half-inning, before the sample
filter, so a run scored on a pitch without an event still counts.

Plan shape. Pitches are first reduced to *cells*, one row per half-inning, event type
and state, holding the cell's qualifying play count, the sum and count of their
``bat_score_before`` and the cell's highest ``post_bat_score``. Map-side partial
aggregation does this before the shuffle, so a half-inning with any number of pitches
leaves at most (event types x 24 states) cells. A window over the half-inning of those
cells then gives every cell its half-inning's closing score (and the two-strikeout
quantities of ``diamondlake.operators.two_k``), and a last aggregate sums the cells to a
small summary per event type and state (and grouping key, e.g. season): play count, sum
of rest and count of known rest, since the rest of a cell is its play count times the
closing score minus its summed ``bat_score_before``. Run expectancy, starting run
expectancy, runs per event and run values all follow from that summary with windows and
aggregates over at most a few thousand rows. No step sends all pitches of one key to one
task, and the pitch table is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.schema import HALF_INNING, STATE
from diamondlake.operators.skew import join_splitting_hot_keys
from diamondlake.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small

REGULAR_SEASON = "Regular Season"
MISSING_EVENT_TEXT = "NA"


def qualifying(
    game_type: str = REGULAR_SEASON,
    before_inning: int = 9,
    exclude_home: Sequence[str] = ("COL",),
) -> Column:
    """Predicate of the run expectancy sample. A NULL in any tested column drops the row."""
    return qualifying_pitch(game_type, before_inning, exclude_home) & (
        F.col("event_type") != MISSING_EVENT_TEXT
    )


def qualifying_pitch(
    game_type: str = REGULAR_SEASON,
    before_inning: int = 9,
    exclude_home: Sequence[str] = ("COL",),
) -> Column:
    """The same predicate for pitches with or without an event."""
    cond = (F.col("game_type") == game_type) & (F.col("inning") < before_inning)
    for team in exclude_home:
        cond = cond & (F.col("home_team") != team)
    return cond


def qualifying_plays(plays: DataFrame, **sample) -> DataFrame:
    """The pitches of the run expectancy sample."""
    return plays.where(qualifying(**sample))


def half_inning_scores(plays: DataFrame) -> DataFrame:
    """Closing score of each half-inning: the highest ``post_bat_score`` of its pitches.

    NULL scores are ignored; a half-inning whose scores are all NULL closes with NULL.
    Map-side partial aggregation keeps this safe when one half-inning holds many rows.
    """
    return plays.groupBy(*HALF_INNING).agg(F.max("post_bat_score").alias("inning_max_score"))


def over_half_inning() -> Window:
    return Window.partitionBy(*HALF_INNING)


# Columns that tell the pitches of one half-inning apart, to spread a hot one.
PITCH_IN_HALF_INNING = ["pa_number", "pitch_number"]
PITCHES = "pitches"


def half_inning_scores_and_sizes(plays: DataFrame) -> DataFrame:
    """Per half-inning: ``inning_max_score`` and ``pitches``, its number of pitch rows."""
    return plays.groupBy(*HALF_INNING).agg(
        F.max("post_bat_score").alias("inning_max_score"), F.count(F.lit(1)).alias(PITCHES)
    )


def attach_inning_score(plays: DataFrame, scores: DataFrame) -> DataFrame:
    """Give each pitch its half-inning's ``inning_max_score`` from a per-half-inning table.

    Many pitches to one score row, and both sides grow with the data, so this is a
    shuffle join on the half-inning key. When ``scores`` also holds ``pitches`` (see
    ``half_inning_scores_and_sizes``), a half-inning with many pitches is split over
    several tasks (``diamondlake.operators.skew``); otherwise it is a plain join.
    """
    if PITCHES in scores.columns:
        joined = join_splitting_hot_keys(
            plays,
            scores.select(*HALF_INNING, "inning_max_score", PITCHES),
            HALF_INNING,
            PITCHES,
            "left",
            spread_by=PITCH_IN_HALF_INNING,
        )
    else:
        joined = plays.join(scores.select(*HALF_INNING, "inning_max_score"), HALF_INNING, "left")
    return joined.select(*plays.columns, "inning_max_score")


def with_closing_score(plays: DataFrame) -> DataFrame:
    """Add ``inning_max_score``, the half-inning's closing score over all its pitches."""
    return attach_inning_score(plays, half_inning_scores_and_sizes(plays))


def with_rest(plays: DataFrame, score: str = "inning_max_score", name: str = "rest") -> DataFrame:
    """Add runs from each pitch to the end of its half-inning."""
    return plays.withColumn(name, F.col(score) - F.col("bat_score_before"))


def play_rest(plays: DataFrame, **sample) -> DataFrame:
    """Qualifying plays with their ``rest``, closing scores taken over all pitches.

    A window over each half-inning, so the plays are read once. With one row per pitch a
    half-inning has some dozens of rows; plays stored by game (``sources.writers``) are not
    shuffled for it.
    """
    scored = plays.withColumn("inning_max_score", F.max("post_bat_score").over(over_half_inning()))
    return with_rest(qualifying_plays(scored, **sample)).select(*plays.columns, "inning_max_score", "rest")


def _unique(names: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(names))


def half_inning_cells(
    plays: DataFrame,
    by: Sequence[str] = (),
    extra: dict[str, Column] | None = None,
    **sample,
) -> DataFrame:
    """Reduce pitches to one row per grouping key, half-inning, event type and state.

    Every pitch counts toward the cell's ``max_score`` (highest ``post_bat_score``);
    only qualifying plays count toward ``n`` and toward ``bat_sum`` and ``bat_known``,
    the sum and count of their ``bat_score_before``. ``extra`` adds named aggregates,
    such as the two-strikeout flags. A half-inning has at most one cell per event type
    and state however many pitches it holds.
    """
    keys = _unique([*by, *HALF_INNING, "event_type", *STATE])
    sampled = F.coalesce(qualifying(**sample), F.lit(False))
    bat = F.when(sampled, F.col("bat_score_before"))
    aggs = [
        F.count(F.when(sampled, F.lit(1))).alias("n"),
        F.sum(bat).alias("bat_sum"),
        F.count(bat).alias("bat_known"),
        F.max("post_bat_score").alias("max_score"),
    ]
    aggs += [agg.alias(name) for name, agg in (extra or {}).items()]
    return plays.groupBy(*keys).agg(*aggs)


def summarize_cells(
    cells: DataFrame,
    by: Sequence[str] = (),
    variants: dict[str, tuple[Column, Column]] | None = None,
) -> DataFrame:
    """Sum cells that carry their half-inning's closing scores to a state-event summary.

    ``variants`` maps a suffix to ``(included, closing score)``: which cells a variant
    keeps and the closing score their rest is measured to. For each suffix ``s`` the
    summary holds ``n{s}`` (plays), ``runs{s}`` (sum of known rest) and ``rested{s}``
    (plays with known rest). The default variant (suffix ``""``) keeps every cell and
    measures to ``inning_max_score``.
    """
    variants = variants or {"": (F.lit(True), F.col("inning_max_score"))}
    aggs = []
    for suffix, (included, close) in variants.items():
        kept = F.coalesce(included, F.lit(False))
        known = kept & close.isNotNull()
        aggs += [
            F.sum(F.when(kept, F.col("n")).otherwise(F.lit(0))).alias(f"n{suffix}"),
            F.sum(F.when(known, close * F.col("bat_known") - F.col("bat_sum"))).alias(f"runs{suffix}"),
            F.sum(F.when(known, F.col("bat_known")).otherwise(F.lit(0))).alias(f"rested{suffix}"),
        ]
    return cells.where(F.col("n") > 0).groupBy(*by, "event_type", *STATE).agg(*aggs)


def state_event_summary(plays: DataFrame, by: Sequence[str] = (), **sample) -> DataFrame:
    """One row per grouping key, event type and state: ``n``, ``runs`` and ``rested``.

    Computed from half-inning cells (see the module notes), so it is safe however the
    pitches spread over half-innings.
    """
    cells = half_inning_cells(plays, by, **sample).withColumn(
        "inning_max_score", F.max("max_score").over(over_half_inning())
    )
    return summarize_cells(cells, by)


def rest_summary(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The same summary from play rows that already carry ``rest`` (see ``play_rest``)."""
    return rows.groupBy(*by, "event_type", *STATE).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rest").alias("runs"),
        F.count("rest").alias("rested"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def run_expectancy_from_summary(summary: DataFrame, by: Sequence[str] = (), suffix: str = "") -> DataFrame:
    """``re`` per state: mean known rest of its plays. States without plays give no row."""
    return (
        summary.groupBy(*by, *STATE)
        .agg(
            F.sum(f"n{suffix}").alias("_n"),
            _ratio(F.sum(f"runs{suffix}"), F.sum(f"rested{suffix}")).alias("re"),
        )
        .where(F.col("_n") > 0)
        .select(*by, *STATE, "re")
    )


def with_state_re(summary: DataFrame, by: Sequence[str] = (), suffixes: Sequence[str] = ("",)) -> DataFrame:
    """Attach each state's run expectancy to the summary rows, one column per variant."""
    w = Window.partitionBy(*by, *STATE)
    return summary.withColumns(
        {
            f"re{s}": _ratio(F.sum(f"runs{s}").over(w), F.sum(f"rested{s}").over(w))
            for s in suffixes
        }
    )


def event_values_from_summary(
    summary: DataFrame, by: Sequence[str] = (), suffixes: Sequence[str] = ("",)
) -> DataFrame:
    """Per event type: plays, runs, mean runs, mean starting RE and run value.

    ``starting_re`` is the mean over an event's plays of their state's ``re`` (weighted
    by plays, not states); ``ave_runs`` is the sum of rest over the play count; the run
    value is their difference. An event with no play in a variant has NULL values there.
    """
    rows = with_state_re(summary, by, suffixes)
    aggs = []
    for s in suffixes:
        known = F.col(f"re{s}").isNotNull()
        aggs += [
            F.sum(f"n{s}").alias(f"n{s}"),
            F.sum(f"runs{s}").alias(f"runs{s}"),
            _ratio(
                F.sum(F.when(known, F.col(f"n{s}") * F.col(f"re{s}"))),
                F.sum(F.when(known, F.col(f"n{s}"))),
            ).alias(f"starting_re{s}"),
        ]
    out = rows.groupBy(*by, "event_type").agg(*aggs)
    cols = {}
    for s in suffixes:
        present = F.col(f"n{s}") > 0
        ave = _ratio(F.col(f"runs{s}"), F.col(f"n{s}"))
        cols[f"ave_runs{s}"] = F.when(present, ave)
        cols[f"starting_re{s}"] = F.when(present, F.col(f"starting_re{s}"))
        cols[f"run_value{s}"] = F.when(present, ave - F.col(f"starting_re{s}"))
    return out.withColumns(cols)


def attach_run_expectancy(
    plays: DataFrame, re: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Give each play the ``re`` of its starting state; plays of unseen states get NULL.

    The run expectancy table holds one row per state (per grouping key), so it is
    broadcast when its size is within the bound.
    """
    return plays.join(broadcast_if_small(re, max_broadcast_rows), STATE, "left")


def event_summary(runs: DataFrame, starting: DataFrame) -> DataFrame:
    """Runs per event type beside their starting run expectancy, with the run value.

    ``runs`` has ``event_type, n, runs, ave_runs`` (see ``event_runs``) and ``starting``
    has ``event_type, starting_re`` (see ``starting_run_expectancy``); both hold one row
    per event type.
    """
    joined = runs.join(starting.select("event_type", "starting_re"), "event_type", "left")
    return with_run_value(joined).orderBy(*run_value_order())


def with_run_value(events: DataFrame, name: str = "run_value") -> DataFrame:
    """Add ``ave_runs - starting_re`` to a table of events."""
    return events.withColumn(name, F.col("ave_runs") - F.col("starting_re"))


def rank_by(df: DataFrame, measure: str, *ties: str | Column) -> DataFrame:
    """Rows by ``measure`` descending (missing last), then by ``ties`` as given."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *ties)


def run_value_order(value: str = "run_value", ave: str = "ave_runs", event: str = "event_type") -> list[Column]:
    """Highest run value first, then highest mean runs, then event name."""
    return [F.col(value).desc_nulls_last(), F.col(ave).desc_nulls_last(), F.col(event).asc_nulls_last()]


def run_expectancy(plays: DataFrame, by: Sequence[str] = (), **sample) -> DataFrame:
    """Run expectancy matrix: mean rest per state over the sample, ordered by state."""
    summary = state_event_summary(plays, by, **sample)
    return run_expectancy_from_summary(summary, by).orderBy(*by, *STATE)


def starting_run_expectancy(plays: DataFrame, by: Sequence[str] = (), **sample) -> DataFrame:
    """Mean run expectancy of the states the plays of each event type started from."""
    values = event_values_from_summary(state_event_summary(plays, by, **sample), by)
    return values.select(*by, "event_type", "starting_re")


def event_runs(plays: DataFrame, by: Sequence[str] = (), **sample) -> DataFrame:
    """Per event type: plays, total runs to the end of the half-inning, mean runs."""
    values = event_values_from_summary(state_event_summary(plays, by, **sample), by)
    return values.select(*by, "event_type", "n", "runs", "ave_runs").orderBy(
        *by, F.col("ave_runs").desc_nulls_last(), "event_type"
    )


def run_values(plays: DataFrame, by: Sequence[str] = (), **sample) -> DataFrame:
    """Run value of each event type, highest first.

    Columns: ``event_type, n, runs, ave_runs, starting_re, run_value``.
    """
    return run_values_from_summary(state_event_summary(plays, by, **sample), by)


def run_values_from_summary(summary: DataFrame, by: Sequence[str] = (), suffix: str = "") -> DataFrame:
    """Run value table of one variant of a state-event summary, highest value first."""
    values = event_values_from_summary(summary, by, [suffix])
    return values.select(
        *by,
        "event_type",
        *[F.col(f"{c}{suffix}").alias(c) for c in ("n", "runs", "ave_runs", "starting_re", "run_value")],
    ).orderBy(*by, *run_value_order())


def event_state_counts(plays: DataFrame, **sample) -> DataFrame:
    """How many plays of each event type started from each state."""
    return (
        qualifying_plays(plays, **sample)
        .groupBy(*STATE, "event_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def plays_per_half_inning(plays: DataFrame, **sample) -> DataFrame:
    """Number of qualifying plays in each half-inning that has any."""
    return qualifying_plays(plays, **sample).groupBy(*HALF_INNING).agg(F.count(F.lit(1)).alias("n"))


def half_inning_run_distribution(plays: DataFrame, **sample) -> DataFrame:
    """How many sampled half-innings end with each number of runs scored in them.

    A half-inning is counted when it holds a qualifying play; its runs are its highest
    ``post_bat_score`` minus its lowest ``bat_score_before`` over all of its pitches.
    """
    per_half = plays.groupBy(*HALF_INNING).agg(
        (F.max("post_bat_score") - F.min("bat_score_before")).alias("runs"),
        F.max(F.coalesce(qualifying(**sample), F.lit(False)).cast("int")).alias("_sampled"),
    )
    return (
        per_half.where(F.col("_sampled") == 1)
        .groupBy("runs")
        .agg(F.count(F.lit(1)).alias("half_innings"))
        .orderBy("runs")
    )
