"""Data quality checks on landed pitches, downloads and the person register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.columns import GAME_TYPE_LABELS, display_name
from diamondlake.operators.dedup import REQUESTED_AT, stamp_downloads
from diamondlake.operators.leaders import attach_player_names
from diamondlake.schema import FETCH_ID, PITCH_KEY
from diamondlake.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def pitch_rules() -> dict[str, Column]:
    """Rules a raw pitch must satisfy for the analysis; each is named for the column it tests.

    Each predicate is true when the row breaks the rule.
    """
    return {
        "game_type": F.col("game_type").isNull() | ~F.col("game_type").isin(*GAME_TYPE_LABELS),
        "post_bat_score": F.col("post_bat_score").isNull()
        | F.coalesce(F.col("post_bat_score") < F.col("bat_score"), F.lit(False)),
        "outs_when_up": F.col("outs_when_up").isNull() | ~F.col("outs_when_up").between(0, 2),
        "inning_topbot": F.col("inning_topbot").isNull()
        | ~F.col("inning_topbot").isin("Top", "Bot"),
    }


def broken_rules() -> Column:
    """Array of the names of the rules a row breaks, empty for a valid row."""
    return F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in pitch_rules().items()])
    )


def split_valid(pitches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: rows breaking no rule, and one row per row and broken rule.

    Quarantined rows carry the pitch key, ``fetch_id`` and ``rule``; a repeated input row
    gives repeated output rows.
    """
    flagged = pitches.withColumn("_broken", broken_rules())
    valid = flagged.where(F.size("_broken") == 0).drop("_broken")
    quarantined = flagged.select(*PITCH_KEY, FETCH_ID, F.explode("_broken").alias("rule"))
    return valid, quarantined


def quarantine_pitches(pitches: DataFrame) -> DataFrame:
    """One row per raw pitch row and rule it breaks."""
    return split_valid(pitches)[1]


def write_validated(pitches: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Store the rows that break no rule, and the broken rows with their rule names.

    Both outputs are replaced on every run. The rule flags are computed once per write
    from the same input, so the two tables partition the landed rows exactly.
    """
    valid, quarantined = split_valid(pitches)
    valid.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)


def registered_ids(register: DataFrame) -> DataFrame:
    """Distinct non-NULL register ids."""
    return register.where(F.col("key_mlbam").isNotNull()).select("key_mlbam").distinct()


def unregistered_pitchers(
    pitches: DataFrame, register: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Pitchers whose id is unknown to the register, with their landed pitch rows.

    Rows are counted per pitcher first (partial aggregation absorbs a pitcher with a large
    share of pitches), then the few pitcher rows are anti-joined against the register.
    """
    counts = pitches.groupBy("pitcher").agg(F.count(F.lit(1)).alias("pitches"))
    ids = broadcast_if_small(registered_ids(register), max_broadcast_rows)
    return counts.join(ids, counts["pitcher"] == ids["key_mlbam"], "left_anti")


def register_conflicts(register: DataFrame) -> DataFrame:
    """Register ids held by two or more persons, with how many."""
    return (
        register.where(F.col("key_mlbam").isNotNull())
        .groupBy("key_mlbam")
        .agg(F.count(F.lit(1)).alias("persons"))
        .where(F.col("persons") >= 2)
    )


def refetch_corrections(
    pitches: DataFrame, fetch_log: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Pitches whose ``events`` differ between downloads: first and current values.

    NULL counts as a value of its own. The first value comes from the earliest download
    (ties to the lower ``fetch_id``), the current from the latest (ties to the higher).
    "More than one value" is tested with plain partial aggregates (two different texts,
    or rows both with and without text), so the download count is the only distinct
    aggregate and Spark needs no row-multiplying expansion.
    """
    stamped = stamp_downloads(pitches, fetch_log, max_broadcast_rows)
    order = F.struct(F.col(REQUESTED_AT), F.col(FETCH_ID))
    with_text = F.count("events")
    varies = (F.max("events") != F.min("events")) | (
        (with_text > 0) & (with_text < F.count(F.lit(1)))
    )
    return (
        stamped.groupBy(*PITCH_KEY)
        .agg(
            F.coalesce(varies, F.lit(False)).alias("_varies"),
            F.min_by("events", order).alias("first_events"),
            F.max_by("events", order).alias("current_events"),
            F.count_distinct(FETCH_ID).alias("downloads"),
        )
        .where(F.col("_varies"))
        .drop("_varies")
    )


def duplicate_downloads(pitches: DataFrame) -> DataFrame:
    """Downloads holding rows that landed more than once: row and distinct-row counts.

    Landed rows that agree on the pitch key and ``fetch_id`` are copies, equal in every
    column, so distinct rows are counted on those four narrow columns rather than by
    shuffling every column. Copies collapse in map-side partial aggregation, so a
    download that landed many times stays cheap.
    """
    copies = pitches.groupBy(FETCH_ID, *PITCH_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(FETCH_ID)
        .agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("_copies").alias("_most"),
        )
        .where(F.col("_most") >= 2)
        .drop("_most")
    )


def landed_against_expected(pitches: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Per download: pitches the log says it returned, distinct pitches landed, and a verdict.

    Columns: ``fetch_id, expected, landed, verdict`` for each download that succeeded or
    landed any row. ``short`` means that only part of it landed, ``excess`` that more did
    than it returned, ``unknown`` that the log states no number.
    """
    landed = (
        pitches.select(FETCH_ID, *PITCH_KEY)
        .distinct()
        .groupBy(FETCH_ID)
        .agg(F.count(F.lit(1)).alias("landed"))
    )
    expected, found = F.col("expected"), F.col("landed")
    return (
        fetch_log.select(FETCH_ID, "status", F.col("rows_returned").alias("expected"))
        .join(landed, FETCH_ID, "full")
        .where((F.col("status") == "ok") | found.isNotNull())
        .withColumn("landed", F.coalesce(found, F.lit(0).cast("long")))
        .withColumn(
            "verdict",
            F.when(found == expected, "complete")
            .when(found < expected, "short")
            .when(found > expected, "excess")
            .otherwise("unknown"),
        )
        .select(FETCH_ID, "expected", "landed", "verdict")
    )


def split_incomplete(pitches: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantined)``: every row of a ``short`` download is set aside."""
    short = broadcast_if_small(verdicts.where(F.col("verdict") == "short").select(FETCH_ID))
    return pitches.join(short, FETCH_ID, "left_anti"), pitches.join(short, FETCH_ID, "left_semi")


def pitcher_names(
    pitches: DataFrame, register: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Every distinct pitcher with each register name its id matches (``NA NA`` if none)."""
    pitchers = pitches.select(F.col("pitcher").alias("pitcherid")).distinct()
    named = attach_player_names(pitchers, register, "pitcherid", max_broadcast_rows)
    return named.select("pitcherid", display_name("name_first", "name_last").alias("Name"))


def window_fetch_status(fetch_log: DataFrame, pitches: DataFrame) -> DataFrame:
    """Per season, week and team of the download log: attempts, errors, last status, rows.

    Pitch rows are counted per ``fetch_id`` (partial aggregation absorbs a download that
    holds many rows) before they meet the log, so the join is between two tables of at
    most one row per download; adaptive execution broadcasts it when it turns out small.
    """
    landed = pitches.groupBy(FETCH_ID).agg(F.count(F.lit(1)).alias("_landed"))
    order = F.struct(F.col(REQUESTED_AT), F.col(FETCH_ID))
    return (
        fetch_log.join(landed, FETCH_ID, "left")
        .groupBy("season", "week", "team")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(F.col("status") == "error", F.lit(1))).alias("errors"),
            F.max_by("status", order).alias("last_status"),
            F.coalesce(F.sum("_landed"), F.lit(0)).cast("long").alias("rows_landed"),
        )
    )
