"""Keep the run value table current while landed pitches stream in, incrementally.

Run values depend on every current play, but each half-inning contributes independently:
its plays add, per event type and base-out state, a play count, a sum of rest and a count
of known rest. The job therefore stores one contribution table keyed by half-inning and,
after each micro-batch of changed pitches, recomputes only the half-innings those pitches
belong to, before and after the change (a correction may move a pitch). The summed
contributions (one row per event type and state, a few thousand rows) are stored per
batch and updated by difference: the previous sums plus the batch's new contributions
minus the ones they replace. The run value table follows from those sums, so a
micro-batch costs work in proportion to the half-innings it touched.

Contributions are stored as one partition per micro-batch; for each half-inning the
partition of its latest batch holds its current contribution. A half-inning left with
no qualifying play gets a marker row with no event, so its older contribution stops
counting. Partitions are overwritten by batch id, so a replayed batch writes the same
rows again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondlake.operators import expectancy as E
from diamondlake.operators.normalize import normalize_pitches
from diamondlake.schema import LANDED_PITCH_COLUMNS, PITCH_KEY, RAW_HALF_INNING
from diamondlake.session import broadcast_if_small
from diamondlake.streaming.ingest import (
    BATCH_ID,
    change_log,
    compact_table,
    read_if_present,
    latest_versions,
    run_current_pitch_stream,
)

CONTRIBUTIONS = "contributions"
RUN_VALUES = "run_values"
SUMMARY = "summary"
RUN_VALUE_COLUMNS = ["event_type", "n", "ave_runs", "starting_re", "run_value"]
SUMMARY_COLUMNS = ["n", "runs", "rested"]
CLEAN_HALF_INNING = ["gameid", "inning", "inning_topbot"]


def latest_rows(changes: DataFrame) -> DataFrame:
    """Newest stored version of each pitch in a set of change rows."""
    return latest_versions(changes, LANDED_PITCH_COLUMNS)


def half_inning_contributions(current: DataFrame) -> DataFrame:
    """Per half-inning, event type and state: plays, sum of rest, plays with known rest.

    ``current`` must hold every current pitch of each half-inning it touches, since the
    closing score is taken over all of them.
    """
    return E.state_event_summary(normalize_pitches(current), by=CLEAN_HALF_INNING)


def affected_half_innings(log: DataFrame, batch_id: int) -> DataFrame:
    """Half-innings of the pitches changed by ``batch_id``, before and after the change."""
    changed = log.where(F.col(BATCH_ID) == batch_id)
    keys = broadcast_if_small(changed.select(*PITCH_KEY).distinct())
    earlier = log.where(F.col(BATCH_ID) < batch_id).join(keys, PITCH_KEY, "left_semi")
    before = latest_rows(earlier).select(*RAW_HALF_INNING)
    return changed.select(*RAW_HALF_INNING).union(before).distinct()


def current_pitches_of(log: DataFrame, halves: DataFrame) -> DataFrame:
    """Current version of every pitch whose current version lies in ``halves``."""
    halves = broadcast_if_small(halves)
    keys = log.join(halves, RAW_HALF_INNING, "left_semi").select(*PITCH_KEY).distinct()
    candidates = log.join(broadcast_if_small(keys), PITCH_KEY, "left_semi")
    return latest_rows(candidates).join(halves, RAW_HALF_INNING, "left_semi")


def refresh_contributions(spark: SparkSession, table_path: str, root: str, batch_id: int) -> None:
    """Recompute and store the contributions of the half-innings ``batch_id`` changed."""
    log = change_log(spark, table_path, batch_id)
    halves = affected_half_innings(log, batch_id)
    contributions = half_inning_contributions(current_pitches_of(log, halves))
    clean_halves = halves.select(
        *[F.col(r).alias(c) for r, c in zip(RAW_HALF_INNING, CLEAN_HALF_INNING)]
    )
    emptied = clean_halves.join(contributions, CLEAN_HALF_INNING, "left_anti").select(
        *CLEAN_HALF_INNING,
        F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("int").alias("outs_before"),
        F.lit(None).cast("string").alias("basecode_before"),
        *[F.lit(0).cast("long").alias(c) for c in SUMMARY_COLUMNS],
    )
    (
        contributions.unionByName(emptied)
        .withColumn(BATCH_ID, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(os.path.join(root, CONTRIBUTIONS))
    )


def newest_contributions(stored: DataFrame) -> DataFrame:
    """Each half-inning's rows from its latest batch, marker rows removed.

    The window runs over one half-inning's stored rows: at most one cell per event type
    and state for each batch that touched it.
    """
    newest = F.max(BATCH_ID).over(Window.partitionBy(*CLEAN_HALF_INNING))
    return (
        stored.withColumn("_newest", newest)
        .where((F.col(BATCH_ID) == F.col("_newest")) & F.col("event_type").isNotNull())
        .drop("_newest", BATCH_ID)
    )


def current_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Each half-inning's current contribution: the snapshot and the batches after it."""
    return newest_contributions(change_log(spark, os.path.join(root, CONTRIBUTIONS)))


def compact_contributions(spark: SparkSession, root: str) -> int | None:
    """Fold the stored contributions into a snapshot (see ``compact_table``)."""
    return compact_table(spark, os.path.join(root, CONTRIBUTIONS), newest_contributions)


STATE_EVENT = ["event_type", "outs_before", "basecode_before"]


def summary_from_contributions(contributions: DataFrame) -> DataFrame:
    """Summed contributions: one row per event type and state (see ``state_event_summary``)."""
    return contributions.groupBy(*STATE_EVENT).agg(*[F.sum(c).alias(c) for c in SUMMARY_COLUMNS])


def run_values_from_contributions(contributions: DataFrame) -> DataFrame:
    """Run values per event type from summed half-inning contributions."""
    return values_from_summary(summary_from_contributions(contributions))


def values_from_summary(summary: DataFrame) -> DataFrame:
    return E.event_values_from_summary(summary).select(*RUN_VALUE_COLUMNS)


def summary_path(root: str, batch_id: int) -> str:
    return os.path.join(root, SUMMARY, f"{BATCH_ID}={batch_id}")


def updated_summary(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The summed contributions after ``batch_id``, updated from those before it.

    Sums are additive, so the new summary is the previous batch's summary plus the
    contributions ``batch_id`` stored minus the contributions they replace (the latest
    earlier ones of the same half-innings). The work follows the half-innings the batch
    touched, not the whole table. Without a stored previous summary (the first batch)
    it is summed from every current contribution.
    """
    previous = read_if_present(spark, summary_path(root, batch_id - 1)) if batch_id > 0 else None
    if previous is None:
        return summary_from_contributions(current_contributions(spark, root))
    log = change_log(spark, os.path.join(root, CONTRIBUTIONS), batch_id)
    mine = log.where(F.col(BATCH_ID) == batch_id)
    halves = broadcast_if_small(mine.select(*CLEAN_HALF_INNING).distinct())
    earlier = log.where(F.col(BATCH_ID) < batch_id).join(halves, CLEAN_HALF_INNING, "left_semi")
    replaced = newest_contributions(earlier)
    added = mine.where(F.col("event_type").isNotNull())

    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *STATE_EVENT, *[(F.coalesce(F.col(c), F.lit(0)) * sign).alias(c) for c in SUMMARY_COLUMNS]
        )

    total = signed(previous, 1).unionByName(signed(added, 1)).unionByName(signed(replaced, -1))
    return (
        total.groupBy(*STATE_EVENT)
        .agg(*[F.sum(c).alias(c) for c in SUMMARY_COLUMNS])
        .where(F.col("n") > 0)
        .withColumn("runs", F.when(F.col("rested") > 0, F.col("runs")))
    )


def refresh_run_values(spark: SparkSession, table_path: str, root: str, batch_id: int) -> None:
    """After a micro-batch: update the changed contributions and the summary, then
    rewrite the run values (one row per event type) from the stored summary."""
    refresh_contributions(spark, table_path, root, batch_id)
    path = summary_path(root, batch_id)
    updated_summary(spark, root, batch_id).repartition(1).write.mode("overwrite").parquet(path)
    values = values_from_summary(spark.read.parquet(path))
    values.repartition(1).write.mode("overwrite").parquet(os.path.join(root, RUN_VALUES))


def run_value_stream(
    landed: DataFrame, fetch_log: DataFrame, root: str, available_now: bool = True
):
    """Start the stream that keeps ``root``/run_values current; returns the query."""
    table_path = os.path.join(root, "table")
    return run_current_pitch_stream(
        landed,
        fetch_log,
        table_path,
        os.path.join(root, "checkpoint"),
        after_batch=lambda s, b: refresh_run_values(s, table_path, root, b),
        available_now=available_now,
    )


def read_run_values(spark: SparkSession, root: str) -> DataFrame:
    """The run value table kept by :func:`run_value_stream`."""
    return spark.read.parquet(os.path.join(root, RUN_VALUES))
