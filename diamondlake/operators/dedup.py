"""Reduce landed pitch rows to the current version of each pitch.

A pitch, ``(game_pk, at_bat_number, pitch_number)``, can land several times: a download
that landed twice repeats its rows, and a later re-download of a team-week carries the
scorer's corrections. The current row of a pitch is the one from the download requested
last (ties to the higher ``fetch_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.schema import FETCH_ID, PITCH_KEY
from diamondlake.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small

REQUESTED_AT = "requested_at"


def download_times(fetch_log: DataFrame) -> DataFrame:
    """``fetch_id`` and ``requested_at`` of every download attempt."""
    return fetch_log.select(FETCH_ID, REQUESTED_AT)


def prepared_download_times(
    fetch_log: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Download times, marked for broadcast when the log is within the size bound."""
    return broadcast_if_small(download_times(fetch_log), max_broadcast_rows)


def stamp_with(pitches: DataFrame, times: DataFrame) -> DataFrame:
    """Add ``requested_at`` from prepared download times (see ``prepared_download_times``)."""
    return pitches.join(times, FETCH_ID, "left").select(*pitches.columns, REQUESTED_AT)


def stamp_downloads(
    pitches: DataFrame, fetch_log: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Add the ``requested_at`` of each row's download.

    ``fetch_id`` is unique in the download log, so the join never multiplies rows. The log
    is broadcast when its size is within the bound, otherwise joined by shuffle.
    """
    return stamp_with(pitches, prepared_download_times(fetch_log, max_broadcast_rows))


def latest_first(*key: str) -> Window:
    """Rows of one pitch, the most recent download first."""
    return Window.partitionBy(*key).orderBy(
        F.col(REQUESTED_AT).desc_nulls_last(), F.col(FETCH_ID).desc()
    )


def current_pitches(
    pitches: DataFrame,
    fetch_log: DataFrame,
    key: list[str] = PITCH_KEY,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row per pitch, copied from its most recent download.

    Written as ``row_number() = 1`` over the pitch key, which Spark plans with a partial
    group limit before the shuffle: copies of a pitch collapse inside each map task, so a
    download that landed many times never concentrates in one reducer. All columns come
    from the chosen row; the result does not depend on row order or on repeats.
    """
    stamped = stamp_downloads(pitches, fetch_log, max_broadcast_rows)
    ranked = stamped.withColumn("_version", F.row_number().over(latest_first(*key)))
    return ranked.where(F.col("_version") == 1).select(*pitches.columns)


FIRST, LATEST = "first", "latest"


def first_and_latest_pitches(
    pitches: DataFrame,
    fetch_log: DataFrame,
    key: list[str] = PITCH_KEY,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every pitch twice: as its earliest download had it, and as its latest one has it.

    ``edition`` is ``first`` or ``latest``. Ties go to the lower ``fetch_id`` for the first and
    to the higher one for the latest; a download without a known time comes after the others
    for both. Both rows come from one partial aggregation per pitch, so copies collapse
    before the shuffle.
    """
    stamped = stamp_downloads(pitches, fetch_log, max_broadcast_rows)
    row, time = F.struct(*pitches.columns), F.col(REQUESTED_AT)
    chosen = stamped.groupBy(*key).agg(
        F.min_by(row, F.struct(time.isNull(), time, FETCH_ID)).alias(FIRST),
        F.max_by(row, F.struct(time.isNotNull(), time, FETCH_ID)).alias(LATEST),
    )
    editions = F.array(*[
        F.struct(F.lit(name).alias("edition"), F.col(name).alias("row")) for name in (FIRST, LATEST)
    ])
    return chosen.select(F.inline(editions)).select("edition", "row.*")
