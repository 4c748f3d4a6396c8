"""Structured Streaming ingest of landed pitch rows into a keyed current-pitch table.

Landed rows may arrive in any order, and a download may arrive twice. Each micro-batch
stamps its rows with their download's ``requested_at`` (a join with the download log,
broadcast when within its size bound), keeps per pitch the row of the latest download
in the batch (``max_by`` over ``(requested_at, fetch_id)``), and stores the result as
one partition of a change table, named by the batch id and overwritten, so a batch
replayed after a failure writes the same rows again instead of appending twice. The
streaming checkpoint records which landed files were committed, so a restart resumes
where the last committed micro-batch ended.

The job keeps no streaming state: the current table is resolved when read, by keeping
per pitch the newest version across partitions, so a late row from an older download
never replaces a newer one. State that held every pitch would grow with the whole
table; the change table grows the same way on cheap storage, and
``compact_current_table`` folds it into a snapshot now and then, so a read only visits
the snapshot and the partitions stored after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diamondlake.operators.dedup import REQUESTED_AT, prepared_download_times, stamp_with
from diamondlake.schema import FETCH_ID, LANDED_PITCH_COLUMNS, LANDED_PITCH_TYPES, PITCH_KEY

BATCH_ID = "batch_id"
THROUGH = "through"


def landed_pitch_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed pitch files anywhere under ``folder`` (matching ``pattern``) as a stream.

    Sub-folders are searched too, without reading folder names as partition values. The
    schema is taken from the files present unless given; streaming file sources need it
    up front.
    """
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}
    reader = spark.readStream.options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if schema is None:
        schema = spark.read.options(**options).parquet(folder).schema
    return reader.schema(schema).parquet(folder)


def latest_versions(stamped: DataFrame, columns: list[str]) -> DataFrame:
    """Per pitch key, the row of the latest download: ``columns`` plus ``requested_at``."""
    version = F.struct(F.col(REQUESTED_AT), F.col(FETCH_ID))
    row = F.struct(*[F.col(c) for c in columns], F.col(REQUESTED_AT))
    return (
        stamped.groupBy(*[F.col(k).alias(f"_key_{k}") for k in PITCH_KEY])
        .agg(F.max_by(row, version).alias("_row"))
        .select("_row.*")
    )


def write_changes(changes: DataFrame, table_path: str, batch_id: int) -> None:
    """Store one micro-batch's changed rows as partition ``batch_id``, replacing it."""
    (
        changes.withColumn(BATCH_ID, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(table_path)
    )


def compaction_paths(table_path: str) -> tuple[str, str]:
    """Folders beside a change table: its snapshots, and the log of compactions."""
    base = table_path.rstrip("/")
    return f"{base}_snapshots", f"{base}_compactions"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing is stored there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def compacted_through(spark: SparkSession, table_path: str) -> int | None:
    """Batch id through which the newest snapshot holds the current rows, if any."""
    log = read_if_present(spark, compaction_paths(table_path)[1])
    if log is None:
        return None
    return log.agg(F.max(THROUGH)).first()[0]


def stored_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """Stored rows that can still be current: the newest snapshot and later changes.

    Change partitions the snapshot already covers are pruned by their ``batch_id``, so
    the read cost follows the changes since the last compaction, not the whole history.
    """
    return change_log(spark, table_path).drop(BATCH_ID)


def change_log(spark: SparkSession, table_path: str, batch_id: int | None = None) -> DataFrame:
    """Stored versions with their ``batch_id``, the snapshot standing in for the batches
    it covers (as batch ``through``).

    The snapshot is used only when it covers batches before ``batch_id``, so every
    version a batch's predecessors stored is still visible, in its latest form, below it.
    """
    changes = spark.read.parquet(table_path)
    through = compacted_through(spark, table_path)
    if through is None or (batch_id is not None and through >= batch_id):
        return changes
    snapshot = spark.read.parquet(f"{compaction_paths(table_path)[0]}/{THROUGH}={through}")
    later = changes.where(F.col(BATCH_ID) > through)
    return snapshot.withColumn(BATCH_ID, F.lit(through).cast(later.schema[BATCH_ID].dataType)).unionByName(later)


def read_current_table(spark: SparkSession, table_path: str, columns: list[str] = LANDED_PITCH_COLUMNS) -> DataFrame:
    """The keyed current-pitch table: newest stored version of every pitch."""
    return latest_versions(stored_versions(spark, table_path), columns).select(*columns)


def compact_table(
    spark: SparkSession, table_path: str, fold: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Store what a change table holds through its newest stored batch as a snapshot.

    ``fold`` takes stored rows with their ``batch_id`` (the previous snapshot's rows as
    batch ``through``) and returns the rows that are current, without ``batch_id``.
    Meant to run now and then beside the stream (say daily), not per micro-batch: it
    rewrites the current rows once, from the previous snapshot and the changes since.
    Only batches up to the newest one stored when it starts are folded in, so a batch
    the stream writes meanwhile is read as a later change. The snapshot is written first
    and recorded in the compaction log after, so a stop in between leaves an unused
    snapshot that the next run overwrites. Nothing is deleted; older change partitions
    and snapshots simply stop being read. Returns the batch id compacted through.
    """
    stored = read_if_present(spark, table_path)
    if stored is None:
        return None
    newest = stored.agg(F.max(BATCH_ID)).first()[0]
    done = compacted_through(spark, table_path)
    if newest is None or (done is not None and newest <= done):
        return done
    snapshots, log = compaction_paths(table_path)
    rows = change_log(spark, table_path).where(F.col(BATCH_ID) <= newest)
    fold(rows).write.mode("overwrite").parquet(f"{snapshots}/{THROUGH}={newest}")
    spark.createDataFrame([(newest,)], f"{THROUGH} long").write.mode("append").parquet(log)
    return newest


def compact_current_table(
    spark: SparkSession, table_path: str, columns: list[str] = LANDED_PITCH_COLUMNS
) -> int | None:
    """Snapshot the keyed current-pitch table: the newest stored version of every pitch."""
    return compact_table(spark, table_path, lambda rows: latest_versions(rows.drop(BATCH_ID), columns))


def settled_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Fold all changes into a snapshot and read it: the stored table, one row per pitch."""
    through = compact_current_table(spark, table_path)
    if through is None:
        return spark.createDataFrame([], T.StructType([T.StructField(*c) for c in LANDED_PITCH_TYPES.items()]))
    snapshots, _ = compaction_paths(table_path)
    return spark.read.parquet(f"{snapshots}/{THROUGH}={through}").select(*LANDED_PITCH_COLUMNS)


def run_current_pitch_stream(
    landed: DataFrame,
    fetch_log: DataFrame,
    table_path: str,
    checkpoint_path: str,
    columns: list[str] = LANDED_PITCH_COLUMNS,
    after_batch: Callable[[SparkSession, int], None] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the ingest of a landed pitch stream into the keyed table at ``table_path``.

    ``after_batch(spark, batch_id)`` runs after each batch's changes are stored (for
    example to refresh tables derived from the current pitches). With ``available_now``
    the query processes what has landed and stops; otherwise it runs on
    ``processing_time``. Returns the started ``StreamingQuery``.
    """
    times = prepared_download_times(fetch_log)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_changes(latest_versions(stamp_with(batch, times), columns), table_path, batch_id)
        if after_batch is not None:
            after_batch(batch.sparkSession, batch_id)

    writer = landed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_until_caught_up(
    landed: DataFrame,
    fetch_log: DataFrame,
    table_path: str,
    checkpoint_path: str,
    after_batch: Callable[[SparkSession, int], None] | None = None,
) -> DataFrame:
    """Process everything landed so far, then store and return the current-pitch table."""
    query = run_current_pitch_stream(
        landed, fetch_log, table_path, checkpoint_path, after_batch=after_batch
    )
    query.awaitTermination()
    return settled_current_table(landed.sparkSession, table_path)
