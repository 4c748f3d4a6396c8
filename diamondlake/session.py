"""Small helpers that every job shares: size-checked broadcasts and shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables below this many rows are shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only when it holds at most ``max_rows`` rows.

    The row count is checked with a bounded ``limit(max_rows + 1).count()``, so the check
    stops early on a big table. Beyond the bound the side is returned unmarked and Spark
    plans a shuffle join, where adaptive execution splits skewed keys.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    On a cluster ``spark.checkpoint.dir`` names storage every executor can reach; it is
    read, never replaced, and a cluster session without it is refused, since a folder on
    one machine would not survive the loss of that machine. Only a local session (a test
    or a laptop run) without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to shared storage that every executor can reach"
            )
        current = tempfile.mkdtemp(prefix="diamondlake-checkpoints-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for one run's output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and continue from the stored table.

    Used where a plan reads one intermediate result twice: it is computed once (Spark's
    own reliable checkpoint computes its input twice) and the stored copy survives the
    loss of executors.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


MIB = 1024 * 1024


def cluster_settings(
    input_bytes: int,
    total_cores: int,
    read_fraction: float = 0.25,
    target_partition_bytes: int = 256 * MIB,
) -> dict[str, str]:
    """Session settings sized for one run over ``input_bytes`` of landed Parquet.

    The analysis reads about a quarter of the pitch columns (``read_fraction``), and the
    two large shuffles move roughly that much data each. Shuffle partitions are sized so
    each holds about ``target_partition_bytes`` (never fewer than two per core), and
    adaptive execution coalesces small ones and splits skewed ones at run time. Scan
    splits stay at 256 MiB so a task's input fits comfortably in executor memory.
    Apply the result to a session builder with ``.config(key, value)``.
    """
    shuffle_bytes = int(input_bytes * read_fraction)
    partitions = max(2 * total_cores, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * MIB),
    }
