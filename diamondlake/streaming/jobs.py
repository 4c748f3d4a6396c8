"""Streaming jobs over the landed pitch log of a data folder.

* ``stream_ingest_pitches``: the pitch log read as a stream into the keyed
  current-pitch table.
* ``stream_run_values``: the same stream, updating the run value table after every
  micro-batch from the half-innings it changed, so late scorer corrections flow into the
  values.

Checkpoints and tables live under the session's shared checkpoint folder, or under the
paths the caller gives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from diamondlake.plans.common import CURRENT_PITCHES_CTE, plays_ctes, with_ctes
from diamondlake.session import scratch_path
from diamondlake.sources.tables import FETCH_LOG, PITCH_LOG, load_tables
from diamondlake.streaming.ingest import ingest_until_caught_up, landed_pitch_stream
from diamondlake.streaming.run_values import read_run_values, run_value_stream


def pitch_log_files(data_dir: str) -> str:
    """The pitch log as a path pattern, which may name one file or a folder of part files."""
    return f"{data_dir}/{{{PITCH_LOG}}}.parquet"


def stream_ingest_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the data folder's pitch log into the keyed current-pitch table."""
    tables = load_tables(spark, data_dir)
    root = scratch_path(spark, "stream_ingest")
    landed = landed_pitch_stream(spark, pitch_log_files(data_dir), schema=tables[PITCH_LOG].schema)
    return ingest_until_caught_up(
        landed, tables[FETCH_LOG], os.path.join(root, "table"), os.path.join(root, "checkpoint")
    )


def stream_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pitch log and keep the run value table current after every batch.

    Only the half-innings a micro-batch changes are recomputed; see
    ``diamondlake.streaming.run_values``.
    """
    tables = load_tables(spark, data_dir)
    root = scratch_path(spark, "stream_run_values")
    landed = landed_pitch_stream(spark, pitch_log_files(data_dir), schema=tables[PITCH_LOG].schema)
    run_value_stream(landed, tables[FETCH_LOG], root).awaitTermination()
    return read_run_values(spark, root)


STREAM_RUN_VALUES_SQL = with_ctes(CURRENT_PITCHES_CTE, plays_ctes("cur")) + """
SELECT event_type, n, ave_runs, starting_re, run_value FROM vals"""
