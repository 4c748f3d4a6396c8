"""Readers for the landed Parquet tables: pitch rows, download log and person register.

Each reader checks the columns the library uses against their declared types and leaves
the rest in place; Spark's column pruning then reads only what a job references.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.schema import (
    FETCH_LOG_TYPES,
    LANDED_PITCH_TYPES,
    REGISTER_TYPES,
    require_columns,
)

PITCH_LOG = "pitch_log"
FETCH_LOG = "fetch_log"
PERSON_REGISTER = "person_register"


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_pitch_log(spark: SparkSession, path: str) -> DataFrame:
    """Landed pitch rows, one per pitch per landed download."""
    df = spark.read.parquet(path)
    require_columns(df, LANDED_PITCH_TYPES, "pitch log")
    return df


def read_fetch_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per download attempt."""
    df = spark.read.parquet(path)
    require_columns(df, FETCH_LOG_TYPES, "download log")
    return df


def read_person_register(spark: SparkSession, path: str) -> DataFrame:
    """The landed person register, all of its columns."""
    df = spark.read.parquet(path)
    require_columns(df, REGISTER_TYPES, "person register")
    return df


def read_player_register(spark: SparkSession, path: str) -> DataFrame:
    """The register as an id-to-name lookup: ``key_mlbam, name_first, name_last``.

    Rows without an id are dropped, so a missing pitcher id can never match a person.
    Names are kept as stored (case, spaces, NULL first names); an id held by two persons
    gives two rows.
    """
    return (
        read_person_register(spark, path)
        .where(F.col("key_mlbam").isNotNull())
        .select("key_mlbam", "name_first", "name_last")
    )


def load_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three landed tables of a data folder, by name."""
    return {
        PITCH_LOG: read_pitch_log(spark, table_path(data_dir, PITCH_LOG)),
        FETCH_LOG: read_fetch_log(spark, table_path(data_dir, FETCH_LOG)),
        PERSON_REGISTER: read_person_register(spark, table_path(data_dir, PERSON_REGISTER)),
    }
