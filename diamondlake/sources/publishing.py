"""Sets of tables that readers see all at once.

Each set is written to a folder of its own. Only when all of its tables are complete does one
row in a small manifest name it. Readers follow the newest row, so they never mix tables of
two sets, and a job that stops halfway leaves the earlier set in place. Folders of older or
unfinished sets are left for the owner's retention rules.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "number long, folder string, tables array<string>, published_at timestamp"


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every published set: number, folder, tables and time; no rows before the first."""
    try:
        return spark.read.schema(MANIFEST).parquet(os.path.join(root, "manifest"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST)


def publish(spark: SparkSession, root: str, writers: Mapping[str, Callable[[str], None]]) -> int:
    """Write a set of tables under ``root`` and publish it; returns its number.

    ``writers`` has a function for each table, which writes it to the path it is given.
    """
    folder = f"sets/{uuid.uuid4().hex}"
    for name, write in writers.items():
        write(os.path.join(root, folder, name))
    number = (manifest(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    row = spark.createDataFrame([(number, folder, list(writers))], "number long, folder string, tables array<string>")
    row.coalesce(1).withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(
        os.path.join(root, "manifest")
    )
    return number


def published_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a table of the newest published set is."""
    newest = manifest(spark, root).orderBy(F.desc("number"), F.desc("published_at"), "folder").first()
    if newest is None or name not in newest.tables:
        raise LookupError(f"no published table {name!r} under {root}")
    return os.path.join(root, newest.folder, name)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest published set."""
    return spark.read.parquet(published_path(spark, root, name))
