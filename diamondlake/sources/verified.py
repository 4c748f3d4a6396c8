"""Landed Parquet downloads, each loaded whole or not at all.

A download cut short, or one with a broken page, may still give Spark some of its rows. So
every file is first read to its last page in the tasks, checksums included. Files with
damage add no rows: they are kept whole in a quarantine table and listed with what is wrong.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.session import broadcast_if_small, cut_lineage

CHECKED = "path string, length long, rows long, problem string"


def check_parquet(content: bytes) -> tuple[int, str | None]:
    """The rows of a Parquet file and, if it can't be read to its end, what is wrong with it."""
    try:
        file = pq.ParquetFile(pa.BufferReader(content), page_checksum_verification=True)
        read = sum(batch.num_rows for batch in file.iter_batches(use_threads=False))
    except (pa.ArrowException, OSError) as error:
        return 0, str(error).partition("\n")[0] or type(error).__name__
    if read != file.metadata.num_rows:
        return 0, f"{read} of {file.metadata.num_rows} rows found"
    return read, None


def file_contents(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)


def check_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every file under the paths: path, length, rows, and problem (null for a whole file).

    A task holds one file at a time next to its batch, which suits downloads of some
    megabytes; Spark refuses files beyond ``spark.sql.sources.binaryFile.maxLength``.
    """
    def check(batches):
        for batch in batches:
            found = [check_parquet(content.as_buffer()) for content in batch.column("content")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("length"), pa.array([rows for rows, _ in found], pa.int64()),
                 pa.array([problem for _, problem in found], pa.string())],
                names=["path", "length", "rows", "problem"],
            )

    return file_contents(spark, paths).select("path", "length", "content").mapInArrow(check, CHECKED)


FILE = "_file"


def read_whole_files(spark: SparkSession, paths: list[str], checked: DataFrame) -> DataFrame | None:
    """The rows of all files found whole, columns matched by name, with the path as ``_file``.

    None without such a file.
    """
    if checked.where("problem is null").isEmpty():
        return None
    rows = (
        spark.read.option("mergeSchema", "true").option("ignoreCorruptFiles", "true")
        .option("recursiveFileLookup", "true").parquet(*paths)
    )
    damaged = checked.where("problem is not null").select(F.col("path").alias(FILE))
    return rows.withColumn(FILE, F.col("_metadata.file_path")).join(broadcast_if_small(damaged), FILE, "left_anti")


@dataclass
class VerifiedLoad:
    """Where the loaded rows are, and every file: path, status, rows and problem."""

    table: str
    quarantine: str
    files: DataFrame


def load_verified(spark: SparkSession, paths: list[str], out_dir: str) -> VerifiedLoad:
    """Store the rows of all whole files in one table, and damaged files in another.

    Under ``out_dir``, ``table`` holds the rows, repeats included, and ``quarantine`` one row
    per damaged file with its path, problem and whole content. Without a whole file no table
    is written. A file's status is ``loaded`` or ``damaged``; a damaged one has 0 rows. Stops
    with an error if Spark finds other rows than the check did, rather than lose any.
    """
    checked = cut_lineage(check_files(spark, paths))
    damaged = checked.where("problem is not null")
    table, quarantine = (os.path.join(out_dir, name) for name in ("table", "quarantine"))
    kept = file_contents(spark, paths).join(broadcast_if_small(damaged.select("path", "problem")), "path")
    kept.select("path", "problem", "modificationTime", "content").write.mode("overwrite").parquet(quarantine)
    rows = read_whole_files(spark, paths, checked)
    if rows is not None:
        rows.drop(FILE).write.mode("overwrite").parquet(table)
        stored, expected = spark.read.parquet(table).count(), checked.agg(F.sum("rows")).first()[0]
        if stored != expected:
            raise RuntimeError(f"{expected} rows are in whole files, but {stored} were stored")
    status = F.when(F.col("problem").isNull(), "loaded").otherwise("damaged")
    return VerifiedLoad(table, quarantine, checked.select("path", status.alias("status"), "rows", "problem"))
