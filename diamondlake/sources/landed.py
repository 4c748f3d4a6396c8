"""Read many landed download files into one table, lining columns up by header name.

Each download lands as a CSV file with a header line. Files may list their columns in
different orders, and a failed download may leave a file that cannot be read at all
(for example a truncated compressed file). The reader

0. sets aside gzip files that are cut short or damaged, whole: Spark would keep the rows
   before the damage;
1. finds every file's header in one distributed pass over the text (files that cannot
   be decompressed or read are skipped there, and a first line that does not name every
   declared column marks a file as unreadable);
2. reads all files in one scan, whatever their headers, takes each declared column from the
   place that the file's header gives it, and casts it;
3. lists the unreadable files, and the values that do not fit their column's type,
   instead of failing the job.

Missing values are written as ``\\N``, so empty text and missing text stay distinct.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diamondlake.schema import LANDED_PITCH_TYPES, cast_to, malformed_values
from diamondlake.session import broadcast_if_small, cut_lineage
from diamondlake.sources.csv_archive import CSV_READ_OPTIONS, typed_by_name
from diamondlake.sources.verified import FILE, check_files, read_whole_files

NULL_MARKER = "\\N"

LANDED_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The columns' places in more files than this are joined by a shuffle instead of a broadcast.
MAX_BROADCAST_FILES = 500_000

MALFORMED = "path string, column string, value string, n_rows long"


@dataclass
class LandedBatches:
    """Rows of every readable file, and what did not make it into them.

    ``unreadable`` has the path of every file that could not be read. ``malformed`` has the
    values that are NULL in ``rows`` because they do not fit their type: path, column,
    value and n_rows.
    """

    rows: DataFrame
    unreadable: DataFrame
    malformed: DataFrame


def write_landed_batch(df: DataFrame, path: str, columns: list[str]) -> None:
    """Store rows as landed CSV with the given column order."""
    df.select(*columns).write.mode("overwrite").options(**LANDED_WRITE_OPTIONS).csv(path)


def landed_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path`` of every file under the given paths; file contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path")
    )


def is_whole_gzip(content: bytes, step: int = 1 << 20) -> bool:
    """Whether the bytes are complete gzip members, checksums included."""
    rest = content
    while rest:
        member = zlib.decompressobj(wbits=31)
        try:
            while rest and not member.eof:
                member.decompress(rest, step)
                rest = member.unconsumed_tail
        except zlib.error:
            return False
        if not member.eof:
            return False
        rest = member.unused_data
    return bool(content)


def damaged_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path`` of every ``.gz`` file under the given paths that is cut short or damaged.

    Each file is checked as one value, which suits downloads of one team and week.
    """

    @F.pandas_udf("boolean")
    def whole(content: pd.Series) -> pd.Series:
        return content.map(is_whole_gzip)

    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.gz")
        .load(paths)
        .where(~whole("content"))
        .select("path")
    )


def file_headers(spark: SparkSession, paths: list[str], required: list[str]) -> DataFrame:
    """``path, header`` of every file whose first line names all ``required`` columns.

    Within a task, rows come in file order, so the first line of a file is the row of its
    first block with the smallest generated id.
    """
    lines = (
        spark.read.option("ignoreCorruptFiles", "true")
        .option("recursiveFileLookup", "true")
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_line"),
            "value",
        )
        .where(F.col("_block") == 0)
    )
    firsts = lines.groupBy("path").agg(F.min_by("value", "_line").alias("header"))
    names = F.transform(F.split("header", ",", -1), lambda n: F.trim(n, F.lit('"')))
    wanted = F.array(*[F.lit(c) for c in required])
    return firsts.where(F.size(F.array_except(wanted, names)) == 0)


def union_batches(batches: list[DataFrame], types: dict[str, T.DataType] = LANDED_PITCH_TYPES) -> DataFrame:
    """Stack batches by column name, keeping duplicates; absent columns become NULL.

    Each batch is first cast to the declared types, so a column read as text in one batch
    and as a number in another lines up.
    """
    typed = [cast_to(b, types) for b in batches]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), typed)


def read_parquet_batches(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Landed Parquet batches as one table, columns matched by name across files.

    Schemas are merged, files that cannot be read are skipped, and paths that vanished
    between listing and reading add nothing. Paths that do not exist at all are dropped
    before reading, so an empty landing folder gives an empty table, not an error.
    """
    present = [p for p in paths if _exists(spark, p)]
    if not present:
        schema = T.StructType([T.StructField(c, t, True) for c, t in LANDED_PITCH_TYPES.items()])
        return spark.createDataFrame([], schema)
    return (
        spark.read.option("mergeSchema", "true")
        .option("ignoreCorruptFiles", "true")
        .option("ignoreMissingFiles", "true")
        .option("recursiveFileLookup", "true")
        .parquet(*present)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (a file, folder or glob) names anything. Only lists, reads nothing."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def read_by_place(spark: SparkSession, paths: list[str], width: int) -> DataFrame:
    """``path, values`` of every row below the header lines: its first ``width`` fields as text."""
    fields = [f"_{k}" for k in range(width)]
    text = (
        spark.read.options(**CSV_READ_OPTIONS)
        .options(nullValue=NULL_MARKER, ignoreCorruptFiles="true", recursiveFileLookup="true")
        .schema(T.StructType([T.StructField(field, T.StringType(), True) for field in fields]))
        .csv(paths)
    )
    return text.select(F.col("_metadata.file_path").alias("path"), F.array(*fields).alias("values"))


def read_landed_batches(
    spark: SparkSession,
    paths: list[str],
    types: dict[str, T.DataType] = LANDED_PITCH_TYPES,
) -> LandedBatches:
    """Read landed CSV files by header name, skipping and listing unreadable files.

    The files' headers are found once and stored; then one scan reads the rows of all files.
    """
    damaged = broadcast_if_small(cut_lineage(damaged_archives(spark, paths)))
    headers = cut_lineage(file_headers(spark, paths, list(types)).join(damaged, "path", "left_anti"))
    names = F.transform(F.split("header", ",", -1), lambda n: F.trim(n, F.lit('"')))
    width = headers.agg(F.max(F.size(names))).first()[0]
    if width:
        places = F.array(*[F.array_position(names, c) - 1 for c in types]).cast("array<int>")
        files = broadcast_if_small(headers.select("path", places.alias("places")), MAX_BROADCAST_FILES)
        fields = [F.get("values", F.col("places")[k]).alias(c) for k, c in enumerate(types)]
        text = read_by_place(spark, paths, width).join(files, "path").select("path", *fields)
        rows = typed_by_name(text, types, tokens=()).select(*types)
        malformed = malformed_values(text, types, by=("path",))
    else:
        schema = T.StructType([T.StructField(c, t, True) for c, t in types.items()])
        rows = spark.createDataFrame([], schema)
        malformed = spark.createDataFrame([], MALFORMED)
    unreadable = landed_files(spark, paths).join(headers, "path", "left_anti")
    return LandedBatches(rows, unreadable, malformed)


def read_batches(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> LandedBatches:
    """Landed batches in ``fmt`` ("parquet" or "csv") as one table matched by column name.

    A batch that cannot be read to its end adds no rows and does not stop the job; it is
    listed as unreadable.
    """
    if fmt == "csv":
        return read_landed_batches(spark, paths)
    if fmt == "parquet":
        present = [path for path in paths if _exists(spark, path)]
        checked = cut_lineage(check_files(spark, present)) if present else None
        landed = read_whole_files(spark, present, checked) if present else None
        if landed is None:
            landed = read_parquet_batches(spark, []).withColumn(FILE, F.lit(None).cast("string"))
        malformed = malformed_values(
            landed.withColumnRenamed(FILE, "path"), LANDED_PITCH_TYPES, by=("path",)
        )
        if checked is None:
            unreadable = spark.createDataFrame([], "path string")
        else:
            unreadable = checked.where("problem is not null").select("path")
        return LandedBatches(cast_to(landed.drop(FILE), LANDED_PITCH_TYPES), unreadable, malformed)
    raise ValueError(f"unsupported batch format {fmt!r}")
