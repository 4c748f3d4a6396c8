"""The season archive: pitches stored as CSV with a header, read back with declared types.

Writing keeps text exactly (quotes doubled, no trimming of leading or trailing spaces)
and writes missing values as ``NA``. Reading parses every field as text under its header
name, turns the empty text and ``NA`` into NULL, and casts by column name, so files whose
columns come in a different order still line up. Records may hold quoted newlines, so
each file is parsed whole by one task; the writer therefore leaves one file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diamondlake.schema import RAW_PITCH_TYPES, malformed_values

MISSING = "NA"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": MISSING,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_pitches_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Store ``df`` (by default its used pitch columns) as CSV, replacing the target."""
    cols = columns or [c for c in RAW_PITCH_TYPES if c in df.columns]
    df.select(*cols).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


ARCHIVE_MISSING_TOKENS = ("", MISSING)


def as_missing(c: str, tokens: tuple[str, ...] = ARCHIVE_MISSING_TOKENS) -> F.Column:
    """The text of a field, with any of ``tokens`` read as missing."""
    col = F.col(c)
    if not tokens:
        return col
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def typed_by_name(
    text: DataFrame,
    types: dict[str, T.DataType],
    tokens: tuple[str, ...] = ARCHIVE_MISSING_TOKENS,
) -> DataFrame:
    """Cast text columns to declared types by name; unknown columns stay text."""
    declared = [c for c in types if c in text.columns]
    others = [c for c in text.columns if c not in types]
    return text.select(
        *[as_missing(c, tokens).try_cast(types[c]).alias(c) for c in declared],
        *[as_missing(c, tokens).alias(c) for c in others],
    )


def read_csv_text(spark: SparkSession, paths: str | list[str], **options) -> DataFrame:
    """CSV files read as text columns named by their (shared) header line."""
    return spark.read.options(**{**CSV_READ_OPTIONS, **options}).csv(paths)


def read_pitches_csv(
    spark: SparkSession, path: str | list[str], types: dict[str, T.DataType] = RAW_PITCH_TYPES
) -> DataFrame:
    """Archived pitches read back with declared types; every used column must be present."""
    text = read_csv_text(spark, path)
    missing = [c for c in types if c not in text.columns]
    if missing:
        raise ValueError(f"archived pitches lack columns {missing}")
    return typed_by_name(text, types)


def malformed_archive_values(
    spark: SparkSession, path: str | list[str], types: dict[str, T.DataType] = RAW_PITCH_TYPES
) -> DataFrame:
    """Archived values that ``read_pitches_csv`` reads as NULL because they do not fit their type."""
    text = read_csv_text(spark, path)
    return malformed_values(text.select(*[as_missing(c).alias(c) for c in text.columns]), types)
