"""Writing and reading back stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from diamondlake.schema import HALF_INNING

SEASON = "season"
GAME = HALF_INNING[0]


def write_by_season(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store ``df`` partitioned by ``season``, replacing what was there.

    A ``rebalance`` on season lets adaptive execution cut a large season into several
    evenly sized tasks and merge small ones, instead of one task (and file) per season or
    one file per season per upstream task.
    """
    (
        df.hint("rebalance", SEASON)
        .write.mode("overwrite")
        .partitionBy(SEASON)
        .format(fmt)
        .save(path)
    )


def write_by_game(df: DataFrame, path: str, table: str, buckets: int) -> None:
    """Store plays at ``path`` in buckets by game, and register them as ``table``.

    A game is whole in one bucket, so grouping, windows and joins by game or half-inning need
    no shuffle on what ``spark.table(table)`` reads. Earlier plays of that table are replaced.
    """
    (
        df.repartition(buckets, GAME)
        .write.mode("overwrite")
        .bucketBy(buckets, GAME)
        .sortBy(*HALF_INNING)
        .option("path", path)
        .saveAsTable(table)
    )


def register_by_game(spark: SparkSession, path: str, table: str, buckets: int) -> DataFrame:
    """Make plays that another session stored by game known to this one, and read them."""
    if not spark.catalog.tableExists(table):
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in spark.read.parquet(path).schema
        )
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({GAME})"
            f" SORTED BY ({', '.join(HALF_INNING)}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return spark.table(table)


def read_table(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Read a stored table. With its schema given, a table without any rows can be read too."""
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load(path)
