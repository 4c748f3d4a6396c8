"""The weekly download grid of a season, and tagging landed pitches with their window.

Each season is fetched in 40 weekly windows: week 1 starts on 1 March, each window runs
seven days, and week 40 runs from 29 November to 5 December. Because the grid is a pure
function of the date, a pitch's window is computed arithmetically from its date; no join
against the grid (and no range join) is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.sources.landed import read_batches

WEEKS_PER_SEASON = 40
DAYS_PER_WEEK = 7
FIRST_MONTH, FIRST_DAY = 3, 1


def season_start(season: Column) -> Column:
    """1 March of the season."""
    return F.make_date(season, F.lit(FIRST_MONTH), F.lit(FIRST_DAY))


def season_of(game_date: str = "game_date") -> Column:
    return F.year(F.col(game_date))


def week_of(game_date: str = "game_date") -> Column:
    """Week number of a date in its season's grid; below 1 or above 40 lies outside."""
    days = F.datediff(F.col(game_date), season_start(season_of(game_date)))
    return (F.floor(days / DAYS_PER_WEEK) + 1).cast("int")


def season_windows_for(seasons: DataFrame) -> DataFrame:
    """The 40 windows of each season in a one-column ``season`` table.

    Columns: ``season, week, start_date, end_date``.
    """
    weeks = seasons.select(
        F.col("season").cast("int").alias("season"),
        F.explode(F.sequence(F.lit(1), F.lit(WEEKS_PER_SEASON))).alias("week"),
    )
    start = F.date_add(season_start(F.col("season")), (F.col("week") - 1) * DAYS_PER_WEEK)
    return weeks.select(
        "season",
        "week",
        start.alias("start_date"),
        F.date_add(start, DAYS_PER_WEEK - 1).alias("end_date"),
    )


def pitch_seasons(pitches: DataFrame) -> DataFrame:
    """Distinct years of the pitch dates (partially aggregated, so tiny to shuffle)."""
    return pitches.select(season_of().alias("season")).where(F.col("season").isNotNull()).distinct()


def season_windows(pitches: DataFrame) -> DataFrame:
    """Weekly download windows of every season present in the pitches."""
    return season_windows_for(pitch_seasons(pitches))


def with_season(pitches: DataFrame) -> DataFrame:
    """Add ``season``, the year of ``game_date``."""
    return pitches.withColumn("season", season_of())


def assign_windows(pitches: DataFrame, seasons: list[int] | None = None) -> DataFrame:
    """Keep pitches dated inside a window of their season, tagged ``season`` and ``week``.

    Rows before 1 March or after 5 December are dropped; all others are kept as they are,
    copies included. ``seasons`` keeps only those seasons, as a date-range filter that
    Parquet scans can push down.
    """
    if seasons:
        in_range = [
            F.col("game_date").between(F.lit(f"{y}-03-01").cast("date"), F.lit(f"{y}-12-05").cast("date"))
            for y in seasons
        ]
        pitches = pitches.where(reduce(lambda a, b: a | b, in_range))
    tagged = pitches.withColumns({"season": season_of(), "week": week_of()})
    return tagged.where(F.col("week").between(1, WEEKS_PER_SEASON))


def window_row_counts(pitches: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Landed rows per season and week; with ``keep_empty`` weeks with none show 0.

    Rows are counted per window with partial aggregation, then the (at most 40 per season)
    counts are joined onto the grid.
    """
    counts = (
        assign_windows(pitches)
        .groupBy("season", "week")
        .agg(F.count(F.lit(1)).alias("number_rows"))
    )
    if not keep_empty:
        return counts.orderBy("season", "week")
    grid = season_windows(pitches).select("season", "week")
    return (
        grid.join(counts, ["season", "week"], "left")
        .select("season", "week", F.coalesce("number_rows", F.lit(0)).cast("long").alias("number_rows"))
        .orderBy("season", "week")
    )


def load_season(
    spark: SparkSession, paths: list[str], seasons: list[int] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """One season table from landed batches: read by column name, tagged with windows.

    Batches that cannot be read are skipped; pitches outside the weekly grid (or outside
    ``seasons``) are dropped; copies are kept for the deduplication step.
    """
    return assign_windows(read_batches(spark, paths, fmt).rows, seasons)
