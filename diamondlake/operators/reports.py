"""Labelled report tables: stable column names, display labels and rounded measures.

A report column keeps a plain name (``Average_Runs``) and carries its display label
(``Average Runs``) as column metadata, which Parquet stores with the schema. Measures are
rounded half to even only here, after all arithmetic is done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL = "label"

# Report presets: source column, report column, display label, decimals (None: as is).
RUN_EXPECTANCY_REPORT = [
    ("outs_before", "Outs_Before", "Outs Before", None),
    ("basecode_before", "Base_State", "Base State", None),
    ("re", "Run_Expectancy", "Run Expectancy", 2),
]
RUN_VALUES_REPORT = [
    ("event_type", "Event", "Event", None),
    ("n", "n", "n", None),
    ("runs", "Runs", "Runs", None),
    ("ave_runs", "Average_Runs", "Average Runs", 2),
    ("starting_re", "Starting_RE", "Starting RE", 2),
    ("run_value", "Run_Value", "Run Value", 2),
]
COMPARISON_REPORT = [
    ("event_type", "Event", "Event", None),
    ("run_value", "Run_Value", "Run Value", 2),
    ("run_value_2K", "Run_Value_End_at_2K", "Run Value End @ 2K", 2),
]
LEADERS_REPORT = [
    ("n", "Two_Ks_to_Start", "Two Ks to Start", None),
    ("Name", "Name", "Name", None),
]


def report_column(source: str, name: str, label: str, decimals: int | None) -> Column:
    col: Column = F.col(source)
    if decimals is not None:
        col = F.bround(col, decimals)
    return col.alias(name, metadata={LABEL: label})


def report_table(df: DataFrame, preset: list[tuple[str, str, str, int | None]], order: list[Column] | None = None) -> DataFrame:
    """Relabel and round ``df`` by a preset, ordered by columns of ``df`` before they are rounded."""
    ordered = df.orderBy(*order) if order else df
    return ordered.select(*[report_column(*spec) for spec in preset])


def labels(df: DataFrame) -> dict[str, str]:
    """Display label of each report column."""
    return {f.name: f.metadata.get(LABEL, f.name) for f in df.schema.fields}


def write_report(
    df: DataFrame,
    preset: list[tuple[str, str, str, int | None]],
    path: str,
    fmt: str = "parquet",
    order: list[Column] | None = None,
) -> None:
    """Store the report of ``df`` as one file, replacing any earlier copy.

    Rows are put in ``order`` by the values of ``df``, before they are rounded, and read back
    in that order, since the one small file is read as one piece.

    Reports hold at most a few hundred rows. ``repartition(1)`` adds a tiny shuffle rather
    than ``coalesce(1)``, which would pull the upstream stage into a single task.
    """
    one = df.repartition(1)
    if order:
        one = one.sortWithinPartitions(*order)
    report_table(one, preset).write.mode("overwrite").format(fmt).save(path)
