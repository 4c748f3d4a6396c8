"""Column names and declared types of the pitch, download and register tables.

Every job reads only the columns it uses, and checks that they are present with
the declared types before doing any work, so that a renamed or retyped column in
a landed file fails loudly instead of producing plausible but wrong numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The raw pitch columns the analysis uses, in landed order, with their types.
RAW_PITCH_TYPES: dict[str, T.DataType] = {
    "game_pk": T.LongType(),
    "game_date": T.DateType(),
    "game_type": T.StringType(),
    "home_team": T.StringType(),
    "away_team": T.StringType(),
    "inning": T.IntegerType(),
    "inning_topbot": T.StringType(),
    "at_bat_number": T.IntegerType(),
    "pitch_number": T.IntegerType(),
    "batter": T.LongType(),
    "pitcher": T.LongType(),
    "stand": T.StringType(),
    "p_throws": T.StringType(),
    "pitch_type": T.StringType(),
    "type": T.StringType(),
    "events": T.StringType(),
    "des": T.StringType(),
    "description": T.StringType(),
    "outs_when_up": T.IntegerType(),
    "on_1b": T.LongType(),
    "on_2b": T.LongType(),
    "on_3b": T.LongType(),
    "hit_location": T.IntegerType(),
    "fielder_2": T.LongType(),
    "fielder_3": T.LongType(),
    "fielder_4": T.LongType(),
    "fielder_5": T.LongType(),
    "fielder_6": T.LongType(),
    "fielder_7": T.LongType(),
    "fielder_8": T.LongType(),
    "fielder_9": T.LongType(),
    "hc_x": T.DoubleType(),
    "hc_y": T.DoubleType(),
    "hit_distance_sc": T.DoubleType(),
    "release_spin_rate": T.DoubleType(),
    "bat_score": T.IntegerType(),
    "post_bat_score": T.IntegerType(),
    "fld_score": T.IntegerType(),
}
RAW_PITCH_COLUMNS: list[str] = list(RAW_PITCH_TYPES)

# The download that delivered a landed pitch row.
FETCH_ID = "fetch_id"
LANDED_PITCH_TYPES: dict[str, T.DataType] = {**RAW_PITCH_TYPES, FETCH_ID: T.LongType()}
LANDED_PITCH_COLUMNS: list[str] = list(LANDED_PITCH_TYPES)

# Identity of a pitch, and of a half-inning, in raw column names.
PITCH_KEY = ["game_pk", "at_bat_number", "pitch_number"]
RAW_HALF_INNING = ["game_pk", "inning", "inning_topbot"]

FETCH_LOG_TYPES: dict[str, T.DataType] = {
    "fetch_id": T.LongType(),
    "season": T.IntegerType(),
    "week": T.IntegerType(),
    "window_start": T.DateType(),
    "window_end": T.DateType(),
    "team": T.StringType(),
    "attempt": T.IntegerType(),
    "requested_at": T.TimestampNTZType(),
    "status": T.StringType(),
    "rows_returned": T.IntegerType(),
    "error_message": T.StringType(),
}

REGISTER_TYPES: dict[str, T.DataType] = {
    "key_person": T.StringType(),
    "key_mlbam": T.LongType(),
    "name_first": T.StringType(),
    "name_last": T.StringType(),
}

# Raw names and the names the cleaned play table uses for them.
RENAMES: dict[str, str] = {
    "away_team": "vis_team",
    "batter": "batterid",
    "pitcher": "pitcherid",
    "events": "event_type",
    "des": "event_description",
    "description": "pitch_description",
    "outs_when_up": "outs_before",
    "hit_distance_sc": "hit_distance",
    "at_bat_number": "pa_number",
    "bat_score": "bat_score_before",
    "game_pk": "gameid",
    "fld_score": "field_score",
    "release_spin_rate": "release_spin",
}

# A half-inning and a base-out state, in cleaned column names.
HALF_INNING = ["gameid", "inning", "inning_topbot"]
STATE = ["outs_before", "basecode_before"]

# Leading columns of the cleaned play table, in order; other columns follow.
PLAY_COLUMNS = [
    "gameid", "game_date", "game_type", "home_team", "vis_team", "inning",
    "inning_topbot", "pa_number", "pitch_number", "batterid", "pitcherid",
    "pitch_type", "event_type", "pitch_description", "event_description",
    "outs_before", "hit_distance", "bat_score_before", "post_bat_score",
    "field_score", "release_spin", "fetch_id", "is_lhb", "is_lhp", "fielderid",
    "is_bottom", "spray_angle", "run_on_1b", "run_on_2b", "run_on_3b", "is_bip",
    "is_stk", "basecode_before",
]


class SchemaError(ValueError):
    """A used column is missing or has an unexpected type."""


def require_columns(df: DataFrame, types: dict[str, T.DataType], what: str = "input") -> None:
    """Fail unless every named column is present with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in types if c not in actual]
    if missing:
        raise SchemaError(f"{what} lacks columns {missing}")
    wrong = [
        f"{c}: {actual[c].simpleString()} (want {t.simpleString()})"
        for c, t in types.items()
        if actual[c] != t
    ]
    if wrong:
        raise SchemaError(f"{what} has columns of the wrong type: {wrong}")


def cast_to(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Cast the named columns to their declared types, leaving others as they are.

    Casts use ``try_cast`` so that a malformed value becomes NULL rather than failing
    the whole job under ANSI mode; values already of the right type are untouched.
    ``malformed_values`` lists what is lost that way.
    """
    present = set(df.columns)
    return df.withColumns(
        {
            c: F.col(c).try_cast(t)
            for c, t in types.items()
            if c in present and df.schema[c].dataType != t
        }
    )


def malformed_values(
    df: DataFrame, types: dict[str, T.DataType], by: tuple[str, ...] = ()
) -> DataFrame:
    """Values that a cast to the declared types turns into NULL, with how often each occurs.

    Returns the columns ``by``, then column, value (as text) and n_rows.
    """
    lost = [
        F.when(
            F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(),
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")),
        )
        for c, t in types.items()
        if c in df.columns and df.schema[c].dataType != t
    ]
    listed = F.array(*lost).cast("array<struct<column: string, value: string>>")
    return (
        df.select(*by, F.inline(F.array_compact(listed)))
        .groupBy(*by, "column", "value")
        .agg(F.count("*").alias("n_rows"))
    )
