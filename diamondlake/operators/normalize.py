"""Turn raw pitches into the cleaned play table.

Renames the raw columns, recodes game types, team codes and unclassified pitch types,
and adds handedness and result flags, the fielder of a ball in play, its spray angle,
the runners and the base state before the pitch. Row count is unchanged; columns the
cleaning does not touch pass through. Everything is one projection, so Spark computes
only the derived columns a later step actually reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.functions import columns as X
from diamondlake.schema import PLAY_COLUMNS, RAW_PITCH_TYPES, RENAMES, require_columns

FIELDERS = [f"fielder_{k}" for k in range(2, 10)]


def rename_columns(raw: DataFrame) -> DataFrame:
    """Apply the raw-to-clean renames; every renamed column must be present."""
    missing = [c for c in RENAMES if c not in raw.columns]
    if missing:
        raise ValueError(f"cannot rename absent columns {missing}")
    return raw.withColumnsRenamed(RENAMES)


def project_columns(
    df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None
) -> DataFrame:
    """Keep the named columns (in that order), or drop the named ones."""
    if keep is not None:
        return df.select(*keep)
    return df.drop(*(drop or []))


def enrich(raw: DataFrame) -> DataFrame:
    """Recode and add the derived columns, still under raw names."""
    return raw.withColumns(
        {
            "pitch_type": X.default_pitch_type("pitch_type"),
            "game_type": X.game_type_label("game_type"),
            "is_lhb": X.left_handed_flag("stand"),
            "is_lhp": X.left_handed_flag("p_throws"),
            "fielderid": X.fielder_id("hit_location", "pitcher", FIELDERS),
            "is_bottom": X.bottom_half_flag("inning_topbot"),
            "spray_angle": X.spray_angle("hc_x", "hc_y"),
            "home_team": X.team_code("home_team"),
            "away_team": X.team_code("away_team"),
            "run_on_1b": X.runner_id("on_1b"),
            "run_on_2b": X.runner_id("on_2b"),
            "run_on_3b": X.runner_id("on_3b"),
            "is_bip": X.pitch_result_flag("type", "X"),
            "is_stk": X.pitch_result_flag("type", "S"),
            "basecode_before": X.base_code("on_1b", "on_2b", "on_3b"),
        }
    )


def normalize_pitches(raw: DataFrame) -> DataFrame:
    """Cleaned plays: one row per raw pitch, renamed and enriched.

    The used columns are checked first. The listed play columns lead, in order; any
    other raw column follows unchanged.
    """
    require_columns(raw, RAW_PITCH_TYPES, "raw pitches")
    plays = rename_columns(enrich(raw))
    lead = [c for c in PLAY_COLUMNS if c in plays.columns]
    rest = [c for c in plays.columns if c not in set(lead)]
    return plays.select(*lead, *rest)


def sort_pitches(plays: DataFrame) -> DataFrame:
    """Plays in time order: date, game, plate appearance, pitch; missing values last."""
    return plays.orderBy(
        *[F.col(c).asc_nulls_last() for c in ("game_date", "gameid", "pa_number", "pitch_number")]
    )
