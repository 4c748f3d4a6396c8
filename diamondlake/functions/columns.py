"""Scalar column functions used to clean and enrich pitches.

Each returns a built-in Spark ``Column`` expression, so it runs inside whole-stage
codegen with no Python in the data path. A missing input gives a missing flag rather
than ``"0"``, because the comparison itself is cast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Game type codes and their labels. Any other code has no label.
GAME_TYPE_LABELS = {
    "E": "Exhibition",
    "S": "Spring Training",
    "R": "Regular Season",
    "F": "Wild Card",
    "D": "Divisional Series",
    "L": "League Championship Series",
    "W": "World Series",
}

# Retired team codes and the codes that replaced them. Other codes pass through.
TEAM_CODE_UPDATES = {
    "FLA": "MIA",
    "KC": "KCR",
    "SD": "SDP",
    "SF": "SFG",
    "TB": "TBR",
}

# Event merging rules, applied in this order; the first substring found wins.
# Each rule maps substrings of the event text to the merged label.
EVENT_GROUP_RULES = [
    (["caught_stealing"], "caught_stealing"),
    (["pickoff"], "pickoff"),
    (
        ["fielders_choice", "field_out", "force_out", "double_play", "other_out"],
        "Out (on batted ball)",
    ),
]

# Home plate in hit coordinates, and the scale that turns the angle into a spray angle.
HOME_PLATE_X = 125.42
HOME_PLATE_Y = 198.27
SPRAY_SCALE = 0.75
SPRAY_AT_ZERO_DY = 67.5


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_pitch_type(c: ColumnOrName) -> Column:
    """Empty pitch type text becomes ``UN``; NULL stays NULL."""
    c = _col(c)
    return F.when(c == "", F.lit("UN")).otherwise(c)


def game_type_label(c: ColumnOrName) -> Column:
    """Label of a game type code; unknown codes and NULL give NULL."""
    c = _col(c)
    cases = [(c == code, label) for code, label in GAME_TYPE_LABELS.items()]
    expr = F.when(cases[0][0], F.lit(cases[0][1]))
    for cond, label in cases[1:]:
        expr = expr.when(cond, F.lit(label))
    return expr


def flag_text(c: ColumnOrName, value: str) -> Column:
    """Text ``"1"`` when ``c`` equals ``value``, ``"0"`` otherwise, NULL for NULL."""
    return (_col(c) == value).cast("int").cast("string")


def left_handed_flag(c: ColumnOrName) -> Column:
    """``"1"`` for a left-handed batter or pitcher (``L``), else ``"0"``."""
    return flag_text(c, "L")


def bottom_half_flag(c: ColumnOrName) -> Column:
    """``"1"`` for the bottom half of an inning (``Bot``), else ``"0"``."""
    return flag_text(c, "Bot")


def pitch_result_flag(c: ColumnOrName, code: str) -> Column:
    """Numeric 1 when the pitch result type equals ``code``, else 0; NULL for NULL."""
    return (_col(c) == code).cast("int")


def fielder_id(location: ColumnOrName, pitcher: ColumnOrName, fielders: list[ColumnOrName]) -> Column:
    """Id of the fielder at a hit location: 1 is the pitcher, 2-9 the listed fielders."""
    location = _col(location)
    players = [_col(pitcher)] + [_col(f) for f in fielders]
    expr = F.when(location == 1, players[0])
    for position, player in enumerate(players[1:], start=2):
        expr = expr.when(location == position, player)
    return expr.cast("long")


def spray_angle(hc_x: ColumnOrName, hc_y: ColumnOrName) -> Column:
    """Spray angle of a batted ball in degrees, to one decimal place.

    The arctangent of the ratio (not ``atan2``) is kept, so the sign flips behind home
    plate. A ball level with home plate gives 67.5 with the sign of its side, and a
    ball at home plate itself has no angle.
    """
    dx = _col(hc_x) - F.lit(HOME_PLATE_X)
    dy = F.lit(HOME_PLATE_Y) - _col(hc_y)
    angle = F.atan(F.try_divide(dx, dy)) * F.lit(180.0) / F.pi() * F.lit(SPRAY_SCALE)
    return F.round(
        F.when((dy == 0) & (dx == 0), F.lit(None).cast("double"))
        .when(dy == 0, F.signum(dx) * F.lit(SPRAY_AT_ZERO_DY))
        .otherwise(angle),
        1,
    )


def team_code(c: ColumnOrName) -> Column:
    """Current code of a team; retired codes are replaced, others pass through."""
    c = _col(c)
    expr = None
    for old, new in TEAM_CODE_UPDATES.items():
        expr = F.when(c == old, F.lit(new)) if expr is None else expr.when(c == old, F.lit(new))
    return expr.otherwise(c)


def runner_id(c: ColumnOrName) -> Column:
    """The runner's id on a base, with 0 (nobody) turned into NULL."""
    c = _col(c)
    return F.when(c != 0, c).otherwise(F.lit(None).cast("long"))


def base_occupied(c: ColumnOrName) -> Column:
    """True when a base holds a runner: a non-zero, non-NULL id."""
    c = _col(c)
    return c.isNotNull() & (c != 0)


def base_code(first: ColumnOrName, second: ColumnOrName, third: ColumnOrName) -> Column:
    """Base state as three characters for first, second and third base, e.g. ``100``.

    A base counts as occupied when it holds a non-zero runner id. Never NULL.
    """
    return F.concat(
        *[base_occupied(b).cast("int").cast("string") for b in (first, second, third)]
    )


def state_key(*parts: ColumnOrName) -> Column:
    """The values run together as text with no separator; a missing value reads ``NA``."""
    return F.concat(*[F.coalesce(_col(p).cast("string"), F.lit("NA")) for p in parts])


def display_name(first: ColumnOrName, last: ColumnOrName, missing: str = "NA") -> Column:
    """First and last name joined by one space, as stored; a missing part reads ``NA``."""
    return F.concat(
        F.coalesce(_col(first), F.lit(missing)),
        F.lit(" "),
        F.coalesce(_col(last), F.lit(missing)),
    )


def lump_event_type(c: ColumnOrName) -> Column:
    """Merge detailed event types into broader groups; unmatched events pass through."""
    c = _col(c)
    expr = None
    for patterns, label in EVENT_GROUP_RULES:
        cond = reduce(lambda a, b: a | b, [c.contains(p) for p in patterns])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(c)
