"""Scalar Column helpers.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "ATTEMPT_TYPES", "GOAL_X", "RINK_X", "RINK_Y",
    "col", "is_attempt", "is_located_attempt", "fold_x", "fold_y", "in_half_rink",
    "on_rink", "distance_to_goal", "angle_to_goal", "share_pct", "share_pct_complement",
    "outcome_label", "ordinal_value", "stat_label", "season_label", "season_of_year",
    "clock_seconds", "event_time", "url_player_id", "url_last_number", "null_safe_eq",
    "coordinate_pair", "participant_slots",
]

# Roles of the first participant that make a play a shot attempt.
ATTEMPT_TYPES = ("Shooter", "Scorer")
# Rink half-extents and the goal line used by the shot charts.
RINK_X = 100.0
RINK_Y = 42.5
GOAL_X = -89.0


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_attempt(require_id: bool = True) -> Column:
    """The first participant shot or scored (only p1 counts)."""
    cond = F.col("p1_type").isin(*ATTEMPT_TYPES)
    if require_id:
        cond = cond & F.col("p1_id").isNotNull()
    return F.coalesce(cond, F.lit(False))


def is_located_attempt() -> Column:
    return is_attempt() & F.col("x_coordinate").isNotNull() & F.col("y_coordinate").isNotNull()


def fold_x(x: Column | str = "x_coordinate") -> Column:
    """Rotate points with x >= 0 onto the other half: x -> 0 - x.

    ``0.0 - x`` rather than ``-x`` so the result is never negative zero;
    adding 0.0 also clears a stored negative zero."""
    x = col(x)
    return F.when(x >= 0, F.lit(0.0) - x).otherwise(x) + F.lit(0.0)


def fold_y(x: Column | str = "x_coordinate", y: Column | str = "y_coordinate") -> Column:
    """The y of the same rotation: decided by x, applied to y."""
    x, y = col(x), col(y)
    return F.when(x >= 0, F.lit(0.0) - y).otherwise(y) + F.lit(0.0)


def in_half_rink(x: Column | str = "x", y: Column | str = "y") -> Column:
    """A folded point inside the visible half rink, bounds included."""
    x, y = col(x), col(y)
    return F.coalesce(x.between(-RINK_X, 0.0) & y.between(-RINK_Y, RINK_Y), F.lit(False))


def on_rink(x: Column | str = "x_coordinate", y: Column | str = "y_coordinate") -> Column:
    x, y = col(x), col(y)
    return x.between(-RINK_X, RINK_X) & y.between(-RINK_Y, RINK_Y)


def distance_to_goal(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Distance from a folded point to the goal at (-89, 0)."""
    x, y = col(x), col(y)
    return F.sqrt(F.pow(x - F.lit(GOAL_X), 2) + F.pow(y, 2))


def angle_to_goal(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Angle in degrees between the shot line and the rink's long axis."""
    x, y = col(x), col(y)
    return F.degrees(F.atan2(F.abs(y), x - F.lit(GOAL_X)))


def share_pct(k: Column | str, n: Column | str) -> Column:
    """k/n as a percentage rounded half up to one decimal, in exact integer
    arithmetic: floor((2000k + n) / (2n)) / 10.  Null when n is 0."""
    k, n = col(k).cast("long"), col(n).cast("long")
    permille = F.when(n > 0, F.floor((k * 2000 + n) / (n * 2)))
    return permille.cast("double") / F.lit(10.0)


def share_pct_complement(k: Column | str, n: Column | str) -> Column:
    """100 minus share_pct, computed on the integer permille so the two add up."""
    k, n = col(k).cast("long"), col(n).cast("long")
    permille = F.when(n > 0, F.floor((k * 2000 + n) / (n * 2)))
    return (F.lit(1000) - permille).cast("double") / F.lit(10.0)


def null_safe_eq(c: Column | str, value) -> Column:
    """Equality that is false, not null, for a null input."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def outcome_label(event: Column | str, target: str, hit: str, miss: str) -> Column:
    """``hit`` when event is exactly ``target``, else ``miss`` (null included)."""
    return F.when(null_safe_eq(event, target), F.lit(hit)).otherwise(F.lit(miss))


def ordinal_value(rank_text: Column | str) -> Column:
    """'112th' -> 112: drop the two-letter suffix and read the rest."""
    t = col(rank_text)
    rest = F.substring(t, F.lit(1), F.length(t) - 2)
    return F.when(rest.rlike(r"^[+-]?[0-9]+$"), rest.try_cast("int"))


def stat_label(rank_column: Column | str) -> Column:
    """'rankGoals' -> 'Goals'."""
    return F.substring(col(rank_column), 5, 1 << 20)


def season_label(season: Column | str) -> Column:
    """'20202021' -> '2020 / 2021'."""
    s = col(season)
    return F.concat(F.substring(s, 1, 4), F.lit(" / "), F.substring(s, 5, 4))


def season_of_year(year: Column) -> Column:
    """A start year y -> the season text 'y' || 'y+1'."""
    return F.concat(year.cast("string"), (year + 1).cast("string"))


def clock_seconds(clock: Column | str = "periodTime") -> Column:
    """'MM:SS' -> 60*MM + SS as int; null unless two or more digits, a colon
    and two digits with SS below 60."""
    c = col(clock)
    ok = c.rlike(r"^[0-9]{2,}:[0-9]{2}\z")
    mm = F.regexp_extract(c, r"^([0-9]+):", 1).try_cast("long")
    ss = F.regexp_extract(c, r":([0-9]{2})\z", 1).try_cast("long")
    total = (mm * 60 + ss).try_cast("int")
    return F.when(ok & (ss < 60) & (mm < 35791394), total)


# The only accepted form of a play time: date, 'T', time to the second, 'Z' for UTC.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def event_time(time: Column | str = "dateTime") -> Column:
    """The play's time as a UTC instant; null when the text is not of the
    form 2020-01-04T19:07:30Z or does not read as a time."""
    c = col(time)
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(c, F.lit(EVENT_TIME_FORMAT)))


def url_player_id(url: Column | str = "url") -> Column:
    """The first run of digits right after a slash in the URL."""
    return F.nullif(F.regexp_extract(col(url), r"/([0-9]+)", 1), F.lit("")).try_cast("long")


def url_last_number(url: Column | str = "url") -> Column:
    """The last run of digits in the URL, as text."""
    return F.nullif(F.regexp_extract(col(url), r"([0-9]+)[^0-9]*$", 1), F.lit(""))


def coordinate_pair(coordinates: Column | str) -> tuple[Column, Column]:
    """(x, y) from a coordinates map, only when it has exactly two keys;
    otherwise both are null."""
    m = col(coordinates)
    two_keys = F.coalesce(F.size(m) == 2, F.lit(False))
    return F.when(two_keys, m["x"]), F.when(two_keys, m["y"])


def participant_slots(players: Column | str, slots: int = 4) -> dict[str, Column]:
    """The first ``slots`` participants spread over ``pN_id``, ``pN_type`` and
    ``pN_name`` columns (ids, then roles, then names), null-padded; later
    participants are dropped."""
    arr = col(players)
    out = {}
    for n in range(1, slots + 1):
        out[f"p{n}_id"] = F.get(arr, n - 1)["player"]["id"]
    for n in range(1, slots + 1):
        out[f"p{n}_type"] = F.get(arr, n - 1)["playerType"]
    for n in range(1, slots + 1):
        out[f"p{n}_name"] = F.get(arr, n - 1)["player"]["fullName"]
    return out
