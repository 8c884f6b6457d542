"""Deterministic reduction of repeated rows.

Stored tables carry repeated keys (a game stored twice, a player-season
delivered twice).  ``first_per_key`` keeps, per key, the row whose other
columns -- compared in column order, ascending, nulls first, text by code
point -- are smallest.  It is a ``min`` over a struct of the other columns:
one hash-partitioned shuffle on the key with partial aggregation before it,
no sort of whole groups and no per-group collection, so a key repeated many
times costs no more than a key seen once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "__first_row"


def first_per_key(
    df: DataFrame, keys: Sequence[str], cluster_by: Sequence[str] | None = None, upto: str | None = None,
) -> DataFrame:
    """One row per distinct ``keys``: the smallest by the remaining columns.

    ``cluster_by`` (a prefix of coarser keys, e.g. ``["gamePk"]``)
    hash-partitions the input on those columns instead of ``keys``, so later per-game windows or
    aggregations reuse the same partitioning instead of shuffling again.
    ``upto`` names the last column that the caller needs: later ones are neither
    read nor returned, which changes no value, since the smallest row starts with
    the smallest leading columns.
    Running it on its own output changes nothing.
    """
    keys = list(keys)
    if upto is not None:
        df = df.select(*dict.fromkeys(keys + df.columns[:df.columns.index(upto) + 1]))
    others = [c for c in df.columns if c not in keys]
    if not others:
        return (df.repartition(*cluster_by) if cluster_by else df).select(*keys).distinct()
    reduced = df.repartition(*(cluster_by or keys)).groupBy(*keys).agg(F.min(F.struct(*others)).alias(_ROW))
    return reduced.select(*[F.col(c) if c in keys else F.col(f"{_ROW}.{c}").alias(c) for c in df.columns])


def dedupe_plays(plays: DataFrame, cluster_by_game: bool = False, upto: str | None = None) -> DataFrame:
    """Each play of each game once: ``first_per_key`` on ``(gamePk, play_idx)``."""
    return first_per_key(plays, ["gamePk", "play_idx"], ["gamePk"] if cluster_by_game else None, upto)


def first_linescore_per_game(linescores: DataFrame) -> DataFrame:
    return first_per_key(linescores, ["gamePk"])


def first_per_player_season(df: DataFrame) -> DataFrame:
    return first_per_key(df, ["p_id", "season"])


# ---- the same reductions stated in DuckDB SQL ------------------------------

_PLAY_ORDER = (
    "season, event, period, periodTime, dateTime, x_coordinate, y_coordinate, team_id, "
    "p1_id, p2_id, p3_id, p4_id, p1_type, p2_type, p3_type, p4_type, p1_name, p2_name, p3_name, p4_name"
)
_SEASON_STATS_ORDER = (
    "assists, goals, pim, shots, games, hits, powerPlayGoals, powerPlayPoints, gameWinningGoals, "
    "overTimeGoals, shortHandedGoals, shortHandedPoints, blocked, plusMinus, points, shifts, faceOffPct, "
    "shotPct, penaltyMinutes, timeOnIce, powerPlayTimeOnIce, evenTimeOnIce, shortHandedTimeOnIce, "
    "timeOnIcePerGame, evenTimeOnIcePerGame, shortHandedTimeOnIcePerGame, powerPlayTimeOnIcePerGame"
)


def _nulls_first(columns: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in columns.split(","))


def first_row_sql(table: str, keys: str, others: str) -> str:
    """SQL for one row per key: the smallest by the other columns, nulls first."""
    return (
        f"SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {keys} ORDER BY {_nulls_first(others)}) AS rn_ FROM {table}) WHERE rn_ = 1"
    )


# Each play of each game once.
DEDUPE_PLAYS_SQL = first_row_sql("plays", "gamePk, play_idx", _PLAY_ORDER)

# One season_stats row per player-season.
FIRST_SEASON_STATS_SQL = first_row_sql("season_stats", "p_id, season", _SEASON_STATS_ORDER)

# One linescore per game.
FIRST_LINESCORE_SQL = first_row_sql(
    "linescores", "gamePk",
    "season, away_id, away_name, away_goals, away_shotsOnGoal, home_id, home_name, home_goals, home_shotsOnGoal",
)
