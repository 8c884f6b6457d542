"""Shot attempts and the numbers behind the report's shot charts.

An attempt is a play whose *first* participant is a ``Shooter`` or a
``Scorer``; a blocked shot that lists the blocker first is not an attempt
of the shooter.  All per-player aggregates group on ``(p_id, season)`` with
partial aggregation before the shuffle, so a player present in every season
(or a third of all rows) still ships one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkframe.functions import scalars as S
from rinkframe.operators.dedupe import DEDUPE_PLAYS_SQL, dedupe_plays

REGULATION_PERIODS = (1, 2, 3)


def player_shots(plays: DataFrame, p_id: int | None = None, season: str | None = None) -> DataFrame:
    """Every attempt row (repeats kept) with location, event, period and clock,
    optionally for one player and/or one season (string season, so the
    filter reaches the Parquet scan)."""
    if p_id is not None:
        plays = plays.where(F.col("p1_id") == F.lit(int(p_id)))
    if season is not None:
        plays = plays.where(F.col("season") == F.lit(str(season)))
    return plays.where(S.is_attempt(require_id=False)).select(
        "gamePk", "play_idx", "season",
        F.col("p1_id").alias("p_id"), F.col("p1_name").alias("name"),
        "event", "period", "periodTime", "x_coordinate", "y_coordinate",
    )


def attempts(plays: DataFrame) -> DataFrame:
    """Attempts with a player id, ``p1_id`` renamed to ``p_id``."""
    return plays.where(S.is_attempt()).withColumn("p_id", F.col("p1_id"))


def shot_shares(plays: DataFrame) -> DataFrame:
    """Per (p_id, season): attempts, goals, on-net attempts and the two pie
    charts' percentages.  A null event counts as on net and as no goal."""
    agg = attempts(plays).groupBy("p_id", "season").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(S.null_safe_eq("event", "Goal")).alias("goals"),
        F.count_if(~S.null_safe_eq("event", "Missed Shot")).alias("on_net"),
    )
    return agg.select("p_id", "season", *share_columns())


def share_columns() -> list[Column]:
    """The columns ``attempts, goals, on_net`` with the percentages of the pie charts."""
    return [
        F.col("attempts"), F.col("goals"), F.col("on_net"),
        S.share_pct("goals", "attempts").alias("goal_pct"),
        S.share_pct_complement("goals", "attempts").alias("no_goal_pct"),
        S.share_pct("on_net", "attempts").alias("on_net_pct"),
        S.share_pct_complement("on_net", "attempts").alias("missed_pct"),
    ]


def regulation_shots(shots: DataFrame) -> DataFrame:
    """Attempts of periods 1-3 (overtime, shootout and null periods left out)."""
    return shots.where(F.col("period").isin(*REGULATION_PERIODS))


def _regulation_attempts(plays: DataFrame) -> DataFrame:
    return regulation_shots(attempts(plays))


def goals_by_period(plays: DataFrame) -> DataFrame:
    """Goals per regulation period; periods without goals have no row."""
    return (
        _regulation_attempts(plays)
        .where(S.null_safe_eq("event", "Goal"))
        .groupBy("p_id", "season", "period")
        .agg(F.count(F.lit(1)).alias("goals"))
    )


def shots_by_period(plays: DataFrame) -> DataFrame:
    """All attempts per regulation period, whatever the event."""
    return (
        _regulation_attempts(plays)
        .groupBy("p_id", "season", "period")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


def folded_points(df: DataFrame) -> DataFrame:
    """Adds the folded ``x``, ``y`` (both computed from the unfolded input)."""
    return df.withColumn("x", S.fold_x()).withColumn("y", S.fold_y())


def shot_map(plays: DataFrame) -> DataFrame:
    """Points of both shot maps: folded onto one half rink, labelled, and
    limited to the visible half rink."""
    pts = folded_points(attempts(plays))
    return pts.where(S.in_half_rink()).select(
        "gamePk", "play_idx", "p_id", "season", "event", "period", "x", "y",
        S.outcome_label("event", "Goal", "Goal", "No Goal").alias("goal_label"),
        S.outcome_label("event", "Missed Shot", "Missed Net", "On Net").alias("net_label"),
    )


def shot_zone_grid(plays: DataFrame, cells: int = 10) -> DataFrame:
    """Attempts and goals per cell of a cells x cells grid over the folded
    half rink (deduplicated plays, all periods)."""
    pts = folded_points(attempts(dedupe_plays(plays, upto="p1_type"))).where(S.in_half_rink())
    width, height = S.RINK_X / cells, 2 * S.RINK_Y / cells
    zx = F.least(F.floor((F.col("x") + S.RINK_X) / width), F.lit(cells - 1)).cast("int")
    zy = F.least(F.floor((F.col("y") + S.RINK_Y) / height), F.lit(cells - 1)).cast("int")
    return (
        pts.select("p_id", "season", zx.alias("zone_x"), zy.alias("zone_y"), "event")
        .groupBy("p_id", "season", "zone_x", "zone_y")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(S.null_safe_eq("event", "Goal")).alias("goals"),
        )
    )


def located_distances(plays: DataFrame) -> DataFrame:
    """Located attempts with the folded point's distance to the goal."""
    pts = folded_points(plays.where(S.is_located_attempt()).withColumn("p_id", F.col("p1_id")))
    return pts.withColumn("distance", S.distance_to_goal())


def shot_distance_stats(plays: DataFrame) -> DataFrame:
    """Per (p_id, season): located attempts and their distance to the goal
    (deduplicated plays; off-rink points count)."""
    return located_distances(dedupe_plays(plays, upto="p1_type")).groupBy("p_id", "season").agg(
        F.count(F.lit(1)).alias("located"),
        F.avg("distance").alias("avg_distance"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
    )


def game_clock(plays: DataFrame) -> DataFrame:
    """Elapsed game seconds: 1200 * (period - 1) + the period clock."""
    secs = S.clock_seconds("periodTime")
    game = (F.lit(1200) * (F.col("period") - 1) + F.col("period_seconds")).try_cast("int")
    return (
        plays.select("gamePk", "play_idx", "period", "periodTime", secs.alias("period_seconds"))
        .withColumn("game_seconds", game)
    )


def rebound_attempts(plays: DataFrame, max_gap_seconds: int = 3) -> DataFrame:
    """Attempts that follow the same team's previous attempt in the same game
    and period within ``max_gap_seconds``.

    Deduplication clusters the plays by game, so the per-(game, period)
    window reuses that partitioning and adds no shuffle."""
    from pyspark.sql import Window

    att = (
        attempts(dedupe_plays(plays, cluster_by_game=True, upto="p1_type"))
        .withColumn("t", S.clock_seconds("periodTime"))
        .where(F.col("t").isNotNull() & F.col("period").isNotNull() & F.col("team_id").isNotNull())
    )
    w = Window.partitionBy("gamePk", "period").orderBy("play_idx")
    prev = att.select(
        "gamePk", "play_idx", "p_id", "season", "team_id", "t",
        F.lag("team_id").over(w).alias("prev_team"),
        F.lag("t").over(w).alias("prev_t"),
    )
    gap = (F.col("t") - F.col("prev_t")).cast("int")
    return prev.where(
        (F.col("prev_team") == F.col("team_id")) & gap.between(0, max_gap_seconds)
    ).select("gamePk", "play_idx", "p_id", "season", gap.alias("gap_seconds"))


def off_rink_events(plays: DataFrame) -> DataFrame:
    """Located plays outside the rink (boundary inside), repeats kept."""
    located = F.col("x_coordinate").isNotNull() & F.col("y_coordinate").isNotNull()
    return plays.where(located & ~S.on_rink()).select(
        "gamePk", "play_idx", "event", "x_coordinate", "y_coordinate"
    )


# ---- the same results stated in DuckDB SQL ----------------------------------

_ATTEMPT = "p1_type IN ('Shooter', 'Scorer') AND p1_id IS NOT NULL"
_FOLD = (
    "CASE WHEN x_coordinate >= 0 THEN 0.0 - x_coordinate ELSE x_coordinate END AS x, "
    "CASE WHEN x_coordinate >= 0 THEN 0.0 - y_coordinate ELSE y_coordinate END AS y"
)
_CLOCK = (
    "CASE WHEN regexp_full_match(periodTime, '[0-9]{2,}:[0-9]{2}') "
    "AND CAST(split_part(periodTime, ':', 2) AS INTEGER) < 60 "
    "THEN CAST(CAST(split_part(periodTime, ':', 1) AS BIGINT) * 60 "
    "+ CAST(split_part(periodTime, ':', 2) AS INTEGER) AS INTEGER) END"
)

# Every attempt row with location, event, period and clock.
PLAYER_SHOTS_SQL = """
SELECT gamePk, play_idx, season, p1_id AS p_id, p1_name AS name, event, period, periodTime,
       x_coordinate, y_coordinate
FROM plays WHERE p1_type IN ('Shooter', 'Scorer')
"""

# Goal and on-net shares per player-season, rounded half up in integers.
SHOT_SHARES_SQL = f"""
WITH a AS (
  SELECT p1_id AS p_id, season, count(*) AS n,
         count(*) FILTER (WHERE event = 'Goal') AS k,
         count(*) FILTER (WHERE event IS DISTINCT FROM 'Missed Shot') AS m
  FROM plays WHERE {_ATTEMPT} GROUP BY p1_id, season)
SELECT p_id, season, n::BIGINT AS attempts, k::BIGINT AS goals, m::BIGINT AS on_net,
       ((2000 * k + n) // (2 * n))::DOUBLE / 10 AS goal_pct,
       (1000 - (2000 * k + n) // (2 * n))::DOUBLE / 10 AS no_goal_pct,
       ((2000 * m + n) // (2 * n))::DOUBLE / 10 AS on_net_pct,
       (1000 - (2000 * m + n) // (2 * n))::DOUBLE / 10 AS missed_pct
FROM a
"""

# Goals per regulation period.
GOALS_BY_PERIOD_SQL = f"""
SELECT p1_id AS p_id, season, period, count(*)::BIGINT AS goals
FROM plays WHERE {_ATTEMPT} AND period IN (1, 2, 3) AND event = 'Goal'
GROUP BY p1_id, season, period
"""

# All attempts per regulation period.
SHOTS_BY_PERIOD_SQL = f"""
SELECT p1_id AS p_id, season, period, count(*)::BIGINT AS attempts
FROM plays WHERE {_ATTEMPT} AND period IN (1, 2, 3)
GROUP BY p1_id, season, period
"""

# Folded, labelled shot-map points inside the half rink.
SHOT_MAP_SQL = f"""
WITH a AS (SELECT gamePk, play_idx, p1_id AS p_id, season, event, period, {_FOLD}
           FROM plays WHERE {_ATTEMPT} AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL)
SELECT gamePk, play_idx, p_id, season, event, period, x + 0.0 AS x, y + 0.0 AS y,
       CASE WHEN event = 'Goal' THEN 'Goal' ELSE 'No Goal' END AS goal_label,
       CASE WHEN event = 'Missed Shot' THEN 'Missed Net' ELSE 'On Net' END AS net_label
FROM a WHERE x BETWEEN -100 AND 0 AND y BETWEEN -42.5 AND 42.5
"""

# Attempts and goals per cell of a 10 x 10 grid over the folded half rink.
SHOT_ZONE_GRID_SQL = f"""
WITH d AS ({DEDUPE_PLAYS_SQL}),
a AS (SELECT p1_id AS p_id, season, event, {_FOLD}
      FROM d WHERE {_ATTEMPT} AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL)
SELECT p_id, season, least(floor((x + 100) / 10), 9)::INTEGER AS zone_x,
       least(floor((y + 42.5) / 8.5), 9)::INTEGER AS zone_y,
       count(*)::BIGINT AS attempts, count(*) FILTER (WHERE event = 'Goal')::BIGINT AS goals
FROM a WHERE x BETWEEN -100 AND 0 AND y BETWEEN -42.5 AND 42.5
GROUP BY ALL
"""

# Distance of located attempts to the goal at (-89, 0).
SHOT_DISTANCE_STATS_SQL = f"""
WITH d AS ({DEDUPE_PLAYS_SQL}),
a AS (SELECT p1_id AS p_id, season, {_FOLD}
      FROM d WHERE {_ATTEMPT} AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL),
t AS (SELECT p_id, season, sqrt((x + 89) * (x + 89) + y * y) AS distance FROM a)
SELECT p_id, season, count(*)::BIGINT AS located, avg(distance) AS avg_distance,
       min(distance) AS min_distance, max(distance) AS max_distance
FROM t GROUP BY p_id, season
"""

# Attempts within three seconds after the same team's previous attempt.
REBOUND_ATTEMPTS_SQL = f"""
WITH d AS ({DEDUPE_PLAYS_SQL}),
a AS (SELECT gamePk, play_idx, p1_id AS p_id, season, period, team_id, {_CLOCK} AS t
      FROM d WHERE {_ATTEMPT}),
b AS (SELECT *, lag(team_id) OVER w AS prev_team, lag(t) OVER w AS prev_t
      FROM a WHERE t IS NOT NULL AND period IS NOT NULL AND team_id IS NOT NULL
      WINDOW w AS (PARTITION BY gamePk, period ORDER BY play_idx))
SELECT gamePk, play_idx, p_id, season, (t - prev_t)::INTEGER AS gap_seconds
FROM b WHERE prev_team = team_id AND t - prev_t BETWEEN 0 AND 3
"""

# Elapsed seconds of each play.
GAME_CLOCK_SQL = f"""
SELECT gamePk, play_idx, period, periodTime, {_CLOCK} AS period_seconds,
       CAST(1200 * (period - 1) + {_CLOCK} AS INTEGER) AS game_seconds
FROM plays
"""

# Located plays outside the rink.
OFF_RINK_EVENTS_SQL = """
SELECT gamePk, play_idx, event, x_coordinate, y_coordinate FROM plays
WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL
  AND (x_coordinate < -100 OR x_coordinate > 100 OR y_coordinate < -42.5 OR y_coordinate > 42.5)
"""
