"""Team and player statistics counted from plays, linescores, season_stats
and player_seasons.

Queries over plays first reduce repeated plays (``dedupe_plays``) so a game
stored twice counts once.  Aggregations are hash aggregations with partial
aggregation before the shuffle, so skewed keys (one team in a tenth of all
rows) stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.functions import scalars as S
from rinkframe.operators.dedupe import DEDUPE_PLAYS_SQL, FIRST_LINESCORE_SQL, FIRST_SEASON_STATS_SQL, dedupe_plays, first_per_key
from rinkframe.operators.ranking import rank_desc

GAME_PERIODS = (1, 2, 3, 4)


def slot_ids(role: str, slots=(1, 2, 3, 4)):
    """Distinct ids of the given participant slots that have ``role``."""
    return F.array_distinct(F.filter(
        F.array(*[F.when(F.col(f"p{n}_type") == role, F.col(f"p{n}_id")) for n in slots]),
        lambda x: x.isNotNull(),
    ))


def _goals(plays: DataFrame) -> DataFrame:
    """Goals credited to a scorer in p1."""
    return plays.where(
        S.null_safe_eq("event", "Goal") & S.null_safe_eq("p1_type", "Scorer") & F.col("p1_id").isNotNull()
    )


def team_period_goals(plays: DataFrame) -> DataFrame:
    return (
        dedupe_plays(plays, upto="team_id")
        .where(S.null_safe_eq("event", "Goal") & F.col("team_id").isNotNull() & F.col("period").isNotNull())
        .groupBy("team_id", "season", "period")
        .agg(F.count(F.lit(1)).alias("goals"))
    )


def shots_on_net(plays: DataFrame) -> DataFrame:
    """Shots and goals of periods 1 to 4 after the reduction of repeated plays, with the columns up to ``p4_type``.

    Season, event and period come first in the order that picks one of repeated rows.  So they alone decide between
    a shot and a row that is none, and the other columns of such rows are left out before plays are shuffled and sorted."""
    shot = F.col("period").isin(*GAME_PERIODS) & F.col("event").isin("Shot", "Goal")
    leading = ["gamePk", "play_idx", "season", "event", "period"]
    details = [c for c in plays.columns[:plays.columns.index("p4_type") + 1] if c not in leading]
    slim = plays.select(*leading, F.when(shot, F.struct(*details)).alias("details"))
    return dedupe_plays(slim).where(shot).select(*leading, "details.*")


def goalie_save_pct(plays: DataFrame) -> DataFrame:
    """Shots and goals faced per goalie-season (periods 1-4)."""
    faced = shots_on_net(plays).select("season", "event", F.explode(slot_ids("Goalie")).alias("goalie_id"))
    agg = faced.groupBy("goalie_id", "season").agg(
        F.count(F.lit(1)).alias("faced"),
        F.count_if(F.col("event") == "Shot").alias("saves"),
        F.count_if(F.col("event") == "Goal").alias("goals_against"),
    )
    return agg.withColumn("save_pct", F.col("saves") / F.col("faced"))


def assist_pairs(plays: DataFrame) -> DataFrame:
    """How many goals each player assisted for each scorer, per season."""
    goals = _goals(dedupe_plays(plays, upto="p3_type")).select(
        "season", F.col("p1_id").alias("scorer_id"), F.explode(slot_ids("Assist", (2, 3))).alias("assister_id")
    )
    return goals.groupBy("season", "scorer_id", "assister_id").agg(F.count(F.lit(1)).alias("goals"))


def top_scorers(plays: DataFrame, k: int = 10) -> DataFrame:
    """The k leading goal scorers of each season, ties at the cut included.

    ``rank() <= k`` is planned with a group limit before the shuffle, so each
    task forwards at most k (plus ties) scorers per season."""
    goals = (
        _goals(dedupe_plays(plays, upto="p1_type")).where(F.col("period").isin(*GAME_PERIODS))
        .groupBy("season", F.col("p1_id").alias("p_id"))
        .agg(F.count(F.lit(1)).alias("goals"))
    )
    ranked = goals.withColumn(
        "rank", F.rank().over(Window.partitionBy("season").orderBy(F.col("goals").desc())).cast("int")
    )
    return ranked.where(F.col("rank") <= k)


def faceoff_win_pct(plays: DataFrame) -> DataFrame:
    faceoffs = dedupe_plays(plays, upto="p2_type").where(S.null_safe_eq("event", "Faceoff"))
    wins = faceoffs.where(S.null_safe_eq("p1_type", "Winner") & F.col("p1_id").isNotNull()).select(
        F.col("p1_id").alias("p_id"), "season", F.lit(1).alias("w"), F.lit(0).alias("l"))
    losses = faceoffs.where(S.null_safe_eq("p2_type", "Loser") & F.col("p2_id").isNotNull()).select(
        F.col("p2_id").alias("p_id"), "season", F.lit(0).alias("w"), F.lit(1).alias("l"))
    agg = wins.unionByName(losses).groupBy("p_id", "season").agg(
        F.sum("w").cast("long").alias("wins"), F.sum("l").cast("long").alias("losses"))
    return agg.withColumn("win_pct", F.lit(100.0) * F.col("wins") / (F.col("wins") + F.col("losses")))


def team_games(linescores: DataFrame) -> DataFrame:
    """Each finished game twice, once from each side: team, goals for and
    against.  Games with a missing team or score are left out."""
    games = first_per_key(linescores, ["gamePk"]).where(
        F.col("away_id").isNotNull() & F.col("home_id").isNotNull()
        & F.col("away_goals").isNotNull() & F.col("home_goals").isNotNull()
    )
    sides = F.array(
        F.struct(F.col("away_id").alias("team_id"), F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga")),
        F.struct(F.col("home_id").alias("team_id"), F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga")),
    )
    return games.select("gamePk", "season", F.inline(sides))


def team_season_records(linescores: DataFrame) -> DataFrame:
    return team_games(linescores).groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"),
        F.count_if(F.col("gf") == F.col("ga")).alias("ties"),
        F.sum("gf").alias("goals_for"),
        F.sum("ga").alias("goals_against"),
    )


def player_career_summary(player_seasons: DataFrame) -> DataFrame:
    return player_seasons.groupBy("p_id").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("season").alias("seasons"),
        F.count_distinct("team_id").alias("teams"),
        F.count_distinct(F.struct("season", "team_id", "team_num_this_season")).alias("stints"),
    )


def traded_players(player_seasons: DataFrame) -> DataFrame:
    """Player-seasons with two or more teams, teams in joining order.

    Teams are first reduced to one row per (player, season, team), so the
    collected list is bounded by the number of teams in one season."""
    per_team = (
        player_seasons.where(F.col("team_id").isNotNull())
        .groupBy("p_id", "season", "team_id")
        .agg(F.min("team_num_this_season").alias("first_num"))
    )
    agg = per_team.groupBy("p_id", "season").agg(
        F.count(F.lit(1)).alias("n_teams"),
        F.sort_array(F.collect_list(F.struct("first_num", "team_id"))).alias("t"),
    )
    return agg.where(F.col("n_teams") >= 2).select(
        "p_id", "season", "n_teams", F.transform("t", lambda s: s["team_id"]).alias("teams")
    )


def points_per_game(season_stats: DataFrame) -> DataFrame:
    """Points per game with the rank within the season (1 + larger ppg)."""
    rows = first_per_key(season_stats, ["p_id", "season"]).where(
        F.col("points").isNotNull() & F.col("games").isNotNull() & (F.col("games") != 0)
    ).select("p_id", "season", "points", "games", (F.col("points") / F.col("games")).alias("ppg"))
    return rank_desc(rows, ["season"], "ppg").select("p_id", "season", "points", "games", "ppg", "rank")


def player_event_roles(plays: DataFrame) -> DataFrame:
    """Per player-season, how often they took part in each kind of play in
    each role (``Hit``/``Hitter``, ``Penalty``/``DrewBy``, ``Faceoff``/``Winner``
    ...), over deduplicated plays and all four participant slots.  A player
    listed twice in one play in the same role counts once."""
    slots = F.array(*[F.struct(F.col(f"p{n}_id").alias("p_id"), F.col(f"p{n}_type").alias("role"))
                      for n in (1, 2, 3, 4)])
    taken = (
        dedupe_plays(plays, upto="p4_type")
        .where(F.col("event").isNotNull())
        .select("gamePk", "play_idx", "season", "event", F.explode(F.array_distinct(slots)).alias("s"))
        .where(F.col("s.p_id").isNotNull() & F.col("s.role").isNotNull())
    )
    return taken.groupBy(F.col("s.p_id").alias("p_id"), "season", "event", F.col("s.role").alias("role")).agg(
        F.count(F.lit(1)).alias("plays")
    )


# ---- the same results stated in DuckDB SQL ----------------------------------

# Goals per team, season and period.
TEAM_PERIOD_GOALS_SQL = f"""
WITH d AS ({DEDUPE_PLAYS_SQL})
SELECT team_id, season, period, count(*)::BIGINT AS goals FROM d
WHERE event = 'Goal' AND team_id IS NOT NULL AND period IS NOT NULL
GROUP BY team_id, season, period
"""

# Shots and goals faced per goalie-season, periods 1-4.
GOALIE_SAVE_PCT_SQL = f"""
WITH d AS ({DEDUPE_PLAYS_SQL}),
f AS (SELECT * FROM d WHERE period IN (1, 2, 3, 4) AND event IN ('Shot', 'Goal')),
g AS (SELECT DISTINCT gamePk, play_idx, season, event, goalie_id FROM (
        SELECT gamePk, play_idx, season, event, p1_id AS goalie_id FROM f WHERE p1_type = 'Goalie'
        UNION ALL SELECT gamePk, play_idx, season, event, p2_id FROM f WHERE p2_type = 'Goalie'
        UNION ALL SELECT gamePk, play_idx, season, event, p3_id FROM f WHERE p3_type = 'Goalie'
        UNION ALL SELECT gamePk, play_idx, season, event, p4_id FROM f WHERE p4_type = 'Goalie')
      WHERE goalie_id IS NOT NULL)
SELECT goalie_id, season, count(*)::BIGINT AS faced,
       count(*) FILTER (WHERE event = 'Shot')::BIGINT AS saves,
       count(*) FILTER (WHERE event = 'Goal')::BIGINT AS goals_against,
       (count(*) FILTER (WHERE event = 'Shot'))::DOUBLE / count(*) AS save_pct
FROM g GROUP BY goalie_id, season
"""

# How often each player assisted each scorer.
ASSIST_PAIRS_SQL = f"""
WITH d AS ({DEDUPE_PLAYS_SQL}),
g AS (SELECT * FROM d WHERE event = 'Goal' AND p1_type = 'Scorer' AND p1_id IS NOT NULL),
p AS (SELECT DISTINCT gamePk, play_idx, season, scorer_id, assister_id FROM (
        SELECT gamePk, play_idx, season, p1_id AS scorer_id, p2_id AS assister_id FROM g WHERE p2_type = 'Assist'
        UNION ALL SELECT gamePk, play_idx, season, p1_id, p3_id FROM g WHERE p3_type = 'Assist')
      WHERE assister_id IS NOT NULL)
SELECT season, scorer_id, assister_id, count(*)::BIGINT AS goals FROM p GROUP BY ALL
"""

# The ten leading goal scorers of each season, ties included.
TOP_SCORERS_SQL = f"""
WITH d AS ({DEDUPE_PLAYS_SQL}),
g AS (SELECT season, p1_id AS p_id, count(*) AS goals FROM d
      WHERE period IN (1, 2, 3, 4) AND event = 'Goal' AND p1_type = 'Scorer' AND p1_id IS NOT NULL
      GROUP BY season, p1_id),
r AS (SELECT *, rank() OVER (PARTITION BY season ORDER BY goals DESC) AS rk FROM g)
SELECT season, p_id, goals::BIGINT AS goals, rk::INTEGER AS rank FROM r WHERE rk <= 10
"""

# Faceoffs won and lost per player-season.
FACEOFF_WIN_PCT_SQL = f"""
WITH d AS ({DEDUPE_PLAYS_SQL}),
f AS (SELECT * FROM d WHERE event = 'Faceoff'),
wl AS (SELECT p1_id AS p_id, season, 1 AS w, 0 AS l FROM f WHERE p1_type = 'Winner' AND p1_id IS NOT NULL
       UNION ALL SELECT p2_id, season, 0, 1 FROM f WHERE p2_type = 'Loser' AND p2_id IS NOT NULL)
SELECT p_id, season, sum(w)::BIGINT AS wins, sum(l)::BIGINT AS losses,
       100.0::DOUBLE * sum(w) / (sum(w) + sum(l)) AS win_pct
FROM wl GROUP BY p_id, season
"""

# Games, results and goals per team-season.
TEAM_SEASON_RECORDS_SQL = f"""
WITH l AS ({FIRST_LINESCORE_SQL}),
g AS (SELECT * FROM l WHERE away_id IS NOT NULL AND home_id IS NOT NULL
      AND away_goals IS NOT NULL AND home_goals IS NOT NULL),
s AS (SELECT away_id AS team_id, season, away_goals AS gf, home_goals AS ga FROM g
      UNION ALL SELECT home_id, season, home_goals, away_goals FROM g)
SELECT team_id, season, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE gf > ga)::BIGINT AS wins,
       count(*) FILTER (WHERE gf < ga)::BIGINT AS losses,
       count(*) FILTER (WHERE gf = ga)::BIGINT AS ties,
       sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against
FROM s GROUP BY team_id, season
"""

# Span and breadth of each career.
PLAYER_CAREER_SUMMARY_SQL = """
SELECT p_id, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT season)::BIGINT AS seasons, count(DISTINCT team_id)::BIGINT AS teams,
       count(DISTINCT (season, team_id, team_num_this_season))::BIGINT AS stints
FROM player_seasons GROUP BY p_id
"""

# Player-seasons with two or more teams, in joining order.
TRADED_PLAYERS_SQL = """
WITH t AS (SELECT p_id, season, team_id, min(team_num_this_season) AS first_num
           FROM player_seasons WHERE team_id IS NOT NULL GROUP BY ALL)
SELECT p_id, season, count(*)::BIGINT AS n_teams, list(team_id ORDER BY first_num, team_id) AS teams
FROM t GROUP BY p_id, season HAVING count(*) >= 2
"""

# Points per game and its rank within the season.
POINTS_PER_GAME_SQL = f"""
WITH s AS ({FIRST_SEASON_STATS_SQL}),
p AS (SELECT p_id, season, points, games, points::DOUBLE / games AS ppg FROM s
      WHERE points IS NOT NULL AND games IS NOT NULL AND games <> 0)
SELECT *, (rank() OVER (PARTITION BY season ORDER BY ppg DESC))::INTEGER AS rank FROM p
"""

# Per player-season, plays taken part in by kind of play and role.
PLAYER_EVENT_ROLES_SQL = f"""
WITH d AS ({DEDUPE_PLAYS_SQL}),
s AS (SELECT DISTINCT gamePk, play_idx, season, event, p_id, role FROM (
        SELECT gamePk, play_idx, season, event, p1_id AS p_id, p1_type AS role FROM d
        UNION ALL SELECT gamePk, play_idx, season, event, p2_id, p2_type FROM d
        UNION ALL SELECT gamePk, play_idx, season, event, p3_id, p3_type FROM d
        UNION ALL SELECT gamePk, play_idx, season, event, p4_id, p4_type FROM d)
      WHERE event IS NOT NULL AND p_id IS NOT NULL AND role IS NOT NULL)
SELECT p_id, season, event, role, count(*)::BIGINT AS plays FROM s GROUP BY ALL
"""
