"""Preparing for opponents: where the players of coming games threaten, and how they fared against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.operators import games as G
from rinkframe.operators import shots as SH
from rinkframe.operators.dedupe import DEDUPE_PLAYS_SQL, dedupe_plays
from rinkframe.operators.report import REPORT_HEADER_SQL, report_header
from rinkframe.sources import responses as R
from rinkframe.sources.responses import usable_sql

UPCOMING = "Preview"

# Roles in which two players of a play meet.
OPPOSING_ROLES = (
    ("Winner", "Loser"), ("Hitter", "Hittee"), ("PenaltyOn", "DrewBy"), ("Shooter", "Blocker"), ("Shooter", "Goalie"), ("Scorer", "Goalie"),
)


def upcoming_teams(schedules: DataFrame) -> DataFrame:
    """``gamePk, team_id``: both teams of each game whose newest listing in any usable pull says that it is still to be played."""
    entries = G.schedule_entries(R.usable_responses(schedules), schemas.UPCOMING_BODY).where("g.gamePk IS NOT NULL")
    newest = entries.groupBy(F.col("g.gamePk").alias("gamePk")).agg(F.max(F.struct(
        "fetched_at", "response_id", (-F.col("date_pos")).alias("date"), (-F.col("game_pos")).alias("game"),
        F.col("g.status.abstractGameState").alias("state"), F.array("g.teams.away.team.id", "g.teams.home.team.id").alias("teams"))).alias("listing"))
    return newest.where(F.col("listing.state") == UPCOMING).select(
        "gamePk", F.explode(F.array_distinct(F.array_compact("listing.teams"))).alias("team_id"))


def present_players(player_seasons: DataFrame) -> tuple[str | None, DataFrame]:
    """The newest season, and the ``p_id, team_id, fullName`` of its players with the team that they ended it with."""
    season = player_seasons.agg(F.max("season")).first()[0]
    own = player_seasons.where(F.col("season") == F.lit(season))
    return season, report_header(own).where("team_id IS NOT NULL").select("p_id", "team_id", "fullName")


def scout_upcoming_games(schedules: DataFrame, player_seasons: DataFrame, plays: DataFrame) -> DataFrame:
    """For each coming game, team and zone of the half rink: attempts and goals of the team's present players in
    the newest season, and who has most of them.

    Zones are summed up once for each team, however many games it still has to play."""
    season, players = present_players(player_seasons)
    # A play stored twice may name two seasons, so whole games are chosen before repeated plays are reduced.
    games = plays.where(F.col("season") == F.lit(season)).select("gamePk").distinct()
    zones = SH.shot_zone_grid(plays.join(games, "gamePk", "left_semi")).where(F.col("season") == F.lit(season))
    best = F.max(F.struct("attempts", "goals", (-F.col("p_id")).alias("first"), "fullName"))
    teams = zones.join(players, "p_id").groupBy("team_id", "zone_x", "zone_y").agg(
        F.sum("attempts").alias("attempts"), F.sum("goals").alias("goals"), best.alias("top"))
    return upcoming_teams(schedules).join(teams, "team_id").select(
        "gamePk", "team_id", "zone_x", "zone_y", "attempts", "goals", (-F.col("top.first")).alias("top_p_id"), F.col("top.fullName").alias("top_name"))


def meetings(plays: DataFrame) -> DataFrame:
    """``p_id, opponent_id, role, against``: every play in which two players met, once from each side.  ``role`` and
    ``against`` hold all roles in which the two met in that play."""
    reduced = dedupe_plays(plays, upto="p4_type")
    opposing = F.array(*[F.lit(f"{a} {b}") for pair in OPPOSING_ROLES for a, b in (pair, pair[::-1])])
    met = F.array(*[
        F.struct(F.col(f"p{a}_id").alias("p_id"), F.col(f"p{b}_id").alias("opponent_id"),
                 F.concat_ws(" ", f"p{a}_type", f"p{b}_type").alias("roles"))
        for a in schemas.PLAYER_SLOTS for b in schemas.PLAYER_SLOTS if a != b])
    met = F.filter(met, lambda m: F.coalesce((m["p_id"] != m["opponent_id"]) & F.array_contains(opposing, m["roles"]), F.lit(False)))
    pairs = F.array_distinct(F.transform("met", lambda m: F.struct(m["p_id"].alias("p_id"), m["opponent_id"].alias("opponent_id"))))
    with_roles = F.transform(pairs, lambda pair: F.struct(
        pair["p_id"].alias("p_id"), pair["opponent_id"].alias("opponent_id"),
        F.transform(F.filter("met", lambda m: (m["p_id"] == pair["p_id"]) & (m["opponent_id"] == pair["opponent_id"])), lambda m: m["roles"]).alias("roles")))
    return reduced.select(met.alias("met")).where(F.size("met") > 0).select(F.inline(with_roles))


def scout_matchups(schedules: DataFrame, player_seasons: DataFrame, plays: DataFrame) -> DataFrame:
    """For each coming game, how each player fared against each opponent they have met before.

    Meetings are summed up and ranked once for each pair of players, whatever the number of games that are still to come."""
    _, players = present_players(player_seasons)

    def in_role(*roles: str):
        return F.count_if(F.arrays_overlap("roles", F.array(*[F.lit(role) for role in roles])))

    record = meetings(plays).groupBy("p_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("meetings"), in_role("Winner Loser").alias("faceoffs_won"), in_role("Loser Winner").alias("faceoffs_lost"),
        in_role("Hitter Hittee").alias("hits"), in_role("Hittee Hitter").alias("hits_taken"),
        in_role("Shooter Goalie", "Scorer Goalie").alias("shots"), in_role("Scorer Goalie").alias("goals"))
    own = players.select("p_id", "team_id", F.col("fullName").alias("name"))
    other = players.select(F.col("p_id").alias("opponent_id"), F.col("team_id").alias("other_team"), F.col("fullName").alias("opponent_name"))
    # Opponents are ranked once for each team that they play for, since all games against that team have the same ones.
    most = Window.partitionBy("p_id", "other_team").orderBy(F.desc("meetings"))
    matchups = record.join(own, "p_id").join(other, "opponent_id").where("team_id <> other_team").withColumn(
        "opponent_rank", F.rank().over(most).cast("bigint"))
    teams = upcoming_teams(schedules)
    against = teams.join(teams.select("gamePk", F.col("team_id").alias("other_team")), "gamePk").where("team_id <> other_team")
    return matchups.join(against, ["team_id", "other_team"]).select(
        "gamePk", "team_id", "p_id", "name", "opponent_id", "opponent_name", "meetings", "faceoffs_won", "faceoffs_lost",
        "hits", "hits_taken", "shots", "goals", "opponent_rank")


# Coming games with their teams (t) and the present players (h).
_UPCOMING_SQL = f"""
WITH u AS MATERIALIZED ({usable_sql("schedule_docs")}),{G.ENTRIES_SQL},
l AS (SELECT * FROM e WHERE gamePk IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY gamePk ORDER BY fetched_at DESC, response_id DESC, di, gi) = 1),
t AS (SELECT DISTINCT gamePk, unnest([TRY_CAST(json_extract(g, '$.teams.away.team.id') AS BIGINT), TRY_CAST(json_extract(g, '$.teams.home.team.id') AS BIGINT)]) AS team_id
      FROM l WHERE state = 'Preview'),
h AS (SELECT * FROM ({REPORT_HEADER_SQL}) WHERE season = (SELECT max(season) FROM player_seasons))"""

# Attempts by zone of both teams of each coming game.
SCOUT_UPCOMING_GAMES_SQL = f"""{_UPCOMING_SQL},
z AS (SELECT h.team_id, h.p_id, h.fullName, zone_x, zone_y, s.attempts, s.goals FROM h JOIN ({SH.SHOT_ZONE_GRID_SQL}) s ON s.p_id = h.p_id AND s.season = h.season),
k AS (SELECT *, sum(attempts) OVER w AS every, sum(goals) OVER w AS scored FROM z WINDOW w AS (PARTITION BY team_id, zone_x, zone_y)
      QUALIFY row_number() OVER (PARTITION BY team_id, zone_x, zone_y ORDER BY attempts DESC, goals DESC, p_id) = 1)
SELECT gamePk, team_id, zone_x, zone_y, every::BIGINT AS attempts, scored::BIGINT AS goals, p_id AS top_p_id, fullName AS top_name FROM t JOIN k USING (team_id)
"""

_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT gamePk AS g, play_idx AS i, p{a}_id AS p, p{b}_id AS o, p{a}_type AS r, p{b}_type AS s FROM reduced"
    for a in schemas.PLAYER_SLOTS for b in schemas.PLAYER_SLOTS if a != b)
_OPPOSING_SQL = ", ".join(f"('{a}', '{b}'), ('{b}', '{a}')" for a, b in OPPOSING_ROLES)

# Meetings of the players of each coming game.
SCOUT_MATCHUPS_SQL = f"""{_UPCOMING_SQL},
reduced AS ({DEDUPE_PLAYS_SQL}),
met AS (SELECT g, i, p, o, bool_or(r = 'Winner') AS won, bool_or(r = 'Loser') AS lost, bool_or(r = 'Hitter') AS hit, bool_or(r = 'Hittee') AS hurt,
             bool_or(s = 'Goalie') AS shot, bool_or(r = 'Scorer') AS scored
      FROM ({_PAIRS_SQL}) WHERE p <> o AND (r, s) IN ({_OPPOSING_SQL}) GROUP BY g, i, p, o),
record AS (SELECT p, o, count(*) AS meetings, count(*) FILTER (won) AS faceoffs_won, count(*) FILTER (lost) AS faceoffs_lost, count(*) FILTER (hit) AS hits,
             count(*) FILTER (hurt) AS hits_taken, count(*) FILTER (shot) AS shots, count(*) FILTER (scored) AS goals FROM met GROUP BY p, o)
SELECT t.gamePk, t.team_id, h.p_id, h.fullName AS name, k.p_id AS opponent_id, k.fullName AS opponent_name, c.* EXCLUDE (p, o),
       rank() OVER (PARTITION BY t.gamePk, h.p_id ORDER BY meetings DESC) AS opponent_rank
FROM t JOIN h USING (team_id) JOIN t AS v ON v.gamePk = t.gamePk AND v.team_id <> t.team_id JOIN h AS k ON k.team_id = v.team_id
JOIN record AS c ON c.p = h.p_id AND c.o = k.p_id
"""
