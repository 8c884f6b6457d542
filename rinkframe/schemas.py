"""Declared schemas of the stored tables and of the landed API responses.

Reading with a declared schema skips inference, keeps ``season`` a string
and lets Parquet prune columns.  Body schemas name only the fields a load
reads, so the JSON parser skips everything else.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PLAYER_SLOTS = (1, 2, 3, 4)

PLAYS = _struct(
    ("gamePk", LongType()),
    ("play_idx", IntegerType()),
    ("season", StringType()),
    ("event", StringType()),
    ("period", LongType()),
    ("periodTime", StringType()),
    ("dateTime", StringType()),
    ("x_coordinate", DoubleType()),
    ("y_coordinate", DoubleType()),
    ("team_id", LongType()),
    *[(f"p{n}_id", LongType()) for n in PLAYER_SLOTS],
    *[(f"p{n}_type", StringType()) for n in PLAYER_SLOTS],
    *[(f"p{n}_name", StringType()) for n in PLAYER_SLOTS],
)

LINESCORES = _struct(
    ("gamePk", LongType()),
    ("season", StringType()),
    ("away_id", LongType()),
    ("away_name", StringType()),
    ("away_goals", LongType()),
    ("away_shotsOnGoal", LongType()),
    ("home_id", LongType()),
    ("home_name", StringType()),
    ("home_goals", LongType()),
    ("home_shotsOnGoal", LongType()),
)

# The 15 situational goal counters, in stored column order.
GOAL_COUNTERS = (
    "goalsInFirstPeriod", "goalsInSecondPeriod", "goalsInThirdPeriod",
    "gameWinningGoals", "emptyNetGoals", "shootOutGoals", "shootOutShots",
    "goalsTrailingByOne", "goalsTrailingByThreePlus", "goalsWhenTied",
    "goalsLeadingByOne", "goalsLeadingByTwo", "goalsLeadingByThreePlus",
    "penaltyGoals", "penaltyShots",
)

GOAL_STATS = _struct(
    ("p_id", LongType()),
    ("season", StringType()),
    *[(name, LongType()) for name in GOAL_COUNTERS],
)

# The 27 single-season statistics, in stored column order, with their types.
SEASON_STAT_INTEGERS = (
    "assists", "goals", "pim", "shots", "games", "hits", "powerPlayGoals",
    "powerPlayPoints", "gameWinningGoals", "overTimeGoals", "shortHandedGoals",
    "shortHandedPoints", "blocked", "plusMinus", "points", "shifts",
)
SEASON_STAT_DOUBLES = ("faceOffPct", "shotPct")
SEASON_STAT_TEXTS = (
    "penaltyMinutes", "timeOnIce", "powerPlayTimeOnIce", "evenTimeOnIce",
    "shortHandedTimeOnIce", "timeOnIcePerGame", "evenTimeOnIcePerGame",
    "shortHandedTimeOnIcePerGame", "powerPlayTimeOnIcePerGame",
)

SEASON_STATS = _struct(
    ("p_id", LongType()),
    ("season", StringType()),
    *[(name, LongType()) for name in SEASON_STAT_INTEGERS],
    *[(name, DoubleType()) for name in SEASON_STAT_DOUBLES],
    *[(name, StringType()) for name in SEASON_STAT_TEXTS],
)

# The 13 league-rank columns, in stored column order.
RANK_COLUMNS = (
    "rankPowerPlayGoals", "rankBlockedShots", "rankAssists", "rankShotPct",
    "rankGoals", "rankHits", "rankPenaltyMinutes", "rankShortHandedGoals",
    "rankPlusMinus", "rankShots", "rankPoints", "rankOvertimeGoals",
    "rankGamesPlayed",
)

RANKINGS = _struct(
    ("p_id", LongType()),
    ("season", StringType()),
    *[(name, StringType()) for name in RANK_COLUMNS],
)

PLAYER_SEASONS = _struct(
    ("p_id", LongType()),
    ("fullName", StringType()),
    ("team_id", LongType()),
    ("team_name", StringType()),
    ("season", StringType()),
    ("team_num_this_season", LongType()),
)

STORED_TABLES = {
    "plays": PLAYS,
    "linescores": LINESCORES,
    "goal_stats": GOAL_STATS,
    "season_stats": SEASON_STATS,
    "rankings": RANKINGS,
    "player_seasons": PLAYER_SEASONS,
}

# Envelope of one landed API response.
RESPONSE = _struct(
    ("response_id", LongType()),
    ("url", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampType()),
)

RESPONSE_TABLES = ("feed_docs", "schedule_docs", "roster_docs", "stat_docs", "people_docs")

REPORT_REQUESTS = _struct(
    ("request_id", LongType()),
    ("player_arg", StringType()),
    ("season_arg", StringType()),
    ("requested_at", TimestampType()),
)

# ---- bodies -------------------------------------------------------------

_TEAM = _struct(("id", LongType()), ("name", StringType()))
_SIDE = _struct(("goals", LongType()), ("shotsOnGoal", LongType()), ("team", _TEAM))

SCHEDULE_BODY = _struct(
    ("dates", ArrayType(_struct(
        ("games", ArrayType(_struct(
            ("gamePk", LongType()),
            ("gameType", StringType()),
            ("season", StringType()),
            ("status", _struct(("abstractGameState", StringType()))),
            ("linescore", _struct(("teams", _struct(("away", _SIDE), ("home", _SIDE))))),
        ))),
    ))),
)

# What a schedule says of games still to be played.
UPCOMING_BODY = _struct(
    ("dates", ArrayType(_struct(
        ("games", ArrayType(_struct(
            ("gamePk", LongType()),
            ("status", _struct(("abstractGameState", StringType()))),
            ("teams", _struct(("away", _struct(("team", _TEAM))), ("home", _struct(("team", _TEAM))))),
        ))),
    ))),
)

ROSTER_BODY = _struct(
    ("teams", ArrayType(_struct(
        ("roster", _struct(("roster", ArrayType(_struct(
            ("person", _struct(("id", LongType()), ("fullName", StringType()))),
        ))))),
    ))),
)

PLAY_ELEMENT = _struct(
    ("result", _struct(("event", StringType()))),
    ("about", _struct(
        ("period", LongType()),
        ("periodTime", StringType()),
        ("dateTime", StringType()),
    )),
    # A map, not a struct: the load needs to know how many keys are present.
    ("coordinates", MapType(StringType(), DoubleType())),
    ("players", ArrayType(_struct(
        ("player", _struct(("id", LongType()), ("fullName", StringType()))),
        ("playerType", StringType()),
    ))),
    ("team", _TEAM),
)

FEED_BODY = _struct(
    ("gamePk", LongType()),
    ("gameData", _struct(("game", _struct(("season", StringType()))))),
    ("liveData", _struct(("plays", _struct(("allPlays", ArrayType(PLAY_ELEMENT)))))),
)

# Only what tells how many participants each play lists.
FEED_PARTICIPANTS = _struct(
    ("gamePk", LongType()),
    ("liveData", _struct(("plays", _struct(("allPlays", ArrayType(_struct(
        ("players", ArrayType(_struct(("playerType", StringType())))),
    ))))))),
)

# ``stat`` is a map of raw texts: an absent key and an explicit null differ.
STATS_BODY = _struct(
    ("stats", ArrayType(_struct(
        ("splits", ArrayType(_struct(
            ("season", StringType()),
            ("stat", MapType(StringType(), StringType())),
        ))),
    ))),
)

PERSON_BODY = _struct(
    ("people", ArrayType(_struct(("id", LongType()), ("fullName", StringType())))),
)

CAREER_BODY = _struct(
    ("stats", ArrayType(_struct(
        ("splits", ArrayType(_struct(
            ("season", StringType()),
            ("league", _struct(("name", StringType()))),
            ("team", _TEAM),
        ))),
    ))),
)

BODY_SCHEMAS = {
    "schedule": SCHEDULE_BODY,
    "roster": ROSTER_BODY,
    "feed": FEED_BODY,
    "stats": STATS_BODY,
    "person": PERSON_BODY,
    "career": CAREER_BODY,
}
