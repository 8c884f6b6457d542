"""Games: schedules, linescores and live game feeds.

Bodies are decoded with declared schemas (the parser skips unread fields),
arrays are flattened with ``posexplode`` so list positions become explicit
columns, and nothing is collected: each landed response is parsed in the
task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.functions import scalars as S
from rinkframe.schemas import PLAYER_SLOTS
from rinkframe.sources import responses as R
from rinkframe.sources.responses import latest_sql, selected_sql, url_param_sql, usable_sql

FINAL = "Final"


def schedule_entries(schedules: DataFrame, body=schemas.SCHEDULE_BODY) -> DataFrame:
    """One row per ``dates[].games[]`` entry, with its listing order
    ``(fetched_at, response_id, date_pos, game_pos)``."""
    doc = R.decode(schedules, body)
    dates = doc.select(
        "response_id", "fetched_at",
        F.posexplode(F.col("doc.dates")).alias("date_pos", "d"),
    )
    return dates.select(
        "response_id", "fetched_at", "date_pos",
        F.posexplode(F.col("d.games")).alias("game_pos", "g"),
    )


def game_ids(schedules: DataFrame) -> DataFrame:
    """Every listed ``gamePk`` of usable pulls, duplicates and unfinished games
    kept: the list of feeds to fetch."""
    entries = schedule_entries(R.usable_responses(schedules))
    return entries.select(F.col("g.gamePk").alias("gamePk")).where(F.col("gamePk").isNotNull())


def final_games(entries: DataFrame) -> DataFrame:
    """Finished entries that have both a game id and a season."""
    g = F.col("g")
    return entries.where(
        (g["status"]["abstractGameState"] == FINAL) & g["gamePk"].isNotNull() & g["season"].isNotNull()
    )


def linescores(schedules: DataFrame) -> DataFrame:
    """One linescore row per finished game of the latest fetch of each pull.

    A game listed more than once keeps its first listing.  A missing value
    is null for that side only."""
    entries = final_games(schedule_entries(R.latest_per_url(schedules)))
    g = F.col("g")
    teams = g["linescore"]["teams"]
    fields = [
        g["season"].alias("season"),
        teams["away"]["team"]["id"].alias("away_id"),
        teams["away"]["team"]["name"].alias("away_name"),
        teams["away"]["goals"].alias("away_goals"),
        teams["away"]["shotsOnGoal"].alias("away_shotsOnGoal"),
        teams["home"]["team"]["id"].alias("home_id"),
        teams["home"]["team"]["name"].alias("home_name"),
        teams["home"]["goals"].alias("home_goals"),
        teams["home"]["shotsOnGoal"].alias("home_shotsOnGoal"),
    ]
    first = (
        entries.groupBy(g["gamePk"].alias("gamePk"))
        .agg(F.min(F.struct("fetched_at", "response_id", "date_pos", "game_pos", *fields)).alias("f"))
    )
    return first.select("gamePk", *[F.col(f"f.{f.name}") for f in schemas.LINESCORES.fields[1:]])


def feed_plays(feeds: DataFrame, keep_response: bool = False) -> DataFrame:
    """One row per ``liveData.plays.allPlays`` element of each feed, in the
    stored plays layout.  Feeds without ``gamePk`` give nothing.  Coordinates
    count only when the object has exactly two keys; participants past the
    fourth are dropped.  Text is copied unchanged."""
    doc = R.decode(feeds, schemas.FEED_BODY)
    extra = ["response_id", "url", "fetched_at"] if keep_response else []
    exploded = doc.where(F.col("doc.gamePk").isNotNull()).select(
        *extra,
        F.col("doc.gamePk").alias("gamePk"),
        F.col("doc.gameData.game.season").alias("season"),
        F.posexplode(F.col("doc.liveData.plays.allPlays")).alias("play_idx", "p"),
    )
    p = F.col("p")
    x, y = S.coordinate_pair(p["coordinates"])
    players = p["players"]
    cols = {
        "gamePk": F.col("gamePk"),
        "play_idx": F.col("play_idx").cast("int"),
        "season": F.col("season"),
        "event": p["result"]["event"],
        "period": p["about"]["period"],
        "periodTime": p["about"]["periodTime"],
        "dateTime": p["about"]["dateTime"],
        "x_coordinate": x,
        "y_coordinate": y,
        "team_id": p["team"]["id"],
        **S.participant_slots(players, len(PLAYER_SLOTS)),
    }
    return exploded.select(*[c.alias(name) for name, c in cols.items()], *extra)


def plays(feeds: DataFrame) -> DataFrame:
    """The stored plays table from landed feeds: latest fetch per URL."""
    return feed_plays(R.latest_per_url(feeds))


def _overflow(doc: str) -> Column:
    """How many participants beyond the fourth each play of a feed lists, where there are any."""
    sizes = F.transform(F.col(f"{doc}.liveData.plays.allPlays"), lambda play: F.size(play["players"]) - len(PLAYER_SLOTS))
    return F.filter(sizes, lambda more: more > 0)


def participant_overflow(feeds: DataFrame) -> DataFrame:
    """Per game, plays listing more than four participants and how many
    participants beyond the fourth a load drops."""
    doc = R.decode(R.latest_per_url(feeds), schemas.FEED_PARTICIPANTS)
    return overflow_per_game(doc.select(F.col("doc.gamePk").alias("gamePk"), _overflow("doc").alias("more")))


def overflow_per_game(feeds: DataFrame) -> DataFrame:
    """``plays, dropped`` of each ``gamePk`` from the lists ``more`` of its feeds."""
    return feeds.where(F.col("gamePk").isNotNull()).select("gamePk", F.explode("more").alias("more")).groupBy("gamePk").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("more").alias("dropped"))


def examined_feeds(feeds: DataFrame) -> DataFrame:
    """What a load must know of each feed before it parses any plays, without the body: why it can't be used
    (``reason``), its game, and how many participants of its plays find no place (``more``)."""
    doc = R.decode(feeds.withColumn("reason", R.rejection_reason()), schemas.FEED_PARTICIPANTS)
    return doc.select("response_id", "url", "status", "fetched_at", "reason", F.col("doc.gamePk").alias("gamePk"), _overflow("doc").alias("more"))


def scheduled_final_games(schedules: DataFrame) -> DataFrame:
    """Finished games of every usable pull (any URL, refetches included),
    with the smallest non-null season among their listings."""
    entries = schedule_entries(R.usable_responses(schedules))
    g = F.col("g")
    finals = entries.where((g["status"]["abstractGameState"] == FINAL) & g["gamePk"].isNotNull())
    return finals.groupBy(g["gamePk"].alias("gamePk")).agg(F.min(g["season"]).alias("season"))


def landed_feed_games(feeds: DataFrame) -> DataFrame:
    """Game ids carried by any usable feed response."""
    return (
        R.usable_responses(feeds)
        .select(F.from_json("body", "gamePk BIGINT").getField("gamePk").alias("gamePk"))
        .where(F.col("gamePk").isNotNull())
        .distinct()
    )


def missing_feeds(schedules: DataFrame, feeds: DataFrame) -> DataFrame:
    """Finished scheduled games with no usable landed feed, to fetch again."""
    return scheduled_final_games(schedules).join(landed_feed_games(feeds), "gamePk", "left_anti")


def restrict_to_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` appears in ``ids``; a key listed several
    times never multiplies rows (semi join), and null never matches."""
    return df.join(ids.select(key), key, "left_semi")


# ---- the same results stated in DuckDB SQL ----------------------------------

# Plays of games listed in linescores, never multiplied.
RESTRICT_PLAYS_TO_SCHEDULE_SQL = """
SELECT * FROM plays WHERE gamePk IN (SELECT gamePk FROM linescores)
"""

_SLOT_SQL = ",\n  ".join(
    [f"TRY_CAST(json_extract(p, '$.players[{n}].player.id') AS BIGINT) AS p{n + 1}_id" for n in range(4)]
    + [f"json_extract_string(p, '$.players[{n}].playerType') AS p{n + 1}_type" for n in range(4)]
    + [f"json_extract_string(p, '$.players[{n}].player.fullName') AS p{n + 1}_name" for n in range(4)]
)

# One row per play of the latest usable fetch of each feed.
LOAD_PLAYS_SQL = f"""
WITH u AS ({latest_sql("feed_docs")}),
g AS (SELECT TRY_CAST(json_extract(body, '$.gamePk') AS BIGINT) AS gamePk,
             json_extract_string(body, '$.gameData.game.season') AS season,
             json_extract(body, '$.liveData.plays.allPlays[*]') AS ps FROM u),
e AS (SELECT gamePk, season, unnest(ps) AS p, unnest(range(len(ps))) AS idx FROM g WHERE gamePk IS NOT NULL),
c AS (SELECT *, json_extract(p, '$.coordinates') AS co,
             coalesce(json_type(json_extract(p, '$.coordinates')) = 'OBJECT'
                      AND len(json_keys(json_extract(p, '$.coordinates'))) = 2, false) AS two FROM e)
SELECT gamePk, idx::INTEGER AS play_idx, season,
  json_extract_string(p, '$.result.event') AS event,
  TRY_CAST(json_extract(p, '$.about.period') AS BIGINT) AS period,
  json_extract_string(p, '$.about.periodTime') AS periodTime,
  json_extract_string(p, '$.about.dateTime') AS dateTime,
  CASE WHEN two THEN TRY_CAST(json_extract(co, '$.x') AS DOUBLE) END AS x_coordinate,
  CASE WHEN two THEN TRY_CAST(json_extract(co, '$.y') AS DOUBLE) END AS y_coordinate,
  TRY_CAST(json_extract(p, '$.team.id') AS BIGINT) AS team_id,
  {_SLOT_SQL}
FROM c
"""

ENTRIES_SQL = """
d AS (SELECT fetched_at, response_id, unnest(json_extract(body, '$.dates[*]')) AS d,
             unnest(range(len(json_extract(body, '$.dates[*]')))) AS di FROM u),
g AS (SELECT fetched_at, response_id, di, unnest(json_extract(d, '$.games[*]')) AS g,
             unnest(range(len(json_extract(d, '$.games[*]')))) AS gi FROM d),
e AS (SELECT *, TRY_CAST(json_extract(g, '$.gamePk') AS BIGINT) AS gamePk,
             json_extract_string(g, '$.season') AS season,
             json_extract_string(g, '$.status.abstractGameState') AS state FROM g)"""

_SIDES_SQL = ", ".join(
    f"TRY_CAST(json_extract(g, '$.linescore.teams.{s}.team.id') AS BIGINT) AS {s}_id, "
    f"json_extract_string(g, '$.linescore.teams.{s}.team.name') AS {s}_name, "
    f"TRY_CAST(json_extract(g, '$.linescore.teams.{s}.goals') AS BIGINT) AS {s}_goals, "
    f"TRY_CAST(json_extract(g, '$.linescore.teams.{s}.shotsOnGoal') AS BIGINT) AS {s}_shotsOnGoal"
    for s in ("away", "home")
)

def linescores_sql(where: str) -> str:
    """SQL for one linescore per finished game of the pulls matching ``where``."""
    return f"""
WITH u AS ({latest_sql("schedule_docs", where)}),{ENTRIES_SQL},
f AS (SELECT *, row_number() OVER (PARTITION BY gamePk ORDER BY fetched_at, response_id, di, gi) AS rn_
      FROM e WHERE state = 'Final' AND gamePk IS NOT NULL AND season IS NOT NULL)
SELECT gamePk, season, {_SIDES_SQL} FROM f WHERE rn_ = 1
"""


# One linescore per finished game of the 20202021 regular-season pulls.
LOAD_LINESCORES_SQL = linescores_sql(selected_sql(2020, 2020))

# Every game id listed by the selected schedule pulls of 20202021-20212022.
SCHEDULE_GAME_IDS_SQL = f"""
WITH u AS ({usable_sql("schedule_docs", selected_sql(2020, 2021))}),{ENTRIES_SQL}
SELECT gamePk FROM e WHERE gamePk IS NOT NULL
"""

# Finished scheduled games without a usable feed.
MISSING_FEEDS_SQL = f"""
WITH u AS ({usable_sql("schedule_docs")}),{ENTRIES_SQL},
s AS (SELECT gamePk, min(season) AS season FROM e WHERE state = 'Final' AND gamePk IS NOT NULL GROUP BY gamePk),
h AS (SELECT DISTINCT TRY_CAST(json_extract(body, '$.gamePk') AS BIGINT) AS gamePk FROM ({usable_sql("feed_docs")}))
SELECT gamePk, season FROM s WHERE gamePk NOT IN (SELECT gamePk FROM h WHERE gamePk IS NOT NULL)
"""

# Plays listing more than four participants, per feed.
PARTICIPANT_OVERFLOW_SQL = f"""
WITH u AS ({latest_sql("feed_docs")}),
g AS (SELECT TRY_CAST(json_extract(body, '$.gamePk') AS BIGINT) AS gamePk,
             json_extract(body, '$.liveData.plays.allPlays[*]') AS ps FROM u),
e AS (SELECT gamePk, json_array_length(json_extract(unnest(ps), '$.players')) AS n FROM g WHERE gamePk IS NOT NULL)
SELECT gamePk, count(*)::BIGINT AS plays, sum(n - 4)::BIGINT AS dropped FROM e WHERE n > 4 GROUP BY gamePk
"""
