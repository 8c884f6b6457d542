"""The gathering run: landed responses -> the six stored tables, in one job,
and the manifest of API requests a run needs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.operators import games as G
from rinkframe.operators import players as P
from rinkframe.operators.graph import materialize
from rinkframe.operators.report import season_range
from rinkframe.session import new_work_dir
from rinkframe.sources import files
from rinkframe.sources import responses as R
from rinkframe.sources.responses import selected_sql, usable_sql
from rinkframe.operators.games import LOAD_LINESCORES_SQL, LOAD_PLAYS_SQL

log = logging.getLogger(__name__)

TABLES = ("linescores", "plays", "goal_stats", "season_stats", "rankings", "player_seasons")


def quarantine(sources: dict[str, DataFrame]) -> DataFrame:
    """Every unusable response of every source, with its reason."""
    out = None
    for name, df in sources.items():
        part = R.rejected_responses(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def write_plays(spark: SparkSession, feed_docs: DataFrame, path: str, games: DataFrame | None = None) -> DataFrame:
    """Write the plays of landed feeds to ``path``, those of ``games`` only if given, and return the unusable responses.

    Bodies are long, so they are read twice at most: once to examine them, which leaves a narrow table, and once to
    parse the plays of the feeds that were chosen from it.  Feeds of other games are never parsed.  Participants
    that the stored layout has no place for are counted and reported."""
    examined = materialize(G.examined_feeds(feed_docs), f"{new_work_dir(spark, 'examined-feeds')}/feeds")
    usable = examined.where("reason IS NULL")
    chosen = usable.join(R.latest_ids(usable), "response_id", "left_semi")
    if games is not None:
        chosen = G.restrict_to_ids(chosen, games, "gamePk")
    files.write_table(G.feed_plays(feed_docs.join(chosen.select("response_id"), "response_id", "left_semi")), path)
    over, dropped = G.overflow_per_game(chosen).agg(F.sum("plays"), F.sum("dropped")).first()
    if over:
        log.warning("%s plays list more than four participants; %s participants dropped", over, dropped)
    return R.rejected(examined, "feed_docs")


def load_plays(spark: SparkSession, feed_docs: DataFrame, out_root: str) -> DataFrame:
    """Landed feeds -> the plays table under ``out_root/plays`` (refusing to
    replace it) and their unusable responses under ``out_root/quarantine``."""
    path = f"{out_root.rstrip('/')}/plays"
    files.write_table(write_plays(spark, feed_docs, path), f"{out_root.rstrip('/')}/quarantine")
    return spark.read.schema(schemas.PLAYS).parquet(path)


def gather_season_range(
    spark: SparkSession,
    schedule_docs: DataFrame,
    roster_docs: DataFrame,
    feed_docs: DataFrame,
    stat_docs: DataFrame,
    people_docs: DataFrame,
    out_root: str,
    season_start: str,
    season_end: str,
    regular_only: bool = True,
) -> DataFrame:
    """Write the six tables under ``out_root`` and the rejected responses
    under ``out_root/quarantine``; refuse to start when any table exists.

    Plays keep only games of the written linescores, and the statistics
    tables only rostered players (semi joins: never multiplying rows).
    Returns one (table, rows) row per written table."""
    paths = {t: f"{out_root.rstrip('/')}/{t}" for t in TABLES}
    existing = [t for t, p in paths.items() if files.path_exists(spark, p)]
    if existing:
        raise FileExistsError(f"output tables already exist: {', '.join(existing)}")

    chosen = R.select_by_url(schedule_docs, season_start, season_end, regular_only, None)
    linescores = G.linescores(chosen)
    files.write_table(linescores, paths["linescores"])
    stored_games = spark.read.parquet(paths["linescores"]).select("gamePk")

    rejected_feeds = write_plays(spark, feed_docs, paths["plays"], stored_games)

    players = P.roster_player_ids(roster_docs, season_start, season_end)
    for name, rows in (
        ("goal_stats", P.goal_stats(stat_docs)),
        ("season_stats", P.season_stats(stat_docs)),
        ("rankings", P.rankings(stat_docs)),
    ):
        files.write_table(G.restrict_to_ids(rows, players, "p_id"), paths[name])
    files.write_table(P.player_seasons(people_docs), paths["player_seasons"])
    files.write_table(
        quarantine({"schedule_docs": schedule_docs, "roster_docs": roster_docs, "stat_docs": stat_docs,
                    "people_docs": people_docs}).unionByName(rejected_feeds),
        f"{out_root.rstrip('/')}/quarantine",
    )
    counts = [(t, spark.read.parquet(paths[t]).count()) for t in TABLES]
    return spark.createDataFrame(counts, "table string, rows bigint")


def request_manifest(
    spark: SparkSession,
    schedule_docs: DataFrame,
    roster_docs: DataFrame,
    base_url: str,
    season_start: str,
    season_end: str,
    regular_only: bool = True,
    team_id: int | None = None,
) -> DataFrame:
    """Distinct (kind, url) of every request a load of the seasons needs.

    Game and player ids come from landed schedules and rosters; the season
    list is a parameter-sized literal, expanded per row with ``explode``."""
    seasons = season_range(season_start, season_end)
    season_arr = F.array(*[F.lit(s) for s in seasons]) if seasons else F.array().cast("array<string>")
    gt = "&gameType=R" if regular_only else ""
    team = f"&teamId={team_id}" if team_id is not None else ""
    b = base_url
    per_season = spark.range(1).select(F.explode(season_arr).alias("S"))
    fixed = per_season.select(F.inline(F.array(
        F.struct(F.lit("schedule").alias("kind"), F.concat(F.lit(f"{b}api/v1/schedule/?season="), "S", F.lit(gt + team)).alias("url")),
        F.struct(F.lit("roster").alias("kind"), F.concat(F.lit(f"{b}api/v1/teams?expand=team.roster&season="), "S").alias("url")),
        F.struct(F.lit("linescore").alias("kind"), F.concat(F.lit(f"{b}api/v1/schedule/?expand=schedule.linescore&season="), "S", F.lit(gt)).alias("url")),
    )))
    chosen = R.select_by_url(schedule_docs, season_start, season_end, regular_only, team_id)
    feeds = G.game_ids(chosen).select(
        F.lit("feed").alias("kind"),
        F.concat(F.lit(f"{b}api/v1/game/"), F.col("gamePk").cast("string"), F.lit("/feed/live")).alias("url"),
    )
    players = P.roster_player_ids(roster_docs, season_start, season_end)
    pid = F.col("p_id").cast("string")
    per_player = players.select(F.inline(F.array(
        F.struct(F.lit("person").alias("kind"), F.concat(F.lit(f"{b}api/v1/people/"), pid).alias("url")),
        F.struct(F.lit("career").alias("kind"), F.concat(F.lit(f"{b}api/v1/people/"), pid, F.lit("/stats?stats=yearByYear")).alias("url")),
    )))
    stat_urls = players.select("p_id", F.explode(season_arr).alias("S")).select(F.inline(F.array(
        F.struct(F.lit("goal_stats").alias("kind"), F.concat(F.lit(f"{b}api/v1/people/"), pid, F.lit("/stats?stats=goalsByGameSituation&season="), "S", F.lit(gt)).alias("url")),
        F.struct(F.lit("season_stats").alias("kind"), F.concat(F.lit(f"{b}api/v1/people/"), pid, F.lit("/stats?stats=statsSingleSeason&season="), "S", F.lit(gt)).alias("url")),
        F.struct(F.lit("rankings").alias("kind"), F.concat(F.lit(f"{b}api/v1/people/"), pid, F.lit("/stats?stats=regularSeasonStatRankings&season="), "S").alias("url")),
    )))
    return fixed.unionByName(feeds).unionByName(per_player).unionByName(stat_urls).distinct()




# Every request a load of 20202021 (regular season) needs, in DuckDB SQL.
REQUEST_MANIFEST_SQL = f"""
WITH S AS (SELECT CAST(y AS VARCHAR) || CAST(y + 1 AS VARCHAR) AS S FROM range(2020, 2021) r(y)),
u AS ({usable_sql("schedule_docs", selected_sql(2020, 2020))}),
d AS (SELECT unnest(json_extract(body, '$.dates[*]')) AS d FROM u),
g AS (SELECT TRY_CAST(json_extract(unnest(json_extract(d, '$.games[*]')), '$.gamePk') AS BIGINT) AS gamePk FROM d),
p AS ({P.ROSTER_PLAYER_IDS_SQL}),
B AS (SELECT 'https://api.rinkdata.test/' AS B)
SELECT DISTINCT kind, url FROM (
  SELECT 'schedule' AS kind, B || 'api/v1/schedule/?season=' || S || '&gameType=R' AS url FROM S, B
  UNION ALL SELECT 'roster', B || 'api/v1/teams?expand=team.roster&season=' || S FROM S, B
  UNION ALL SELECT 'linescore', B || 'api/v1/schedule/?expand=schedule.linescore&season=' || S || '&gameType=R' FROM S, B
  UNION ALL SELECT 'feed', B || 'api/v1/game/' || CAST(gamePk AS VARCHAR) || '/feed/live' FROM g, B WHERE gamePk IS NOT NULL
  UNION ALL SELECT 'person', B || 'api/v1/people/' || CAST(p_id AS VARCHAR) FROM p, B
  UNION ALL SELECT 'career', B || 'api/v1/people/' || CAST(p_id AS VARCHAR) || '/stats?stats=yearByYear' FROM p, B
  UNION ALL SELECT 'goal_stats', B || 'api/v1/people/' || CAST(p_id AS VARCHAR) || '/stats?stats=goalsByGameSituation&season=' || S || '&gameType=R' FROM p, S, B
  UNION ALL SELECT 'season_stats', B || 'api/v1/people/' || CAST(p_id AS VARCHAR) || '/stats?stats=statsSingleSeason&season=' || S || '&gameType=R' FROM p, S, B
  UNION ALL SELECT 'rankings', B || 'api/v1/people/' || CAST(p_id AS VARCHAR) || '/stats?stats=regularSeasonStatRankings&season=' || S FROM p, S, B)
"""


# Row counts of the six tables a 20202021 gathering run writes.
GATHER_SEASON_RANGE_SQL = f"""
WITH l AS ({LOAD_LINESCORES_SQL}),
ids AS ({P.ROSTER_PLAYER_IDS_SQL})
SELECT 'linescores' AS "table", (SELECT count(*) FROM l)::BIGINT AS rows
UNION ALL SELECT 'plays', (SELECT count(*) FROM ({LOAD_PLAYS_SQL}) p WHERE p.gamePk IN (SELECT gamePk FROM l))::BIGINT
UNION ALL SELECT 'goal_stats', (SELECT count(*) FROM ({P.LOAD_GOAL_STATS_SQL}) g WHERE g.p_id IN (SELECT p_id FROM ids))::BIGINT
UNION ALL SELECT 'season_stats', (SELECT count(*) FROM ({P.LOAD_SEASON_STATS_SQL}) g WHERE g.p_id IN (SELECT p_id FROM ids))::BIGINT
UNION ALL SELECT 'rankings', (SELECT count(*) FROM ({P.LOAD_RANKINGS_SQL}) g WHERE g.p_id IN (SELECT p_id FROM ids))::BIGINT
UNION ALL SELECT 'player_seasons', (SELECT count(*) FROM ({P.LOAD_PLAYER_SEASONS_SQL}))::BIGINT
"""
