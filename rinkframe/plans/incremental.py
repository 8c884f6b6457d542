"""Incremental maintenance of the stored tables.

* Appends (plays, linescores) only add rows for games not yet stored.  The
  stored table is a base location plus a folder of committed parts; each
  run writes its new games as one part and commits it with a single rename,
  so a run adds all of its games or none, and a rerun finds them stored.
* Upserts (statistics, stints) replace every stored row of each delivered
  key and keep the rest unchanged.  Each run starts from the table's current
  version and writes the next one, so reruns give the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from rinkframe import schemas
from rinkframe.operators import games as G
from rinkframe.operators import players as P
from rinkframe.sources import files
from rinkframe.sources import responses as R
from rinkframe.operators.games import LOAD_PLAYS_SQL, linescores_sql
from rinkframe.operators.players import (
    LOAD_GOAL_STATS_SQL,
    LOAD_PLAYER_SEASONS_SQL,
    LOAD_RANKINGS_SQL,
    LOAD_SEASON_STATS_SQL,
)
from rinkframe.sources.responses import latest_sql, url_param_sql


def read_appendable(spark: SparkSession, base_paths: list[str], parts_dir: str, schema) -> DataFrame:
    """The stored rows: the base files plus every committed part."""
    paths = list(base_paths) + files.committed_parts(spark, parts_dir)
    return spark.read.schema(schema).parquet(*paths)


def append_new_games(
    spark: SparkSession,
    base_paths: list[str],
    parts_dir: str,
    candidates: DataFrame,
    schema,
) -> DataFrame:
    """Add the candidate rows of games not yet stored, as one committed part.

    Returns the whole table after the run."""
    stored = read_appendable(spark, base_paths, parts_dir, schema)
    new = candidates.join(stored.select("gamePk").distinct(), "gamePk", "left_anti")
    new = new.select(*[f.name for f in schema.fields])
    # The new rows are materialised once; an empty run commits nothing.
    staged_dir = f"{parts_dir.rstrip('/')}/_check-{uuid.uuid4().hex}"
    new.write.mode("errorifexists").parquet(staged_dir)
    staged = spark.read.schema(schema).parquet(staged_dir)
    if staged.limit(1).count() > 0:
        files.rename(spark, staged_dir, staged_dir.replace("/_check-", "/part-"))
    return read_appendable(spark, base_paths, parts_dir, schema)


def append_new_season_plays(spark, base_paths, parts_dir, feed_docs: DataFrame) -> DataFrame:
    """Stored plays plus the plays of newly landed feeds of unstored games."""
    return append_new_games(spark, base_paths, parts_dir, G.plays(feed_docs), schemas.PLAYS)


def regular_season_pulls() -> Column:
    """Schedule pulls of the regular season, any year, without a team filter."""
    return (R.url_param("gameType") == "R") & R.url_param("teamId").isNull()


def append_linescores(spark, base_paths, parts_dir, schedule_docs: DataFrame,
                      regular_only: bool = True) -> DataFrame:
    """Stored linescores plus finished regular-season games not yet stored
    (pulls with ``gameType=R`` and no team filter, any season)."""
    chosen = schedule_docs.where(regular_season_pulls() if regular_only else R.url_param("teamId").isNull())
    return append_new_games(spark, base_paths, parts_dir, G.linescores(chosen), schemas.LINESCORES)


def replace_delivered(stored: DataFrame, delivered: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key was not delivered (repeats kept) plus the
    delivered rows."""
    kept = stored.join(delivered.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(delivered.select(*stored.columns))


def upsert_season_stats(stored: DataFrame, stat_docs: DataFrame) -> DataFrame:
    return replace_delivered(stored, P.season_stats(stat_docs), ["p_id", "season"])


def upsert_goal_stats(stored: DataFrame, stat_docs: DataFrame) -> DataFrame:
    return replace_delivered(stored, P.goal_stats(stat_docs), ["p_id", "season"])


def upsert_rankings(stored: DataFrame, stat_docs: DataFrame) -> DataFrame:
    return replace_delivered(stored, P.rankings(stat_docs), ["p_id", "season"])


def refresh_player_seasons(stored: DataFrame, people_docs: DataFrame) -> DataFrame:
    """Replace every stint of each re-delivered player by the stints of the
    newest career documents."""
    delivered = P.career_players(people_docs)
    kept = stored.join(delivered, "p_id", "left_anti")
    return kept.unionByName(P.player_seasons(people_docs).select(*stored.columns))


def store_merged(spark: SparkSession, first: DataFrame, delivered: DataFrame, merge, table_dir: str) -> DataFrame:
    """Merge delivered responses into the table's current version under ``table_dir``
    (``first`` as long as there is none) and make the result the current version."""
    current = files.current_version(spark, table_dir)
    stored = first if current is None else spark.read.schema(first.schema).parquet(current)
    path = files.commit_version(spark, merge(stored, delivered), table_dir)
    return spark.read.schema(first.schema).parquet(path)


# ---- the same results stated in DuckDB SQL ----------------------------------

# Stored plays plus the plays of landed feeds of games not yet stored.
APPEND_NEW_SEASON_PLAYS_SQL = f"""
SELECT * FROM plays
UNION ALL
SELECT * FROM ({LOAD_PLAYS_SQL}) n WHERE NOT EXISTS (SELECT 1 FROM plays s WHERE s.gamePk = n.gamePk)
"""

# Stored linescores plus finished regular-season games not yet stored.
APPEND_LINESCORES_SQL = f"""
SELECT * FROM linescores
UNION ALL
SELECT * FROM ({linescores_sql(f"coalesce({url_param_sql('gameType')} = 'R', false) AND {url_param_sql('teamId')} IS NULL")}) n
WHERE NOT EXISTS (SELECT 1 FROM linescores s WHERE s.gamePk = n.gamePk)
"""


def _replace_delivered_sql(table: str, delivered: str) -> str:
    return f"""
WITH d AS ({delivered})
SELECT * FROM {table} s WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.p_id = s.p_id AND d.season = s.season)
UNION ALL SELECT * FROM d
"""


# season_stats with every delivered player-season replaced.
UPSERT_SEASON_STATS_SQL = _replace_delivered_sql("season_stats", LOAD_SEASON_STATS_SQL)

# goal_stats with every delivered player-season replaced.
UPSERT_GOAL_STATS_SQL = _replace_delivered_sql("goal_stats", LOAD_GOAL_STATS_SQL)

# rankings with every delivered player-season replaced.
UPSERT_RANKINGS_SQL = _replace_delivered_sql("rankings", LOAD_RANKINGS_SQL)

# player_seasons with every re-delivered player's stints replaced.
REFRESH_PLAYER_SEASONS_SQL = f"""
WITH u AS ({latest_sql("people_docs")}),
k AS (SELECT *, TRY_CAST(regexp_extract(url, 'people/([0-9]+)', 1) AS BIGINT) AS key FROM u
      WHERE regexp_matches(url, 'people/[0-9]+')),
delivered AS (
  SELECT DISTINCT TRY_CAST(json_extract(p.body, '$.people[0].id') AS BIGINT) AS p_id
  FROM k p JOIN k c ON p.key = c.key
  WHERE regexp_matches(p.url, 'people/[0-9]+$') AND contains(c.url, 'stats=yearByYear'))
SELECT * FROM player_seasons s WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.p_id = s.p_id)
UNION ALL SELECT * FROM ({LOAD_PLAYER_SEASONS_SQL})
"""
