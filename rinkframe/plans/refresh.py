"""The recurring update: all six stored tables from newly landed responses, as one change.

Plays and linescores get the rows of games that aren't stored yet, as new files beside the old ones.
The statistics tables and the stints have every delivered key replaced; a table is only
rewritten if a delivered row differs from the stored ones.  See ``sources.snapshots`` for
how the tables change together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.operators import games as G
from rinkframe.operators import players as P
from rinkframe.plans import incremental as INC
from rinkframe.plans.gather import quarantine
from rinkframe.sources import snapshots
from rinkframe.sources.snapshots import Snapshot


def _new_games(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    return candidates.join(stored.select("gamePk").distinct(), "gamePk", "left_anti").select(*stored.columns)


def _differ(a: DataFrame, b: DataFrame) -> bool:
    """Whether a row occurs more often in one table than in the other."""
    counted = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    return not counted.groupBy(*a.columns).agg(F.sum("_side").alias("_more")).where("_more <> 0").isEmpty()


def _replaced(stored: DataFrame, delivered: DataFrame, keys: DataFrame) -> DataFrame | None:
    """Stored rows with those of ``keys`` replaced by the delivered ones, or None if that changes nothing."""
    names = keys.columns
    if not _differ(stored.join(keys, names, "left_semi").select(*stored.columns), delivered.select(*stored.columns)):
        return None
    return stored.join(keys, names, "left_anti").select(*stored.columns).unionByName(delivered.select(*stored.columns))


def refresh_tables(spark: SparkSession, store: str, first: Snapshot, responses: dict[str, DataFrame]) -> Snapshot:
    """Bring the tables of ``store`` up to date from landed responses and return the new snapshot.

    ``first`` names the paths of the six tables as long as the store has no snapshot.  Unusable
    responses are set aside with the reason as the table ``quarantine`` of the same snapshot.  If nothing has changed, no
    snapshot is added."""
    before = snapshots.current_snapshot(spark, store)
    current = before or first
    after = {table: sorted(current[table]) for table in schemas.STORED_TABLES}
    schedules = responses["schedule_docs"].where(INC.regular_season_pulls())
    appended = {"plays": G.plays(responses["feed_docs"]), "linescores": G.linescores(schedules)}
    for table, candidates in appended.items():
        schema = schemas.STORED_TABLES[table]
        path = snapshots.write_part(_new_games(snapshots.read_snapshot(spark, current, table, schema), candidates), store, table)
        if not spark.read.schema(schema).parquet(path).isEmpty():
            after[table] = sorted([*after[table], path])

    stat_docs, people_docs = responses["stat_docs"], responses["people_docs"]
    loads: dict[str, tuple[Callable[[DataFrame], DataFrame], DataFrame]] = {
        "season_stats": (P.season_stats, stat_docs), "goal_stats": (P.goal_stats, stat_docs),
        "rankings": (P.rankings, stat_docs), "player_seasons": (P.player_seasons, people_docs),
    }
    for table, (load, docs) in loads.items():
        schema = schemas.STORED_TABLES[table]
        # Written once: the rows are compared, and may then be stored.
        delivered = spark.read.schema(schema).parquet(snapshots.write_part(load(docs).select(*schema.names), store, f"delivered-{table}"))
        keys = P.career_players(docs) if table == "player_seasons" else delivered.select("p_id", "season").distinct()
        merged = _replaced(snapshots.read_snapshot(spark, current, table, schema), delivered, keys)
        if merged is not None:
            after[table] = [snapshots.write_part(merged, store, table)]

    rejected = quarantine(responses)
    known = (before or {}).get("quarantine")
    if known is None or _differ(spark.read.schema(rejected.schema).parquet(*known), rejected):
        known = [snapshots.write_part(rejected, store, "quarantine")]
    after["quarantine"] = known
    if after != before:
        snapshots.commit_snapshot(spark, store, after, before)
    return after


def rows_by_season(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """``table, season, rows`` of the six tables; each scan reads one column."""
    counts = None
    for table, schema in schemas.STORED_TABLES.items():
        own = snapshots.read_snapshot(spark, snapshot, table, schema).groupBy("season").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table"), "season", "rows")
        counts = own if counts is None else counts.unionByName(own)
    return counts


# Rows by season of all six tables after an update, in DuckDB SQL.
REFRESH_ALL_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS "table", season, count(*) AS rows FROM ({sql}) GROUP BY season""" for table, sql in {
        "plays": INC.APPEND_NEW_SEASON_PLAYS_SQL, "linescores": INC.APPEND_LINESCORES_SQL, "season_stats": INC.UPSERT_SEASON_STATS_SQL,
        "goal_stats": INC.UPSERT_GOAL_STATS_SQL, "rankings": INC.UPSERT_RANKINGS_SQL, "player_seasons": INC.REFRESH_PLAYER_SEASONS_SQL,
    }.items())
