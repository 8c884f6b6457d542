"""Team strength ratings (Elo) updated game by game.

Elo is sequential by nature: each game's update needs both teams' ratings
after all earlier games.  The games are range-partitioned in (season,
gamePk) order into chunks of at most ``chunk_games`` rows and written to the
checkpoint folder; the chunks are then applied one after another.  Each step
is one cogrouped pandas task holding one chunk and the current ratings (one
row per team), so no task ever holds all games and every step's input is a
durable file.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rinkframe.operators.dedupe import FIRST_LINESCORE_SQL, first_per_key
from rinkframe.session import new_work_dir

RATINGS = StructType([
    StructField("team_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("games", LongType()),
])


def _apply_chunk(games: pd.DataFrame, ratings: pd.DataFrame, start: float, k: float) -> pd.DataFrame:
    rating = dict(zip(ratings["team_id"].tolist(), ratings["rating"].tolist()))
    played = dict(zip(ratings["team_id"].tolist(), ratings["games"].tolist()))
    games = games.sort_values(["season", "gamePk"], kind="mergesort")
    for away, home, ag, hg in zip(games["away_id"], games["home_id"], games["away_goals"], games["home_goals"]):
        ra, rh = rating.get(away, start), rating.get(home, start)
        expected_home = 1.0 / (1.0 + math.pow(10.0, (ra - rh) / 400.0))
        score_home = 1.0 if hg > ag else (0.5 if hg == ag else 0.0)
        delta = k * (score_home - expected_home)
        rating[home] = rh + delta
        rating[away] = ra - delta
        played[home] = played.get(home, 0) + 1
        played[away] = played.get(away, 0) + 1
    teams = sorted(rating)
    return pd.DataFrame({
        "team_id": pd.array(teams, dtype="int64"),
        "rating": [float(rating[t]) for t in teams],
        "games": pd.array([int(played[t]) for t in teams], dtype="int64"),
    })


def team_elo(linescores: DataFrame, start: float = 1500.0, k: float = 20.0, chunk_games: int = 1_000_000) -> DataFrame:
    """Rating after the last game and games played, per team that played."""
    spark = linescores.sparkSession
    games = first_per_key(linescores, ["gamePk"]).where(
        F.col("away_id").isNotNull() & F.col("home_id").isNotNull()
        & F.col("away_goals").isNotNull() & F.col("home_goals").isNotNull()
    ).select("season", "gamePk", "away_id", "home_id", "away_goals", "home_goals")
    total = games.count()
    chunks = max(1, math.ceil(total / chunk_games))
    folder = new_work_dir(spark, "elo-games")
    (games.repartitionByRange(chunks, "season", "gamePk")
     .withColumn("chunk", F.spark_partition_id())
     .write.partitionBy("chunk").parquet(folder))
    ratings = spark.createDataFrame([], RATINGS)
    present = sorted(r[0] for r in spark.read.parquet(folder).select("chunk").distinct().collect())

    def step(_key, chunk_pdf: pd.DataFrame, ratings_pdf: pd.DataFrame) -> pd.DataFrame:
        return _apply_chunk(chunk_pdf, ratings_pdf, start, k)

    for chunk in present:
        part = spark.read.parquet(folder).where(F.col("chunk") == chunk).withColumn("league", F.lit(0))
        current = ratings.withColumn("league", F.lit(0))
        ratings = (
            part.groupBy("league").cogroup(current.groupBy("league"))
            .applyInPandas(step, RATINGS)
            .checkpoint()
        )
    return ratings


# ---- the same result stated in DuckDB SQL -----------------------------------

_RH = "coalesce(map_extract_value(r.ratings, g.home_id), 1500.0)"
_RA = "coalesce(map_extract_value(r.ratings, g.away_id), 1500.0)"
_EXPECTED_HOME = f"(1.0 / (1.0 + pow(10.0, ({_RA} - {_RH}) / 400.0)))"
_SCORE_HOME = "(CASE WHEN g.home_goals > g.away_goals THEN 1.0 WHEN g.home_goals = g.away_goals THEN 0.5 ELSE 0.0 END)"
_DELTA = f"(20.0 * ({_SCORE_HOME} - {_EXPECTED_HOME}))"
_PLAYED_HOME = "map_concat(r.played, MAP {g.home_id: coalesce(map_extract_value(r.played, g.home_id), 0) + 1})"

# Ratings after the last game, walking games in (season, gamePk) order with
# the ratings as a map carried from game to game.
TEAM_ELO_SQL = f"""
WITH RECURSIVE l AS ({FIRST_LINESCORE_SQL}),
g AS (SELECT row_number() OVER (ORDER BY season, gamePk) AS i, away_id, home_id, away_goals, home_goals
      FROM l WHERE away_id IS NOT NULL AND home_id IS NOT NULL AND away_goals IS NOT NULL AND home_goals IS NOT NULL),
r(i, ratings, played) AS (
  SELECT 0::BIGINT, MAP {{}}::MAP(BIGINT, DOUBLE), MAP {{}}::MAP(BIGINT, BIGINT)
  UNION ALL
  SELECT g.i,
    map_concat(map_concat(r.ratings, MAP {{g.home_id: {_RH} + {_DELTA}}}), MAP {{g.away_id: {_RA} - {_DELTA}}}),
    map_concat({_PLAYED_HOME}, MAP {{g.away_id: coalesce(map_extract_value({_PLAYED_HOME}, g.away_id), 0) + 1}})
  FROM r JOIN g ON g.i = r.i + 1),
last AS (SELECT * FROM r ORDER BY i DESC LIMIT 1),
t AS (SELECT unnest(map_keys(ratings)) AS team_id, unnest(map_values(ratings)) AS rating FROM last),
c AS (SELECT unnest(map_keys(played)) AS team_id, unnest(map_values(played)) AS games FROM last)
SELECT t.team_id, t.rating, c.games::BIGINT AS games FROM t JOIN c USING (team_id)
"""
