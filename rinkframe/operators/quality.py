"""Data-quality checks: reconciliations between tables, repeated keys,
name variants, stint numbering and missing statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.functions import scalars as S
from rinkframe.functions import text as T
from rinkframe.operators.dedupe import DEDUPE_PLAYS_SQL, FIRST_LINESCORE_SQL, FIRST_SEASON_STATS_SQL, dedupe_plays, first_per_key
from rinkframe.operators.shots import attempts
from rinkframe.operators.stats import GAME_PERIODS, slot_ids


def plays_vs_linescores(plays: DataFrame, linescores: DataFrame) -> DataFrame:
    """Each game side's goals and shots on goal, stored against counted."""
    ls = first_per_key(linescores, ["gamePk"])
    counted = (
        dedupe_plays(plays, cluster_by_game=True, upto="team_id")
        .where(F.col("period").isin(*GAME_PERIODS) & F.col("team_id").isNotNull())
        .groupBy("gamePk", "team_id")
        .agg(
            F.count_if(F.col("event") == "Goal").alias("play_goals"),
            F.count_if(F.col("event").isin("Goal", "Shot")).alias("play_shots"),
        )
    )
    games = plays.select("gamePk").distinct()
    sides = ls.join(games, "gamePk", "left_semi").select(
        "gamePk",
        F.inline(F.array(
            F.struct(F.lit("away").alias("side"), F.col("away_id").alias("team_id"),
                     F.col("away_goals").alias("ls_goals"), F.col("away_shotsOnGoal").alias("ls_shots")),
            F.struct(F.lit("home").alias("side"), F.col("home_id").alias("team_id"),
                     F.col("home_goals").alias("ls_goals"), F.col("home_shotsOnGoal").alias("ls_shots")),
        )),
    )
    out = sides.join(counted, ["gamePk", "team_id"], "left")
    pg, ps = F.coalesce("play_goals", F.lit(0)), F.coalesce("play_shots", F.lit(0))
    return out.select(
        "gamePk", "side", "team_id", "ls_goals", pg.alias("play_goals"), "ls_shots", ps.alias("play_shots"),
        (F.col("ls_goals") == pg).alias("goals_match"),
        (F.col("ls_shots") == ps).alias("shots_match"),
    )


def plays_vs_season_stats(plays: DataFrame, season_stats: DataFrame) -> DataFrame:
    """Each player-season's stored goals, assists and shots against plays."""
    stats = first_per_key(season_stats, ["p_id", "season"]).select("p_id", "season", "goals", "assists", "shots")
    p = dedupe_plays(plays, upto="p3_type").where(F.col("period").isin(*GAME_PERIODS))
    goal = S.null_safe_eq("event", "Goal")
    scorer = goal & S.null_safe_eq("p1_type", "Scorer") & F.col("p1_id").isNotNull()
    shot = scorer | (S.null_safe_eq("event", "Shot") & S.null_safe_eq("p1_type", "Shooter") & F.col("p1_id").isNotNull())
    credits = p.select(
        "season",
        F.inline(F.concat(
            F.array(F.struct(
                F.col("p1_id").alias("p_id"),
                F.when(scorer, 1).otherwise(0).alias("g"),
                F.lit(0).alias("a"),
                F.when(shot, 1).otherwise(0).alias("s"),
            )),
            F.transform(
                F.when(goal, slot_ids("Assist", (2, 3))).otherwise(F.array().cast("array<bigint>")),
                lambda i: F.struct(i.alias("p_id"), F.lit(0).alias("g"), F.lit(1).alias("a"), F.lit(0).alias("s")),
            ),
        )),
    ).where(F.col("p_id").isNotNull() & ((F.col("g") + F.col("a") + F.col("s")) > 0))
    counted = credits.groupBy("p_id", "season").agg(
        F.sum("g").cast("long").alias("play_goals"),
        F.sum("a").cast("long").alias("play_assists"),
        F.sum("s").cast("long").alias("play_shots"),
    )
    out = stats.join(counted, ["p_id", "season"], "left")
    zero = F.lit(0).cast("long")
    pg, pa, ps = (F.coalesce(c, zero) for c in ("play_goals", "play_assists", "play_shots"))
    match = F.coalesce((F.col("goals") == pg) & (F.col("assists") == pa) & (F.col("shots") == ps), F.lit(False))
    return out.select(
        "p_id", "season", "goals", pg.alias("play_goals"), "assists", pa.alias("play_assists"),
        "shots", ps.alias("play_shots"), match.alias("all_match"),
    )


def penalty_minutes_check(season_stats: DataFrame, plays: DataFrame, penalties: DataFrame) -> DataFrame:
    """Each player-season's stored penalty minutes against the lengths of the
    penalties they took in plays.  A penalty stored twice has one length, the
    largest; one without a stored length counts as ``unknown`` and adds nothing."""
    stats = first_per_key(season_stats, ["p_id", "season"], upto="pim").select("p_id", "season", "pim")
    taken = dedupe_plays(plays, upto="p1_type").where(
        F.col("period").isin(*GAME_PERIODS) & S.null_safe_eq("event", "Penalty")
        & S.null_safe_eq("p1_type", "PenaltyOn") & F.col("p1_id").isNotNull()
    ).select("gamePk", "play_idx", F.col("p1_id").alias("p_id"), "season")
    lengths = penalties.groupBy("gamePk", "play_idx").agg(F.max("penaltyMinutes").alias("minutes"))
    counted = taken.join(lengths, ["gamePk", "play_idx"], "left").groupBy("p_id", "season").agg(
        F.count(F.lit(1)).alias("penalties"), F.sum("minutes").alias("play_pim"), F.count_if(F.col("minutes").isNull()).alias("unknown"))
    zero = F.lit(0).cast("long")
    found = stats.join(counted, ["p_id", "season"], "left").select(
        "p_id", "season", "pim", *[F.coalesce(c, zero).alias(c) for c in ("penalties", "play_pim", "unknown")])
    return found.withColumn("pim_match", F.coalesce(F.col("pim") == F.col("play_pim"), F.lit(False)))


def season_stats_conflicts(season_stats: DataFrame) -> DataFrame:
    """Player-seasons stored more than once, and whether the copies differ
    (rows are equal when every column is equal or both null)."""
    others = [c for c in season_stats.columns if c not in ("p_id", "season")]
    agg = season_stats.groupBy("p_id", "season").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*others)).alias("versions"),
    )
    return agg.where(F.col("copies") >= 2).withColumn("conflicting", F.col("versions") > 1)


def name_occurrences(plays: DataFrame) -> DataFrame:
    """All (id, name) pairs of the four participant slots, repeats included."""
    pairs = F.array(*[F.struct(F.col(f"p{n}_id").alias("p_id"), F.col(f"p{n}_name").alias("name"))
                      for n in (1, 2, 3, 4)])
    return plays.select(F.inline(pairs)).where(F.col("p_id").isNotNull() & F.col("name").isNotNull())


def player_name_variants(plays: DataFrame) -> DataFrame:
    """Per player: distinct spellings, distinct canonical forms, usual name.

    Occurrences are counted per (id, name) first (partial aggregation), so
    the Unicode folding runs once per distinct spelling."""
    spelled = name_occurrences(plays).groupBy("p_id", "name").agg(F.count(F.lit(1)).alias("n"))
    spelled = spelled.withColumn("form", T.canonical_name_udf("name"))
    return spelled.groupBy("p_id").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.count_distinct("form").alias("forms"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), "name")).getField("name").alias("usual_name"),
    )


def players_missing_stats(plays: DataFrame, season_stats: DataFrame) -> DataFrame:
    counted = attempts(dedupe_plays(plays, upto="p1_type")).groupBy("p_id", "season").agg(F.count(F.lit(1)).alias("attempts"))
    return counted.join(season_stats.select("p_id", "season"), ["p_id", "season"], "left_anti")


def stint_number_check(player_seasons: DataFrame) -> DataFrame:
    """Stint numbers of each player-season must be exactly 0, 1, ..., top."""
    agg = player_seasons.groupBy("p_id", "season").agg(
        F.count(F.lit(1)).alias("stints"),
        F.max("team_num_this_season").alias("top"),
        F.min("team_num_this_season").alias("_low"),
        F.count_distinct("team_num_this_season").alias("_distinct"),
    )
    ok = (F.col("_low") == 0) & (F.col("_distinct") == F.col("top") + 1)
    return agg.select("p_id", "season", "stints", "top", F.coalesce(ok, F.lit(False)).alias("ok"))


def hits_vs_season_stats(plays: DataFrame, season_stats: DataFrame) -> DataFrame:
    """Each player-season's stored hits against the hits counted from plays
    (deduplicated plays of periods 1-4 whose event is ``Hit`` and whose p1 is
    the player as ``Hitter``).  A missing count is 0; a null stored value
    never matches."""
    stats = first_per_key(season_stats, ["p_id", "season"]).select("p_id", "season", "hits")
    counted = (
        dedupe_plays(plays, upto="p1_type")
        .where(F.col("period").isin(*GAME_PERIODS) & S.null_safe_eq("event", "Hit")
               & S.null_safe_eq("p1_type", "Hitter") & F.col("p1_id").isNotNull())
        .groupBy(F.col("p1_id").alias("p_id"), "season")
        .agg(F.count(F.lit(1)).alias("play_hits"))
    )
    ph = F.coalesce("play_hits", F.lit(0).cast("long"))
    return stats.join(counted, ["p_id", "season"], "left").select(
        "p_id", "season", "hits", ph.alias("play_hits"),
        F.coalesce(F.col("hits") == ph, F.lit(False)).alias("hits_match"),
    )


# ---- the same results stated in DuckDB SQL ----------------------------------

# Each game side's stored goals and shots against those counted from plays.
PLAYS_VS_LINESCORES_SQL = f"""
WITH l AS ({FIRST_LINESCORE_SQL}),
d AS ({DEDUPE_PLAYS_SQL}),
c AS (SELECT gamePk, team_id, count(*) FILTER (WHERE event = 'Goal') AS play_goals,
             count(*) FILTER (WHERE event IN ('Goal', 'Shot')) AS play_shots
      FROM d WHERE period IN (1, 2, 3, 4) AND team_id IS NOT NULL GROUP BY gamePk, team_id),
s AS (SELECT gamePk, 'away' AS side, away_id AS team_id, away_goals AS ls_goals, away_shotsOnGoal AS ls_shots FROM l
      UNION ALL SELECT gamePk, 'home', home_id, home_goals, home_shotsOnGoal FROM l)
SELECT s.gamePk, side, s.team_id, ls_goals, coalesce(play_goals, 0)::BIGINT AS play_goals,
       ls_shots, coalesce(play_shots, 0)::BIGINT AS play_shots,
       ls_goals = coalesce(play_goals, 0) AS goals_match, ls_shots = coalesce(play_shots, 0) AS shots_match
FROM s LEFT JOIN c ON s.gamePk = c.gamePk AND s.team_id = c.team_id
WHERE s.gamePk IN (SELECT gamePk FROM plays)
"""

# Each player-season's stored goals, assists and shots against plays.
PLAYS_VS_SEASON_STATS_SQL = f"""
WITH s AS ({FIRST_SEASON_STATS_SQL}),
d AS (SELECT * FROM ({DEDUPE_PLAYS_SQL}) WHERE period IN (1, 2, 3, 4)),
g AS (SELECT p1_id AS p_id, season, count(*) AS n FROM d
      WHERE event = 'Goal' AND p1_type = 'Scorer' AND p1_id IS NOT NULL GROUP BY ALL),
a AS (SELECT p_id, season, count(*) AS n FROM (
        SELECT DISTINCT gamePk, play_idx, season, p_id FROM (
          SELECT gamePk, play_idx, season, p2_id AS p_id FROM d WHERE event = 'Goal' AND p2_type = 'Assist'
          UNION ALL SELECT gamePk, play_idx, season, p3_id FROM d WHERE event = 'Goal' AND p3_type = 'Assist')
        WHERE p_id IS NOT NULL) GROUP BY ALL),
h AS (SELECT p1_id AS p_id, season, count(*) AS n FROM d
      WHERE p1_id IS NOT NULL AND ((event = 'Goal' AND p1_type = 'Scorer') OR (event = 'Shot' AND p1_type = 'Shooter'))
      GROUP BY ALL)
SELECT s.p_id, s.season, s.goals, coalesce(g.n, 0)::BIGINT AS play_goals,
       s.assists, coalesce(a.n, 0)::BIGINT AS play_assists,
       s.shots, coalesce(h.n, 0)::BIGINT AS play_shots,
       coalesce(s.goals = coalesce(g.n, 0) AND s.assists = coalesce(a.n, 0) AND s.shots = coalesce(h.n, 0), false)
         AS all_match
FROM s LEFT JOIN g USING (p_id, season) LEFT JOIN a USING (p_id, season) LEFT JOIN h USING (p_id, season)
"""

# Stored penalty minutes against the lengths of the penalties in plays.
PENALTY_MINUTES_CHECK_SQL = f"""
WITH s AS ({FIRST_SEASON_STATS_SQL}),
l AS (SELECT gamePk, play_idx, max(penaltyMinutes) AS minutes FROM penalties GROUP BY ALL),
t AS (SELECT d.p1_id AS p_id, d.season, l.minutes FROM ({DEDUPE_PLAYS_SQL}) d LEFT JOIN l USING (gamePk, play_idx)
      WHERE d.period IN (1, 2, 3, 4) AND d.event = 'Penalty' AND d.p1_type = 'PenaltyOn'),
c AS (SELECT p_id, season, count(*) AS penalties, coalesce(sum(minutes), 0) AS play_pim,
             count(*) - count(minutes) AS unknown FROM t GROUP BY p_id, season)
SELECT s.p_id, s.season, s.pim, coalesce(penalties, 0)::BIGINT AS penalties, coalesce(play_pim, 0)::BIGINT AS play_pim,
       coalesce(unknown, 0)::BIGINT AS unknown, coalesce(s.pim = coalesce(play_pim, 0), false) AS pim_match
FROM s LEFT JOIN c USING (p_id, season)
"""

# Player-seasons stored more than once, and whether the copies differ.
SEASON_STATS_CONFLICTS_SQL = """
WITH c AS (SELECT p_id, season, count(*) AS copies FROM season_stats GROUP BY p_id, season HAVING count(*) >= 2),
v AS (SELECT p_id, season, count(*) AS versions FROM (SELECT DISTINCT * FROM season_stats) GROUP BY p_id, season)
SELECT c.p_id, c.season, copies::BIGINT AS copies, versions::BIGINT AS versions, versions > 1 AS conflicting
FROM c JOIN v ON c.p_id = v.p_id AND c.season = v.season
"""

# Player-seasons with attempts but no season_stats row.
PLAYERS_MISSING_STATS_SQL = f"""
WITH d AS ({DEDUPE_PLAYS_SQL})
SELECT p1_id AS p_id, season, count(*)::BIGINT AS attempts FROM d
WHERE p1_type IN ('Shooter', 'Scorer') AND p1_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM season_stats s WHERE s.p_id = d.p1_id AND s.season = d.season)
GROUP BY p1_id, season
"""

# Stint numbers of each player-season run 0, 1, ..., top.
STINT_NUMBER_CHECK_SQL = """
SELECT p_id, season, count(*)::BIGINT AS stints, max(team_num_this_season) AS top,
       coalesce(min(team_num_this_season) = 0
                AND count(DISTINCT team_num_this_season) = max(team_num_this_season) + 1, false) AS ok
FROM player_seasons GROUP BY p_id, season
"""

# Stored hits against hits counted from plays.
HITS_VS_SEASON_STATS_SQL = f"""
WITH s AS ({FIRST_SEASON_STATS_SQL}),
h AS (SELECT p1_id AS p_id, season, count(*) AS n FROM ({DEDUPE_PLAYS_SQL})
      WHERE period IN (1, 2, 3, 4) AND event = 'Hit' AND p1_type = 'Hitter' AND p1_id IS NOT NULL GROUP BY ALL)
SELECT s.p_id, s.season, s.hits, coalesce(h.n, 0)::BIGINT AS play_hits,
       coalesce(s.hits = coalesce(h.n, 0), false) AS hits_match
FROM s LEFT JOIN h USING (p_id, season)
"""
