"""The player-season report: header, shot shares, shot map, ordered ranks,
statistic lists and completeness -- for every player-season in one plan.

One player's report is a filter on these results.  Every part groups or
windows on ``(p_id, season)``, so groups are bounded by one player's season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.functions import scalars as S
from rinkframe.functions import text as T
from rinkframe.operators import shots as SH
from rinkframe.operators.dedupe import DEDUPE_PLAYS_SQL, FIRST_SEASON_STATS_SQL, first_per_key, first_row_sql
from rinkframe.operators.stats import GAME_PERIODS, shots_on_net, slot_ids

# Statistics of the report's "Other Statistics" table.
REPORT_STATS = (
    "assists", "goals", "games", "hits", "powerPlayPoints", "penaltyMinutes",
    "faceOffPct", "blocked", "plusMinus", "points", "shifts", "timeOnIcePerGame",
    "evenTimeOnIcePerGame", "shortHandedTimeOnIcePerGame", "powerPlayTimeOnIcePerGame",
)


# ---- header -------------------------------------------------------------

def latest_team(player_seasons: DataFrame) -> DataFrame:
    """Each player-season's last stint: highest ``team_num_this_season``, then
    the smaller team_id (nulls last), team_name, fullName."""
    best = player_seasons.groupBy("p_id", "season").agg(
        F.min(F.struct(
            (-F.col("team_num_this_season")).alias("neg_num"),
            F.col("team_id").isNull().alias("no_team"),
            "team_id", "team_name", "fullName", "team_num_this_season",
        )).alias("b")
    )
    return best.select(
        "p_id", "season", "b.team_id", "b.team_name", "b.team_num_this_season", "b.fullName"
    )


def report_header(player_seasons: DataFrame) -> DataFrame:
    """Name, last team of the season, season label; team and player ids select
    the logo and the photo."""
    return latest_team(player_seasons).select(
        "p_id", "season", "fullName", "team_id", "team_name",
        S.season_label("season").alias("season_label"),
    )


# ---- ranks --------------------------------------------------------------

def rank_rows(rankings: DataFrame) -> DataFrame:
    """13 (stat, value) rows per rankings row, nulls kept."""
    return rankings.unpivot(["p_id", "season"], list(schemas.RANK_COLUMNS), "stat", "value")


def ordered_rankings(rankings: DataFrame) -> DataFrame:
    """Each player-season's 13 ranks ordered best to worst.

    ``position``: by numeric rank ascending, nulls last, ties by stat
    descending.  ``level``: dense rank of the value from 0, so ties share a
    bar length; null for a null rank."""
    one = first_per_key(rankings, ["p_id", "season"])
    long = one.unpivot(["p_id", "season"], list(schemas.RANK_COLUMNS), "column", "rank_text")
    long = long.select(
        "p_id", "season", S.stat_label("column").alias("stat"), "rank_text",
        S.ordinal_value("rank_text").alias("rank_value"),
    )
    w = Window.partitionBy("p_id", "season")
    order = [F.col("rank_value").asc_nulls_last(), F.col("stat").desc()]
    return long.select(
        "*",
        F.row_number().over(w.orderBy(*order)).cast("int").alias("position"),
        F.when(
            F.col("rank_value").isNotNull(),
            F.dense_rank().over(w.orderBy(F.col("rank_value").asc_nulls_last())) - 1,
        ).cast("int").alias("level"),
    )


# ---- statistic tables ---------------------------------------------------

def _positioned(names, value_type: str, as_text=None) -> Column:
    """A list of (position, stat, value), one for each named column, position by code-point
    order of the name."""
    return F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("stat"),
            (as_text(name) if as_text else F.col(name)).cast(value_type).alias("value"),
        )
        for i, name in enumerate(sorted(names))
    ])


def goal_stat_rows(goal_stats: DataFrame) -> DataFrame:
    """The 15 rows of the goal statistics table per player-season."""
    return goal_stat_lists(goal_stats).select("p_id", "season", F.inline("goal_stats"))


def goal_stat_lists(goal_stats: DataFrame) -> DataFrame:
    """The same 15 rows as one list per player-season."""
    one = first_per_key(goal_stats, ["p_id", "season"])
    return one.select("p_id", "season", _positioned(schemas.GOAL_COUNTERS, "bigint").alias("goal_stats"))


def _stat_text(name: str):
    """Integers in plain decimal, doubles as their shortest round-trip text,
    text unchanged; null stays null."""
    text = F.col(name).cast("string")
    if schemas.SEASON_STATS[name].dataType.typeName() != "double":
        return text
    # Very small and large doubles come with an exponent.
    plain = F.regexp_replace(text.try_cast("decimal(38,20)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def report_stats(season_stats: DataFrame) -> DataFrame:
    """The 15 statistics the report shows, with the player-season key."""
    return season_stats.select("p_id", "season", *REPORT_STATS)


def other_stat_rows(season_stats: DataFrame) -> DataFrame:
    """The 15 rows of the other statistics table per player-season, as text."""
    return other_stat_lists(season_stats).select("p_id", "season", F.inline("other_stats"))


def other_stat_lists(season_stats: DataFrame) -> DataFrame:
    """The same 15 rows as one list per player-season."""
    one = report_stats(first_per_key(season_stats, ["p_id", "season"]))
    return one.select("p_id", "season", _positioned(REPORT_STATS, "string", as_text=_stat_text).alias("other_stats"))


# ---- lookups ------------------------------------------------------------

def player_season_lookup(table: DataFrame, p_id: int, season: str) -> DataFrame:
    """Rows of one player-season; a string season lets the filter reach the scan."""
    return table.where((F.col("p_id") == F.lit(int(p_id))) & (F.col("season") == F.lit(str(season))))


def season_range(start: str, end: str) -> list[str]:
    """Seasons from ``start`` to ``end`` inclusive; only the first four digits
    of each bound count, and a reversed range is empty."""
    y0, y1 = int(str(start)[:4]), int(str(end)[:4])
    return [f"{y}{y + 1}" for y in range(y0, y1 + 1)]


def player_season_grid(players: DataFrame, stats: DataFrame, start: str, end: str) -> DataFrame:
    """Every player paired with every season of the range, played or not,
    flagging pairs that have statistics.  The seasons are generated per row
    (a fixed, parameter-sized list), so no join is needed to pair them."""
    y0, y1 = int(str(start)[:4]), int(str(end)[:4])
    if y0 > y1:
        seasons = F.array().cast("array<string>")
    else:
        seasons = F.transform(F.sequence(F.lit(y0), F.lit(y1)), S.season_of_year)
    grid = players.select("p_id").distinct().select("p_id", F.explode(seasons).alias("season"))
    have = stats.select("p_id", "season").distinct().withColumn("has_stats", F.lit(True))
    return grid.join(have, ["p_id", "season"], "left").select(
        "p_id", "season", F.coalesce("has_stats", F.lit(False)).alias("has_stats")
    )


def player_name_search(player_seasons: DataFrame, query: str) -> DataFrame:
    """Players whose folded full name contains the folded query."""
    needle = T.folded_text(query) or ""
    names = player_seasons.where(F.col("fullName").isNotNull()).select("p_id", "fullName").distinct()
    hits = names.where(F.instr(T.folded_text_udf("fullName"), needle) > 0)
    seasons = player_seasons.groupBy("p_id").agg(F.count_distinct("season").alias("seasons"))
    return hits.join(seasons, "p_id", "inner").select("p_id", "fullName", "seasons")


# ---- requests -----------------------------------------------------------

def validate_report_requests(requests: DataFrame) -> DataFrame:
    """Parse raw report arguments into (p_id, season) as the report command
    would; invalid requests keep the row with nulls and ``valid`` false."""
    parsed = requests.select(
        "request_id", T.check_request_udf("player_arg", "season_arg").alias("r")
    )
    return parsed.select(
        "request_id", "r.p_id", "r.season", F.col("r.p_id").isNotNull().alias("valid")
    )


# ---- completeness and the full report -----------------------------------

def report_completeness(plays, goal_stats, season_stats, rankings, player_seasons) -> DataFrame:
    """For every player-season any table knows, which report parts exist."""
    flags = ["has_header", "has_shots", "has_goal_stats", "has_season_stats", "has_rankings"]

    def keys(df: DataFrame, flag: str) -> DataFrame:
        return df.select("p_id", "season", *[F.lit(f == flag).alias(f) for f in flags])

    shooters = SH.attempts(plays).select("p_id", "season")
    union = (
        keys(player_seasons, "has_header")
        .unionByName(keys(shooters, "has_shots"))
        .unionByName(keys(goal_stats, "has_goal_stats"))
        .unionByName(keys(season_stats, "has_season_stats"))
        .unionByName(keys(rankings, "has_rankings"))
    )
    agg = union.groupBy("p_id", "season").agg(*[F.bool_or(f).alias(f) for f in flags])
    return agg.withColumn("is_complete", F.col(flags[0]) & F.col(flags[1]) & F.col(flags[2])
                          & F.col(flags[3]) & F.col(flags[4]))


def shot_parts(plays: DataFrame) -> DataFrame:
    """Shares, shot map and attempts by period of each player-season, from one pass over the plays.

    Attempts are first counted per distinct point and outcome, so the list held in one report row is
    bounded by the distinct rink positions, not by how many attempts a player takes."""
    key, periods = ["p_id", "season"], SH.REGULATION_PERIODS
    shown = S.in_half_rink()
    points = SH.folded_points(SH.attempts(plays)).select(
        *key, "period", F.when(shown, F.col("x")).alias("x"), F.when(shown, F.col("y")).alias("y"),
        S.null_safe_eq("event", "Goal").alias("goal"), S.null_safe_eq("event", "Missed Shot").alias("missed"),
    ).groupBy(*key, "x", "y", "goal", "missed").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("period") == period).alias(f"n{period}") for period in periods])

    def total(count: str, of: Column | None = None) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col(count)) if of is not None else count), F.lit(0))

    point = F.struct("x", "y", F.when(F.col("goal"), "Goal").otherwise("No Goal").alias("goal_label"),
                     F.when(F.col("missed"), "Missed Net").otherwise("On Net").alias("net_label"), F.col("n").alias("attempts"))
    agg = points.groupBy(*key).agg(
        total("n").alias("attempts"), total("n", F.col("goal")).alias("goals"), total("n", ~F.col("missed")).alias("on_net"),
        F.sort_array(F.collect_list(F.when(F.col("x").isNotNull(), point))).alias("points"),
        F.array(*[F.struct(F.lit(period).cast("bigint").alias("period"), total(f"n{period}").alias("attempts"),
                           total(f"n{period}", F.col("goal")).alias("goals")) for period in periods]).alias("periods"))
    played = F.filter("periods", lambda period: period["attempts"] > 0)
    return agg.select(*key, F.struct(*SH.share_columns()).alias("shot_shares"), F.when(F.size("points") > 0, F.col("points")).alias("shot_map"),
                      F.when(F.size(played) > 0, played).alias("by_period"))


def player_report(plays, goal_stats, season_stats, rankings, player_seasons, keys: DataFrame | None = None) -> DataFrame:
    """One row per player-season with every part of the report.

    ``keys`` (``p_id, season``) names the player-seasons that are wanted; then the rows of all others are left out
    of every table before anything is aggregated.  Each table is read once and reduced to one row per
    player-season; one more aggregation on that key brings the parts together, a null season being a season of its own."""
    key = ["p_id", "season"]
    if keys is not None:
        wanted = keys.select(*key).distinct()
        goal_stats, season_stats, rankings, player_seasons = (
            table.join(wanted, key, "left_semi") for table in (goal_stats, season_stats, rankings, player_seasons))
        plays = plays.join(wanted.withColumnRenamed("p_id", "p1_id"), ["p1_id", "season"], "left_semi")
    parts = {
        "has_header": report_header(player_seasons).select(*key, F.struct("fullName", "team_id", "team_name", "season_label").alias("header")),
        "has_shots": shot_parts(plays),
        "has_goal_stats": goal_stat_lists(goal_stats),
        "has_season_stats": other_stat_lists(season_stats),
        "has_rankings": ordered_rankings(rankings).groupBy(*key).agg(
            F.sort_array(F.collect_list(F.struct("position", "stat", "rank_text", "rank_value", "level"))).alias("ranks")),
    }
    every = None
    for flag, part in parts.items():
        flagged = part.withColumn(flag, F.lit(True))
        every = flagged if every is None else every.unionByName(flagged, allowMissingColumns=True)
    lists = ["header", "shot_shares", "shot_map", "by_period", "ranks", "goal_stats", "other_stats"]
    joined = every.groupBy(*key).agg(
        *[F.coalesce(F.bool_or(flag), F.lit(False)).alias(flag) for flag in parts], *[F.first(name, ignorenulls=True).alias(name) for name in lists])
    return joined.select(*key, *parts, F.forall(F.array(*parts), lambda flag: flag).alias("is_complete"), *lists)


def goalie_report(plays: DataFrame, player_seasons: DataFrame) -> DataFrame:
    """One row per goalie-season: header, shots and goals faced in each period,
    save share, and the points of the half rink from which goals were scored."""
    goal = F.col("event") == "Goal"
    faced = shots_on_net(plays).select(
        "season", "period", "event", S.fold_x().alias("x"), S.fold_y().alias("y"), F.explode(slot_ids("Goalie")).alias("p_id"))
    located_goal = goal & F.col("x").isNotNull() & F.col("y").isNotNull()
    counts = faced.groupBy("p_id", "season").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(goal).alias("goals"),
        *[F.count_if(F.col("period") == n).alias(f"shots_{n}") for n in GAME_PERIODS],
        *[F.count_if(goal & (F.col("period") == n)).alias(f"goals_{n}") for n in GAME_PERIODS],
        F.sort_array(F.collect_list(F.when(located_goal, F.struct("x", "y")))).alias("goal_points"),
    )
    periods = [f"{what}_{n}" for what in ("shots", "goals") for n in GAME_PERIODS]
    return counts.join(report_header(player_seasons), ["p_id", "season"], "left").select(
        "p_id", "season", "fullName", "team_id", "team_name", "season_label", "shots", "goals",
        S.share_pct(F.col("shots") - F.col("goals"), "shots").alias("save_pct"), *periods, "goal_points")


def _left_join_null_safe(left: DataFrame, right: DataFrame, key) -> DataFrame:
    """Left join on ``key`` where a null key part matches a null (a
    player-season with an unknown season is still one player-season)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in key], *[c for c in right.columns if c not in key])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in key]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in key])


def report_for_requests(requests, plays, goal_stats, season_stats, rankings, player_seasons) -> DataFrame:
    """Each request with its status and, when valid and known, the full report."""
    checked = validate_report_requests(requests)
    reports = player_report(plays, goal_stats, season_stats, rankings, player_seasons, keys=checked.where("valid"))
    joined = _left_join_null_safe(checked, reports, ["p_id", "season"])
    status = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(F.col("is_complete").isNull(), F.lit("unknown"))
        .when(F.col("is_complete"), F.lit("ok"))
        .otherwise(F.lit("partial"))
    )
    return joined.select("request_id", "valid", "p_id", "season", status.alias("status"),
                         *[c for c in reports.columns if c not in ("p_id", "season")])


# ---- the same results stated in DuckDB SQL ----------------------------------

_RANKS = ", ".join(schemas.RANK_COLUMNS)
_GOALS = ", ".join(schemas.GOAL_COUNTERS)

# Each player-season's last stint.
LATEST_TEAM_SQL = """
SELECT p_id, season, team_id, team_name, team_num_this_season FROM (
  SELECT *, row_number() OVER (PARTITION BY p_id, season ORDER BY team_num_this_season DESC,
    team_id ASC NULLS LAST, team_name ASC NULLS FIRST, fullName ASC NULLS FIRST) AS rn_
  FROM player_seasons) WHERE rn_ = 1
"""

# The report header per player-season.
REPORT_HEADER_SQL = """
SELECT p_id, season, fullName, team_id, team_name,
       substr(season, 1, 4) || ' / ' || substr(season, 5, 4) AS season_label FROM (
  SELECT *, row_number() OVER (PARTITION BY p_id, season ORDER BY team_num_this_season DESC,
    team_id ASC NULLS LAST, team_name ASC NULLS FIRST, fullName ASC NULLS FIRST) AS rn_
  FROM player_seasons) WHERE rn_ = 1
"""

_FACED_SQL = ", ".join(
    [f"count(*) FILTER (WHERE period = {n})::BIGINT AS shots_{n}" for n in (1, 2, 3, 4)]
    + [f"count(*) FILTER (WHERE period = {n} AND event = 'Goal')::BIGINT AS goals_{n}" for n in (1, 2, 3, 4)]
)

# Shots and goals faced per goalie-season, with the header of the same key.
GOALIE_REPORT_SQL = f"""
WITH f AS (
  SELECT season, period, event,
         CASE WHEN x_coordinate >= 0 THEN 0.0 - x_coordinate ELSE x_coordinate END + 0.0 AS x,
         CASE WHEN x_coordinate >= 0 THEN 0.0 - y_coordinate ELSE y_coordinate END + 0.0 AS y,
         unnest(list_distinct([CASE WHEN p1_type = 'Goalie' THEN p1_id END, CASE WHEN p2_type = 'Goalie' THEN p2_id END,
                               CASE WHEN p3_type = 'Goalie' THEN p3_id END, CASE WHEN p4_type = 'Goalie' THEN p4_id END])) AS p_id
  FROM ({DEDUPE_PLAYS_SQL}) WHERE period IN (1, 2, 3, 4) AND event IN ('Shot', 'Goal')),
c AS (SELECT p_id, season, count(*)::BIGINT AS shots, count(*) FILTER (WHERE event = 'Goal')::BIGINT AS goals, {_FACED_SQL},
             coalesce(list({{'x': x, 'y': y}} ORDER BY x, y)
               FILTER (WHERE event = 'Goal' AND x IS NOT NULL AND y IS NOT NULL), []) AS goal_points
      FROM f WHERE p_id IS NOT NULL GROUP BY p_id, season)
SELECT c.p_id, c.season, fullName, team_id, team_name, season_label, shots, goals,
       ((2000 * (shots - goals) + shots) // (2 * shots))::DOUBLE / 10 AS save_pct,
       shots_1, shots_2, shots_3, shots_4, goals_1, goals_2, goals_3, goals_4, goal_points
FROM c LEFT JOIN ({REPORT_HEADER_SQL}) h USING (p_id, season)
"""

# The 13 rank columns as (stat, value) rows, nulls kept.
RANK_ROWS_SQL = f"""
SELECT p_id, season, stat, value
FROM (SELECT p_id, season, {_RANKS} FROM rankings) UNPIVOT INCLUDE NULLS (value FOR stat IN ({_RANKS}))
"""

# Each player-season's ranks ordered best to worst, with bar levels.
ORDERED_RANKINGS_SQL = f"""
WITH one AS ({first_row_sql("rankings", "p_id, season", _RANKS)}),
l AS (SELECT p_id, season, col, rank_text
      FROM one UNPIVOT INCLUDE NULLS (rank_text FOR col IN ({_RANKS}))),
v AS (SELECT p_id, season, substr(col, 5) AS stat, rank_text,
             CASE WHEN regexp_full_match(substr(rank_text, 1, length(rank_text) - 2), '[+-]?[0-9]+')
                  THEN TRY_CAST(substr(rank_text, 1, length(rank_text) - 2) AS INTEGER) END AS rank_value
      FROM l)
SELECT p_id, season, stat, rank_text, rank_value,
       (row_number() OVER (PARTITION BY p_id, season ORDER BY rank_value ASC NULLS LAST, stat DESC))::INTEGER
         AS position,
       CASE WHEN rank_value IS NOT NULL THEN
         (dense_rank() OVER (PARTITION BY p_id, season ORDER BY rank_value ASC NULLS LAST) - 1)::INTEGER END AS level
FROM v
"""

# The goal statistics table rows, in name order.
GOAL_STAT_ROWS_SQL = f"""
WITH one AS ({first_row_sql("goal_stats", "p_id, season", _GOALS)}),
l AS (SELECT p_id, season, stat, value FROM one UNPIVOT INCLUDE NULLS (value FOR stat IN ({_GOALS})))
SELECT p_id, season, (row_number() OVER (PARTITION BY p_id, season ORDER BY stat))::INTEGER AS position,
       stat, value::BIGINT AS value
FROM l
"""

# The other statistics table rows, as text, in name order.
OTHER_STAT_ROWS_SQL = f"""
WITH one AS ({FIRST_SEASON_STATS_SQL}),
t AS (SELECT p_id, season, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in REPORT_STATS)} FROM one),
l AS (SELECT p_id, season, stat, value FROM t UNPIVOT INCLUDE NULLS (value FOR stat IN ({", ".join(REPORT_STATS)})))
SELECT p_id, season, (row_number() OVER (PARTITION BY p_id, season ORDER BY stat))::INTEGER AS position,
       stat, value
FROM l
"""

# One player's statistics for one season.
PLAYER_SEASON_LOOKUP_SQL = """
SELECT * FROM season_stats WHERE p_id = 7777777 AND season = '20152016'
"""

# Every known player paired with every season 20112012 .. 20192020.
PLAYER_SEASON_GRID_SQL = """
WITH p AS (SELECT DISTINCT p_id FROM player_seasons),
s AS (SELECT CAST(y AS VARCHAR) || CAST(y + 1 AS VARCHAR) AS season FROM range(2011, 2020) r(y))
SELECT p.p_id, s.season,
       EXISTS (SELECT 1 FROM season_stats t WHERE t.p_id = p.p_id AND t.season = s.season) AS has_stats
FROM p CROSS JOIN s
"""

# Which report parts exist for every known player-season.
REPORT_COMPLETENESS_SQL = """
WITH h AS (SELECT DISTINCT p_id, season FROM player_seasons),
sh AS (SELECT DISTINCT p1_id AS p_id, season FROM plays WHERE p1_type IN ('Shooter', 'Scorer') AND p1_id IS NOT NULL),
g AS (SELECT DISTINCT p_id, season FROM goal_stats),
s AS (SELECT DISTINCT p_id, season FROM season_stats),
r AS (SELECT DISTINCT p_id, season FROM rankings),
k AS (SELECT * FROM h UNION SELECT * FROM sh UNION SELECT * FROM g UNION SELECT * FROM s UNION SELECT * FROM r),
f AS (SELECT k.p_id, k.season,
  EXISTS (SELECT 1 FROM h WHERE h.p_id = k.p_id AND h.season IS NOT DISTINCT FROM k.season) AS has_header,
  EXISTS (SELECT 1 FROM sh WHERE sh.p_id = k.p_id AND sh.season IS NOT DISTINCT FROM k.season) AS has_shots,
  EXISTS (SELECT 1 FROM g WHERE g.p_id = k.p_id AND g.season IS NOT DISTINCT FROM k.season) AS has_goal_stats,
  EXISTS (SELECT 1 FROM s WHERE s.p_id = k.p_id AND s.season IS NOT DISTINCT FROM k.season) AS has_season_stats,
  EXISTS (SELECT 1 FROM r WHERE r.p_id = k.p_id AND r.season IS NOT DISTINCT FROM k.season) AS has_rankings
FROM k)
SELECT *, has_header AND has_shots AND has_goal_stats AND has_season_stats AND has_rankings AS is_complete FROM f
"""
