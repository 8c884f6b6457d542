"""Players: rosters, situational goals, season statistics, league ranks and
career team stints, from landed responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.functions import scalars as S
from rinkframe.sources import responses as R
from rinkframe.sources.responses import latest_sql, url_param_sql, usable_sql

TOP_LEAGUE = "National Hockey League"
GOAL_STATS_KIND = "goalsByGameSituation"
SEASON_STATS_KIND = "statsSingleSeason"
RANKINGS_KIND = "regularSeasonStatRankings"
CAREER_KIND = "yearByYear"


# ---- rosters ------------------------------------------------------------

def roster_entries(rosters: DataFrame) -> DataFrame:
    """Every ``teams[].roster.roster[].person.id`` of usable responses
    (refetches included); entries without an id give nothing."""
    doc = R.decode(R.usable_responses(rosters), schemas.ROSTER_BODY)
    teams = doc.select(F.explode(F.col("doc.teams")).alias("t"))
    entries = teams.select(F.explode(F.col("t.roster.roster")).alias("e"))
    return entries.select(F.col("e.person.id").alias("p_id")).where(F.col("p_id").isNotNull())


def distinct_players(entries: DataFrame) -> DataFrame:
    return entries.select("p_id").distinct()


def roster_player_ids(rosters: DataFrame, season_start: str, season_end: str) -> DataFrame:
    """Distinct rostered players of pulls whose URL season lies in the range."""
    y0, y1 = int(str(season_start)[:4]), int(str(season_end)[:4])
    season_year = F.substring(R.url_param("season"), 1, 4).try_cast("int")
    in_range = rosters.where(F.coalesce(season_year.between(y0, y1), F.lit(False)))
    return distinct_players(roster_entries(in_range))


# ---- statistics responses -----------------------------------------------

def stat_kind(kind: str) -> Column:
    return F.col("url").contains(f"stats={kind}")


def first_split(stat_docs: DataFrame, kind: str) -> DataFrame:
    """Latest usable response of each URL of one kind, reduced to
    ``stats[0].splits[0]``; an empty list gives no row."""
    chosen = R.latest_per_url(stat_docs.where(stat_kind(kind)))
    doc = R.decode(chosen, schemas.STATS_BODY)
    split = F.get(F.get(F.col("doc.stats"), 0)["splits"], 0)
    return doc.select(
        "response_id", "url", "fetched_at", split.alias("split")
    ).where(F.col("split").isNotNull())


def stat_value(key: str, default=None) -> Column:
    """The stat text of ``key``; ``default`` when the key is absent, null for
    an explicit null."""
    m = F.col("split.stat")
    present = F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))
    value = m[key]
    if default is None:
        return value
    return F.when(present, value).otherwise(F.lit(str(default)))


def goal_stats(stat_docs: DataFrame) -> DataFrame:
    """One goal_stats row per situational-goal response: player and season
    from the URL; an absent counter is 0, an explicit null stays null."""
    splits = first_split(stat_docs, GOAL_STATS_KIND)
    return splits.select(
        S.url_player_id().alias("p_id"),
        S.url_last_number().alias("season"),
        *[stat_value(k, 0).try_cast("long").alias(k) for k in schemas.GOAL_COUNTERS],
    )


def _latest_per_player_season(rows: DataFrame, table_schema) -> DataFrame:
    """If two responses give the same (p_id, season), the later fetch (then
    the larger response id) wins."""
    names = [f.name for f in table_schema.fields]
    others = [n for n in names if n not in ("p_id", "season")]
    best = rows.groupBy("p_id", "season").agg(
        F.max(F.struct("fetched_at", "response_id", *others)).alias("b")
    )
    return best.select("p_id", "season", *[F.col(f"b.{n}").alias(n) for n in others])


def season_stats(stat_docs: DataFrame) -> DataFrame:
    """One season_stats row per player-season; a statistic is null when
    absent, null or not convertible to its column's type."""
    splits = first_split(stat_docs, SEASON_STATS_KIND)
    rows = splits.select(
        "fetched_at", "response_id",
        S.url_player_id().alias("p_id"),
        F.col("split.season").alias("season"),
        *[stat_value(k).try_cast("long").alias(k) for k in schemas.SEASON_STAT_INTEGERS],
        *[stat_value(k).try_cast("double").alias(k) for k in schemas.SEASON_STAT_DOUBLES],
        *[stat_value(k).alias(k) for k in schemas.SEASON_STAT_TEXTS],
    )
    return _latest_per_player_season(rows, schemas.SEASON_STATS)


def rankings(stat_docs: DataFrame) -> DataFrame:
    """One rankings row per player-season, rank texts copied unchanged."""
    splits = first_split(stat_docs, RANKINGS_KIND)
    rows = splits.select(
        "fetched_at", "response_id",
        S.url_player_id().alias("p_id"),
        F.col("split.season").alias("season"),
        *[stat_value(k).alias(k) for k in schemas.RANK_COLUMNS],
    )
    return _latest_per_player_season(rows, schemas.RANKINGS)


# ---- careers ------------------------------------------------------------

def stint_numbers(splits: DataFrame, order: str = "pos", player: str = "p_id") -> DataFrame:
    """``team_num_this_season``: the 0-based position within a consecutive run
    of equal seasons, walking splits in list order.  A season that comes back
    later starts again at 0.  Windows are per player, so each is bounded by
    one career."""
    w = Window.partitionBy(player).orderBy(order)
    flagged = splits.withColumn(
        "_new_run",
        F.when(F.lag("season").over(w).eqNullSafe(F.col("season")), F.lit(0)).otherwise(F.lit(1)),
    )
    runs = flagged.withColumn(
        "_run", F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    numbered = runs.withColumn(
        "team_num_this_season",
        (F.row_number().over(Window.partitionBy(player, "_run").orderBy(order)) - 1).cast("long"),
    )
    return numbered.drop("_new_run", "_run")


def _people_and_careers(people_docs: DataFrame):
    latest = R.latest_per_url(people_docs)
    url_id = F.regexp_extract("url", r"people/([0-9]+)", 1).try_cast("long")
    persons = R.decode(latest.where(F.col("url").rlike(r"people/[0-9]+$")), schemas.PERSON_BODY).select(
        url_id.alias("key"),
        F.get(F.col("doc.people"), 0)["id"].alias("p_id"),
        F.get(F.col("doc.people"), 0)["fullName"].alias("fullName"),
    )
    careers = R.decode(latest.where(F.col("url").contains(f"stats={CAREER_KIND}")), schemas.CAREER_BODY)
    return persons, careers.select(url_id.alias("key"), "doc")


def career_players(people_docs: DataFrame) -> DataFrame:
    """Players with both a usable person and a usable career response."""
    persons, careers = _people_and_careers(people_docs)
    return persons.join(careers.select("key").distinct(), "key", "left_semi").select("p_id").distinct()


def league_splits(splits: DataFrame, league: str = TOP_LEAGUE) -> DataFrame:
    """Career splits played in ``league`` (the top league by default)."""
    return splits.where(F.col("s.league.name") == league)


def attach_identity(stints: DataFrame, persons: DataFrame) -> DataFrame:
    """Add ``p_id`` and ``fullName`` of each player's person response to
    career rows, pairing both by the id in their URLs (inner join: a player
    needs both responses)."""
    return stints.join(persons, "key", "inner")


def player_seasons(people_docs: DataFrame, league: str = TOP_LEAGUE) -> DataFrame:
    """Top-league team stints over each player's whole career.

    A player needs both a usable person response (``.../people/{id}``) and a
    usable career response (``stats=yearByYear``), paired by the id in the
    URL; identity comes from ``people[0]``."""
    persons, careers = _people_and_careers(people_docs)
    splits = careers.select(
        "key",
        F.posexplode(F.get(F.col("doc.stats"), 0)["splits"]).alias("pos", "s"),
    )
    splits = league_splits(splits, league).select(
        "key", "pos",
        F.col("s.season").alias("season"),
        F.col("s.team.id").alias("team_id"),
        F.col("s.team.name").alias("team_name"),
    )
    numbered = stint_numbers(splits, order="pos", player="key")
    joined = attach_identity(numbered, persons)
    return joined.select(*[f.name for f in schemas.PLAYER_SEASONS.fields])


# ---- the same loads stated in DuckDB SQL ------------------------------------

# Distinct rostered players of the 20202021 roster pulls.
ROSTER_PLAYER_IDS_SQL = f"""
WITH u AS ({usable_sql("roster_docs",
                       f"coalesce(TRY_CAST(substr({url_param_sql('season')}, 1, 4) AS INTEGER) BETWEEN 2020 AND 2020, false)")}),
t AS (SELECT unnest(json_extract(body, '$.teams[*]')) AS t FROM u),
e AS (SELECT unnest(json_extract(t, '$.roster.roster[*]')) AS e FROM t)
SELECT DISTINCT TRY_CAST(json_extract(e, '$.person.id') AS BIGINT) AS p_id FROM e
WHERE TRY_CAST(json_extract(e, '$.person.id') AS BIGINT) IS NOT NULL
"""


def _split_sql(kind: str) -> str:
    return f"""
u AS ({latest_sql("stat_docs", f"contains(url, 'stats={kind}')")}),
s AS (SELECT *, json_extract(body, '$.stats[0].splits[0]') AS split,
             TRY_CAST(nullif(regexp_extract(url, '/([0-9]+)', 1), '') AS BIGINT) AS p_id FROM u),
f AS (SELECT *, json_extract(split, '$.stat') AS stat FROM s
      WHERE split IS NOT NULL AND json_type(split) <> 'NULL')"""


def _latest_row(cols: str) -> str:
    return f"""SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY p_id, season
      ORDER BY fetched_at DESC, response_id DESC) AS rn_ FROM r) WHERE rn_ = 1"""


# Situational goal counters: absent is 0, an explicit null stays null.
LOAD_GOAL_STATS_SQL = f"""
WITH {_split_sql(GOAL_STATS_KIND)}
SELECT p_id, nullif(regexp_extract(url, '([0-9]+)[^0-9]*$', 1), '') AS season,
  {", ".join(f"CASE WHEN coalesce(json_exists(stat, '$.{k}'), false) THEN TRY_CAST(json_extract_string(stat, '$.{k}') AS BIGINT) ELSE 0 END AS {k}" for k in schemas.GOAL_COUNTERS)}
FROM f
"""

# Single-season statistics, null when absent or not convertible.
LOAD_SEASON_STATS_SQL = f"""
WITH {_split_sql(SEASON_STATS_KIND)},
r AS (SELECT fetched_at, response_id, p_id, json_extract_string(split, '$.season') AS season,
  {", ".join([f"TRY_CAST(json_extract_string(stat, '$.{k}') AS BIGINT) AS {k}" for k in schemas.SEASON_STAT_INTEGERS]
             + [f"TRY_CAST(json_extract_string(stat, '$.{k}') AS DOUBLE) AS {k}" for k in schemas.SEASON_STAT_DOUBLES]
             + [f"json_extract_string(stat, '$.{k}') AS {k}" for k in schemas.SEASON_STAT_TEXTS])}
  FROM f)
{_latest_row(", ".join(f.name for f in schemas.SEASON_STATS.fields))}
"""

# League rank texts, copied unchanged.
LOAD_RANKINGS_SQL = f"""
WITH {_split_sql(RANKINGS_KIND)},
r AS (SELECT fetched_at, response_id, p_id, json_extract_string(split, '$.season') AS season,
  {", ".join(f"json_extract_string(stat, '$.{k}') AS {k}" for k in schemas.RANK_COLUMNS)}
  FROM f)
{_latest_row(", ".join(f.name for f in schemas.RANKINGS.fields))}
"""

# Top-league team stints over each career, numbered within runs of a season.
LOAD_PLAYER_SEASONS_SQL = f"""
WITH u AS ({latest_sql("people_docs")}),
k AS (SELECT *, TRY_CAST(regexp_extract(url, 'people/([0-9]+)', 1) AS BIGINT) AS key FROM u
      WHERE regexp_matches(url, 'people/[0-9]+')),
persons AS (SELECT key, TRY_CAST(json_extract(body, '$.people[0].id') AS BIGINT) AS p_id,
                   json_extract_string(body, '$.people[0].fullName') AS fullName
            FROM k WHERE regexp_matches(url, 'people/[0-9]+$')),
careers AS (SELECT key, json_extract(body, '$.stats[0].splits[*]') AS sp FROM k
            WHERE contains(url, 'stats={CAREER_KIND}')),
s AS (SELECT key, unnest(sp) AS s, unnest(range(len(sp))) AS pos FROM careers),
t AS (SELECT key, pos, json_extract_string(s, '$.season') AS season,
             TRY_CAST(json_extract(s, '$.team.id') AS BIGINT) AS team_id,
             json_extract_string(s, '$.team.name') AS team_name
      FROM s WHERE json_extract_string(s, '$.league.name') = '{TOP_LEAGUE}'),
f AS (SELECT *, CASE WHEN lag(pos) OVER w IS NULL THEN 1
                     WHEN lag(season) OVER w IS NOT DISTINCT FROM season THEN 0 ELSE 1 END AS new_run
      FROM t WINDOW w AS (PARTITION BY key ORDER BY pos)),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY key ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run FROM f),
n AS (SELECT *, row_number() OVER (PARTITION BY key, run ORDER BY pos) - 1 AS num FROM r)
SELECT p.p_id, p.fullName, n.team_id, n.team_name, n.season, n.num::BIGINT AS team_num_this_season
FROM n JOIN persons p ON n.key = p.key
"""
