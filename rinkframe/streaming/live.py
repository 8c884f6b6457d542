"""Streaming jobs: landed feeds and plays read as streams.

Every job reads its table as a file stream (new files are new data), keeps
its progress and running state in a checkpoint folder, and writes through a
restart-safe ``BatchLog``.  The functions run the stream over everything
available, then return the final result read back from the log; running
them again resumes from the checkpoint and adds only what arrived since.

Late data: ``stream_hourly_attempts`` keeps every window open (no
watermark; the state is one row per hour of game time), while
``stream_late_drop_windows`` closes a window once the watermark passes its
end plus the lateness bound and drops rows that arrive later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.functions import scalars as S
from rinkframe.operators import games as G
from rinkframe.operators import shots as SH
from rinkframe.sources import responses as R
from rinkframe.sources.responses import latest_sql
from rinkframe.streaming.sinks import BATCH_BYTES, BatchLog, run_available, table_stream

def _dir(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


# ---- plays from landed feeds -----------------------------------------------

def stream_load_plays(spark: SparkSession, root: str, out_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep plays current from landed feeds read as a stream.

    Each micro-batch logs (a) its usable responses' (url, fetched_at,
    response_id), (b) the plays of those responses tagged with their
    response, and (c) its unusable responses with the reason.  The table is
    the logged plays of the newest usable fetch of every URL, so a newer
    fetch of a game replaces its rows and a game's rows always come from one
    response.  No play bodies are kept in streaming state."""
    feeds = table_stream(spark, root, "feed_docs", schemas.RESPONSE, batch_bytes)
    fetches = BatchLog(_dir(out_dir, "fetches"))
    plays_log = BatchLog(_dir(out_dir, "plays_log"))
    quarantine = BatchLog(_dir(out_dir, "quarantine"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(R.rejected_responses(batch, "feed_docs"), batch_id)
        usable = R.usable_responses(batch)
        fetches.write(usable.select("url", "fetched_at", "response_id"), batch_id)
        plays_log.write(G.feed_plays(usable, keep_response=True), batch_id)

    run_available(feeds.writeStream.foreachBatch(each_batch), _dir(out_dir, "_checkpoint"))
    return current_plays(spark, out_dir)


def current_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    """The plays of each URL's newest logged usable fetch."""
    fetch_schema = "url string, fetched_at timestamp, response_id bigint"
    fetched = BatchLog(_dir(out_dir, "fetches")).read(spark, fetch_schema)
    winners = fetched.groupBy("url").agg(F.max(F.struct("fetched_at", "response_id")).alias("w")).select(
        F.col("w.response_id").alias("response_id")
    )
    logged = BatchLog(_dir(out_dir, "plays_log")).read(spark)
    return logged.join(winners, "response_id", "left_semi").select(*[f.name for f in schemas.PLAYS.fields])


# ---- running shot shares ---------------------------------------------------

def stream_shot_shares(spark: SparkSession, root: str, out_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Running goal and on-net shares per player-season while plays arrive.

    The counts are streaming aggregation state (checkpointed); each
    micro-batch logs the player-seasons it changed, and the result is each
    player-season's latest logged row."""
    plays = table_stream(spark, root, "plays", schemas.PLAYS, batch_bytes)
    shares = SH.shot_shares(plays)
    log = BatchLog(_dir(out_dir, "shares_log"))
    run_available(shares.writeStream.outputMode("update").foreachBatch(log.write), _dir(out_dir, "_checkpoint"))
    return log.latest_per_key(spark, ["p_id", "season"])


# ---- live scores -------------------------------------------------------------

def feed_goal_counts(feeds: DataFrame) -> DataFrame:
    """Per usable response: its game and goals per team in periods 1-4, as an
    array of (team_id, goals); computed inside the row, no shuffle."""
    doc = R.decode(R.usable_responses(feeds), schemas.FEED_BODY)
    goal_teams = F.transform(
        F.filter(
            F.col("doc.liveData.plays.allPlays"),
            lambda p: F.coalesce(
                (p["result"]["event"] == "Goal") & p["about"]["period"].between(1, 4) & p["team"]["id"].isNotNull(),
                F.lit(False),
            ),
        ),
        lambda p: p["team"]["id"],
    )
    teams = F.array_sort(F.array_distinct(F.col("goal_teams")))
    counts = F.transform(
        teams,
        lambda t: F.struct(t.alias("team_id"), F.size(F.filter(F.col("goal_teams"), lambda x: x == t)).cast("long").alias("goals")),
    )
    return doc.select(
        "url", "fetched_at", "response_id", F.col("doc.gamePk").alias("gamePk"),
        F.coalesce(goal_teams, F.array().cast("array<bigint>")).alias("goal_teams"),
    ).select("url", "fetched_at", "response_id", "gamePk", counts.alias("counts"))


def stream_live_scores(spark: SparkSession, root: str, out_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Goals per game and team from each URL's newest usable fetch.

    Streaming state is one small row per URL: the newest (fetched_at,
    response_id) with that fetch's game and per-team counts, so a newer
    fetch replaces the counts of its game."""
    feeds = table_stream(spark, root, "feed_docs", schemas.RESPONSE, batch_bytes)
    newest = feed_goal_counts(feeds).groupBy("url").agg(
        F.max(F.struct("fetched_at", "response_id", "gamePk", "counts")).alias("latest")
    )
    log = BatchLog(_dir(out_dir, "scores_log"))
    run_available(newest.writeStream.outputMode("update").foreachBatch(log.write), _dir(out_dir, "_checkpoint"))
    latest = log.latest_per_key(spark, ["url"])
    rows = latest.where(F.col("latest.gamePk").isNotNull()).select(
        F.col("latest.gamePk").alias("gamePk"), F.inline("latest.counts")
    )
    return rows.groupBy("gamePk", "team_id").agg(F.sum("goals").cast("long").alias("goals"))


# ---- hourly attempts by event time ---------------------------------------------

def _timed_attempts(plays: DataFrame) -> DataFrame:
    return (
        plays.where(S.is_attempt(require_id=False))
        .select(S.event_time().alias("event_time"), "event")
        .where(F.col("event_time").isNotNull())
    )


def _hourly(df: DataFrame) -> DataFrame:
    return df.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(S.null_safe_eq("event", "Goal")).alias("goals"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "attempts", "goals")


def stream_hourly_attempts(spark: SparkSession, root: str, out_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Attempts and goals per UTC hour of event time; late rows still count
    (windows never close, so the state is one row per hour seen)."""
    plays = table_stream(spark, root, "plays", schemas.PLAYS, batch_bytes)
    hourly = _hourly(_timed_attempts(plays))
    log = BatchLog(_dir(out_dir, "hourly_log"))
    run_available(hourly.writeStream.outputMode("update").foreachBatch(log.write), _dir(out_dir, "_checkpoint"))
    return log.latest_per_key(spark, ["window_start"]).select("window_start", "attempts", "goals")


def stream_late_drop_windows(spark: SparkSession, root: str, out_dir: str, lateness: str = "2 hours",
                             batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Hourly attempts that close a window once the watermark (the largest
    event time seen, minus ``lateness``) passes its end; rows arriving for a
    closed window are dropped.  Each window is emitted once, when it closes,
    so windows still open at the end of the input are not in the result."""
    plays = table_stream(spark, root, "plays", schemas.PLAYS, batch_bytes)
    hourly = _hourly(_timed_attempts(plays).withWatermark("event_time", lateness))
    log = BatchLog(_dir(out_dir, "closed_windows"))
    run_available(hourly.writeStream.outputMode("append").foreachBatch(log.write), _dir(out_dir, "_checkpoint"))
    schema = "window_start timestamp, window_end timestamp, attempts bigint, goals bigint"
    return log.read(spark, schema).select("window_start", "window_end", "attempts", "goals")


# ---- final results stated in DuckDB SQL --------------------------------------

# Goals per game and team from each URL's newest usable fetch.
STREAM_LIVE_SCORES_SQL = f"""
WITH u AS ({latest_sql("feed_docs")}),
g AS (SELECT TRY_CAST(json_extract(body, '$.gamePk') AS BIGINT) AS gamePk,
             json_extract(body, '$.liveData.plays.allPlays[*]') AS ps FROM u),
e AS (SELECT gamePk, unnest(ps) AS p FROM g WHERE gamePk IS NOT NULL)
SELECT gamePk, TRY_CAST(json_extract(p, '$.team.id') AS BIGINT) AS team_id, count(*)::BIGINT AS goals
FROM e
WHERE json_extract_string(p, '$.result.event') = 'Goal'
  AND TRY_CAST(json_extract(p, '$.about.period') AS BIGINT) BETWEEN 1 AND 4
  AND TRY_CAST(json_extract(p, '$.team.id') AS BIGINT) IS NOT NULL
GROUP BY ALL
"""

# Attempts and goals per UTC hour of event time.
STREAM_HOURLY_ATTEMPTS_SQL = """
WITH a AS (SELECT date_trunc('hour', strptime(dateTime, '%Y-%m-%dT%H:%M:%SZ')) AS window_start, event
           FROM plays
           WHERE p1_type IN ('Shooter', 'Scorer')
             AND regexp_full_match(dateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z'))
SELECT window_start, count(*)::BIGINT AS attempts, count(*) FILTER (WHERE event = 'Goal')::BIGINT AS goals
FROM a GROUP BY window_start
"""
