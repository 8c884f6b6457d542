"""Streaming jobs: the final result after every file has arrived equals the
batch result, whatever the arrival order, and a restart on the same
checkpoint counts nothing twice."""

import datetime as dt

from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.operators import shots as SH
from rinkframe.plans import jobs
from rinkframe.sources.tables import read_table
from rinkframe.streaming import live

from compare import rows_of


def split_table(spark, root, name, landing, parts, order_col):
    """Write ``name`` as ``parts`` files under ``landing/<name>.parquet``,
    rows dealt out by a hash so files are not in table order."""
    df = read_table(spark, root, name).withColumn("_part", F.abs(F.hash(order_col)) % parts)
    paths = []
    for i in range(parts):
        path = f"{landing}/{name}.parquet/part{i}"
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_shot_shares_equals_batch_with_restart(spark, sf, tmp_path):
    landing = str(tmp_path / "landing")
    df = read_table(spark, sf, "plays").withColumn("_part", F.abs(F.hash("gamePk", "play_idx")) % 4)
    folder = f"{landing}/plays.parquet"
    out = str(tmp_path / "out")
    for i in range(2):
        df.where(F.col("_part") == i).drop("_part").write.parquet(f"{folder}/p{i}")
    live.stream_shot_shares(spark, landing, out, batch_bytes=1)
    for i in range(2, 4):
        df.where(F.col("_part") == i).drop("_part").write.parquet(f"{folder}/p{i}")
    # A second run resumes from the checkpoint and only adds the new files.
    got = live.stream_shot_shares(spark, landing, out, batch_bytes=1)
    want = SH.shot_shares(read_table(spark, sf, "plays"))
    assert rows_of(got.select(*want.columns)) == rows_of(want)
    again = live.stream_shot_shares(spark, landing, out, batch_bytes=1)
    assert rows_of(again.select(*want.columns)) == rows_of(want)


def test_stream_load_plays_equals_batch_load(spark, sf, tmp_path):
    landing = str(tmp_path / "landing")
    split_table(spark, sf, "feed_docs", landing, 3, "response_id")
    got = live.stream_load_plays(spark, landing, str(tmp_path / "out"), batch_bytes=1)
    want = jobs.load_plays(spark, sf, out_dir=str(tmp_path / "batch"))
    assert rows_of(got) == rows_of(want)


def test_stream_load_plays_newer_fetch_replaces_game(spark, sf, tmp_path):
    landing = str(tmp_path / "landing")
    feeds = read_table(spark, sf, "feed_docs")
    first = feeds.where(F.col("status") == 200).orderBy("response_id").limit(1)
    url, body = first.select("url", "body").first()
    first.write.parquet(f"{landing}/feed_docs.parquet/a")
    out = str(tmp_path / "out")
    before = live.stream_load_plays(spark, landing, out, batch_bytes=1).count()
    assert before > 0
    # A newer fetch of the same game whose feed has a single play (made up for the test).
    newer = spark.createDataFrame(
        [(10**12, url, 200, '{"gamePk": 1, "gameData": {"game": {"season": "20202021"}}, '
          '"liveData": {"plays": {"allPlays": [{"result": {"event": "Faceoff"}}]}}}',
          dt.datetime(2100, 1, 1))],
        schemas.RESPONSE,
    )
    newer.write.parquet(f"{landing}/feed_docs.parquet/b")
    after = live.stream_load_plays(spark, landing, out, batch_bytes=1)
    assert [(r.gamePk, r.play_idx, r.event) for r in after.collect()] == [(1, 0, "Faceoff")]


def test_stream_live_scores_match_batch_count(spark, sf, tmp_path):
    landing = str(tmp_path / "landing")
    split_table(spark, sf, "feed_docs", landing, 3, "response_id")
    got = live.stream_live_scores(spark, landing, str(tmp_path / "out"), batch_bytes=1)
    plays = jobs.load_plays(spark, sf, out_dir=str(tmp_path / "batch"))
    want = (plays.where((F.col("event") == "Goal") & F.col("period").between(1, 4) & F.col("team_id").isNotNull())
            .groupBy("gamePk", "team_id").agg(F.count(F.lit(1)).alias("goals")))
    assert rows_of(got) == rows_of(want)


def test_stream_hourly_attempts_equals_batch(spark, sf, tmp_path):
    landing = str(tmp_path / "landing")
    split_table(spark, sf, "plays", landing, 4, "gamePk")
    got = live.stream_hourly_attempts(spark, landing, str(tmp_path / "out"), batch_bytes=1)
    plays = read_table(spark, sf, "plays").where(F.col("p1_type").isin("Shooter", "Scorer"))
    t = F.try_to_timestamp("dateTime", F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    want = (plays.where(t.isNotNull())
            .groupBy(F.date_trunc("hour", t).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("event") == "Goal").alias("goals")))
    assert rows_of(got) == rows_of(want)


def _attempt(idx, when, event="Shot"):
    row = {f.name: None for f in schemas.PLAYS.fields}
    row.update(gamePk=1, play_idx=idx, season="20202021", event=event, period=1, p1_id=5, p1_type="Shooter",
               dateTime=when)
    return row


def test_stream_late_drop_windows_drops_rows_past_the_bound(spark, tmp_path):
    landing = str(tmp_path / "landing")
    folder = f"{landing}/plays.parquet"
    batches = [
        [_attempt(0, "2021-01-01T10:05:00Z"), _attempt(1, "2021-01-01T10:30:00Z", "Goal")],
        [_attempt(2, "2021-01-01T13:10:00Z")],  # watermark moves to 11:10: the 10:00 window closes
        [_attempt(3, "2021-01-01T10:50:00Z"),  # late for a closed window: dropped
         _attempt(4, "2021-01-01T12:20:00Z")],  # within the bound: counted
        [_attempt(5, "2021-01-01T18:00:00Z")],  # closes the 12:00 and 13:00 windows
    ]
    out = str(tmp_path / "out")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.PLAYS).write.parquet(f"{folder}/b{i}")
        got = live.stream_late_drop_windows(spark, landing, out, batch_bytes=1, lateness="1 hour")
    result = {r.window_start.strftime("%H:%M"): (r.attempts, r.goals) for r in got.collect()}
    assert result == {"10:00": (2, 1), "12:00": (1, 0), "13:00": (1, 0)}
