"""Appends and upserts: stored rows are kept, delivered keys replaced, and a
rerun gives the same table."""

import gzip

from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.plans import incremental, jobs
from rinkframe.sources import files
from rinkframe.sources.tables import read_table

from compare import rows_of


def test_append_new_season_plays_is_rerunnable(spark, sf, tmp_path):
    parts = str(tmp_path / "parts")
    first = jobs.append_new_season_plays(spark, sf, parts_dir=parts)
    stored = read_table(spark, sf, "plays")
    loaded = jobs.load_plays(spark, sf, out_dir=str(tmp_path / "load"))
    new = loaded.join(stored.select("gamePk").distinct(), "gamePk", "left_anti")
    assert rows_of(first) == rows_of(stored.unionByName(new))
    second = jobs.append_new_season_plays(spark, sf, parts_dir=parts)
    assert rows_of(second) == rows_of(first)


def test_append_linescores_is_rerunnable(spark, sf, tmp_path):
    parts = str(tmp_path / "parts")
    first = jobs.append_linescores(spark, sf, parts_dir=parts)
    stored = read_table(spark, sf, "linescores")
    assert first.count() >= stored.count()
    keys = first.join(stored.select("gamePk").distinct(), "gamePk", "left_anti")
    assert keys.count() == keys.select("gamePk").distinct().count()
    second = jobs.append_linescores(spark, sf, parts_dir=parts)
    assert rows_of(second) == rows_of(first)


def _check_upsert(spark, sf, tmp_path, job, table, load):
    merged = job(spark, sf, table_dir=str(tmp_path / "v"))
    stored = read_table(spark, sf, table)
    delivered = load(spark, sf, out_dir=str(tmp_path / "load"))
    kept = stored.join(delivered.select("p_id", "season"), ["p_id", "season"], "left_anti")
    assert rows_of(merged) == rows_of(kept.unionByName(delivered))
    again = job(spark, sf, table_dir=str(tmp_path / "v"))
    assert rows_of(again) == rows_of(merged)
    current = files.current_version(spark, str(tmp_path / "v"))
    assert current.endswith("/version-2")
    assert rows_of(spark.read.schema(stored.schema).parquet(current)) == rows_of(merged)


def test_a_second_upsert_starts_from_the_first(spark, tmp_path):
    def merge(stored, delivered):
        return incremental.replace_delivered(stored, delivered, ["k"])

    first, one, two = (spark.createDataFrame(rows, "k int, v string") for rows in (
        [(1, "a"), (2, "a"), (None, "a")], [(1, "b")], [(2, "c"), (3, "c")]))
    incremental.store_merged(spark, first, one, merge, str(tmp_path / "v"))
    got = incremental.store_merged(spark, first, two, merge, str(tmp_path / "v"))
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "b"), (2, "c"), (3, "c"), (None, "a")]


def test_upsert_season_stats(spark, sf, tmp_path):
    _check_upsert(spark, sf, tmp_path, jobs.upsert_season_stats, "season_stats", jobs.load_season_stats)


def test_upsert_goal_stats(spark, sf, tmp_path):
    _check_upsert(spark, sf, tmp_path, jobs.upsert_goal_stats, "goal_stats", jobs.load_goal_stats)


def test_upsert_rankings(spark, sf, tmp_path):
    _check_upsert(spark, sf, tmp_path, jobs.upsert_rankings, "rankings", jobs.load_rankings)


def test_refresh_player_seasons(spark, sf, tmp_path):
    merged = jobs.refresh_player_seasons(spark, sf, table_dir=str(tmp_path / "v"))
    stored = read_table(spark, sf, "player_seasons")
    loaded = jobs.load_player_seasons(spark, sf, out_dir=str(tmp_path / "load"))
    kept = stored.join(loaded.select("p_id").distinct(), "p_id", "left_anti")
    assert rows_of(merged) == rows_of(kept.unionByName(loaded))


def test_export_plays_jsonl_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "export")
    got = jobs.export_plays_jsonl(spark, odd, out_dir=out)
    assert rows_of(got) == rows_of(read_table(spark, odd, "plays"))
    line = spark.read.text(f"{out}/plays.jsonl").first()[0]
    assert all(f'"{f.name}":' in line for f in schemas.PLAYS.fields)


def test_exported_lines_are_compressed(spark, sf, tmp_path):
    jobs.export_plays_jsonl(spark, sf, out_dir=str(tmp_path))
    parts = list((tmp_path / "plays.jsonl").glob("part-*"))
    text = b"".join(gzip.decompress(part.read_bytes()) for part in parts)
    assert len(text.decode("utf-8").splitlines()) == read_table(spark, sf, "plays").count()
    assert 8 * sum(part.stat().st_size for part in parts) < len(text)


def test_gather_writes_the_load_rows(spark, sf, tmp_path):
    out = str(tmp_path / "gather")
    counts = {r.table: r.rows for r in jobs.gather_season_range(spark, sf, out_dir=out).collect()}
    ls = jobs.load_linescores(spark, sf, out_dir=str(tmp_path / "l1"))
    assert counts["linescores"] == ls.count()
    plays = jobs.load_plays(spark, sf, out_dir=str(tmp_path / "l2"))
    assert counts["plays"] == plays.join(ls.select("gamePk"), "gamePk", "left_semi").count()
    players = jobs.roster_player_ids(spark, sf)
    gs = jobs.load_goal_stats(spark, sf, out_dir=str(tmp_path / "l3"))
    assert counts["goal_stats"] == gs.join(players, "p_id", "left_semi").count()
    ps = jobs.load_player_seasons(spark, sf, out_dir=str(tmp_path / "l4"))
    assert counts["player_seasons"] == ps.count()
    try:
        jobs.gather_season_range(spark, sf, out_dir=out)
        raise AssertionError("a second run over existing tables must refuse to start")
    except FileExistsError:
        pass
    stored = spark.read.parquet(f"{out}/plays")
    assert stored.where(F.col("gamePk").isNull()).count() == 0
