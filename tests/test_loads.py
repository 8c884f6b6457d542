"""Loads of landed responses against plain-Python statements of the same
rules (tests/landed.py), at sf0.01 and on the odd tables."""

import pytest

from rinkframe import schemas
from rinkframe.plans import jobs

import landed
from compare import _norm


def rows(df):
    return sorted((tuple(_norm(v, 12) for v in r) for r in df.collect()), key=repr)


def norm(items):
    return sorted((tuple(_norm(v, 12) for v in r) for r in items), key=repr)


@pytest.fixture(params=["sf", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_load_linescores(spark, root, tmp_path):
    got = jobs.load_linescores(spark, root, out_dir=str(tmp_path / "out"))
    assert rows(got) == norm(landed.linescores(landed.read_rows(root, "schedule_docs")))
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert set(quarantine.columns) >= {"source", "response_id", "reason"}


def test_load_linescores_refuses_to_overwrite(spark, root, tmp_path):
    jobs.load_linescores(spark, root, out_dir=str(tmp_path / "out"))
    with pytest.raises(Exception):
        jobs.load_linescores(spark, root, out_dir=str(tmp_path / "out"))


def test_load_plays(spark, root, tmp_path):
    got = jobs.load_plays(spark, root, out_dir=str(tmp_path / "out"))
    assert got.columns == [f.name for f in schemas.PLAYS.fields]
    assert rows(got) == norm(landed.plays(landed.read_rows(root, "feed_docs")))


def test_load_goal_stats(spark, root, tmp_path):
    got = jobs.load_goal_stats(spark, root, out_dir=str(tmp_path / "out"))
    want = landed.goal_stats(landed.read_rows(root, "stat_docs"), schemas.GOAL_COUNTERS)
    assert rows(got) == norm(want)


def test_load_rankings(spark, root, tmp_path):
    got = jobs.load_rankings(spark, root, out_dir=str(tmp_path / "out"))
    want = landed.rankings(landed.read_rows(root, "stat_docs"), schemas.RANK_COLUMNS)
    assert rows(got) == norm(want)


def test_load_season_stats_keys_and_counts(spark, root, tmp_path):
    got = jobs.load_season_stats(spark, root, out_dir=str(tmp_path / "out"))
    keys = [(r.p_id, r.season) for r in got.select("p_id", "season").collect()]
    assert len(keys) == len(set(keys))
    want = {}
    for r, split in landed.first_split(landed.read_rows(root, "stat_docs"), "statsSingleSeason"):
        key = (landed.url_player(r["url"]), landed.get(split, "season"))
        order = (r["fetched_at"], r["response_id"])
        if key not in want or order > want[key][0]:
            want[key] = (order, landed.get(split, "stat") or {})
    assert set(keys) == set(want)
    by_key = {(r.p_id, r.season): r for r in got.collect()}
    for key, (_, stat) in want.items():
        row = by_key[key]
        for name in ("goals", "assists", "games"):
            v = stat.get(name)
            assert getattr(row, name) == (landed.as_int(v)), (key, name, v)
        v = stat.get("timeOnIce")
        assert row.timeOnIce == (None if v is None else str(v))


def test_load_player_seasons(spark, root, tmp_path):
    got = jobs.load_player_seasons(spark, root, out_dir=str(tmp_path / "out"))
    assert rows(got) == norm(landed.player_seasons(landed.read_rows(root, "people_docs")))


def test_roster_player_ids(spark, root):
    got = {r.p_id for r in jobs.roster_player_ids(spark, root).collect()}
    assert got == landed.roster_ids(landed.read_rows(root, "roster_docs"))


def test_schedule_game_ids(spark, root):
    got = sorted(r.gamePk for r in jobs.schedule_game_ids(spark, root).collect())
    assert got == sorted(landed.game_ids(landed.read_rows(root, "schedule_docs")))


def test_participant_overflow(spark, root):
    got = rows(jobs.participant_overflow(spark, root))
    assert got == norm(landed.participant_overflow(landed.read_rows(root, "feed_docs")))


def test_missing_feeds(spark, root):
    got = rows(jobs.missing_feeds(spark, root))
    want = landed.missing_feeds(landed.read_rows(root, "schedule_docs"), landed.read_rows(root, "feed_docs"))
    assert got == norm(want)


def test_quarantine_reasons(spark, root, tmp_path):
    got = rows(jobs.quarantine_responses(spark, root, out_dir=str(tmp_path / "q")))
    want = []
    for t in schemas.RESPONSE_TABLES:
        for r in landed.read_rows(root, t):
            why = landed.reason(r)
            if why:
                want.append((t, r["response_id"], r["url"], r["status"], why))
    assert got == norm(want)


def test_malformed_json_lines_are_set_aside(spark, tmp_path):
    from rinkframe.sources import files

    landing = tmp_path / "landing"
    landing.mkdir()
    # Made up for the test: the second line breaks off, as an interrupted run leaves it.
    (landing / "games.json").write_text('{"gamePk": 1, "season": null}\n{"gamePk": 2, "sea\n{"gamePk": 3, "season": "20202021"}\n')
    (landing / "broken.json").write_text('{"gamePk"\n')
    out = str(tmp_path / "tables")
    assert files.convert_json_dir(spark, str(landing), out) == [("games", f"{out}/games")]
    assert sorted(row.gamePk for row in spark.read.parquet(f"{out}/games").collect()) == [1, 3]
    assert [row[files.MALFORMED] for row in spark.read.parquet(f"{out}/games-malformed").collect()] == ['{"gamePk": 2, "sea']
    assert spark.read.parquet(f"{out}/broken-malformed").count() == 1


def test_only_whole_json_objects_are_usable(spark):
    from rinkframe.sources.responses import rejection_reason

    # Bodies made up for the test.
    reasons = {
        '{"a": [1, {"b": "it\'s"}]}\n': None, '{}': None, '{"a": 1, "a": 2}': None,
        '{"a": 1} trailing': "malformed", '{"a": 1}}': "malformed", '{"a": 1}]': "malformed", '{"a": 1}{"b": 2}': "malformed",
        "{'a': 1}": "malformed", '{"a": ': "malformed", "": "malformed", "[1]": "malformed", "null\n": "empty_body",
    }
    rows = spark.createDataFrame([(200, body) for body in reasons], "status int, body string")
    assert {row.body: row.reason for row in rows.select("body", rejection_reason().alias("reason")).collect()} == reasons
