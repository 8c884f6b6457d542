"""All six tables change together, a rerun changes nothing, and a stopped run leaves the old ones."""

import pytest

from rinkframe import schemas
from rinkframe.plans import jobs, refresh
from rinkframe.sources import snapshots

from compare import assert_same, duck, rows_of


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir) -> str:
    return str(data_dir / request.param)


def contents(spark, snapshot):
    return {t: rows_of(snapshots.read_snapshot(spark, snapshot, t, schema)) for t, schema in schemas.STORED_TABLES.items() if t != "plays"}


def test_counts_and_rerun(spark, root, tmp_path):
    store = str(tmp_path / "store")
    first = jobs.refresh_all_tables(spark, root, store=store)
    assert_same(first, duck(root), refresh.REFRESH_ALL_TABLES_SQL)
    snapshot = snapshots.current_snapshot(spark, store)
    again = jobs.refresh_all_tables(spark, root, store=store)
    assert rows_of(again) == rows_of(first)
    assert snapshots.current_snapshot(spark, store) == snapshot
    rejected = jobs.quarantine_responses(spark, root).where("source <> 'roster_docs'")
    assert rows_of(spark.read.schema(rejected.schema).parquet(*snapshot["quarantine"])) == rows_of(rejected)


def test_tables_equal_those_of_single_updates(spark, data_dir, tmp_path):
    root, store = str(data_dir / "sf0.001"), str(tmp_path / "store")
    jobs.refresh_all_tables(spark, root, store=store)
    found = contents(spark, snapshots.current_snapshot(spark, store))
    for table, job in (("linescores", jobs.append_linescores), ("season_stats", jobs.upsert_season_stats), ("goal_stats", jobs.upsert_goal_stats),
                       ("rankings", jobs.upsert_rankings), ("player_seasons", jobs.refresh_player_seasons)):
        assert found[table] == rows_of(job(spark, root)), table


@pytest.mark.parametrize("stop_at", [0, 1, 3, 8])
def test_a_stopped_run_leaves_all_tables_as_they_were(spark, data_dir, tmp_path, monkeypatch, stop_at):
    root, store = str(data_dir / "sf0.001"), str(tmp_path / "store")
    writes = []
    write_part = snapshots.write_part

    def stopping(*args):
        if len(writes) == stop_at:
            raise InterruptedError
        writes.append(args[2])
        return write_part(*args)

    monkeypatch.setattr(snapshots, "write_part", stopping)
    with pytest.raises(InterruptedError):
        jobs.refresh_all_tables(spark, root, store=store)
    assert snapshots.current_snapshot(spark, store) is None
    monkeypatch.setattr(snapshots, "write_part", write_part)
    assert_same(jobs.refresh_all_tables(spark, root, store=store), duck(root), refresh.REFRESH_ALL_TABLES_SQL)


def test_only_one_of_two_runs_at_once_commits(spark, tmp_path):
    store = str(tmp_path / "store")
    snapshots.commit_snapshot(spark, store, {"plays": ["a"]}, None)
    with pytest.raises(FileExistsError):
        snapshots.commit_snapshot(spark, store, {"plays": ["b"]}, None)
    assert snapshots.current_snapshot(spark, store) == {"plays": ["a"]}
    snapshots.commit_snapshot(spark, store, {"plays": ["a", "b"]}, {"plays": ["a"]})
    assert snapshots.current_snapshot(spark, store) == {"plays": ["a", "b"]}
