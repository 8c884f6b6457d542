"""Plan checks: filters reach the Parquet scan, scans read only the columns
they need, no row-at-a-time Python UDFs, and no window over a whole table."""

import re
import uuid

import pytest

from rinkframe.operators.stats import goalie_save_pct
from rinkframe.plans import gather, jobs
from rinkframe.schemas import PLAYS
from rinkframe.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [
    "shot_shares", "goals_by_period", "shots_by_period", "shot_map", "shot_zone_grid", "shot_distance_stats",
    "rebound_attempts", "team_period_goals", "goalie_save_pct", "assist_pairs", "top_scorers",
    "faceoff_win_pct", "team_season_records", "points_per_game", "player_career_summary", "traded_players",
    "plays_vs_linescores", "plays_vs_season_stats", "players_missing_stats", "ordered_rankings",
    "goal_stat_rows", "other_stat_rows", "latest_team", "report_header", "player_report",
    "report_completeness", "player_name_variants", "player_event_roles", "load_plays", "rebuild_goal_stats",
    "rebuild_rankings", "player_game_log", "scout_upcoming_games",
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_row_at_a_time_python_and_no_global_window(spark, sf, name):
    text = plan(getattr(jobs, name)(spark, sf))
    assert "BatchEvalPython" not in text
    for line in text.splitlines():
        if re.search(r"\bWindow \[", line):
            # Window [functions], [partition spec], [order spec]: the partition spec is never empty.
            assert not re.search(r"\], \[\], \[", line), line


def test_lookup_filters_reach_the_scan(spark, sf):
    text = plan(jobs.player_season_lookup(spark, sf))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(season,20152016\)", text)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(p_id,7777777\)", text)


def test_shot_shares_reads_only_needed_columns(spark, sf):
    text = plan(jobs.shot_shares(spark, sf))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["event", "p1_id", "p1_type", "season"]


@pytest.mark.parametrize("name", ["team_period_goals", "goalie_save_pct", "top_scorers", "shot_zone_grid", "players_missing_stats"])
def test_reduced_plays_are_read_without_names(spark, sf, name):
    assert "p1_name" not in plan(getattr(jobs, name)(spark, sf))


def test_report_for_requests_reads_plays_once_and_filters_first(spark, sf):
    lines = plan(jobs.report_for_requests(spark, sf)).splitlines()
    scans = [i for i, line in enumerate(lines) if re.search(r"FileScan parquet.*plays\.parquet", line)]
    assert len(scans) == 1
    # Plans are read from the bottom: the first step that joins or aggregates the scanned rows is the filter by requested keys.
    assert "LeftSemi" in next(line for line in reversed(lines[:scans[0]]) if "Join" in line or "Aggregate" in line)


def test_loads_read_bodies_twice_at_most(spark, sf, tmp_path):
    scans = tmp_path / "scans"
    scans.mkdir()

    def noted(batches):
        for batch in batches:
            (scans / uuid.uuid4().hex).write_text(str(batch.num_rows))
            yield batch

    feeds = read_table(spark, sf, "feed_docs")
    watched = feeds.coalesce(1).mapInArrow(noted, feeds.schema)
    gather.load_plays(spark, watched, str(tmp_path / "out")).count()
    assert sum(int(file.read_text()) for file in scans.iterdir()) <= 2 * feeds.count()


@pytest.mark.parametrize("name", ["dedupe_plays", "goalie_save_pct", "goalie_report"])
def test_plays_are_sorted_after_their_shuffle(spark, sf, name):
    """Below the shuffle a task would sort a whole piece of an input file."""
    text = plan(getattr(jobs, name)(spark, sf))
    for scan in re.finditer(r"FileScan parquet \[gamePk", text):
        above = text[:scan.start()]
        assert "Sort" not in above[above.rindex("Exchange"):]


@pytest.mark.parametrize("name", ["goalie_save_pct", "goalie_report"])
def test_only_shots_are_shuffled_with_their_details(spark, sf, name):
    text = plan(getattr(jobs, name)(spark, sf))
    for scan in re.finditer(r"FileScan parquet \[gamePk", text):
        above = text[:scan.start()]
        assert re.search(r"CASE WHEN .*p4_type.* END AS details", above[above.rindex("Exchange"):])


def test_a_repeated_play_counts_as_the_row_that_is_kept(spark):
    """The smallest row of each play decides whether it is a shot at all."""
    rows = [  # made up for the test
        (1, 1, "Shot", 1, 7), (1, 1, "Hit", 1, 7),
        (1, 2, "Goal", 2, 8), (1, 2, "Shot", 2, 7),
        (1, 3, "Shot", 5, 7), (1, 3, "Shot", 3, 8), (1, 3, "Shot", 3, 7),
        (1, 4, None, 1, 7), (1, 4, "Shot", 1, 7),
        (1, 5, "Shot", None, 7), (1, 5, "Shot", 1, 7),
    ]
    made = [{"gamePk": game, "play_idx": play, "season": "20152016", "event": event, "period": period, "p2_type": "Goalie", "p2_id": goalie}
            for game, play, event, period, goalie in rows]
    plays = spark.createDataFrame([tuple(row.get(name) for name in PLAYS.names) for row in made], PLAYS)
    assert sorted(map(tuple, goalie_save_pct(plays).collect())) == [(7, "20152016", 1, 1, 0, 1.0), (8, "20152016", 1, 0, 1, 0.0)]


def test_matchups_are_ranked_before_games_repeat_them(spark, sf):
    windows = [line for line in plan(jobs.scout_matchups(spark, sf)).splitlines() if re.search(r"\bWindow \[", line)]
    assert windows and not any("gamePk" in line for line in windows)
