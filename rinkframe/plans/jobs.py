"""One job per query: each takes ``(spark, root)`` -- a session and the folder
holding the tables as ``<root>/<table>.parquet`` -- and returns a DataFrame.

The jobs only wire stored or landed tables into operators; all the logic
lives in ``rinkframe.operators``, ``rinkframe.plans`` and
``rinkframe.streaming``.  Jobs that store tables write them to a new folder
under the session's checkpoint folder (``spark.checkpoint.dir``) unless an
output folder is passed, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rinkframe import schemas
from rinkframe.operators import approx as A
from rinkframe.operators import dedupe as D
from rinkframe.operators import games as G
from rinkframe.operators import graph as GR
from rinkframe.operators import manpower as MP
from rinkframe.operators import models as M
from rinkframe.operators import players as P
from rinkframe.operators import quality as Q
from rinkframe.operators import ratings as RT
from rinkframe.operators import rebuild as RB
from rinkframe.operators import report as RP
from rinkframe.operators import scouting as SC
from rinkframe.operators import shots as SH
from rinkframe.operators import stats as ST
from rinkframe.plans import gather as GA
from rinkframe.plans import incremental as INC
from rinkframe.plans import refresh as RF
from rinkframe.session import new_work_dir
from rinkframe.sources import files
from rinkframe.sources import responses as R
from rinkframe.sources.tables import read_table, table_path
from rinkframe.streaming import live as LV


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or new_work_dir(spark, purpose)


def _store(spark: SparkSession, df: DataFrame, out_dir: str, table: str, schema=None) -> DataFrame:
    path = files.write_table(df, f"{out_dir.rstrip('/')}/{table}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


# ---- shots and the report's charts ---------------------------------------

def player_shots(spark: SparkSession, root: str) -> DataFrame:
    return SH.player_shots(_t(spark, root, "plays"))


def shot_shares(spark: SparkSession, root: str) -> DataFrame:
    return SH.shot_shares(_t(spark, root, "plays"))


def goals_by_period(spark: SparkSession, root: str) -> DataFrame:
    return SH.goals_by_period(_t(spark, root, "plays"))


def shots_by_period(spark: SparkSession, root: str) -> DataFrame:
    return SH.shots_by_period(_t(spark, root, "plays"))


def shot_map(spark: SparkSession, root: str) -> DataFrame:
    return SH.shot_map(_t(spark, root, "plays"))


def shot_zone_grid(spark: SparkSession, root: str) -> DataFrame:
    return SH.shot_zone_grid(_t(spark, root, "plays"))


def shot_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    return SH.shot_distance_stats(_t(spark, root, "plays"))


def rebound_attempts(spark: SparkSession, root: str) -> DataFrame:
    return SH.rebound_attempts(_t(spark, root, "plays"))


def game_clock(spark: SparkSession, root: str) -> DataFrame:
    return SH.game_clock(_t(spark, root, "plays"))


def off_rink_events(spark: SparkSession, root: str) -> DataFrame:
    return SH.off_rink_events(_t(spark, root, "plays"))


# ---- team and player statistics from plays -------------------------------

def dedupe_plays(spark: SparkSession, root: str) -> DataFrame:
    return D.dedupe_plays(_t(spark, root, "plays"))


def team_period_goals(spark: SparkSession, root: str) -> DataFrame:
    return ST.team_period_goals(_t(spark, root, "plays"))


def goalie_save_pct(spark: SparkSession, root: str) -> DataFrame:
    return ST.goalie_save_pct(_t(spark, root, "plays"))


def assist_pairs(spark: SparkSession, root: str) -> DataFrame:
    return ST.assist_pairs(_t(spark, root, "plays"))


def top_scorers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ST.top_scorers(_t(spark, root, "plays"), k)


def faceoff_win_pct(spark: SparkSession, root: str) -> DataFrame:
    return ST.faceoff_win_pct(_t(spark, root, "plays"))


def player_event_roles(spark: SparkSession, root: str) -> DataFrame:
    return ST.player_event_roles(_t(spark, root, "plays"))


def player_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return Q.player_name_variants(_t(spark, root, "plays"))


def assist_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return GR.assist_pagerank(_t(spark, root, "plays"))


def xg_model(spark: SparkSession, root: str) -> DataFrame:
    return M.xg_model(_t(spark, root, "plays"))


def goals_above_expected(spark: SparkSession, root: str) -> DataFrame:
    return M.goals_above_expected(_t(spark, root, "plays"))


def approx_distinct_shooters(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_shooters(_t(spark, root, "plays"))


def approx_shot_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_shot_distance_quantiles(_t(spark, root, "plays"))


def approx_frequent_shooters(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_frequent_shooters(_t(spark, root, "plays"))


# ---- linescores, stints and season statistics ----------------------------

def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    return ST.team_season_records(_t(spark, root, "linescores"))


def team_elo(spark: SparkSession, root: str) -> DataFrame:
    return RT.team_elo(_t(spark, root, "linescores"))


def player_career_summary(spark: SparkSession, root: str) -> DataFrame:
    return ST.player_career_summary(_t(spark, root, "player_seasons"))


def traded_players(spark: SparkSession, root: str) -> DataFrame:
    return ST.traded_players(_t(spark, root, "player_seasons"))


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    return GR.teammate_components(_t(spark, root, "player_seasons"))


def stint_number_check(spark: SparkSession, root: str) -> DataFrame:
    return Q.stint_number_check(_t(spark, root, "player_seasons"))


def latest_team(spark: SparkSession, root: str) -> DataFrame:
    return RP.latest_team(_t(spark, root, "player_seasons")).select(
        "p_id", "season", "team_id", "team_name", "team_num_this_season"
    )


def report_header(spark: SparkSession, root: str) -> DataFrame:
    return RP.report_header(_t(spark, root, "player_seasons"))


def player_name_search(spark: SparkSession, root: str, query: str = "kessenridge") -> DataFrame:
    return RP.player_name_search(_t(spark, root, "player_seasons"), query)


def points_per_game(spark: SparkSession, root: str) -> DataFrame:
    return ST.points_per_game(_t(spark, root, "season_stats"))


def season_stats_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return Q.season_stats_conflicts(_t(spark, root, "season_stats"))


def player_style_clusters(spark: SparkSession, root: str) -> DataFrame:
    return M.player_style_clusters(_t(spark, root, "season_stats"))


def player_season_lookup(spark: SparkSession, root: str, p_id: int = 7777777, season: str = "20152016") -> DataFrame:
    return RP.player_season_lookup(_t(spark, root, "season_stats"), p_id, season)


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    return D.first_per_key(_t(spark, root, "season_stats"), ["p_id", "season"])


def player_season_grid(spark: SparkSession, root: str, start: str = "20112012", end: str = "20192020") -> DataFrame:
    return RP.player_season_grid(_t(spark, root, "player_seasons"), _t(spark, root, "season_stats"), start, end)


def ordered_rankings(spark: SparkSession, root: str) -> DataFrame:
    return RP.ordered_rankings(_t(spark, root, "rankings"))


def rank_rows(spark: SparkSession, root: str) -> DataFrame:
    return RP.rank_rows(_t(spark, root, "rankings"))


def goal_stat_rows(spark: SparkSession, root: str) -> DataFrame:
    return RP.goal_stat_rows(_t(spark, root, "goal_stats"))


def other_stat_rows(spark: SparkSession, root: str) -> DataFrame:
    return RP.other_stat_rows(_t(spark, root, "season_stats"))


# ---- reconciliations ------------------------------------------------------

def plays_vs_linescores(spark: SparkSession, root: str) -> DataFrame:
    return Q.plays_vs_linescores(_t(spark, root, "plays"), _t(spark, root, "linescores"))


def plays_vs_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return Q.plays_vs_season_stats(_t(spark, root, "plays"), _t(spark, root, "season_stats"))


def hits_vs_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return Q.hits_vs_season_stats(_t(spark, root, "plays"), _t(spark, root, "season_stats"))


def penalty_minutes_check(spark: SparkSession, root: str) -> DataFrame:
    return Q.penalty_minutes_check(_t(spark, root, "season_stats"), _t(spark, root, "plays"), _t(spark, root, "penalties"))


def players_missing_stats(spark: SparkSession, root: str) -> DataFrame:
    return Q.players_missing_stats(_t(spark, root, "plays"), _t(spark, root, "season_stats"))


def restrict_plays_to_schedule(spark: SparkSession, root: str) -> DataFrame:
    return G.restrict_to_ids(_t(spark, root, "plays"), _t(spark, root, "linescores"), "gamePk")


def rebuild_goal_stats(spark: SparkSession, root: str) -> DataFrame:
    return RB.rebuild_goal_stats(_t(spark, root, "plays"))


def rebuild_rankings(spark: SparkSession, root: str) -> DataFrame:
    return RB.rebuild_rankings(_t(spark, root, "season_stats"))


def player_game_log(spark: SparkSession, root: str) -> DataFrame:
    return RB.player_game_log(_t(spark, root, "plays"))


def win_probability(spark: SparkSession, root: str) -> DataFrame:
    return M.win_probability(_t(spark, root, "plays"), _t(spark, root, "linescores"))


def special_teams(spark: SparkSession, root: str) -> DataFrame:
    return MP.special_teams(_t(spark, root, "plays"), _t(spark, root, "penalties"))


def rebuild_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return MP.rebuild_season_stats(_t(spark, root, "plays"), _t(spark, root, "penalties"))


def scout_matchups(spark: SparkSession, root: str) -> DataFrame:
    return SC.scout_matchups(_t(spark, root, "schedule_docs"), _t(spark, root, "player_seasons"), _t(spark, root, "plays"))


def scout_upcoming_games(spark: SparkSession, root: str) -> DataFrame:
    return SC.scout_upcoming_games(_t(spark, root, "schedule_docs"), _t(spark, root, "player_seasons"), _t(spark, root, "plays"))


# ---- the report -------------------------------------------------------------

def _report_tables(spark: SparkSession, root: str):
    return [_t(spark, root, n) for n in ("plays", "goal_stats", "season_stats", "rankings", "player_seasons")]


def report_completeness(spark: SparkSession, root: str) -> DataFrame:
    return RP.report_completeness(*_report_tables(spark, root))


def player_report(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    return RP.player_report(*_report_tables(spark, root), keys=keys)


def goalie_report(spark: SparkSession, root: str) -> DataFrame:
    return RP.goalie_report(_t(spark, root, "plays"), _t(spark, root, "player_seasons"))


def validate_report_requests(spark: SparkSession, root: str) -> DataFrame:
    return RP.validate_report_requests(_t(spark, root, "report_requests"))


def report_for_requests(spark: SparkSession, root: str) -> DataFrame:
    return RP.report_for_requests(_t(spark, root, "report_requests"), *_report_tables(spark, root))


# ---- landed responses ----------------------------------------------------------

def select_schedules(spark: SparkSession, root: str, start: str = "20202021", end: str = "20212022",
                     regular_only: bool = True, team_id: int | None = 14) -> DataFrame:
    chosen = R.select_by_url(_t(spark, root, "schedule_docs"), start, end, regular_only, team_id)
    return chosen.select("response_id", "url", "status", "fetched_at")


def schedule_game_ids(spark: SparkSession, root: str, start: str = "20202021", end: str = "20212022",
                      regular_only: bool = True) -> DataFrame:
    chosen = R.select_by_url(_t(spark, root, "schedule_docs"), start, end, regular_only, None)
    return G.game_ids(chosen)


def roster_player_ids(spark: SparkSession, root: str, start: str = "20202021", end: str = "20202021") -> DataFrame:
    return P.roster_player_ids(_t(spark, root, "roster_docs"), start, end)


def participant_overflow(spark: SparkSession, root: str) -> DataFrame:
    return G.participant_overflow(_t(spark, root, "feed_docs"))


def missing_feeds(spark: SparkSession, root: str) -> DataFrame:
    return G.missing_feeds(_t(spark, root, "schedule_docs"), _t(spark, root, "feed_docs"))


def quarantine_responses(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    sources = {name: _t(spark, root, name) for name in schemas.RESPONSE_TABLES}
    out = _out(spark, out_dir, "quarantine")
    return _store(spark, GA.quarantine(sources), out, "quarantine")


def request_manifest(spark: SparkSession, root: str, base_url: str = "https://api.rinkdata.test/",
                     start: str = "20202021", end: str = "20202021", regular_only: bool = True) -> DataFrame:
    return GA.request_manifest(spark, _t(spark, root, "schedule_docs"), _t(spark, root, "roster_docs"),
                               base_url, start, end, regular_only)


def _load(spark: SparkSession, rows: DataFrame, responses: DataFrame, source: str, table: str,
          schema, out_dir: str | None) -> DataFrame:
    out = _out(spark, out_dir, f"load-{table}")
    files.write_table(R.rejected_responses(responses, source), f"{out.rstrip('/')}/quarantine")
    return _store(spark, rows, out, table, schema)


def load_linescores(spark: SparkSession, root: str, start: str = "20202021", end: str = "20202021",
                    regular_only: bool = True, out_dir: str | None = None) -> DataFrame:
    docs = _t(spark, root, "schedule_docs")
    rows = G.linescores(R.select_by_url(docs, start, end, regular_only, None))
    return _load(spark, rows, docs, "schedule_docs", "linescores", schemas.LINESCORES, out_dir)


def load_plays(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return GA.load_plays(spark, _t(spark, root, "feed_docs"), _out(spark, out_dir, "load-plays"))


def load_goal_stats(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    docs = _t(spark, root, "stat_docs")
    return _load(spark, P.goal_stats(docs), docs, "stat_docs", "goal_stats", schemas.GOAL_STATS, out_dir)


def load_season_stats(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    docs = _t(spark, root, "stat_docs")
    return _load(spark, P.season_stats(docs), docs, "stat_docs", "season_stats", schemas.SEASON_STATS, out_dir)


def load_rankings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    docs = _t(spark, root, "stat_docs")
    return _load(spark, P.rankings(docs), docs, "stat_docs", "rankings", schemas.RANKINGS, out_dir)


def load_player_seasons(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    docs = _t(spark, root, "people_docs")
    return _load(spark, P.player_seasons(docs), docs, "people_docs", "player_seasons",
                 schemas.PLAYER_SEASONS, out_dir)


def gather_season_range(spark: SparkSession, root: str, start: str = "20202021", end: str = "20202021",
                        regular_only: bool = True, out_dir: str | None = None) -> DataFrame:
    t = {name: _t(spark, root, name) for name in schemas.RESPONSE_TABLES}
    return GA.gather_season_range(
        spark, t["schedule_docs"], t["roster_docs"], t["feed_docs"], t["stat_docs"], t["people_docs"],
        _out(spark, out_dir, "gather"), start, end, regular_only,
    )


def export_plays_jsonl(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    path = f"{_out(spark, out_dir, 'export').rstrip('/')}/plays.jsonl"
    files.write_jsonl(_t(spark, root, "plays"), path)
    return files.read_jsonl(spark, path, schemas.PLAYS)


# ---- incremental maintenance ---------------------------------------------------

def append_new_season_plays(spark: SparkSession, root: str, parts_dir: str | None = None) -> DataFrame:
    return INC.append_new_season_plays(
        spark, [table_path(root, "plays")], _out(spark, parts_dir, "plays-parts"), _t(spark, root, "feed_docs")
    )


def append_linescores(spark: SparkSession, root: str, parts_dir: str | None = None) -> DataFrame:
    return INC.append_linescores(
        spark, [table_path(root, "linescores")], _out(spark, parts_dir, "linescore-parts"),
        _t(spark, root, "schedule_docs"),
    )


def upsert_season_stats(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    return INC.store_merged(spark, _t(spark, root, "season_stats"), _t(spark, root, "stat_docs"), INC.upsert_season_stats,
                            _out(spark, table_dir, "season-stats-versions"))


def upsert_goal_stats(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    return INC.store_merged(spark, _t(spark, root, "goal_stats"), _t(spark, root, "stat_docs"), INC.upsert_goal_stats,
                            _out(spark, table_dir, "goal-stats-versions"))


def upsert_rankings(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    return INC.store_merged(spark, _t(spark, root, "rankings"), _t(spark, root, "stat_docs"), INC.upsert_rankings,
                            _out(spark, table_dir, "rankings-versions"))


def refresh_player_seasons(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    return INC.store_merged(spark, _t(spark, root, "player_seasons"), _t(spark, root, "people_docs"), INC.refresh_player_seasons,
                            _out(spark, table_dir, "player-seasons-versions"))


def refresh_all_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    responses = {name: _t(spark, root, name) for name in schemas.RESPONSE_TABLES if name != "roster_docs"}
    first = {name: [table_path(root, name)] for name in schemas.STORED_TABLES}
    return RF.rows_by_season(spark, RF.refresh_tables(spark, _out(spark, store, "stored-tables"), first, responses))


# ---- streams ------------------------------------------------------------------------

def stream_load_plays(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return LV.stream_load_plays(spark, root, _out(spark, out_dir, "stream-plays"))


def stream_shot_shares(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return LV.stream_shot_shares(spark, root, _out(spark, out_dir, "stream-shares"))


def stream_live_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return LV.stream_live_scores(spark, root, _out(spark, out_dir, "stream-scores"))


def stream_hourly_attempts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return LV.stream_hourly_attempts(spark, root, _out(spark, out_dir, "stream-hourly"))


def stream_late_drop_windows(spark: SparkSession, root: str, out_dir: str | None = None,
                             lateness: str = "2 hours") -> DataFrame:
    return LV.stream_late_drop_windows(spark, root, _out(spark, out_dir, "stream-late"), lateness)
