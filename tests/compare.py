"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = (
    "plays", "linescores", "season_stats", "goal_stats", "rankings", "player_seasons",
    "feed_docs", "schedule_docs", "roster_docs", "stat_docs", "people_docs", "report_requests", "penalties",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows_of(df, digits: int = 9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, digits: int = 9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(spark_df, con, sql: str, digits: int = 9):
    cols = [c for c in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    names = [c[0] for c in cols]
    assert spark_df.columns == names, (spark_df.columns, names)
    got, want = rows_of(spark_df, digits), duck_rows(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
