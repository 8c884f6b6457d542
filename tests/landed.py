"""Plain-Python statements of the load rules over landed responses, used as
brute-force expectations for the Spark loads."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pyarrow.parquet as pq

TOP_LEAGUE = "National Hockey League"


def read_rows(root: str, table: str) -> list[dict]:
    return pq.read_table(Path(root) / f"{table}.parquet").to_pylist()


def parse_object(body):
    if body is None or body.strip() == "null":
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def reason(row) -> str | None:
    status, body = row["status"], row["body"]
    if status is None:
        return "no_response"
    if status < 200 or status > 399:
        return "http_error"
    if body is None or body.strip() == "null":
        return "empty_body"
    if parse_object(body) is None:
        return "malformed"
    return None


def usable(rows):
    return [dict(r, doc=parse_object(r["body"])) for r in rows if reason(r) is None]


def latest_per_url(rows):
    best = {}
    for r in usable(rows):
        k = (r["fetched_at"], r["response_id"])
        if r["url"] not in best or k > (best[r["url"]]["fetched_at"], best[r["url"]]["response_id"]):
            best[r["url"]] = r
    return list(best.values())


def url_param(url: str, key: str):
    if "?" not in url:
        return None
    query = url.split("?", 1)[1].split("#", 1)[0]
    for part in query.split("&"):
        if part.startswith(key + "="):
            return part[len(key) + 1:]
    return None


def selected(url: str, y0: int, y1: int, regular_only: bool = True, team=None) -> bool:
    season = url_param(url, "season")
    try:
        year = int(season[:4]) if season is not None else None
    except ValueError:
        year = None
    if year is None or not (y0 <= year <= y1):
        return False
    if regular_only and url_param(url, "gameType") != "R":
        return False
    if team is None:
        return url_param(url, "teamId") is None
    return url_param(url, "teamId") == str(team)


def get(d, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(d, list) or len(d) <= p:
                return None
            d = d[p]
        else:
            if not isinstance(d, dict):
                return None
            d = d.get(p)
    return d


def as_int(v):
    if isinstance(v, bool):
        return None
    return v if isinstance(v, int) else None


# ---- per-table rules ------------------------------------------------------------

def linescores(schedule_rows, y0=2020, y1=2020):
    chosen = [r for r in schedule_rows if selected(r["url"], y0, y1)]
    entries = []
    for r in latest_per_url(chosen):
        for di, d in enumerate(get(r["doc"], "dates") or []):
            for gi, g in enumerate(get(d, "games") or []):
                if get(g, "status", "abstractGameState") == "Final" and get(g, "gamePk") is not None \
                        and get(g, "season") is not None:
                    entries.append(((r["fetched_at"], r["response_id"], di, gi), g))
    first = {}
    for order, g in sorted(entries, key=lambda e: e[0]):
        first.setdefault(g["gamePk"], g)
    out = []
    for pk, g in first.items():
        def side(which, *path, g=g):
            return get(g, "linescore", "teams", which, *path)

        out.append((pk, g["season"], side("away", "team", "id"), side("away", "team", "name"),
                    side("away", "goals"), side("away", "shotsOnGoal"), side("home", "team", "id"),
                    side("home", "team", "name"), side("home", "goals"), side("home", "shotsOnGoal")))
    return out


def plays(feed_rows):
    out = []
    for r in latest_per_url(feed_rows):
        doc = r["doc"]
        pk = get(doc, "gamePk")
        if pk is None:
            continue
        season = get(doc, "gameData", "game", "season")
        for i, p in enumerate(get(doc, "liveData", "plays", "allPlays") or []):
            coords = get(p, "coordinates")
            two = isinstance(coords, dict) and len(coords) == 2
            x = coords.get("x") if two else None
            y = coords.get("y") if two else None
            players = get(p, "players") or []
            def slot(n, *path, players=players):
                return get(players, n, *path)

            out.append((
                pk, i, season, get(p, "result", "event"), get(p, "about", "period"),
                get(p, "about", "periodTime"), get(p, "about", "dateTime"),
                None if x is None else float(x), None if y is None else float(y), get(p, "team", "id"),
                *[slot(n, "player", "id") for n in range(4)],
                *[slot(n, "playerType") for n in range(4)],
                *[slot(n, "player", "fullName") for n in range(4)],
            ))
    return out


def first_split(stat_rows, kind):
    rows = [r for r in stat_rows if f"stats={kind}" in r["url"]]
    for r in latest_per_url(rows):
        split = get(r["doc"], "stats", 0, "splits", 0)
        if split is not None:
            yield r, split


def url_player(url):
    m = re.search(r"/([0-9]+)", url)
    return int(m.group(1)) if m else None


def url_last_number(url):
    m = re.search(r"([0-9]+)[^0-9]*$", url)
    return m.group(1) if m else None


def goal_stats(stat_rows, counters):
    out = []
    for r, split in first_split(stat_rows, "goalsByGameSituation"):
        stat = get(split, "stat") or {}
        out.append((url_player(r["url"]), url_last_number(r["url"]),
                    *[(stat[k] if k in stat else 0) for k in counters]))
    return out


def _latest_by_key(items):
    best = {}
    for order, key, row in items:
        if key not in best or order > best[key][0]:
            best[key] = (order, row)
    return [row for _, row in best.values()]


def rankings(stat_rows, ranks):
    items = []
    for r, split in first_split(stat_rows, "regularSeasonStatRankings"):
        stat = get(split, "stat") or {}
        key = (url_player(r["url"]), get(split, "season"))
        items.append(((r["fetched_at"], r["response_id"]), key, (*key, *[stat.get(k) for k in ranks])))
    return _latest_by_key(items)


def player_seasons(people_rows):
    latest = latest_per_url(people_rows)
    persons, careers = {}, {}
    for r in latest:
        m = re.search(r"people/([0-9]+)", r["url"])
        if not m:
            continue
        key = int(m.group(1))
        if re.search(r"people/[0-9]+$", r["url"]):
            persons[key] = r["doc"]
        if "stats=yearByYear" in r["url"]:
            careers[key] = r["doc"]
    out = []
    for key, person in persons.items():
        if key not in careers:
            continue
        p_id, name = get(person, "people", 0, "id"), get(person, "people", 0, "fullName")
        prev, num = object(), 0
        for s in get(careers[key], "stats", 0, "splits") or []:
            if get(s, "league", "name") != TOP_LEAGUE:
                continue
            season = get(s, "season")
            num = num + 1 if season == prev else 0
            prev = season
            out.append((p_id, name, get(s, "team", "id"), get(s, "team", "name"), season, num))
    return out


def roster_ids(roster_rows, y0=2020, y1=2020):
    ids = set()
    for r in usable(roster_rows):
        season = url_param(r["url"], "season")
        try:
            year = int(season[:4]) if season else None
        except ValueError:
            year = None
        if year is None or not (y0 <= year <= y1):
            continue
        for t in get(r["doc"], "teams") or []:
            for e in get(t, "roster", "roster") or []:
                pid = get(e, "person", "id")
                if pid is not None:
                    ids.add(pid)
    return ids


def game_ids(schedule_rows, y0=2020, y1=2021):
    out = []
    for r in usable([r for r in schedule_rows if selected(r["url"], y0, y1)]):
        for d in get(r["doc"], "dates") or []:
            for g in get(d, "games") or []:
                if get(g, "gamePk") is not None:
                    out.append(g["gamePk"])
    return out


def participant_overflow(feed_rows):
    out = []
    for r in latest_per_url(feed_rows):
        pk = get(r["doc"], "gamePk")
        if pk is None:
            continue
        over = [len(get(p, "players") or []) - 4 for p in get(r["doc"], "liveData", "plays", "allPlays") or []]
        over = [n for n in over if n > 0]
        if over:
            out.append((pk, len(over), sum(over)))
    return out


def missing_feeds(schedule_rows, feed_rows):
    seasons = {}
    for r in usable(schedule_rows):
        for d in get(r["doc"], "dates") or []:
            for g in get(d, "games") or []:
                if get(g, "status", "abstractGameState") == "Final" and get(g, "gamePk") is not None:
                    s = get(g, "season")
                    cur = seasons.get(g["gamePk"])
                    seasons[g["gamePk"]] = s if cur is None else (cur if s is None else min(cur, s))
    have = {get(r["doc"], "gamePk") for r in usable(feed_rows)}
    return [(pk, s) for pk, s in seasons.items() if pk not in have]
