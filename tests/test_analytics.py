"""Graph, rating, model and approximate queries against brute-force
statements or the laws their results must obey."""

import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from rinkframe.plans import jobs
from rinkframe.sources.tables import read_table

import landed


@pytest.fixture(params=["sf", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _dedupe(rows, keys):
    """The smallest row per key by the other columns, nulls first."""
    def order(r):
        return tuple((v is not None, v if v is not None else 0) for k, v in r.items() if k not in keys)
    best = {}
    for r in rows:
        k = tuple(r[c] for c in keys)
        if k not in best or order(r) < order(best[k]):
            best[k] = r
    return list(best.values())


def test_teammate_components(spark, root):
    rows = landed.read_rows(root, "player_seasons")
    parent = {r["p_id"]: r["p_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in rows:
        if r["team_id"] is not None:
            groups[(r["team_id"], r["season"])].append(r["p_id"])
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {p: find(p) for p in parent}
    smallest = {}
    for p, c in comp.items():
        smallest[c] = min(smallest.get(c, p), p)
    sizes = Counter(comp.values())
    want = sorted((p, smallest[comp[p]], sizes[comp[p]]) for p in parent)
    got = sorted(tuple(r) for r in jobs.teammate_components(spark, root).collect())
    assert got == want


def test_assist_pagerank(spark, root):
    plays = _dedupe(landed.read_rows(root, "plays"), ["gamePk", "play_idx"])
    w = Counter()
    for r in plays:
        if r["event"] == "Goal" and r["p1_type"] == "Scorer" and r["p1_id"] is not None:
            for n in (2, 3):
                if r[f"p{n}_type"] == "Assist" and r[f"p{n}_id"] is not None and r[f"p{n}_id"] != r["p1_id"]:
                    w[(r[f"p{n}_id"], r["p1_id"])] += 1
    nodes = sorted({u for u, _ in w} | {v for _, v in w})
    got = {r.p_id: r.score for r in jobs.assist_pagerank(spark, root).collect()}
    assert sorted(got) == nodes
    if not nodes:
        return
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = Counter()
    for (u, v), c in w.items():
        out[u] += c
    for (u, v), c in w.items():
        m[idx[v], idx[u]] += c / out[u]
    dangling = np.array([out[v] == 0 for v in nodes])
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        s = 0.15 / n + 0.85 * (m @ s + s[dangling].sum() / n)
    for v in nodes:
        assert abs(got[v] - s[idx[v]]) <= 1e-6 * s[idx[v]]


def test_team_elo(spark, root):
    games = _dedupe(landed.read_rows(root, "linescores"), ["gamePk"])
    games = [g for g in games if None not in (g["away_id"], g["home_id"], g["away_goals"], g["home_goals"])]
    rating, played = defaultdict(lambda: 1500.0), Counter()
    for g in sorted(games, key=lambda g: (g["season"], g["gamePk"])):
        ra, rh = rating[g["away_id"]], rating[g["home_id"]]
        eh = 1 / (1 + 10 ** ((ra - rh) / 400))
        sh = 1.0 if g["home_goals"] > g["away_goals"] else 0.5 if g["home_goals"] == g["away_goals"] else 0.0
        rating[g["home_id"]] = rh + 20 * (sh - eh)
        rating[g["away_id"]] = ra - 20 * (sh - eh)
        played[g["home_id"]] += 1
        played[g["away_id"]] += 1
    got = {r.team_id: (r.rating, r.games) for r in jobs.team_elo(spark, root).collect()}
    assert set(got) == set(played)
    for t in played:
        assert got[t][1] == played[t]
        assert math.isclose(got[t][0], rating[t], rel_tol=1e-12)


def test_xg_model_laws(spark, sf):
    rows = jobs.xg_model(spark, sf).collect()
    keys = [(r.gamePk, r.play_idx) for r in rows]
    assert len(keys) == len(set(keys))
    xg = np.array([r.xg for r in rows])
    goal = np.array([r.is_goal for r in rows])
    assert ((xg > 0) & (xg < 1)).all()
    assert abs(xg.mean() - goal.mean()) <= 0.005
    pos, neg = xg[goal], xg[~goal]
    ranks = np.argsort(np.argsort(np.concatenate([pos, neg]), kind="stable"))
    # AUC by ranks (ties are rare for continuous inputs).
    auc = (ranks[: len(pos)].sum() - len(pos) * (len(pos) - 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.65


def test_goals_above_expected_laws(spark, sf):
    rows = jobs.goals_above_expected(spark, sf).collect()
    total_goals = sum(r.goals for r in rows)
    total_xg = sum(r.expected_goals for r in rows)
    total_attempts = sum(r.attempts for r in rows)
    assert abs(total_xg - total_goals) <= 0.005 * total_attempts
    for r in rows:
        assert 0 < r.expected_goals < r.attempts
        assert math.isclose(r.above_expected, r.goals - r.expected_goals, abs_tol=1e-9)


def _attempts(root):
    return [r for r in landed.read_rows(root, "plays")
            if r["p1_type"] in ("Shooter", "Scorer") and r["p1_id"] is not None]


def test_approx_distinct_shooters(spark, root):
    exact = defaultdict(set)
    for r in _attempts(root):
        exact[r["season"]].add(r["p1_id"])
    got = {r.season: r.shooters for r in jobs.approx_distinct_shooters(spark, root).collect()}
    assert set(got) == set(exact)
    for s, ids in exact.items():
        assert abs(got[s] - len(ids)) <= max(0.1 * len(ids), 2)


def test_approx_shot_distance_quantiles(spark, root):
    dist = defaultdict(list)
    for r in _attempts(root):
        x, y = r["x_coordinate"], r["y_coordinate"]
        if x is None or y is None:
            continue
        if x >= 0:
            x, y = 0 - x, 0 - y
        dist[(r["p1_id"], r["season"])].append(math.sqrt((x + 89) ** 2 + y ** 2))
    got = {(r.p_id, r.season): r for r in jobs.approx_shot_distance_quantiles(spark, root).collect()}
    assert set(got) == set(dist)
    for k, ds in dist.items():
        ds.sort()
        n = len(ds)
        assert got[k].located == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, d in enumerate(ds) if math.isclose(d, v, rel_tol=1e-12)]
            assert any(abs(i - target) <= slack for i in ok), (k, q)


def test_approx_frequent_shooters(spark, root):
    counts = Counter(r["p1_id"] for r in _attempts(root))
    n = sum(counts.values())
    got = {r.p_id: r.attempts for r in jobs.approx_frequent_shooters(spark, root).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
    for p, est in got.items():
        assert counts[p] >= 0.009 * n
        assert counts[p] - 0.001 * n <= est <= counts[p]


def test_player_name_variants(spark, root):
    occ = defaultdict(Counter)
    for r in landed.read_rows(root, "plays"):
        for n in (1, 2, 3, 4):
            if r[f"p{n}_id"] is not None and r[f"p{n}_name"] is not None:
                occ[r[f"p{n}_id"]][r[f"p{n}_name"]] += 1

    def canon(s):
        return " ".join(unicodedata.normalize("NFC", s).casefold().split())

    want = sorted(
        (p, len(c), len({canon(s) for s in c}), min(c, key=lambda s: (-c[s], s)))
        for p, c in occ.items()
    )
    got = sorted(tuple(r) for r in jobs.player_name_variants(spark, root).collect())
    assert got == want


def test_player_name_search(spark, root):
    def fold(s):
        bare = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
        return " ".join(bare.casefold().split())

    rows = landed.read_rows(root, "player_seasons")
    seasons = defaultdict(set)
    for r in rows:
        seasons[r["p_id"]].add(r["season"])
    for query in ("kessenridge", "  KÉSSENRIDGE ", "a"):
        want = sorted({(r["p_id"], r["fullName"]) for r in rows
                       if r["fullName"] is not None and fold(query) in fold(r["fullName"])})
        want = [(p, n, len(seasons[p])) for p, n in want]
        got = sorted(tuple(r) for r in jobs.player_name_search(spark, root, query=query).collect())
        assert got == want


def test_validate_report_requests(spark, root):
    def parse(s):
        if s is None:
            return None
        try:
            return int(s.strip())
        except ValueError:
            return None

    want = []
    for r in landed.read_rows(root, "report_requests"):
        p, s = parse(r["player_arg"]), parse(r["season_arg"])
        ok = p is not None and s is not None and len(r["season_arg"].strip()) == 8 and -2**63 <= p < 2**63
        want.append((r["request_id"], p if ok else None, str(s) if ok else None, ok))
    got = sorted(tuple(r) for r in jobs.validate_report_requests(spark, root).collect())
    assert got == sorted(want)


def test_player_style_clusters_cover_rated_player_seasons(spark, sf):
    out = jobs.player_style_clusters(spark, sf)
    rows = out.collect()
    keys = [(r.p_id, r.season) for r in rows]
    assert len(keys) == len(set(keys))
    stats = read_table(spark, sf, "season_stats")
    rated = stats.where("games > 0 AND goals IS NOT NULL AND assists IS NOT NULL AND shots IS NOT NULL "
                        "AND hits IS NOT NULL AND blocked IS NOT NULL").select("p_id", "season").distinct()
    assert {tuple(r) for r in rated.collect()} >= set(keys)
    assert all(r.cluster is not None and r.style for r in rows)


def test_misra_gries_tree_merge(spark):
    from rinkframe.operators.approx import misra_gries

    ids = [1] * 500 + [2] * 300 + [None] * 7 + list(range(100, 1100))
    df = spark.createDataFrame([(i,) for i in ids], "p_id bigint").repartition(40)
    got = {r.p_id: r.attempts for r in misra_gries(df, capacity=20, fan_in=4).collect()}
    exact = Counter(i for i in ids if i is not None)
    n = sum(exact.values())
    assert {1, 2} <= set(got)
    assert None not in got
    for p, est in got.items():
        assert exact[p] - n / 21 <= est <= exact[p]


def test_clock_text_with_a_newline_is_no_clock(spark):
    from rinkframe.functions import scalars

    rows = spark.createDataFrame([("12:34",), ("12:34\n",), ("1:34",)], "periodTime string")
    assert [row[0] for row in rows.select(scalars.clock_seconds()).collect()] == [754, None, None]


def test_one_long_chain_is_one_component(spark):
    from rinkframe.operators.graph import group_components

    chain = spark.range(499).selectExpr("explode(array(500 - id, 499 - id)) AS node", "id AS grp")
    assert [row[0] for row in group_components(chain).select("label").distinct().collect()] == [1]


def test_frequent_ids_above_double_precision_stay_whole(spark):
    from rinkframe.operators.approx import misra_gries

    big = 1152921504606846977
    ids = spark.createDataFrame([(big,)] * 5 + [(0,)] * 3, "p_id bigint").repartition(4)
    assert {r.p_id: r.attempts for r in misra_gries(ids, capacity=10, fan_in=2).collect()} == {big: 5, 0: 3}


def test_small_and_large_doubles_print_without_exponent(spark):
    from rinkframe import schemas
    from rinkframe.operators.report import other_stat_rows

    values = [0.0005, 12345678.0, 51.25]
    rows = [tuple(n if f.name == "p_id" else "20202021" if f.name == "season" else value if f.name == "faceOffPct" else None
                  for f in schemas.SEASON_STATS.fields) for n, value in enumerate(values)]
    found = other_stat_rows(spark.createDataFrame(rows, schemas.SEASON_STATS)).where("stat = 'faceOffPct'").orderBy("p_id")
    assert [row.value for row in found.collect()] == ["0.0005", "12345678.0", "51.25"]


def test_expected_goals_of_no_plays(spark):
    from rinkframe import schemas
    from rinkframe.operators.models import goals_above_expected

    assert goals_above_expected(spark.createDataFrame([], schemas.PLAYS)).collect() == []
