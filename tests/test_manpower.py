"""Power plays and season statistics against a plain-Python count over all plays."""

from collections import Counter, defaultdict

import pytest
from rinkframe.operators.dedupe import DEDUPE_PLAYS_SQL
from rinkframe.operators.shots import GAME_CLOCK_SQL
from rinkframe.plans import jobs

from compare import duck


def strengths(root):
    """Each reduced play of periods 1 to 4 with the strength of all teams of its game."""
    con = duck(root)
    con.execute(f"CREATE TABLE reduced AS {DEDUPE_PLAYS_SQL}")
    cursor = con.execute(f"""SELECT d.*, game_seconds, minutes FROM reduced d
        LEFT JOIN (SELECT DISTINCT gamePk, play_idx, game_seconds FROM ({GAME_CLOCK_SQL.replace('FROM plays', 'FROM reduced')})) USING (gamePk, play_idx)
        LEFT JOIN (SELECT gamePk, play_idx, max(penaltyMinutes) AS minutes FROM penalties GROUP BY ALL) USING (gamePk, play_idx)
        WHERE period BETWEEN 1 AND 4 ORDER BY gamePk, play_idx""")
    names = [column[0] for column in cursor.description]
    games = defaultdict(list)
    for row in cursor.fetchall():
        games[row[0]].append(dict(zip(names, row)))
    for plays in games.values():
        teams = {play["team_id"] for play in plays} - {None}
        ends = {}  # by the place of the penalty among the plays
        for i, play in enumerate(plays):
            now = play["game_seconds"]
            active = [k for k, end in ends.items() if now is not None and now < end]
            by_team = Counter(plays[k]["team_id"] for k in active)
            found = {}
            for team in teams:
                difference = sum(n if other != team else -n for other, n in by_team.items())
                found[team] = ("even", "power_play", "short_handed")[(difference > 0) - (difference < 0)]
            yield play, found
            if play["event"] == "Goal" and found.get(play["team_id"]) == "power_play":
                minor = [k for k in active if plays[k]["team_id"] != play["team_id"] and plays[k]["minutes"] != 5]
                if minor:
                    ends[minor[0]] = now + 120 if ends[minor[0]] > now + 120 else -1
            if play["event"] == "Penalty" and play["team_id"] is not None and now is not None and play["minutes"] in (2, 4, 5):
                ends[i] = now + 60 * play["minutes"]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_special_teams(spark, request, which):
    root = request.getfixturevalue(which)
    expected = defaultdict(Counter)
    for play, found in strengths(root):
        if play["team_id"] is not None and play["p1_type"] in ("Shooter", "Scorer"):
            for team, strength in found.items():
                side = "" if team == play["team_id"] else "_against"
                expected[team, play["season"], strength].update([f"attempts{side}"] + [f"goals{side}"] * (play["event"] == "Goal"))
    found = {(r.team_id, r.season, r.strength): r for r in jobs.special_teams(spark, root).collect()}
    assert found.keys() == expected.keys()
    for key, counts in expected.items():
        for name in ("attempts", "goals", "attempts_against", "goals_against"):
            assert found[key][name] == counts[name], (key, name)
