"""Chances to win: inputs against SQL, and what must hold for any fitted chance."""

import pytest

from rinkframe.operators import models
from rinkframe.plans import jobs

from compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_chances_to_win(spark, request, which):
    root = request.getfixturevalue(which)
    found = jobs.win_probability(spark, root).cache()
    assert_same(found.drop("win_prob"), duck(root), models.GAME_STATES_SQL)
    rows = found.toPandas()
    found.unpersist()
    assert rows.win_prob.between(0, 1, inclusive="neither").all()
    by_input = rows.groupby(["game_seconds", "lead"]).win_prob.agg(["min", "max"])
    assert (by_input["max"] == by_input["min"]).all()
    assert (by_input["min"].groupby("game_seconds").diff().dropna() >= 0).all()
    assert abs(rows.win_prob.mean() - rows.home_won.mean()) < 0.01
    ranks, won = rows.win_prob.rank(), rows.home_won.astype(bool)
    pairs = won.sum() * (~won).sum()
    if which == "sf":
        assert (ranks[won].sum() - won.sum() * (won.sum() + 1) / 2) / pairs >= 0.7


def test_one_outcome_only(spark, sf):
    plays, linescores = (spark.read.parquet(f"{sf}/{name}.parquet") for name in ("plays", "linescores"))
    assert models.win_probability(plays.limit(0), linescores).count() == 0
    lost = models.win_probability(plays, linescores.where("home_goals < away_goals"))
    assert {row.win_prob for row in lost.select("win_prob").distinct().collect()} == {1e-9}
