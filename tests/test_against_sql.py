"""Each query with a SQL statement of its result, run on the same tables in
DuckDB; compared as multisets at sf0.01 and on the odd tables (nulls,
repeated rows and repeated keys)."""

import pytest

from rinkframe.operators import games, graph, players
from rinkframe.plans import  jobs

from compare import assert_same, duck

# Iterative results agree to about 1e-10 relative; compare fewer digits.
DIGITS = {"assist_pagerank": 7}


def test_teammate_components_at_sf01(spark, sf_large):
    """At sf0.01 no two players share a team-season; sf0.1 has real components."""
    assert_same(jobs.teammate_components(spark, sf_large), duck(sf_large), graph.TEAMMATE_COMPONENTS_SQL)
