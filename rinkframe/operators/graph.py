"""Graph analytics as iterative DataFrame jobs.

Both algorithms keep one row per node or edge in DataFrames and iterate with
joins and aggregations.  Each round's result is written as a table in the
session's checkpoint folder and read back, so a lost executor recomputes at
most one round.  (A ``checkpoint()`` per round would also cut the lineage,
but a checkpointed frame keeps the constraints of the plan that made it; a
round that joins the frame with itself doubles them, and planning time then
grows exponentially with the number of rounds.)  The driver only receives
one number per round to decide convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.functions import scalars as S
from rinkframe.operators.dedupe import DEDUPE_PLAYS_SQL, dedupe_plays
from rinkframe.session import checkpoint_root, new_work_dir


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and read it back:
    the lineage ends at the files, and unlike ``checkpoint()`` the result
    carries no statistics or constraints of the plan that produced it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_components(members: DataFrame) -> DataFrame:
    """``node, label``: the smallest node that each node reaches through groups.

    ``members`` has one row for each ``node`` (never null) and group ``grp`` it
    belongs to.  The graph is bipartite, so no pairs of members are ever made: a
    group of a third of all nodes costs one row per member.  In each round a
    node is offered the smallest label of its groups, passes the offer on to the
    node that its own label names, and then takes its label's label.  Passing
    offers to labels lets whole components merge at once, so that chains need a number of rounds
    that grows as the logarithm of their length.  It ends when nothing changes;
    there is no other limit."""
    spark = members.sparkSession
    folder = new_work_dir(spark, "components")
    members = materialize(members.select("node", "grp").distinct(), f"{folder}/members")
    labels = members.select("node").distinct().withColumn("label", F.col("node"))
    round_no = 0
    while True:
        named = members.join(labels, "node")
        least = named.groupBy("grp").agg(F.min("label").alias("offer"))
        offers = named.join(least, "grp").where("offer < label").select("node", "label", "offer")
        passed = offers.select("node", "offer").unionByName(offers.select(F.col("label").alias("node"), "offer"))
        best = passed.groupBy("node").agg(F.min("offer").alias("offer"))
        taken = materialize(labels.join(best, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("offer").isNotNull().alias("changed"),
        ), f"{folder}/offers-{round_no}")
        if taken.where("changed").select("node").isEmpty():
            return taken.select("node", "label")
        above = taken.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = materialize(taken.join(above, "label").select("node", F.col("next").alias("label")), f"{folder}/labels-{round_no}")
        round_no += 1


def teammate_components(player_seasons: DataFrame) -> DataFrame:
    """Connected networks of teammates: component = smallest reachable p_id.

    Players are linked through the (team, season) groups they played in; a player
    without any is a component of one."""
    players = player_seasons.where(F.col("p_id").isNotNull())
    alone = players.select(F.col("p_id").alias("node"), F.struct(
        F.lit(None).cast("bigint").alias("team_id"), F.lit(None).cast("string").alias("season"), F.col("p_id").alias("own")).alias("grp"))
    teams = players.where(F.col("team_id").isNotNull()).select(
        F.col("p_id").alias("node"), F.struct("team_id", "season", F.lit(None).cast("bigint").alias("own")).alias("grp"))
    labels = group_components(teams.unionByName(alone))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("p_id"), F.col("label").alias("component"), "size")


def assist_edges(plays: DataFrame) -> DataFrame:
    """Weighted assister -> scorer edges: weight 1 per assist slot of a goal,
    self-edges ignored."""
    goals = dedupe_plays(plays, upto="p3_type").where(
        S.null_safe_eq("event", "Goal") & S.null_safe_eq("p1_type", "Scorer") & F.col("p1_id").isNotNull()
    )
    slots = F.array(*[F.when(F.col(f"p{n}_type") == "Assist", F.col(f"p{n}_id")) for n in (2, 3)])
    edges = goals.select(F.col("p1_id").alias("dst"), F.explode(slots).alias("src"))
    edges = edges.where(F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def assist_pagerank(plays: DataFrame, damping: float = 0.85, rel_tol: float = 1e-9,
                    max_rounds: int = 1000, check_every: int = 4) -> DataFrame:
    """PageRank over the assist network; dangling nodes spread evenly.

    Because dangling nodes spread their score the same way as the random
    jump (evenly), the PageRank vector is the normalised solution of
    ``y = (1 - d) / N + d * P y`` where ``P`` only follows real edges
    (Langville and Meyer), so a round needs no global number: one join on
    the source, one aggregate on the destination and one join back.  Each
    round is checkpointed and one small aggregate returns its L1 change to
    the driver; iteration stops when the change is below ``rel_tol / N``,
    and the last step divides by the total (one number).  The error is at
    most 0.85 / 0.15 times the last change and every score is at least
    0.15 / N, so scores are then within about 40 * rel_tol relative of the
    fixed point."""
    spark = plays.sparkSession
    checkpoint_root(spark)
    edges = assist_edges(plays)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")).checkpoint()
    nodes = (
        links.select(F.col("src").alias("p_id")).union(links.select(F.col("dst").alias("p_id"))).distinct()
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("p_id", F.lit(0.0).alias("score"))
    tol = rel_tol / n
    jump = (1.0 - damping) / n
    folder = new_work_dir(spark, "pagerank")
    y = nodes.select("p_id", F.lit(1.0 / n).alias("y"))
    delta = None
    for round_no in range(max_rounds):
        inflow = (
            y.select(F.col("p_id").alias("src"), "y").join(links, "src")
            .groupBy("dst").agg(F.sum(F.col("y") * F.col("share")).alias("inflow"))
        )
        nxt = y.join(inflow.withColumnRenamed("dst", "p_id"), "p_id", "left").select(
            "p_id",
            (F.lit(jump) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("y"),
            F.col("y").alias("old"),
        )
        nxt = materialize(nxt, f"{folder}/round-{round_no}")
        y = nxt.drop("old")
        if round_no % check_every == check_every - 1:
            delta = nxt.agg(F.sum(F.abs(F.col("y") - F.col("old")))).first()[0]
            if delta < tol:
                break
    else:
        raise RuntimeError(f"no convergence after {max_rounds} rounds: the scores still change by {delta}")
    total = y.agg(F.sum("y")).first()[0]
    return y.select("p_id", (F.col("y") / F.lit(total)).alias("score"))


# ---- the same result stated in DuckDB SQL -----------------------------------

# Smallest reachable player id and component size, by label propagation
# through (team, season) groups.
TEAMMATE_COMPONENTS_SQL = """
WITH RECURSIVE
m AS (SELECT DISTINCT p_id, team_id, season FROM player_seasons WHERE team_id IS NOT NULL),
lab(p_id, label, changed) USING KEY (p_id) AS (
  SELECT DISTINCT p_id, p_id, 0 FROM player_seasons
  UNION
  SELECT m2.p_id, min(l1.label), 0
  FROM lab l1 JOIN m m1 ON m1.p_id = l1.p_id
  JOIN m m2 ON m2.team_id = m1.team_id AND m2.season = m1.season
  JOIN recurring.lab cur ON cur.p_id = m2.p_id
  GROUP BY m2.p_id
  HAVING min(l1.label) < min(cur.label))
SELECT p_id, label AS component, (count(*) OVER (PARTITION BY label))::BIGINT AS size FROM lab
"""

# PageRank by 400 rounds of the standard iteration (dangling nodes spread
# evenly), the score vector carried as a map from round to round.
ASSIST_PAGERANK_SQL = f"""
WITH RECURSIVE d AS ({DEDUPE_PLAYS_SQL}),
g AS (SELECT * FROM d WHERE event = 'Goal' AND p1_type = 'Scorer' AND p1_id IS NOT NULL),
e AS (SELECT src, dst, count(*)::DOUBLE AS w FROM (
        SELECT p2_id AS src, p1_id AS dst FROM g WHERE p2_type = 'Assist'
        UNION ALL SELECT p3_id, p1_id FROM g WHERE p3_type = 'Assist')
      WHERE src IS NOT NULL AND src <> dst GROUP BY src, dst),
l AS (SELECT src, dst, w / sum(w) OVER (PARTITION BY src) AS share FROM e),
n AS (SELECT src AS p_id FROM l UNION SELECT dst FROM l),
c AS (SELECT count(*)::DOUBLE AS n FROM n),
inn AS (SELECT n.p_id, list({{'src': l.src, 'share': l.share}}) FILTER (WHERE l.src IS NOT NULL) AS ins
        FROM n LEFT JOIN l ON l.dst = n.p_id GROUP BY n.p_id),
v AS (SELECT list(p_id ORDER BY p_id) AS ids, list(coalesce(ins, []) ORDER BY p_id) AS ins FROM inn),
r(i, ys) AS (
  SELECT 0, map_from_entries(list_transform(v.ids, lambda p: {{'k': p, 'v': 1.0 / c.n}})) FROM v, c
  UNION ALL
  SELECT r.i + 1, map_from_entries(list_transform(list_zip(v.ids, v.ins), lambda z: {{'k': z[1],
      'v': 0.15 / c.n + 0.85 * coalesce(list_sum(list_transform(z[2], lambda e: map_extract_value(r.ys, e.src) * e.share)), 0.0)}}))
  FROM r, v, c WHERE r.i < 400),
last AS (SELECT ys FROM r WHERE i = 400),
t AS (SELECT unnest(map_keys(ys)) AS p_id, unnest(map_values(ys)) AS y FROM last)
SELECT p_id, y / sum(y) OVER () AS score FROM t
"""
