"""Learned models: expected goals from shot location, chances to win, and playing styles.

Both train with Spark MLlib, which fits on the distributed DataFrame
(tree-aggregated gradients for the logistic regression, distributed Lloyd
iterations for k-means); nothing is collected to the driver but the model
coefficients.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.functions import scalars as S
from rinkframe.operators.dedupe import DEDUPE_PLAYS_SQL, FIRST_LINESCORE_SQL, dedupe_plays, first_linescore_per_game, first_per_key
from rinkframe.operators.shots import attempts, folded_points
from rinkframe.operators.stats import GAME_PERIODS
from rinkframe.session import checkpoint_root


def xg_rows(plays: DataFrame) -> DataFrame:
    """Distinct located in-rink attempts of periods 1-3 with the model inputs:
    distance and angle to the goal, and the goal label."""
    pts = folded_points(
        attempts(dedupe_plays(plays, upto="p1_type"))
        .where(F.col("period").isin(1, 2, 3) & F.col("x_coordinate").isNotNull() & F.col("y_coordinate").isNotNull())
    ).where(S.in_half_rink())
    return pts.select(
        "gamePk", "play_idx", "p_id", "season",
        S.null_safe_eq("event", "Goal").alias("is_goal"),
        S.distance_to_goal().alias("distance"),
        S.angle_to_goal().alias("angle"),
    )


def _features(rows: DataFrame) -> DataFrame:
    """A small smooth basis of the two inputs (so the logistic curve can bend)."""
    d, a = F.col("distance"), F.col("angle")
    return rows.select(
        "*",
        (d / 100.0).alias("f_d"), (d * d / 10000.0).alias("f_d2"), F.sqrt(d / 100.0).alias("f_sd"),
        (a / 90.0).alias("f_a"), (a * a / 8100.0).alias("f_a2"), (d * a / 9000.0).alias("f_da"),
    )


FEATURES = ["f_d", "f_d2", "f_sd", "f_a", "f_a2", "f_da"]


def xg_model(plays: DataFrame) -> DataFrame:
    """Every located attempt with its fitted scoring probability ``xg``.

    An unregularised logistic regression with an intercept: at its optimum
    the mean fitted probability equals the goal share, and equal inputs get
    equal probabilities.  The model only sees (distance, angle), so it is
    fitted on the distinct inputs with their attempt and goal counts as
    instance weights -- the same likelihood, hence the same optimum, as one
    row per attempt, but the training set is bounded by the distinct rink
    positions however many attempts there are.  The counts are one
    aggregation with partial aggregation before the shuffle; the scoring
    pass is a map over the attempts.  Plays without located attempts give no rows."""
    checkpoint_root(plays.sparkSession)
    # The located attempts (narrow rows) are written once to the checkpoint
    # folder: the counts and the scoring pass both read them, so the plays
    # are reduced only once; the small weighted training set is written too
    # and read by every optimiser pass.
    rows = xg_rows(plays).checkpoint()
    counts = rows.groupBy("distance", "angle").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_goal").alias("k")
    )
    weighted = counts.select(
        "distance", "angle",
        F.inline(F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("k").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("k")).cast("double").alias("weight")),
        )),
    ).where(F.col("weight") > 0)
    train = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_features(weighted)).checkpoint()
    if train.isEmpty():
        return rows.select("gamePk", "play_idx", "p_id", "season", "is_goal", F.lit(None).cast("double").alias("xg"))
    model = LogisticRegression(
        maxIter=200, regParam=0.0, tol=1e-12, standardization=True, weightCol="weight"
    ).fit(train)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_features(rows))
    scored = model.transform(assembled)
    return scored.select(
        "gamePk", "play_idx", "p_id", "season", "is_goal",
        vector_to_array("probability").getItem(1).alias("xg"),
    )


def goals_above_expected(plays: DataFrame) -> DataFrame:
    return xg_model(plays).groupBy("p_id", "season").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("is_goal").alias("goals"),
        F.sum("xg").alias("expected_goals"),
    ).withColumn("above_expected", F.col("goals") - F.col("expected_goals"))


def game_states(plays: DataFrame, linescores: DataFrame) -> DataFrame:
    """Each timed play of periods 1-3 with the home team's lead after it, and whether that team won."""
    games = first_linescore_per_game(linescores).where(
        "home_id IS NOT NULL AND away_id IS NOT NULL AND home_goals IS NOT NULL AND away_goals IS NOT NULL").select(
        "gamePk", "home_id", "away_id", (F.col("home_goals") > F.col("away_goals")).alias("home_won"))
    reduced = dedupe_plays(plays, cluster_by_game=True, upto="team_id").where(F.col("period").isin(*GAME_PERIODS)).join(games, "gamePk")
    so_far = Window.partitionBy("gamePk").orderBy("play_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def goals(team: str):
        return F.count_if(S.null_safe_eq("event", "Goal") & (F.col("team_id") == F.col(team))).over(so_far)

    seconds = (F.lit(1200) * (F.col("period") - 1) + S.clock_seconds("periodTime")).try_cast("int")
    return reduced.select(
        "gamePk", "play_idx", "period", seconds.alias("game_seconds"), (goals("home_id") - goals("away_id")).alias("lead"), "home_won",
    ).where("period <= 3 AND game_seconds IS NOT NULL").drop("period")


def win_probability(plays: DataFrame, linescores: DataFrame) -> DataFrame:
    """The home team's chance to win after each play, from its lead and the clock.

    A logistic regression in which a goal may weigh more as time runs out, but never less than
    nothing: the weights of the lead are bounded below by zero, so a larger lead never lowers the chance.
    As in ``xg_model`` it is fitted on distinct inputs with their counts, which the length of a game bounds."""
    checkpoint_root(plays.sparkSession)
    rows = game_states(plays, linescores).checkpoint()
    played = F.least(F.col("game_seconds") / 3600.0, F.lit(1.0))
    inputs = {"f_time": played, "f_lead": F.col("lead").cast("double"), "f_late": F.col("lead") * F.pow(played, F.lit(2.0)),
              "f_last": F.col("lead") * F.pow(played, F.lit(16.0))}
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    counts = rows.groupBy("lead", "game_seconds", F.col("home_won").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    train = assembler.transform(counts.withColumns(inputs)).checkpoint()
    outcomes = train.agg(F.min("label"), F.max("label")).first()
    if outcomes[0] == outcomes[1]:
        # No plays, or one outcome only, which leaves nothing to learn.
        return rows.withColumn("win_prob", F.when(F.col("home_won"), 1 - 1e-9).otherwise(1e-9))
    model = LogisticRegression(
        maxIter=200, regParam=0.0, tol=1e-10, weightCol="weight",
        lowerBoundsOnCoefficients=Matrices.dense(1, len(inputs), [float("-inf"), 0.0, 0.0, 0.0])).fit(train)
    chance = vector_to_array("probability").getItem(1)
    return model.transform(assembler.transform(rows.withColumns(inputs))).select(
        *rows.columns, F.least(F.greatest(chance, F.lit(1e-9)), F.lit(1 - 1e-9)).alias("win_prob"))


STYLE_RATES = ("goals", "assists", "shots", "hits", "blocked")


def player_style_clusters(season_stats: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Player-seasons grouped into k playing styles by per-game rates of
    goals, assists, shots, hits and blocks (standardised, k-means).

    Rows need games > 0 and all five counts; ``style`` names the rate on
    which the cluster's centre stands highest above the average."""
    one = first_per_key(season_stats, ["p_id", "season"])
    cond = F.col("games") > 0
    for c in STYLE_RATES:
        cond = cond & F.col(c).isNotNull()
    rates = one.where(cond).select(
        "p_id", "season", "games", *[(F.col(c) / F.col("games")).alias(f"{c}_pg") for c in STYLE_RATES]
    )
    rate_cols = [f"{c}_pg" for c in STYLE_RATES]
    vec = VectorAssembler(inputCols=rate_cols, outputCol="raw").transform(rates)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec)
    scaled = scaler.transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    centres = model.clusterCenters()
    names = {i: f"{STYLE_RATES[int(max(range(len(c)), key=lambda j: c[j]))]}-leaning" for i, c in enumerate(centres)}
    style = F.create_map(*[x for i, n in names.items() for x in (F.lit(i), F.lit(n))])
    out = model.transform(scaled)
    return out.select(
        "p_id", "season", "games", *rate_cols,
        F.col("cluster").cast("int").alias("cluster"),
        style[F.col("cluster")].alias("style"),
    )


# The inputs and the outcome of the chances to win.
GAME_STATES_SQL = f"""
WITH l AS (SELECT * FROM ({FIRST_LINESCORE_SQL}) WHERE home_id IS NOT NULL AND away_id IS NOT NULL AND home_goals IS NOT NULL AND away_goals IS NOT NULL),
d AS (SELECT * FROM ({DEDUPE_PLAYS_SQL}) JOIN l USING (gamePk) WHERE period BETWEEN 1 AND 4),
s AS (SELECT gamePk, play_idx, period, home_goals > away_goals AS home_won,
        CASE WHEN regexp_full_match(periodTime, '[0-9]{{2,}}:[0-5][0-9]')
             THEN 1200 * (period - 1) + 60 * split_part(periodTime, ':', 1)::BIGINT + split_part(periodTime, ':', 2)::BIGINT END::INTEGER AS game_seconds,
        count(*) FILTER (event = 'Goal' AND team_id = home_id) OVER w - count(*) FILTER (event = 'Goal' AND team_id = away_id) OVER w AS lead
      FROM d WINDOW w AS (PARTITION BY gamePk ORDER BY play_idx))
SELECT gamePk, play_idx, game_seconds, lead, home_won FROM s WHERE period <= 3 AND game_seconds IS NOT NULL
"""
