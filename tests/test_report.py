"""The full report row agrees with each of its parts."""

from pyspark.sql import functions as F

from rinkframe.plans import jobs

from compare import rows_of


def test_player_report_parts(spark, odd):
    report = jobs.player_report(spark, odd)
    keys = report.select("p_id", "season")
    assert keys.count() == keys.distinct().count()
    assert rows_of(report.select("p_id", "season", "has_header", "has_shots", "has_goal_stats",
                                 "has_season_stats", "has_rankings", "is_complete")) == \
        rows_of(jobs.report_completeness(spark, odd))
    shares = report.where(F.col("shot_shares").isNotNull()).select("p_id", "season", "shot_shares.*")
    assert rows_of(shares) == rows_of(jobs.shot_shares(spark, odd))
    points = report.select("p_id", "season", F.explode("shot_map").alias("m")).groupBy("p_id", "season").agg(
        F.sum("m.attempts").alias("n"))
    want = jobs.shot_map(spark, odd).groupBy("p_id", "season").agg(F.count(F.lit(1)).alias("n"))
    assert rows_of(points) == rows_of(want)
    ranks = report.where(F.col("ranks").isNotNull()).select("p_id", "season", F.size("ranks").alias("n"))
    assert {r.n for r in ranks.collect()} <= {13}
    header = report.where(F.col("header").isNotNull()).select(
        "p_id", "season", "header.fullName", "header.team_id", "header.team_name", "header.season_label")
    assert rows_of(header) == rows_of(jobs.report_header(spark, odd))


def test_report_for_requests_statuses(spark, odd):
    out = jobs.report_for_requests(spark, odd)
    checked = jobs.validate_report_requests(spark, odd)
    assert out.count() == checked.count()
    rows = out.select("valid", "status", "is_complete").collect()
    for r in rows:
        if not r.valid:
            assert r.status == "invalid"
        elif r.is_complete is None:
            assert r.status == "unknown"
        else:
            assert r.status == ("ok" if r.is_complete else "partial")
