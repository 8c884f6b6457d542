"""rinkframe: ice-hockey play-by-play and player-season analytics on Apache Spark.

The package turns landed statistics-API responses into six typed tables
(plays, linescores, goal_stats, season_stats, rankings, player_seasons) and
computes every number behind a player-season report, for all players and
seasons in one distributed job.

Layout:
  sources/    reading tables and landed responses, writing sinks
  functions/  Column expressions (scalar helpers)
  operators/  DataFrame -> DataFrame operators
  plans/      multi-table jobs: gathering, incremental merges, per-query jobs
  streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to
    Python workers (pandas UDFs, ``applyInPandas``, ``mapInPandas``), so the
    workers do not need the package installed or on their path."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
