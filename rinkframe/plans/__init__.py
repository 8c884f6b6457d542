"""Multi-table jobs: the gathering run, incremental merges and one job
function per query taking ``(spark, root)``."""
