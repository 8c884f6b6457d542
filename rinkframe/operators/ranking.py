"""Ranks within large groups without putting a whole group in one task.

``rank_desc`` computes ``1 + (number of rows of the same group with a larger
value)`` -- SQL's ``RANK() OVER (PARTITION BY g ORDER BY v DESC)`` -- in a
way that holds when one group (one season) holds a third of all rows:

1. count rows per (group, value), with partial aggregation;
2. cut each group's distinct values into ``buckets`` ranges at approximate
   quantiles (``percentile_approx``: bounded memory per group);
3. per (group, bucket) total the counts, and prefix-sum the bucket totals
   (``buckets`` rows per group);
4. within each (group, bucket) prefix-sum the counts of larger values.

Every window runs over either a group's bucket totals or one bucket's
distinct values, so no task sees a whole group.  The rank is exact; the
approximate quantiles only decide how evenly the work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, groups: Sequence[str], value: str, out: str = "rank", buckets: int = 64) -> DataFrame:
    groups = list(groups)
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*groups).agg(
        F.percentile_approx(value, fractions, 10000).alias("_bounds")
    )
    # Bucket 0 holds the largest values: count the bounds above the value.
    bucketed = counts.join(bounds, groups, "inner").select(
        *groups, value, "_n",
        F.size(F.filter("_bounds", lambda b: b > F.col(value))).alias("_bucket"),
    )
    totals = bucketed.groupBy(*groups, "_bucket").agg(F.sum("_n").alias("_bucket_n"))
    offsets = totals.select(
        *groups, "_bucket",
        F.coalesce(
            F.sum("_bucket_n").over(
                Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = bucketed.select(
        *groups, value, "_bucket",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*groups, "_bucket").orderBy(F.col(value).desc())
                .rangeBetween(Window.unboundedPreceding, Window.currentRow)
            ) - F.col("_n"),
            F.lit(0),
        ).alias("_larger"),
    )
    ranks = within.join(offsets, groups + ["_bucket"], "inner").select(
        *groups, value, (F.col("_offset") + F.col("_larger") + 1).cast("int").alias(out)
    )
    return df.join(ranks, groups + [value], "inner")
