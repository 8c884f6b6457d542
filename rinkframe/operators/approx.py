"""Approximate aggregates with bounded memory per task.

* distinct shooters: HyperLogLog++ (``approx_count_distinct``);
* distance quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* frequent shooters: mergeable Misra-Gries summaries, built per partition
  with ``mapInPandas`` and merged in a bounded-fan-in tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rinkframe.operators.shots import attempts, located_distances


def approx_distinct_shooters(plays: DataFrame, rsd: float = 0.02) -> DataFrame:
    return attempts(plays).groupBy("season").agg(
        F.approx_count_distinct("p_id", rsd).cast("long").alias("shooters")
    )


def approx_shot_distance_quantiles(plays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Located attempts (repeats counted) with approximate median and 90th
    percentile of the distance to the goal; the rank error is at most
    located / accuracy."""
    q = F.percentile_approx("distance", [0.5, 0.9], accuracy)
    return located_distances(plays).groupBy("p_id", "season").agg(
        F.count(F.lit(1)).alias("located"), q.alias("q")
    ).select("p_id", "season", "located", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


SUMMARY = StructType([StructField("p_id", LongType()), StructField("attempts", LongType()), StructField("seen", LongType())])


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest counter
    from all and keep the positive ones.  Each counter then undercounts by at
    most (total seen) / (capacity + 1)."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _merge_frames(frames, capacity: int) -> pd.DataFrame:
    """Merge summaries.  A last row without attempts carries in ``seen`` how
    many attempts the merged summaries have seen."""
    acc = pd.Series(dtype="int64", index=pd.Index([], dtype="int64"))
    seen = 0
    for pdf in frames:
        if len(pdf):
            seen += int(pdf["seen"].sum())
            part = pdf.loc[pdf["attempts"] > 0].groupby("p_id")["attempts"].sum()
            acc = _prune(acc.add(part, fill_value=0).astype("int64"), capacity)
    return pd.DataFrame({
        "p_id": [*acc.index, 0],
        "attempts": [*acc, 0],
        "seen": [0] * len(acc) + [seen],
    })


def misra_gries(ids: DataFrame, capacity: int = 2000, fan_in: int = 16, min_share: float = 0.0) -> DataFrame:
    """Heavy-hitter summary of the ``p_id`` column: at most ``capacity``
    counters, each an undercount by at most N / (capacity + 1), where N is
    the number of rows.  Each partition is summarised in one pass, then
    summaries merge in a tree of ``fan_in`` per task, so no task holds more
    than ``fan_in * capacity`` counters.  The last merge keeps the counters
    of at least ``min_share * N``."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = (b.assign(attempts=1, seen=1) for b in batches)
        yield _merge_frames(frames, capacity)

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        merged = _merge_frames([pdf], capacity)
        keep = (merged["attempts"] > 0) & (merged["attempts"] >= min_share * merged["seen"].sum())
        return merged.loc[keep]

    summaries = ids.select("p_id").where(F.col("p_id").isNotNull()).mapInPandas(summarise, SUMMARY)
    parts = summaries.rdd.getNumPartitions()
    while True:
        parts = max(1, -(-parts // fan_in))
        step = finish if parts == 1 else (lambda pdf: _merge_frames([pdf], capacity))
        summaries = (
            summaries.withColumn("bucket", (F.spark_partition_id() % F.lit(parts)))
            .groupBy("bucket")
            .applyInPandas(step, SUMMARY)
        )
        if parts == 1:
            return summaries.drop("seen")
        summaries = summaries.repartition(parts)


def approx_frequent_shooters(plays: DataFrame, share: float = 0.01, slack: float = 0.001, capacity: int = 2000) -> DataFrame:
    """Players with at least ``share`` of all attempts (all seasons): every
    such player is returned, none below ``share - slack``; counts never
    exceed the exact count and undercount by at most N / (capacity + 1).

    Requires ``1 / (capacity + 1) <= slack``; the total N travels inside the
    summaries, so no separate count or join is needed."""
    if 1.0 / (capacity + 1) > slack:
        raise ValueError("capacity too small for the requested slack")
    shots = attempts(plays).select("p_id")
    return misra_gries(shots, capacity, min_share=share - slack).select("p_id", "attempts")
