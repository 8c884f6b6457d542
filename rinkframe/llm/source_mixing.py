"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a target number of words.  Whole epochs of a source come first;
what is then missing to its target is drawn without replacement: a document of
quality weight ``w`` gets the exponential key ``-ln(u) / w`` with ``u`` from a hash
of its id, documents are taken by rising key, and a prefix sum stops at the budget.

A source may hold a third of all rows, so it is never sorted as a whole.  Keys
fall into bins of some ten thousand documents, sums of bins tell which bin the
budget ends in, and only that bin is sorted.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.operators.graph import materialize
from rinkframe.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
DOCS_PER_BIN = 50_000


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``, one row per source.

    Sources in the order of their code points (null last) have the given
    weights in turn and share ``share`` times all words.  No target exceeds
    ``most_epochs`` times its source; the excess is shared out again by weight until none
    does.  That ends at one level ``L`` with ``target = min(L * weight, most)``:
    with sources by rising ``most / weight``, those before the first that ``L`` doesn't
    fill are full.  The windows hold one row per source."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"),
    )).withColumn("most", F.lit(float(most_epochs)) * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - full_before) / F.sum("weight").over(
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighted.withColumn("level", level)
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct(
        F.col("most") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)["level"]
    return levels.withColumn("open", open_level).select(
        "source", "source_size",
        F.least("most", F.coalesce(F.col("open") * F.col("weight"), F.col("most"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame, size: Column, quality: Column, weights: Sequence[float], share: float, most_epochs: float = 2.0,
    doc_id: str = "doc_id", source: str = "source", seed: int = 17, docs_per_bin: int = DOCS_PER_BIN,
) -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` with ``size, source_size, target,
    taken`` (words the mix takes, repeats counted) and ``copies``.

    ``size`` is the number of words of a row and ``quality`` its weight; a null or
    non-positive weight counts as tiny.  A null source is a source of its own.  The
    document at which a budget ends is taken if that brings the sum nearer to it.
    Rows with the same id, size and weight share a key and are taken in any order.  A row
    without words is never taken."""
    spark = docs.sparkSession
    chance = (F.xxhash64(F.lit(seed), F.col(doc_id), size).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    keyed = materialize(docs.select(
        F.struct("*").alias("row"), F.col(source).alias("source"), size.cast("bigint").alias("size"),
        (-F.log(chance) / F.greatest(F.coalesce(quality.cast("double"), F.lit(0.0)), F.lit(1e-6))).alias("key"),
    ), new_work_dir(spark, "mix"))
    bins = max(1, keyed.count() // docs_per_bin)
    # Joins use a key that null has, too.
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    binned = keyed.withColumn("name", name).withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * bins))
    sums = binned.groupBy("source", "name", "bin").agg(F.sum("size").alias("bin_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, share, most_epochs)
    before = Window.partitionBy("name").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    budgets = sums.drop("source").withColumn("before", F.coalesce(F.sum("bin_size").over(before), F.lit(0))).join(
        targets.select(name.alias("name"), "source_size", "target", epochs.alias("epochs")), "name",
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    placed = binned.drop("source").join(budgets, ["name", "bin"])
    ends_here = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("bin_size") > F.col("rest"))
    by_key = Window.partitionBy("name", "bin").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    sorted_bin = placed.where(ends_here).withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(by_key), F.lit(0)))
    others = placed.where(~ends_here)
    drawn = sorted_bin.withColumn("drawn", F.col("before") + F.col("size") / 2 <= F.col("rest")).unionByName(
        others.withColumn("drawn", F.col("before") < F.col("rest")))
    copies = F.when(F.col("size") > 0, F.col("epochs") + F.col("drawn").cast("int")).otherwise(F.lit(0)).cast("int")
    return drawn.select(
        "row", "size", "source_size", "target", (copies * F.col("size")).cast("bigint").alias("taken"), copies.alias("copies"),
    )


def word_count(text: str) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def plain_share(text: str) -> Column:
    """A quality weight: the share of characters that aren't marks of markup or tables, squared."""
    marks = F.length(F.col(text)) - F.length(F.translate(F.col(text), "#*$%&|<>", ""))
    return F.pow(1 - marks / F.greatest(F.length(F.col(text)), F.lit(1)), F.lit(2.0))
