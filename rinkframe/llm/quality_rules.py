"""Quality rules and a hashed n-gram likelihood ratio.

A document's words and pairs of neighbouring words are hashed into a fixed number of bins.  Bin counts over
trusted documents and over the whole corpus give two multinomials.  A document's
score is the mean logarithm of their ratio over its n-grams; it is kept if the
score reaches a threshold that nearly all trusted documents reach.

Texts are shuffled at most once, to find the trusted ones; scoring shuffles none, and the
driver holds two numbers per bin.  Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkframe.operators.graph import materialize
from rinkframe.session import new_work_dir

BINS = 10_000


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for a null text.

    Plain replacements and a split at one character are several times as fast as a
    regular expression."""
    spaced = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def _neighbours(column: str, join) -> Column:
    """``join`` of each element of an array column and the next one."""
    rest = F.greatest(F.size(column) - 1, F.lit(0))
    return F.zip_with(F.slice(column, 1, rest), F.slice(column, 2, rest), join)


def _mixed(a: Column, b: Column) -> Column:
    """A hash of two hashes in their order."""
    return F.shiftleft(a, 1).bitwiseXOR(b)


def with_ngram_bins(table: DataFrame, hashes: str, bins: int) -> DataFrame:
    """Add ``bins``: the bin of each word and each pair of neighbouring words,
    given the column of the words' hashes."""
    into = F.lit(bins)
    return table.withColumn("bins", F.concat(
        F.transform(hashes, lambda h: F.pmod(h, into)), _neighbours(hashes, lambda a, b: F.pmod(_mixed(a, b), into))))


def _repeat_words(windows: str) -> list[tuple[str, Column]]:
    """Steps from the hashed windows to the number of words in windows that occur
    twice or more, first ones included: hashes are sorted with their positions,
    equal neighbours are repeats, and each repeat covers 3 words, less those that the
    next one covers as well.  Each step is a column of its own, so that no step is evaluated within another's loop."""
    repeated = F.size(F.array_distinct(windows)) < F.size(windows)
    return [
        ("by_hash", F.when(repeated, F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))),
        ("starts", F.sort_array(F.array_distinct(F.flatten(_neighbours("by_hash", lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))))),
        ("n_repeat_words", F.coalesce(F.aggregate(
            _neighbours("starts", lambda a, b: F.least(b - a, F.lit(3))), F.lit(3), lambda total, x: total + x), F.lit(0)).cast("bigint")),
    ]


def rule_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as ``row`` with ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed`` and ``hashes`` (of the words); a null text has no words."""
    content = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    lines = F.filter(F.split(content, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.select(F.struct("*").alias("row")).select(
        "row", words_of(content).alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace(content, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
    ).select(
        "row", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    count = F.greatest(F.size("hashes") - 2, F.lit(0))
    found = found.withColumn("windows", F.zip_with(
        F.zip_with(F.slice("hashes", 1, count), F.slice("hashes", 2, count), _mixed),
        F.slice("hashes", 3, count), lambda ab, c: F.xxhash64(ab, c)))
    for name, step in _repeat_words("windows"):
        found = found.withColumn(name, step)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "hashes")


def log_ratios(docs: DataFrame, trusted: Column, bins: int = BINS, text: str = "text") -> list[float]:
    """For each bin the logarithm of its share in the documents that ``trusted`` is true for, over its
    share in all documents, each count raised by one.  The driver gets two
    numbers per bin."""
    hashed = docs.select(trusted.alias("trusted"), F.transform(words_of(F.col(text)), lambda word: F.xxhash64(word)).alias("hashes"))
    # A plain explode would make Spark find all bins a second time, to filter out texts without any.
    each = with_ngram_bins(hashed, "hashes", bins).select("trusted", F.explode_outer("bins").alias("bin"))
    rows = each.groupBy("bin").agg(F.count(F.lit(1)), F.count_if("trusted")).where("bin IS NOT NULL").collect()
    raw, good = [1] * bins, [1] * bins
    for at, in_raw, in_good in rows:
        raw[at] += in_raw
        good[at] += in_good
    shift = math.log(sum(raw) / sum(good))
    return [math.log(g / r) + shift for g, r in zip(good, raw)]


def with_score(table: DataFrame, hashes: str, ratios: list[float]) -> DataFrame:
    """Add ``score``: the mean log ratio of a text's n-grams, 0 for a text without any."""
    # One foldable string instead of thousands of literals keeps the plan small.
    ratio = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")
    total = F.aggregate("bins", F.lit(0.0), lambda so_far, b: so_far + F.get(ratio, b.cast("int")))
    return with_ngram_bins(table, hashes, len(ratios)).withColumn("score", total / F.greatest(F.size("bins"), F.lit(1))).drop("bins")


def score_threshold(scores: DataFrame, passing: float) -> float | None:
    """The score that the share ``passing`` of the rows of ``scores`` (``score``) reaches, interpolated between
    neighbours; None if there are no rows.

    Rows are first counted by ten-thousandths of a score.  Only scores in the one or two steps around
    the threshold are then looked at one by one."""
    step = F.floor(F.col("score") * 10_000)
    counts = sorted(scores.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")).collect())
    if not counts:
        return None
    position = (sum(n for _, n in counts) - 1) * (1 - passing)
    ranks = math.floor(position), math.ceil(position)

    def at_rank(rank: int, counted: list) -> tuple[float, int]:
        """The value at a rank, and how many rows stand before that value."""
        before = 0
        for value, n in counted:
            if rank < before + n:
                return value, before
            before += n
        raise IndexError(rank)

    (first, before), (last, _) = (at_rank(rank, counts) for rank in ranks)
    near = sorted(scores.where(step.between(first, last)).groupBy("score").agg(F.count(F.lit(1)).alias("n")).collect())
    low, high = (at_rank(rank - before, near)[0] for rank in ranks)
    return low if low == high else (ranks[1] - position) * low + (position - ranks[0]) * high


def quality_verdicts(
    docs: DataFrame, labels: DataFrame, passing: float = 0.999, bins: int = BINS, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Every row of ``docs`` as ``row`` with the measures of ``rule_measures``,
    ``score`` and ``kept``.

    Trusted documents are all those that ``labels`` (``doc_id, quality``) marks 1.  A document is kept
    if it fails no base rule and its score reaches the threshold: the score that the share
    ``passing`` of trusted documents reaches.  Without trusted documents only the base rules count."""
    ids = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias(doc_id), F.lit(True).alias("_trusted")).distinct()
    # The ids grow with the documents, so they are never broadcast; hashing them saves sorting the texts.
    marked = docs.select(doc_id, text).join(ids.hint("shuffle_hash"), doc_id, "left")
    ratios = log_ratios(marked, F.coalesce("_trusted", F.lit(False)), bins, text)
    # Scores are found before the join, so that it moves no text.
    hashed = docs.select(doc_id, F.transform(words_of(F.col(text)), lambda word: F.xxhash64(word)).alias("hashes"))
    scores = with_score(hashed, "hashes", ratios).select(doc_id, "score")
    trusted = materialize(scores.join(ids, doc_id, "left_semi").select("score"), new_work_dir(docs.sparkSession, "trusted-scores"))
    threshold = score_threshold(trusted, passing)
    measured = with_score(rule_measures(docs, text), "hashes", ratios).drop("hashes")
    good = F.lit(True) if threshold is None else F.col("score") >= F.lit(threshold)
    return measured.withColumn("kept", ~F.col("base_failed") & good)
