"""Periodic runs of words: stretches of a text that repeat a passage three times or more.

A run of period ``q`` is a row of places whose words equal those ``q`` further on.  Periods are
searched by octave.  For each octave a text is cut into segments so short that a run holds one
of them whole, and each segment with its surroundings is a tile that is solved on its own: two
Z-functions from its boundary tell for all periods at once how far the words there agree forwards and
backwards.  A run longer than a tile leaves a fragment in each.  Fragments are
shuffled by document and period and stitched where they touch.

Most segments need no tile: within a run each word comes back after at most one period, so a single word
that doesn't rules the segment out.  What remains of a document are strips of tiles, which are shuffled, so
that the tiles of one long document are solved by many tasks.  Texts are shuffled only if they have such strips.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rinkframe.operators.graph import materialize
from rinkframe.session import new_work_dir

MIN_WORDS = 24
MIN_REPEATS = 3
STRIP_WORDS = 65_536
PART_BYTES = 4_000_000


def octaves(n: int, min_words: int, min_repeats: int) -> Iterator[tuple[int, int, int]]:
    """(lowest period, end of periods, length of segments) up to the longest period in a text of ``n`` words.

    The places of a run that agree with those one period on are at least twice as many as a segment has
    words, so one segment lies whole among them."""
    low, end = 1, max(2, min_words // min_repeats)
    while low <= n // min_repeats and n >= min_words:
        agreeing = min(max(min_words - q, (min_repeats - 1) * q) for q in (low, min(low + 1, end - 1), end - 1))
        yield low, end, max(1, agreeing // 2)
        low, end = end, 2 * end


def strips(words: list[bytes], min_words: int, min_repeats: int) -> list[dict]:
    """The parts of a text that may lie in runs, for each octave.

    A strip has ``segments`` from the place ``first`` on.  Its ``words``, as numbers, begin one segment earlier
    (or with the text) and end two segments and a period later."""
    if len(words) < min_words:
        return []
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int32, len(words))
    order = np.argsort(ids, kind="stable")
    again = np.full(len(ids), len(ids))  # how far away the same word comes next
    same = ids[order[1:]] == ids[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    out = []
    for low, end, step in octaves(len(ids), min_words, min_repeats):
        whole = len(ids) // step
        able = np.maximum.reduceat(again[:whole * step], np.arange(0, whole * step, step)) < end
        edges = np.flatnonzero(np.diff(np.concatenate([[False], able, [False]]).astype(np.int8)))
        most = max(1, STRIP_WORDS // step)
        for a, b in edges.reshape(-1, 2).tolist():
            for at in range(a, b, most):
                to = min(b, at + most)
                out.append({"low": low, "end": end, "step": step, "first": at * step, "segments": to - at,
                            "words": ids[max(0, at - 1) * step:(to + 1) * step + end].tobytes()})
    return out


def common_prefixes(a: list[int]) -> list[int]:
    """The Z-function: how far the list agrees with its own rest from each place on."""
    n = len(a)
    out = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(out[i - left], right - i) if i < right else 0
        while i + k < n and a[k] == a[i + k]:
            k += 1
        out[i] = k
        if i + k > right:
            left, right = i, i + k
    return out


def fragments(low: int, end: int, step: int, first: int, segments: int, words: list[int]) -> list[tuple[int, int, int]]:
    """(period, first place, end) of the places in a strip that agree with those one period on."""
    out: list[tuple[int, int, int]] = []
    last: dict[int, int] = {}  # the newest fragment of each period
    start = first - min(first, step)
    for boundary in range(first - start, first - start + segments * step, step):
        ahead = common_prefixes(words[boundary:boundary + 2 * step + end])
        periods, reach = [], 0
        for q in range(1, min(end, len(ahead))):
            # A period up to a segment that spans the segment and q further words is the smaller one of the run.
            if q >= low and ahead[q] >= step and reach < step + q:
                periods.append(q)
            if q <= step:
                reach = max(reach, ahead[q] + q)
        if not periods:
            continue
        around = words[max(0, boundary - step):boundary + end]
        size = min(boundary, step)  # words before the boundary
        behind = common_prefixes(around[:size][::-1] + [-1] + around[::-1])
        for q in periods:
            # Going back, the word before the boundary is compared with the one q places on.
            a = boundary - (behind[1 + len(around) - q] if size else 0)
            b = boundary + min(ahead[q], 2 * step)
            if q in last and start + a <= out[last[q]][2]:
                out[last[q]] = q, out[last[q]][1], start + b
            else:
                last[q] = len(out)
                out.append((q, start + a, start + b))
    return out


def without_repeats(words: list[bytes], runs: list[dict]) -> list[bytes]:
    """The words that no run contains after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        edges[run["start"] + run["period"]] += 1
        edges[run["start"] + run["length"]] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of about ``PART_BYTES``, one row at least."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * PART_BYTES / max(PART_BYTES, batch.nbytes)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def collapse_runs(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ("*",),
    min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """The columns ``keep`` of each row of ``docs`` as the struct ``row``, with ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` is an array of ``start, length, period`` in this order: the stretches of at least ``min_words`` words and
    ``min_repeats`` periods that no neighbouring word extends, each with its smallest period.  ``collapsed`` is the text's words
    joined by single spaces, without those that repeat an earlier period of a run.

    Words are split at ASCII white space and compared exactly.  A null or empty text has no words and no runs.  Rows
    with null or repeated ids are texts of their own."""
    from pyspark.sql.pandas.types import to_arrow_type

    spark = docs.sparkSession
    rows = docs.select(F.struct(*keep).alias("row"), F.col(doc_id).alias("doc"), F.xxhash64(text).alias("hash"), F.col(text).cast("binary").alias("words"))
    schema = StructType([*rows.select("row", "doc", "hash").schema, *StructType.fromDDL(
        "n_words bigint, words binary, strips array<struct<low: int, end: int, step: int, first: bigint, segments: int, words: binary>>")])
    strip_type = to_arrow_type(schema["strips"].dataType)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            words = [(content or b"").split() for content in part.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                *part.columns[:3], pa.array(map(len, words), pa.int64()), pa.array(map(b" ".join, words), pa.binary()),
                pa.array([strips(own, min_words, min_repeats) for own in words], strip_type)], schema.names)

    described = rows.mapInArrow(describe, schema)
    no_runs = F.array().cast("array<struct<start: bigint, length: bigint, period: bigint>>")
    plain = described.where(F.size("strips") == 0).select("row", "n_words", no_runs.alias("runs"), "words")
    periodic = described.where(F.size("strips") > 0)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            at, found = [], []
            for i, (*numbers, words) in enumerate(zip(*(column.to_pylist() for column in part.columns[2:]))):
                own = fragments(*numbers, np.frombuffer(words, np.int32).tolist())
                found += own
                at += [i] * len(own)
            columns = np.array(found, np.int64).reshape(-1, 3).T
            rows = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0).take(rows), part.column(1).take(rows), *map(pa.array, columns)], [
                "doc", "hash", "period", "first", "end"])

    key = ["doc", "hash"]
    id_type = described.schema["doc"].dataType.simpleString()
    agreeing = periodic.select(*key, F.inline("strips")).repartition(*key, "low", "first").mapInArrow(
        solve, f"doc {id_type}, hash bigint, period bigint, first bigint, end bigint")
    # Fragments that touch are one run.
    order = Window.partitionBy(*key, "period").orderBy("first", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = agreeing.withColumn("new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")).withColumn("part", F.sum("new").over(order))
    stretches = joined.groupBy(*key, "period", "part").agg(F.min("first").alias("start"), (F.max("end") - F.min("first") + F.col("period")).alias("length"))
    long = stretches.where((F.col("length") >= min_words) & (F.col("length") >= min_repeats * F.col("period")))
    smallest = long.groupBy(*key, "start", "length").agg(F.min("period").alias("period"))
    runs = materialize(smallest.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")).select(
        F.col("doc").alias("of"), F.col("hash").alias("of_hash"), "runs"), f"{new_work_dir(spark, 'word-runs')}/runs")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            texts = [b" ".join(without_repeats(words.split(), own)) if own else words for own, words in zip(
                part.column(2).to_pylist(), part.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(texts, pa.binary())], ["row", "n_words", "runs", "words"])

    named = periodic.join(runs, periodic.doc.eqNullSafe(runs.of) & (periodic.hash == runs.of_hash), "left").select(
        "row", "n_words", F.coalesce("runs", no_runs).alias("runs"), "words")
    collapsed = plain.unionByName(named.mapInArrow(collapse, plain.schema))
    return collapsed.select("row", "n_words", "runs", F.col("words").cast("string").alias("collapsed"))
