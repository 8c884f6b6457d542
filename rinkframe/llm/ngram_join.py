"""Documents with nearly the same word n-grams, by T-occurrence search.

A document is the set of its distinct n-word shingles, as 64-bit hashes.  Two
documents link when the Jaccard similarity of their sets reaches a threshold, so
a partner holds at least ``T`` of a document's ``n`` shingles.

1. Equal sets become one class.  A class can only have partners if enough of
   its smallest hashes also occur among the smallest hashes of others; most
   classes end here, without their whole sets ever being sent anywhere.
2. Of the remaining classes whole sets are compared by how many classes hold each shingle.
   Two partners always share one of their rarest ``n - T + 1`` shingles, so classes fall
   into blocks that are searched apart from each other.
3. Within a block each class is a query on an inverted index.  Its short lists are merged,
   its longest ones are only probed by binary search for the candidates that
   the merge has left (DivideSkip).  A found partner leaves the index at once and
   becomes a query itself, so a large group of near copies is found in about one
   scan and never compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.llm.workers import hash_words, tidy
from rinkframe.operators.graph import group_components, materialize
from rinkframe.session import new_work_dir

BLOCK_SHINGLES = 8_000_000
FILTER_BITS = 1 << 27
BROADCAST_ROWS = 200_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles.  A text with fewer words than
    ``width`` is one shingle, one without words has none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_words(words)
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = _mix(out + hashes[k:len(hashes) - width + 1 + k])
    return np.unique(out)


def least_overlap(n: int, percent: int) -> int:
    """How many of ``n`` shingles a partner holds at least."""
    return -(-percent * n // 100)


def prefix_sizes(n: int, percent: int) -> tuple[int, int]:
    """How many of its smallest hashes a set of ``n`` shows, and how many of them it must
    share with others to have a partner.

    With ``k`` more than the number that a partner may lack, the ``k`` smallest common
    hashes are among those that both show; a partner may be smaller and show fewer.  A
    greater ``k`` tells more classes apart, but sends more hashes; a third of what a partner may
    lack already rules out nearly all that share only a passage."""
    def spare(size: int) -> int:
        return max(1, -(-(size - least_overlap(size, percent)) // 3))

    return min(n, n - least_overlap(n, percent) + spare(n)), spare(least_overlap(n, percent))


class _Index:
    """Inverted lists of the sets that are still to be found."""

    def __init__(self, sets: list[np.ndarray], left: np.ndarray):
        sizes = np.array([len(sets[i]) for i in left])
        flat = np.concatenate([sets[i] for i in left])
        order = np.argsort(flat, kind="stable")
        self.keys, first = np.unique(flat[order], return_index=True)
        self.docs = np.repeat(left, sizes)[order]
        self.ends = np.append(first, len(flat))

    def lists(self, query: np.ndarray) -> list[np.ndarray]:
        # A shingle that isn't in the index lands on the next greater key.
        at = np.minimum(np.searchsorted(self.keys, query), len(self.keys) - 1)
        return sorted((self.docs[self.ends[i]:self.ends[i + 1]] for i in at[self.keys[at] == query]), key=len)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A group number for each set: connected through pairs that reach the similarity."""
    sizes = np.array([len(s) for s in sets])
    group = np.full(len(sets), -1)
    left = np.ones(len(sets), bool)
    index, indexed = _Index(sets, np.arange(len(sets))), len(sets)
    for start in range(len(sets)):
        if not left[start]:
            continue
        left[start] = False
        group[start] = start
        queue = [start]
        while queue:
            query = queue.pop()
            remaining = int(left.sum())
            if not remaining:
                break
            if remaining < indexed // 2:
                index, indexed = _Index(sets, np.flatnonzero(left)), remaining
            lists = index.lists(sets[query])
            need = least_overlap(int(sizes[query]), percent)
            if len(lists) < need:
                continue
            # The longest lists are probed only; each saves a merge but weakens the filter by one.
            n_long = min(need - 1, int(need / (0.1 * np.log2(len(lists[-1]) + 1) + 1)))
            short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
            found, overlap = np.unique(np.concatenate(short), return_counts=True)
            able = left[found] & (overlap >= need - n_long)
            found, overlap = found[able], overlap[able]
            for own in long:
                if not len(found):
                    break
                at = np.minimum(np.searchsorted(own, found), len(own) - 1)
                overlap += own[at] == found
            linked = found[100 * overlap >= percent * (sizes[query] + sizes[found] - overlap)]
            left[linked] = False
            group[linked] = start
            queue += linked.tolist()
    return group


def row_hash(doc_id: str, text: str) -> Column:
    """Names a row by its id and text."""
    return F.xxhash64(doc_id, text)


def possible_rows(rows: DataFrame, wanted: DataFrame, key: str, most_bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` without most of those whose ``key`` (a hash) isn't in ``wanted``, so that a join needn't shuffle them.

    Each wanted key sets one of at least 16 times as many bits, up to ``most_bits`` (16 MB), which are sent to all tasks.
    Beyond that more rows pass that aren't wanted, but never fewer that are."""
    bits = min(most_bits, 1 << (16 * wanted.count() + 64).bit_length())
    slot = F.pmod(F.col(key), F.lit(bits))
    words = wanted.groupBy(F.shiftright(slot, 5).alias("word")).agg(
        F.bit_or(F.pow(F.lit(2.0), F.pmod(slot, F.lit(32))).cast("bigint")).alias("bits")).toArrow()
    table = np.zeros(bits // 32, np.uint32)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(table)
    at = rows.columns.index(key)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.mod(batch.column(at).to_numpy(), bits)
            yield batch.filter(pa.array((shared.value[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1 == 1, pa.bool_()))

    return rows.mapInArrow(keep, rows.schema)


def near_duplicates(
    docs: DataFrame, width: int = 4, percent: int = 85, doc_id: str = "doc_id", text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, row_key, kept``.

    ``kept`` marks the row that stands for its component: the one with the smallest id, null last.  ``row_key`` is
    ``row_hash`` of the row's id and text, by which it can be found in ``docs`` if ids are missing or repeated.

    Documents link when ``100 * common >= percent * united`` shingles; ``component_id`` is the smallest
    id that links reach.  Words are split at ASCII white space, A-Z in lower case.  A text without
    words (or null) links with nothing, not even another of its kind.  Rows with a null id
    take part in links and get the smallest id of their component, if it has one."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    id_type = docs.schema[doc_id].dataType.simpleString()

    @tidy
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        shown: set[int] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sizes, classes, prefixes = [], [], []
                for content in part.column(1).to_pylist():
                    own = shingles(content, width)
                    key = xxh3_64_intdigest(own.tobytes()) - (1 << 63) if len(own) else None
                    sizes.append(len(own))
                    classes.append(key)
                    # A task shows the hashes of a class once, however many copies it reads.
                    new = key is not None and key not in shown
                    prefixes.append(own[:prefix_sizes(len(own), percent)[0]].view(np.int64) if new else None)
                    shown.add(key)
                if len(shown) > 2_000_000:
                    shown.clear()
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(2), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                ], ["doc_id", "row_key", "n_shingles", "class", "prefix"])

    # Names a row by its content, so that rows without an id or with a repeated one can be found again.
    row_key = row_hash(doc_id, text).alias("row_key")
    described = materialize(docs.select(F.col(doc_id), F.col(text).cast("binary"), row_key).mapInArrow(
        describe, f"doc_id {id_type}, row_key bigint, n_shingles bigint, class bigint, prefix array<bigint>"), f"{folder}/documents")

    # 1. Classes that share enough of the hashes they show.
    posted = described.where("prefix IS NOT NULL").select("class", "n_shingles", F.explode("prefix").alias("hash"))
    # Two tasks may show the same class, so counting rows isn't enough.  A window sends each hash once, an aggregate and a join twice.
    same_hash = Window.partitionBy("hash")
    shared = posted.select("class", "n_shingles", F.min("class").over(same_hash).alias("low"), F.max("class").over(same_hash).alias("high")).where("low < high")
    n = F.col("n_shingles")
    lowest = F.ceil(n * percent / 100)
    needed = F.greatest(F.lit(1), F.ceil((lowest - F.ceil(lowest * percent / 100)) / 3))
    able = shared.groupBy("class", "n_shingles").agg(F.count(F.lit(1)).alias("common")).where(F.col("common") >= needed)
    # One document of each class lends its text.
    lenders = described.where("class IS NOT NULL").groupBy("class").agg(F.min("row_key").alias("row_key"))
    lenders = materialize(lenders.join(able.select("class"), "class", "left_semi"), f"{folder}/lenders")

    @tidy
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sets = [shingles(content, width).view(np.int64) for content in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["class", "shingles"])

    texts = docs.select(row_key, F.col(text).cast("binary").alias("text"))
    if lenders.count() <= BROADCAST_ROWS:
        texts = texts.join(F.broadcast(lenders), "row_key")
    else:
        texts = possible_rows(texts, lenders, "row_key").join(lenders.hint("merge"), "row_key")
    sets = materialize(texts.select("class", "text").mapInArrow(whole, "class bigint, shingles array<bigint>"), f"{folder}/sets")
    if not sets.groupBy("class").count().where("count > 1").isEmpty():
        # Rows that are repeated whole.
        sets = materialize(sets.dropDuplicates(["class"]), f"{folder}/distinct-sets")

    # 2. Blocks of classes that share one of their rarest shingles.
    held = sets.select("class", F.size("shingles").alias("n"), F.explode("shingles").alias("hash"))
    frequent = held.withColumn("classes", F.count(F.lit(1)).over(same_hash)).where("classes > 1")
    ranked = frequent.groupBy("class", "n").agg(F.sort_array(F.collect_list(F.struct("classes", "hash"))).alias("ranked"))
    spare = F.size("ranked") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    keys = ranked.where(spare > 0).select(F.col("class").alias("node"), F.explode(F.slice("ranked", 1, F.greatest(spare, F.lit(1)))["hash"]).alias("grp"))
    # All classes of a group are linked with its smallest one, which so can stand for the group, and for others that it is the smallest of.
    keys = keys.select("node", F.min("node").over(Window.partitionBy("grp")).alias("grp"))
    blocks = group_components(keys).select(F.col("node").alias("class"), F.col("label").alias("block"))

    # 3. Search within blocks.  A block too large for a task is cut into parts, and each pair of parts is a task.
    members = sets.select("class", F.size("shingles").alias("n")).join(blocks, "class")
    sizes = members.groupBy("block").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("parts"), F.count(F.lit(1)).alias("classes"))
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int").alias("part")
    placed = materialize(members.join(sizes.where("classes > 1"), "block").select("class", "block", "parts", part), f"{folder}/blocks")
    tasks = sets.join(placed, "class").select(
        "class", "shingles", "block", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(
            F.least(k, "part").alias("i"), F.greatest(k, "part").alias("j")))).alias("pair"))

    def search(table: pa.Table) -> pa.Table:
        column = table.column("shingles").combine_chunks()
        flat, ends = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
        group = linked_groups([flat[a:b] for a, b in zip(ends, ends[1:])], percent)
        classes = table.column("class").to_numpy()
        return pa.table({"node": classes, "grp": classes[group]})

    links = tasks.groupBy("block", "pair").applyInArrow(search, "node bigint, grp bigint")
    # A class linked with none has nothing to tell.
    links = materialize(links, f"{folder}/links")
    joined = group_components(links).withColumnRenamed("node", "class")
    named = described.drop("prefix").join(joined, "class", "left").withColumn("label", F.coalesce("label", "class"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    names = named.where("label IS NOT NULL").groupBy("label").agg(F.min(place).alias("first"))
    alone = F.col("label").isNull()
    return named.join(names, "label", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"), "row_key",
        (alone | (F.col("row_key") == F.col("first.row_key"))).alias("kept"))
