"""Lines that repeat an earlier line with at most one word changed.

Each line has a deletion neighbourhood: the line itself and all variants with one
word left out.  Two lines differ by one replaced word if they have a variant in common that
leaves out the same place, and by one added word if a variant of one is the other.
So equal hashed variants are joined and the earliest line of each group is a partner of
all others in it: groups are never turned into pairs.  Partners are verified on their words.

Equal lines are collapsed first.  Of the rest, only lines whose first or second half occurs
in another line get a neighbourhood; one changed word leaves one half as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.llm.workers import hash_words, tidy
from rinkframe.operators.graph import materialize
from rinkframe.session import new_work_dir

BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(BASE, -1, 1 << 64))
MIN_WORDS = 5


def _sums(words: list[bytes]) -> np.ndarray:
    """Prefix sums of word hashes, each times a power of the base for its place."""
    powers = np.cumprod(np.full(len(words), BASE, np.uint64))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hash_words(words) * powers)])


def half_keys(sums: np.ndarray) -> list[int]:
    """Hashes of the line's first and last words, as many as stay equal in a partner of
    the same length, one word shorter or one word longer."""
    n = len(sums) - 1
    out = []
    for half in {(n - 1) // 2, (n - 2) // 2}:
        tail = (int(sums[n]) - int(sums[n - half])) * pow(int(_INVERSE), n - half, 1 << 64) % (1 << 64)
        out += [int(sums[half]) ^ half, tail ^ (half + (1 << 40))]
    return [key - (1 << 63) for key in out]


def variants(sums: np.ndarray) -> np.ndarray:
    """Hashes of the line without its first, second, ... word."""
    return sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE


def within_one_word(a: list[bytes], b: list[bytes]) -> bool:
    """Whether one replaced, added or removed word at most tells two lines apart."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per line with a word: ``doc_id, line, n_words, kept, first_doc_id, first_line``.

    Lines are split at newlines and compared by their words (split at ASCII white space).
    A line is dropped if an equal line, or one of at least ``min_words`` words that differs
    by one word, comes earlier in the order of document ids (nulls first) and lines; ``first_...`` name
    the earliest such line, or the line itself.  Rows with equal ids are told apart by nothing, so
    equal lines at the same place of such rows are both kept."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lines")
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    @tidy
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                docs_of, lines, sizes, hashes, halves = [], [], [], [], []
                for i, content in enumerate(part.column(1).to_pylist()):
                    for k, line in enumerate((content or b"").split(b"\n")):
                        if words := line.split():
                            sums = _sums(words)
                            docs_of.append(i)
                            lines.append(k)
                            sizes.append(len(words))
                            hashes.append(int(sums[-1]) - (1 << 63))
                            halves.append(half_keys(sums) if len(words) >= min_words else [])
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(docs_of, pa.int64())), pa.array(lines, pa.int32()), pa.array(sizes, pa.int32()),
                    pa.array(hashes, pa.int64()), pa.array(halves, pa.list_(pa.int64())),
                ], ["doc_id", "line", "n_words", "hash", "halves"])

    lines = materialize(texts.mapInArrow(
        split, f"doc_id {id_type}, line int, n_words int, hash bigint, halves array<bigint>"), f"{folder}/lines")
    single = materialize(lines.groupBy("hash").agg(
        F.min(F.struct("doc_id", "line")).alias("place"), F.first("halves").alias("halves")), f"{folder}/distinct")
    by_half = single.select("hash", "place", F.explode("halves").alias("half"))
    common = by_half.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high").select("half")
    able = by_half.join(common, "half").select("hash", "place").distinct()
    wanted = able.groupBy("place.doc_id").agg(F.collect_list("place.line").alias("wanted"))

    @tidy
    def neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                docs_of, numbers, hashes, own, found = [], [], [], [], []
                for i, (content, numbered) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist())):
                    every = (content or b"").split(b"\n")
                    for k in numbered:
                        if k < len(every) and len(words := every[k].split()) >= min_words:
                            sums = _sums(words)
                            docs_of.append(i)
                            numbers.append(k)
                            hashes.append(int(sums[-1]) - (1 << 63))
                            own.append(b" ".join(words))
                            found.append((variants(sums) ^ np.uint64(1 << 63)).view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(docs_of, pa.int64())), pa.array(numbers, pa.int32()), pa.array(hashes, pa.int64()),
                    pa.array(own, pa.binary()), pa.array(found, pa.list_(pa.int64())),
                ], ["doc_id", "line", "hash", "words", "variants"])

    near = materialize(texts.join(wanted, texts.doc_id.eqNullSafe(wanted.doc_id)).select(texts.doc_id, "text", "wanted").mapInArrow(
        neighbourhoods, f"doc_id {id_type}, line int, hash bigint, words binary, variants array<bigint>",
    ).select("hash", F.struct("doc_id", "line").alias("place"), "words", "variants").dropDuplicates(["hash"]), f"{folder}/near")
    entries = near.select(F.struct("place", "hash").alias("own"), F.posexplode("variants").alias("at", "variant"))
    # One word replaced: the same variant at the same place.  The earliest of a group is a partner of all.
    earliest = entries.groupBy("variant", "at").agg(F.min("own").alias("partner"), F.max("own").alias("last")).where("partner < last")
    replaced = entries.join(earliest, ["variant", "at"]).select("own", "partner")
    # One word more: a variant that is a line itself.
    added = entries.join(near.select(F.col("hash").alias("variant"), F.struct("place", "hash").alias("shorter")), "variant")
    pairs = replaced.unionByName(added.select("own", F.col("shorter").alias("partner"))).unionByName(
        added.select(F.col("shorter").alias("own"), F.col("own").alias("partner")))
    partners = pairs.where("partner.place < own.place").groupBy("own").agg(F.min("partner").alias("partner"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([within_one_word(a.split(), b.split()) for a, b in zip(
                batch.column(2).to_pylist(), batch.column(3).to_pylist())], pa.bool_())).select([0, 1])

    place = single.schema["place"].dataType.simpleString()
    verified = partners.select("own.hash", "partner").join(near.select("hash", "words"), "hash").join(
        near.select(F.col("hash").alias("other"), F.col("words").alias("other_words")), F.col("partner.hash") == F.col("other"),
    ).select("hash", F.col("partner.place").alias("earlier"), "words", "other_words").mapInArrow(verify, f"hash bigint, earlier {place}")
    first = single.select("hash", "place").join(verified, "hash", "left").select(
        "hash", F.coalesce("earlier", "place").alias("first"))
    found = lines.select("doc_id", "line", "n_words", "hash").join(first, "hash")
    return found.select(
        "doc_id", "line", "n_words", (F.struct("doc_id", "line") == F.col("first")).alias("kept"),
        F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"))
