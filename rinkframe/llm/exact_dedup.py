"""Exact duplicates by Grace hash partitioning.

Records are partitioned by the hash of their text, and each partition is
worked off with an open-addressing hash table that compares whole texts (a
Python ``dict``: it probes by hash and accepts a slot only if the keys are
equal).  When a table has reached its share of memory, texts that aren't in it
are spilled; the spilled ones are partitioned again by another hash, until
nothing is spilled.  Spill files are tables in the session's checkpoint folder.

Before records are shuffled, each task collapses the copies that it has read,
so a text that makes up a third of all rows reaches its partition as a few rows
for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.operators.graph import materialize
from rinkframe.session import new_work_dir

TABLE_BYTES = 64_000_000
_GROUP = "digest string, content binary, keep_id {id}, keep_row bigint, group_size bigint"


def normalized(text: str) -> F.Column:
    """A text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


class _Table:
    """Distinct texts with the first record (by id, nulls last, then row) and the number of each."""

    def __init__(self, limit: int):
        self.limit, self.used, self.slots = limit, 0, {}

    def add(self, record: tuple) -> bool:
        """False if the text isn't there and finds no room."""
        digest, content, keep_id, keep_row, size = record
        first = (keep_id is None, keep_id if keep_id is not None else 0, keep_row)
        slot = self.slots.get(content)
        if slot is None:
            if self.slots and self.used + len(content) > self.limit:
                return False
            self.slots[content] = [digest, first, size]
            self.used += len(content) + 300
        else:
            slot[1] = min(slot[1], first)
            slot[2] += size
        return True

    def rows(self, with_content: bool) -> Iterator[tuple]:
        for content, (digest, (no_id, keep_id, keep_row), size) in self.slots.items():
            yield digest, content if with_content else None, None if no_id else keep_id, keep_row, size


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 1000).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1] or b"")
        if len(held) == 10_000 or size > 8_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` with ``text_sha256, keep_id,
    group_size, kept``.

    Texts are equal when they are so after each run of white space became one
    space; a null text is an empty one.  The row with the smallest id stays, a
    null id counts as the greatest, and of rows with the same id exactly one
    stays.  All columns of ``docs`` come back inside ``row``, whatever their names."""
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    folder = new_work_dir(spark, "exact-dedup")
    # Written once, so that the numbers of rows are the same for both readers.
    rows = materialize(docs.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_number"),
        F.sha2(normalized(text), 256).alias("text_sha256"),
    ), f"{folder}/rows")
    group = _GROUP.format(id=docs.schema[doc_id].dataType.simpleString())
    arrow = to_arrow_schema(spark.createDataFrame([], group).schema)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[tuple]:
            table = _Table(table_bytes)
            for record in _records(batches):
                if not table.add(record):
                    yield from table.rows(True)
                    table = _Table(table_bytes)
                    table.add(record)
            yield from table.rows(True)

        return _batches(groups(), arrow)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[tuple]:
            table = _Table(table_bytes)
            for record in _records(batches):
                if not table.add(record):
                    yield record
            yield from table.rows(False)

        return _batches(groups(), arrow)

    left = rows.select(
        F.col("text_sha256").alias("digest"), normalized(f"row.{text}").cast("binary").alias("content"),
        F.col(f"row.{doc_id}").alias("keep_id"), F.col("row_number").alias("keep_row"), F.lit(1).cast("bigint").alias("group_size"),
    ).mapInArrow(collapse, group)
    settled, level = None, 0
    while True:
        done = materialize(left.repartition(F.xxhash64("digest", F.lit(level))).mapInArrow(settle, group), f"{folder}/level-{level}")
        groups = done.where("content IS NULL").drop("content")
        settled = groups if settled is None else settled.unionByName(groups)
        left = done.where("content IS NOT NULL")
        if left.select("digest").isEmpty():
            break
        level += 1
    copies = settled.where("group_size > 1").withColumnRenamed("digest", "text_sha256")
    return rows.join(copies, "text_sha256", "left").select(
        "row", "text_sha256",
        F.when(F.col("group_size").isNull(), F.col(f"row.{doc_id}")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("keep_row") == F.col("row_number"), F.lit(True)).alias("kept"),
    )


# Groups of equal texts in a table ``documents`` with unique ids.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
