"""Token ids in flat files that a training job maps into memory.

A folder of token files holds, for each shard, ``tokens`` (unsigned integers,
16 bits wide if the vocabulary allows it, else 32), ``offsets`` (unsigned 64-bit
ends of documents in that file, after a leading 0) and ``ids`` (the documents' ids
as an Arrow file).  The table ``manifest`` names the files of each shard and says
how many documents and tokens stand before it: the prefix sums of the shards'
sizes.  Shards follow the order of document ids.

The files are written by the tasks that encode the texts, through the file
system that the folder's address names.  An attempt of a task writes under names
of its own and only finished tasks enter the manifest, so lost or repeated
attempts do no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkframe.llm.tokens import TokenEncoder, read_definition


def _open_folder(folder: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Write all documents, each followed by ``end_id``, in ascending order of
    ``doc_id`` (nulls last, equal ids in an order fixed by their texts) and
    return the manifest.  A null or empty text is the end id alone; other
    columns are not read.  ``folder`` must be new and reachable by all workers."""
    definition = read_definition(tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.of_worker(definition)
        width = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
        end = np.array([end_id], "<u4").tobytes()
        store, root = _open_folder(folder)
        store.create_dir(root)
        own = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        lengths, names = [], []
        with store.open_output_stream(f"{root}/tokens-{own}.bin") as tokens:
            for batch in batches:
                for part, found in encoder.encode_parts(batch):
                    ids = [x + end for x in found]
                    tokens.write(np.frombuffer(b"".join(ids), "<u4").astype(width).tobytes())
                    lengths += [len(x) // 4 for x in ids]
                    names.append(part)
        if not lengths:
            store.delete_file(f"{root}/tokens-{own}.bin")
            return
        with store.open_output_stream(f"{root}/offsets-{own}.bin") as offsets:
            offsets.write(np.concatenate([[0], np.cumsum(lengths, dtype="<u8")]).astype("<u8").tobytes())
        with store.open_output_stream(f"{root}/ids-{own}.arrow") as file:
            table = pa.Table.from_arrays([pa.chunked_array(names)], ["doc_id"])
            with pa.ipc.new_file(file, table.schema) as writer:
                writer.write_table(table)
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "name": [own], "width": [width],
            "n_docs": [len(lengths)], "n_tokens": [int(sum(lengths))],
        })

    order = [F.col(doc_id).asc_nulls_last(), F.xxhash64(text)]
    ordered = docs.select(F.col(doc_id), F.col(text)).repartitionByRange(*order).sortWithinPartitions(*order)
    written = ordered.mapInArrow(write, "shard int, name string, width string, n_docs bigint, n_tokens bigint")
    written.write.mode("errorifexists").parquet(f"{folder}/shards")
    # One row per file, so this window is small however many documents there are.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = docs.sparkSession.read.schema(written.schema).parquet(f"{folder}/shards")
    based = shards.select(
        "*", F.coalesce(F.sum("n_docs").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("tokens_before"),
    )
    based.write.mode("errorifexists").parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """``doc_id, start, n_tokens, ids``: each document of the files, where it
    starts among all tokens, and its ids as little-endian unsigned 32-bit
    integers in a binary."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    files = manifest.select("name", "width", "n_tokens", "tokens_before").repartition(max(1, manifest.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import LocalFileSystem

        store, root = _open_folder(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                def content(kind: str, name: str) -> pa.Buffer:
                    path = f"{root}/{kind}-{name}"
                    if isinstance(store, LocalFileSystem):
                        return pa.memory_map(path).read_buffer()
                    with store.open_input_file(path) as file:
                        return file.read_buffer()

                tokens = np.frombuffer(content("tokens", f"{shard['name']}.bin"), shard["width"])
                offsets = np.frombuffer(content("offsets", f"{shard['name']}.bin"), "<u8").astype("i8")
                names = pa.ipc.open_file(content("ids", f"{shard['name']}.arrow")).read_all().column(0).combine_chunks()
                for at in range(0, len(offsets) - 1, 1024):
                    ends = offsets[at:at + 1025]
                    yield pa.RecordBatch.from_arrays([
                        names.slice(at, len(ends) - 1), pa.array(ends[:-1] + shard["tokens_before"]), pa.array(np.diff(ends)),
                        pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])

    return files.mapInArrow(read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")
