"""Restart-safe micro-batch sinks and a runner for bounded streams.

``BatchLog`` is a ``foreachBatch`` sink: micro-batch ``n`` is written whole
under a staging name and renamed to ``<log>/batch=<n>`` in one file-system
operation.  A batch replayed after a stop (its output written, its offsets
not yet committed) finds ``batch=<n>`` present and writes nothing, so each
batch lands exactly once and nothing is ever deleted.  Readers see only
committed ``batch=`` folders; staging leftovers start with ``_`` and are
ignored by Spark's partition discovery.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rinkframe.sources import files

# Input of one micro-batch.
BATCH_BYTES = 64 << 30


class BatchLog:
    """An append-only log of micro-batch outputs under ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        final = f"{self.path}/batch={batch_id}"
        if files.path_exists(spark, final):
            return
        staging = f"{self.path}/_staging-{batch_id}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staging)
        if not files.path_exists(spark, final):
            files.rename(spark, staging, final)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """Every committed batch, with its number in column ``batch``."""
        if not files.path_exists(spark, self.path):
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long"))
        return spark.read.option("basePath", self.path).parquet(f"{self.path}/batch=*")

    def latest_per_key(self, spark: SparkSession, keys: list[str], schema=None) -> DataFrame:
        """For update-mode logs: each key's row from its latest batch."""
        rows = self.read(spark, schema)
        others = [c for c in rows.columns if c not in keys and c != "batch"]
        best = rows.groupBy(*keys).agg(F.max(F.struct("batch", *others)).alias("_r"))
        return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def table_stream(spark: SparkSession, root: str, name: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table of the landing folder ``root`` read as a stream: every file
    named ``<name>.parquet`` (or anywhere inside a ``<name>.parquet`` folder) arrives
    as new data, up to ``batch_bytes`` of files per micro-batch, but at least one file."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    folder = f"{root.rstrip('/')}/{name}.parquet"
    if files.path_exists(spark, folder) and not files.is_file(spark, folder):
        return reader.option("recursiveFileLookup", "true").parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop; progress and state are
    checkpointed under ``checkpoint`` so a rerun resumes where it stopped."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
