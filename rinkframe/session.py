"""Session settings and the shared work folder.

Jobs that materialise intermediate tables or write sinks put them under
the folder named by ``spark.checkpoint.dir`` (a folder every executor can
reach).  Only when a session has none -- a local test session -- is a fresh
local folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from
# runtime sizes (a broadcast only when a side really is small), splits
# skewed shuffle partitions and coalesces tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Settings for a cluster session over large tables.

    Shuffles start with four partitions per core and adaptive execution
    merges them towards 128 MB each (by size, not by parallelism), so a
    partition fits an executor's memory at any scale; scans split files into
    256 MB pieces; skewed join partitions above 256 MB are split.  Pass these
    to ``SparkSession.builder.config`` together with ``RECOMMENDED_CONF`` and
    a shared ``spark.checkpoint.dir``."""
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(200, 4 * int(total_cores))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rinkframe") -> SparkSession:
    """A local session with the recommended settings, for tests and small runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without one gets a fresh local folder; a cluster
    session must name a shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        # A single-machine session (tests, small runs): a fresh local folder.
        configured = tempfile.mkdtemp(prefix="rinkframe-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this call, under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
