"""Several tables that change together.

A store is a folder with data files and a list of snapshots.  A snapshot is a small table that
names, for each table, the folders or files that hold its rows.  Nothing that a snapshot names is ever
changed, and a new snapshot becomes the current one by a single rename.  So readers find all
tables as they were before a change or all as they are after it, a stopped run
leaves only files that no snapshot names, and appending to a large table costs no more than the new rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rinkframe.sources import files

Snapshot = dict[str, list[str]]


def _read(spark: SparkSession, version: str | None) -> Snapshot | None:
    if version is None:
        return None
    found: Snapshot = {}
    # One row for each path, so this is as small as the list of files of a folder.
    for table, path in spark.read.schema("table string, path string").parquet(version).orderBy("table", "path").collect():
        found.setdefault(table, []).append(path)
    return found


def current_snapshot(spark: SparkSession, store: str) -> Snapshot | None:
    """The paths of each table in the newest snapshot, or None if there is none yet."""
    return _read(spark, files.current_version(spark, f"{store.rstrip('/')}/snapshots"))


def commit_snapshot(spark: SparkSession, store: str, snapshot: Snapshot, expected: Snapshot | None) -> None:
    """Make ``snapshot`` the current one, if the current one still is ``expected``.

    If another run has committed meanwhile, this raises an error and changes nothing."""
    folder = f"{store.rstrip('/')}/snapshots"
    version = files.current_version(spark, folder)
    if _read(spark, version) != expected:
        raise FileExistsError(f"another run has changed {store}")
    rows = [(table, path) for table, paths in snapshot.items() for path in paths]
    files.commit_version_after(spark, spark.createDataFrame(rows, "table string, path string").coalesce(1), folder, version)


def write_part(df: DataFrame, store: str, table: str) -> str:
    """Write rows under the store; no reader sees them before a snapshot names the path."""
    return files.write_table(df, f"{store.rstrip('/')}/data/{table}/{uuid.uuid4().hex}")


def read_snapshot(spark: SparkSession, snapshot: Snapshot, table: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*snapshot[table])
