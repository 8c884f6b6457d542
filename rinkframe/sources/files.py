"""Sinks and file conversions.

Writers never replace existing output: tables are written with
``mode("errorifexists")``.  Appends commit by writing a complete folder
under a staging name and renaming it into the table in one file-system
operation, so a stopped run leaves either all of its rows or none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MALFORMED = "_corrupt_record"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_file) of the direct children of a folder."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [(s.getPath().getName(), bool(s.isFile())) for s in fs.listStatus(jpath)]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    jdst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Append batches of the same table by column name, duplicates kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write Parquet, refusing to replace existing output."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_jsonl(df: DataFrame, path: str, encoding: str = "UTF-8") -> str:
    """One JSON object per line, every field present (nulls as JSON null),
    refusing to replace an existing folder.

    Files are compressed with gzip, since every line repeats all field names.  Such a
    file can't be read in parts, so none gets more than a million lines."""
    (df.write.mode("errorifexists")
     .option("ignoreNullFields", "false")
     .option("encoding", encoding)
     .option("compression", "gzip")
     .option("maxRecordsPerFile", 1_000_000)
     .json(path))
    return path


def read_jsonl(spark: SparkSession, path: str, schema=None, encoding: str | None = None) -> DataFrame:
    """Read JSON lines.  With no schema it is inferred, and malformed lines, if there
    are any, keep their text in a column ``_corrupt_record``.  With a schema a
    malformed line is an error, so that none is lost."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    if encoding:
        reader = reader.option("encoding", encoding)
    return reader.json(path)


def convert_json_dir(spark: SparkSession, src: str, dst: str, suffix: str = ".json") -> list[tuple[str, str]]:
    """Convert each top-level ``<name><suffix>`` entry of ``src`` into a
    Parquet table ``dst/<name>``; other entries are ignored.  An entry is a
    JSON-lines file or a folder of JSON-lines part files (as Spark writes
    them).  Refuses to overwrite an existing table; schemas are inferred.
    Malformed lines are set aside with their text in ``dst/<name>-malformed``.
    Returns (table, path) pairs of the converted tables."""
    done = []
    for name, _is_file in sorted(list_dir(spark, src)):
        if not name.endswith(suffix) or name.startswith(("_", ".")):
            continue
        table = name[: -len(suffix)]
        out = f"{dst.rstrip('/')}/{table}"
        path = f"{src.rstrip('/')}/{name}"
        rows = read_jsonl(spark, path)
        if rows.columns == [MALFORMED]:
            # Not one line can be read.
            write_table(spark.read.text(path).withColumnRenamed("value", MALFORMED), f"{out}-malformed")
            continue
        if MALFORMED in rows.columns:
            write_table(rows.where(F.col(MALFORMED).isNotNull()), f"{out}-malformed")
            rows = rows.where(F.col(MALFORMED).isNull()).drop(MALFORMED)
        write_table(rows, out)
        done.append((table, out))
    return done


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest complete version of a table kept as ``table_dir/version-<number>``,
    or None if there is none yet."""
    numbers = [int(name.removeprefix("version-")) for name, is_file in list_dir(spark, table_dir)
               if not is_file and name.removeprefix("version-").isdecimal()]
    return f"{table_dir.rstrip('/')}/version-{max(numbers)}" if numbers else None


def commit_version(spark: SparkSession, df: DataFrame, table_dir: str) -> str:
    """Write ``df`` whole under a staging name, then rename it to the next version,
    which thereby becomes the current one.  Older versions stay as they are.  If
    another run has taken the same number meanwhile, this run raises an error."""
    return commit_version_after(spark, df, table_dir, current_version(spark, table_dir))


def commit_version_after(spark: SparkSession, df: DataFrame, table_dir: str, current: str | None) -> str:
    """``commit_version`` for a caller that has read the version ``current`` (None: there was none)."""
    folder = table_dir.rstrip("/")
    final = f"{folder}/version-{int(current.rpartition('-')[2]) + 1 if current else 1}"
    staging = f"_staging-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{folder}/{staging}")
    taken = path_exists(spark, final)
    if not taken:
        rename(spark, f"{folder}/{staging}", final)
        # A rename to a folder that exists by now moves into it instead.
        taken = path_exists(spark, f"{final}/{staging}")
    if taken:
        raise FileExistsError(f"another run has written {final}")
    return final


def committed_parts(spark: SparkSession, table_dir: str) -> list[str]:
    return [f"{table_dir.rstrip('/')}/{name}" for name, is_file in sorted(list_dir(spark, table_dir))
            if not is_file and name.startswith("part-")]


# The exported plays, read back: exactly the stored rows.
EXPORT_PLAYS_JSONL_SQL = "SELECT * FROM plays"
