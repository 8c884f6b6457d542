"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rinkframe import schemas


def table_path(root: str, name: str, tag: str | None = None) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``, or
    ``<root>/<name>_<tag>.parquet`` for a tagged copy of a run."""
    stem = name if tag is None else f"{name}_{tag}"
    return f"{root.rstrip('/')}/{stem}.parquet"


def read_table(spark: SparkSession, root: str, name: str, tag: str | None = None) -> DataFrame:
    """Read a stored or landed table by name with its declared schema."""
    schema = schemas.STORED_TABLES.get(name)
    if schema is None and name in schemas.RESPONSE_TABLES:
        schema = schemas.RESPONSE
    if schema is None and name == "report_requests":
        schema = schemas.REPORT_REQUESTS
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name, tag))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]
