"""Tables stored as ``<root>/<name>.parquet`` (a file or a folder of parts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a table by name; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))
