"""Readers for Parquet and JSON datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def query_parquet_path(spark: SparkSession, path: str, columns: str = "*") -> DataFrame:
    """Query a Parquet file or folder directly by path in SQL
    (``SELECT ... FROM parquet.`path```); names and types come from the files."""
    escaped = path.replace("`", "``")
    return spark.sql(f"SELECT {columns} FROM parquet.`{escaped}`")


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines; without a schema Spark infers one in an extra pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
