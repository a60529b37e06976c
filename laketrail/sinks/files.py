"""File writers.  Each replaces the target folder's contents and, where a
read-back is useful, returns the folder read with the frame's own schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamp text with microseconds and offset, so CSV round trips keep
# every digit of the stored instants.
MICROS_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    timestamp_format: str = MICROS_TIMESTAMP_FORMAT,
) -> None:
    """Overwrite a CSV folder; every part file starts with the header line."""
    (
        df.write.mode("overwrite")
        .option("header", str(header).lower())
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )


def read_csv_back(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    timestamp_format: str = MICROS_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Read a folder written by ``write_csv`` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet folder."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace a whole dataset laid out one directory per value of the
    partition columns (a NULL value gets its own directory).

    Rows are rebalanced on the partition columns first: adaptive execution
    splits a value that holds a large share of the rows into several tasks
    and merges small ones, so files stay near the target size instead of
    one task per value or one file per task and value.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned dataset with its declared schema, restoring the
    declared column order (partition columns otherwise come last)."""
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())
