"""Locations of the landed trip tables inside a data folder.

A data folder holds one Parquet dataset per table, named
``<table>.parquet``.  Readers bind each to its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail.session import use_utc
from laketrail.taxi import schemas


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.GREEN).parquet(table_path(data_dir, "green_trips"))


def green_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.GREEN).parquet(table_path(data_dir, "green_trip_changes"))


def yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.YELLOW).parquet(table_path(data_dir, "yellow_trips"))


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ZONES).parquet(table_path(data_dir, "taxi_zones"))


def payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.PAYMENT_TYPES).parquet(table_path(data_dir, "payment_types"))


def green_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "green_csv_lines"))


def prepare(spark: SparkSession) -> None:
    """Session settings every trip job relies on (UTC clock)."""
    use_utc(spark)
