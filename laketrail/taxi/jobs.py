"""Production load jobs: the clean green trip table and the zone dimension,
both stored as managed tables of the trip database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail.plans.catalog import ensure_database, replace_table
from laketrail.session import application_id, shared_dir
from laketrail.taxi import green, reports
from laketrail.taxi.schemas import ZONES

TRIP_DATABASE = "taxidb"
GREEN_TABLE = "greentaxis"
ZONES_TABLE = "taxizones"
QUARANTINE_TABLE = "greentaxis_quarantine"
FACT_TABLE = "tripfacts"
MONTHLY_TABLE = "greentaxis_monthly"


def ensure_trip_database(spark: SparkSession, database: str = TRIP_DATABASE, location: str | None = None) -> None:
    """Create the trip database if missing.  Unless a location is given it
    goes under the shared folder, in a folder of this Spark application, so
    managed-table folders left by another application cannot collide."""
    app = application_id(spark)
    ensure_database(spark, database, location or f"{shared_dir(spark)}/warehouse/{app}/{database}.db")


def green_trips_job(spark: SparkSession, green_path: str, database: str = TRIP_DATABASE,
                    table: str = GREEN_TABLE) -> DataFrame:
    """Read raw green trips with the declared schema, clean and enrich them
    and replace ``database.table`` with the result; returns the table."""
    result = green.green_trips(green.read_green(spark, green_path))
    ensure_trip_database(spark, database)
    return replace_table(result, f"{database}.{table}")


def load_clean_green(spark: SparkSession, trips: DataFrame, database: str = TRIP_DATABASE,
                     table: str = GREEN_TABLE) -> DataFrame:
    """Clean already-parsed raw green rows and replace the trip table."""
    ensure_trip_database(spark, database)
    return replace_table(green.green_trips(trips), f"{database}.{table}")


def zones_job(spark: SparkSession, zones_path: str, database: str = TRIP_DATABASE,
              table: str = ZONES_TABLE) -> DataFrame:
    """Load the zone dimension unchanged, typed by the declared 4-column
    schema, into ``database.table``; returns the table."""
    zones = spark.read.schema(ZONES).parquet(zones_path)
    ensure_trip_database(spark, database)
    return replace_table(zones, f"{database}.{table}")


def green_quarantine_job(spark: SparkSession, green_path: str, database: str = TRIP_DATABASE,
                         table: str = QUARANTINE_TABLE) -> DataFrame:
    """Store the rows the green job rejects, with the reason, in a managed
    table beside the clean trip table; returns the table."""
    rejected = green.quarantine_green(spark, green_path)
    ensure_trip_database(spark, database)
    return replace_table(rejected, f"{database}.{table}")


def trip_fact_job(clean: DataFrame, silver: DataFrame, zones: DataFrame, database: str = TRIP_DATABASE,
                  table: str = FACT_TABLE) -> DataFrame:
    """Replace the reporting table of all trips of both fleets; returns it."""
    spark = clean.sparkSession
    ensure_trip_database(spark, database)
    return replace_table(reports.trip_facts(clean, silver, zones), f"{database}.{table}")
