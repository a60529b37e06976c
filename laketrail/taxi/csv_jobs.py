"""The production entry point for landed green CSV files: parse by the
declared schema, then clean and load exactly as the green trip job does.
Also the per-file lineage report and the quarantine of malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.plans.catalog import replace_table
from laketrail.session import run_dir
from laketrail.sinks.files import read_partitioned, write_partitioned
from laketrail.sources import csv as csv_source
from laketrail.sources import files as file_source
from laketrail.taxi import green, jobs
from laketrail.taxi.schemas import GREEN

# A file directly in a folder named by year and month.
MONTH_FOLDER = r"(?:^|/)([0-9]{4}-(?:0[1-9]|1[0-2]))/[^/]+$"


def read_green_csv(spark: SparkSession, landing: str) -> DataFrame:
    """Landed green CSV records bound by position to the 19 green columns;
    header lines skipped, bad values NULL, no cleaning."""
    return csv_source.read_csv_declared(spark, landing, GREEN)


def green_csv_job(spark: SparkSession, landing: str, database: str = jobs.TRIP_DATABASE,
                  table: str = jobs.GREEN_TABLE) -> DataFrame:
    """Parse the landed files and replace the clean trip table with the
    cleaned, enriched rows; returns the stored table."""
    return jobs.load_clean_green(spark, read_green_csv(spark, landing), database, table)


def green_mixed_headers_load(spark: SparkSession, landing: str, database: str = jobs.TRIP_DATABASE,
                             table: str = "GreenTaxis_ByHeader") -> DataFrame:
    """Replace a table by the green trips of files whose headers differ in
    order, number and case of the columns; returns the stored table."""
    jobs.ensure_trip_database(spark, database)
    return replace_table(csv_source.read_csv_by_name(spark, landing, GREEN), f"{database}.{table}")


def green_monthly_load(lines: DataFrame, database: str = jobs.TRIP_DATABASE,
                       table: str = jobs.MONTHLY_TABLE) -> DataFrame:
    """Load landed green CSV lines into a trip table with one partition per
    service month; returns the table.

    The month is the name (yyyy-MM) of the folder that a file lies in; files
    in other folders are not loaded.  Every month with a file in ``lines`` is
    replaced, also when none of its trips survives cleaning; others stay.
    """
    spark = lines.sparkSession
    month = F.regexp_extract("file_name", MONTH_FOLDER, 1)
    lines = lines.withColumn("ServiceMonth", month).where(F.col("ServiceMonth") != "")
    trips = green.monthly_green_trips(csv_source.records_from_lines(lines, GREEN, keep=["ServiceMonth"]))
    staged = run_dir(spark, "green-months")
    write_partitioned(trips, staged, ["ServiceMonth"])
    trips = read_partitioned(spark, staged, trips.schema)

    name = f"{database}.{table}"
    jobs.ensure_trip_database(spark, database)
    if not spark.catalog.tableExists(name):
        trips.limit(0).write.partitionBy("ServiceMonth").saveAsTable(name)
    columns = [c for c in trips.columns if c != "ServiceMonth"]
    for row in lines.select("ServiceMonth").distinct().collect():  # one row per calendar month
        spark.sql(
            f"INSERT OVERWRITE {name} PARTITION (ServiceMonth = '{row.ServiceMonth}') SELECT * FROM {{trips}}",
            trips=trips.where(F.col("ServiceMonth") == row.ServiceMonth).select(columns),
        )
    return spark.table(name).select(trips.columns)


def records_per_landed_file(spark: SparkSession, landing: str) -> DataFrame:
    """Parsed records per landed file (relative to the landing folder) and
    how many lack a vendor."""
    records = csv_source.read_csv_declared(spark, landing, GREEN, file_column="file_name")
    records = records.withColumn("file_name", csv_source.relative_name(F.col("file_name"), landing))
    return file_source.records_per_file(records, "file_name", {"null_vendor": "VendorId"})


def bad_green_lines(lines: DataFrame) -> DataFrame:
    """Landed green lines that do not fit the declared schema, with reason."""
    return csv_source.bad_records(lines, GREEN)


def quarantine_bad_lines(lines: DataFrame, out: str) -> DataFrame:
    """Write the bad lines to a quarantine folder; returns the folder read
    back."""
    bad = bad_green_lines(lines)
    bad.write.mode("overwrite").parquet(out)
    return lines.sparkSession.read.schema(bad.schema).parquet(out)


def preview(lines: DataFrame, n: int = 5) -> DataFrame:
    return csv_source.preview_lines(lines, n)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Records parsed straight from the line table, tagged with file and line."""
    return csv_source.records_from_lines(lines, GREEN, keep=["file_name", "line_no"]).orderBy(
        F.col("file_name"), F.col("line_no")
    )
