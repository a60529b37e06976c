"""Incremental versions of the trip loads.

* yellow bronze: newly landed yellow files appended to bronze, per vendor;
* green CSV: newly landed green CSV files cleaned into the trip table,
  duplicates removed across all files seen so far, malformed lines
  quarantined beside it;
* gold by location: the per-location summary kept current as yellow rows
  arrive (a broken fail rule stops the stream with an error);
* green changes: each arriving batch of change rows merged into the
  versioned green table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.functions import exact_sum
from laketrail.operators.quality import FAIL
from laketrail.plans.versioned import VersionedTable
from laketrail.session import parallelism
from laketrail.streaming import aggregate, ingest
from laketrail.taxi import green, yellow
from laketrail.taxi.schemas import GREEN, GREEN_MERGE_KEYS, YELLOW, YELLOW_BRONZE


def yellow_bronze_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest what has landed into the bronze folder; returns bronze."""
    ingest.ingest_to_bronze(spark, ingest.exact_glob(source), YELLOW, target, checkpoint, ["VendorId"], max_files_per_trigger)
    return spark.read.schema(YELLOW_BRONZE).parquet(target).select(*YELLOW_BRONZE.fieldNames())


def green_csv_stream(spark: SparkSession, landing: str, target: str, checkpoint: str, quarantine: str,
                     quarantine_checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load what has landed into the clean trip folder; malformed lines go
    to the quarantine folder.  Returns the clean trips."""
    raw = ingest.stream_csv(spark, landing, GREEN, max_files_per_trigger=max_files_per_trigger)
    cleaned = ingest.clean_stream(
        raw, green.POSITIVE_COLUMNS, green.GREEN_DEFAULTS, "lpep_pickup_datetime", "lpep_dropoff_datetime",
        green.SERVICE_START, green.SERVICE_END,
    )
    trips = green.enrich_green(cleaned)
    # The de-duplication state holds every distinct row seen, so its
    # partitions follow the cluster's cores.
    with ingest.state_partitions(spark, 2 * parallelism(spark)):
        ingest.run_available(
            trips.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start(target)
        )
    quarantine_green_lines(spark, landing, quarantine, quarantine_checkpoint, max_files_per_trigger)
    return spark.read.parquet(target)


def quarantine_green_lines(spark: SparkSession, landing: str, quarantine: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Malformed lines of all green CSV files that have landed so far, with
    file, line number and reason; returns the stored quarantine."""
    return ingest.quarantine_malformed(spark, landing, GREEN, quarantine, checkpoint, max_files_per_trigger)


def gold_by_location_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the gold per-location summary current in the versioned table
    under ``target``; returns it."""
    reader = spark.readStream.schema(YELLOW).format("parquet").options(**ingest.ALL_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    bronze = reader.load(ingest.exact_glob(source))
    checked = bronze.where(aggregate.fail_on([r for r in yellow.SILVER_RULES if r.action == FAIL]))
    # Drop rules in a form that Spark doesn't push into the scan, which would
    # skip rows before the fail rule sees them.
    silver = yellow.silver_candidates(checked)
    for rule in yellow.SILVER_RULES:
        silver = silver.where(rule.holds())
    measures = [
        F.count("RideId").alias("TotalRides"),
        exact_sum("TripDistance").alias("TotalDistance"),
        exact_sum("TotalAmount").alias("TotalAmount"),
    ]
    # One state entry per location pair: a few partitions per core suffice.
    state_partitions = 2 * parallelism(spark)
    summary = VersionedTable(spark, target)
    aggregate.maintain_aggregate(silver, ["PickupLocationId", "DropLocationId"], measures, summary, checkpoint,
                                 state_partitions)
    return summary.read()


def green_changes_stream_merge(spark: SparkSession, source: str, table: VersionedTable, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving change rows into the green table; returns its state."""
    reader = spark.readStream.schema(GREEN).format("parquet").options(**ingest.ALL_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes = reader.load(ingest.exact_glob(source))
    aggregate.merge_each_batch(spark, changes, table, GREEN_MERGE_KEYS, ["store_and_fwd_flag"], checkpoint,
                               "green_changes")
    table.reload()
    return table.read()
