"""Yellow trip layers: bronze (raw plus lineage), silver (typed, rule-checked,
with pickup date parts) and the two gold summaries; plus the zone layers.

These are plain DataFrame functions; ``laketrail.taxi.pipeline`` wires
them into stored, refreshable datasets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.functions import date_parts, exact_sum
from laketrail.operators.quality import DROP, FAIL, Rule, keep_passing
from laketrail.taxi.schemas import YELLOW

# Silver rules over bronze rows: bad amounts and distances are dropped, a
# missing or non-positive ride ID fails the whole refresh.
SILVER_RULES = [
    Rule("Valid_TotalAmount", "TotalAmount IS NOT NULL AND TotalAmount > 0", DROP),
    Rule("Valid_TripDistance", "TripDistance > 0", DROP),
    Rule("Valid_RideId", "RideId IS NOT NULL AND RideId > 0", FAIL),
]

# Silver zones keep only present, positive zone IDs.
ZONE_RULES = [Rule("Valid_LocationId", "LocationID IS NOT NULL AND LocationID > 0", DROP)]

SILVER_BASE_COLUMNS = [
    "RideId",
    "VendorId",
    "PickupTime",
    "DropTime",
    "PickupLocationId",
    "DropLocationId",
    "TripDistance",
    "TotalAmount",
]


def read_yellow(spark: SparkSession, path: str) -> DataFrame:
    """Yellow trips from Parquet with the declared 19-column schema."""
    return spark.read.schema(YELLOW).parquet(path)


def read_yellow_with_lineage(spark: SparkSession, path: str, load_time: Column | None = None) -> DataFrame:
    """Bronze rows: the 19 columns unchanged, then ``FileName`` (the full path
    of the file each row came from) and ``CreatedOn`` (one load time)."""
    load = load_time if load_time is not None else F.current_timestamp()
    scan = spark.read.schema(YELLOW).parquet(path)
    return scan.select(
        *YELLOW.fieldNames(),
        F.col("_metadata.file_path").alias("FileName"),
        load.cast("timestamp").alias("CreatedOn"),
    )


def silver_candidates(bronze: DataFrame, load_time: Column | None = None, extra: list[str] | None = None) -> DataFrame:
    """Silver columns computed from bronze rows, before any rule is applied:
    the eight kept columns, PickupYear/Month/Day generated from PickupTime
    and a fresh ``CreatedOn``.  ``extra`` keeps further bronze columns
    after those (for reports that need them)."""
    load = load_time if load_time is not None else F.current_timestamp()
    parts = date_parts("PickupTime", "Pickup")
    return bronze.select(
        *SILVER_BASE_COLUMNS,
        *[expr.alias(name) for name, expr in parts.items()],
        load.cast("timestamp").alias("CreatedOn"),
        *(extra or []),
    )


def silver_rows(bronze: DataFrame, load_time: Column | None = None, extra: list[str] | None = None) -> DataFrame:
    """Silver rows: candidates that pass the drop rules (repeats stay).
    The fail rule is checked by the refresh, not here."""
    return keep_passing(silver_candidates(bronze, load_time, extra), [r for r in SILVER_RULES if r.action == DROP])


def sums() -> list[Column]:
    """Distance and amount of trips, the same for any order of the rows."""
    return [exact_sum("TripDistance").alias("TotalDistance"), exact_sum("TotalAmount").alias("TotalAmount")]


def _measures() -> list[Column]:
    return [F.count("RideId").alias("TotalRides"), *sums()]


def gold_by_location(silver: DataFrame) -> DataFrame:
    """Rides (non-NULL RideId), distance and amount per pickup/drop pair,
    including IDs that have no zone.  Partial aggregation on the map side
    keeps a hot pickup zone from overloading one reducer."""
    return silver.groupBy("PickupLocationId", "DropLocationId").agg(*_measures())


def gold_by_zone(silver: DataFrame, zones_silver: DataFrame) -> DataFrame:
    """The same measures per pickup zone and borough; trips whose pickup has
    no silver zone are lost, IDs sharing a name merge into one group.

    Trips are first reduced to one row per pickup ID, so the join touches
    at most one row per zone ID rather than every trip; a repeated zone ID
    still counts its trips once per zone row, as a plain join would.
    """
    return zone_totals(silver.groupBy("PickupLocationId").agg(*_measures()), zones_silver)


def zone_totals(per_id: DataFrame, zones_silver: DataFrame) -> DataFrame:
    """Totals per pickup ID, summed by the zone and borough of the ID."""
    joined = per_id.join(zones_silver, per_id["PickupLocationId"] == zones_silver["LocationID"], "inner")
    return joined.groupBy("Zone", "Borough").agg(
        F.sum("TotalRides").cast("long").alias("TotalRides"),
        exact_sum("TotalDistance").alias("TotalDistance"),
        exact_sum("TotalAmount").alias("TotalAmount"),
    )


def zones_silver(zones_bronze: DataFrame) -> DataFrame:
    """Zones with a present, positive ID; all columns unchanged."""
    return keep_passing(zones_bronze, ZONE_RULES)
