"""The zone dimension's history, and trips under the zone as it was at pickup.

The history has one row per version of a zone: its texts, the time of the list
that it began with (``valid_from``) and of the list that ended it (``valid_to``,
NULL while it holds).  It is stored as a versioned table, into which each delivered
list is merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laketrail.functions import exact_sum
from laketrail.operators.quality import FAIL, raise_on_fail_rules, violation_counts
from laketrail.plans.versioned import VersionedTable
from laketrail.taxi import yellow
from laketrail.taxi.schemas import ZONES

TEXTS = ["Borough", "Zone", "service_zone"]
VERSION_KEY = ["LocationID", "valid_from"]
ZONE_HISTORY = T.StructType(
    [*ZONES.fields, T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())]
)


def load_zone_list(table: VersionedTable, zones: DataFrame, valid_from: dt.datetime) -> bool:
    """Merge a whole zone list, valid from the given time, into the history.

    A zone that is new or has other texts (NULLs equal) begins a version; one that
    has other texts or is missing ends its last.  Returns whether anything changed:
    the latest list can be loaded again.  A list with changes must be later than
    those before it.  Rows without an ID are left out; of several rows with one ID,
    that with the smallest texts counts.
    """
    if not table.exists():
        table.create(table.spark.createDataFrame([], ZONE_HISTORY))
    stored = table.read()
    was = stored.where("valid_to IS NULL").select(*VERSION_KEY, F.struct(*TEXTS).alias("was"))
    now = zones.where("LocationID IS NOT NULL").groupBy("LocationID").agg(F.min(F.struct(*TEXTS)).alias("now"))
    changed = was.join(now, "LocationID", "full").where("NOT was <=> now")
    if changed.isEmpty():
        return False
    time = F.lit(valid_from).cast("timestamp")
    if not stored.where(F.greatest("valid_from", "valid_to") >= time).isEmpty():
        raise ValueError(f"the zone history already has changes of {valid_from} or later")
    ended = changed.where("was IS NOT NULL").select("LocationID", "was.*", "valid_from", time.alias("valid_to"))
    begun = changed.where("now IS NOT NULL").select(
        "LocationID", "now.*", time.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    table.merge(ended.union(begun), VERSION_KEY, ["valid_to"])
    return True


def rides_by_zone_version(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Every version of every zone with the number and amount of silver trips
    picked up there while it held.  ``trips`` are bronze yellow trips; a bad ride ID
    raises ``RuleViolation``.  Trips before a zone's first version count nowhere."""
    must_hold = [r for r in yellow.SILVER_RULES if r.action == FAIL]
    raise_on_fail_rules(violation_counts(trips, must_hold), must_hold, "rides by zone version")
    silver = yellow.silver_rows(trips).select("PickupLocationId", "PickupTime", "TotalAmount")
    held = (F.col("PickupLocationId") == F.col("LocationID")) & (F.col("PickupTime") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("PickupTime") < F.col("valid_to")))
    totals = silver.join(history.select(*VERSION_KEY, "valid_to"), held).groupBy(*VERSION_KEY).agg(
        F.count(F.lit(1)).alias("rides"), exact_sum("TotalAmount").alias("TotalAmount"))
    return history.join(totals, VERSION_KEY, "left").select(
        *ZONE_HISTORY.fieldNames(), F.coalesce("rides", F.lit(0)).alias("rides"),
        F.coalesce("TotalAmount", F.lit(0.0)).alias("TotalAmount"))
