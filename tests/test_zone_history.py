"""Zone versions from successive lists, and the rides counted under them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from laketrail.plans.versioned import VersionedTable
from laketrail.session import run_dir
from laketrail.taxi import tables, yellow, zone_history
from laketrail.taxi.schemas import ZONES


def day(n):
    return dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)


def test_versions_and_their_rides(spark, sf0001):
    tables.prepare(spark)
    table = VersionedTable(spark, run_dir(spark, "zone-history"), "zones")
    kept, moved, gone = (132, "East", None, "Core"), (74, "East", "Hill", None), (236, "West", "Quay", "Core")
    again = (74, "North", "Hill", None)
    lists = {1: [kept, kept, moved, gone, (None, "East", "x", "y")], 11: [kept, again], 21: [kept, again, gone]}
    for n, rows in lists.items():
        zones = spark.createDataFrame(rows, ZONES)
        assert zone_history.load_zone_list(table, zones, day(n))
        assert not zone_history.load_zone_list(table, zones, day(n))
    with pytest.raises(ValueError):
        zone_history.load_zone_list(table, zones.limit(1), day(21))

    versions = [(*kept, 1, None), (*moved, 1, 11), (*again, 11, None), (*gone, 1, 11), (*gone, 21, None)]
    trips = tables.yellow_trips(spark, sf0001)
    cents = F.round(F.col("TotalAmount") * 100).cast("long").alias("cents")
    silver = yellow.silver_rows(trips).select("PickupLocationId", F.unix_timestamp("PickupTime").alias("t"), cents).collect()
    expected = set()
    for zone, *texts, start, end in versions:
        own = [r.cents for r in silver if r.PickupLocationId == zone and r.t >= day(start).timestamp() and (end is None or r.t < day(end).timestamp())]
        expected.add((zone, *texts, start, end, len(own), sum(own)))
    found = zone_history.rides_by_zone_version(table.read(), trips).withColumns(
        {"valid_from": F.dayofmonth("valid_from"), "valid_to": F.dayofmonth("valid_to"), "TotalAmount": cents})
    assert set(map(tuple, found.collect())) == expected and found.count() == len(versions)
    assert sum(row[-2] for row in expected) > 0
