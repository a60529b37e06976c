"""Rolling activity from stored days against one computed from the trips."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from laketrail.session import run_dir
from laketrail.taxi import daily, tables, yellow


def test_periods_from_stored_days(spark, sf0001):
    silver = yellow.silver_rows(tables.yellow_trips(spark, sf0001), extra=["CabNumber"])
    zones = yellow.zones_silver(tables.taxi_zones(spark, sf0001))
    folder = run_dir(spark, "daily-test")
    late = F.col("PickupTime") >= F.lit(dt.datetime(2025, 1, 20))
    daily.add_days(silver.where(~late), folder)
    daily.add_days(silver.where(late), folder)
    daily.add_days(silver.where(late), folder)
    trips = defaultdict(list)
    named = silver.join(zones, silver["PickupLocationId"] == zones["LocationID"])
    for r in named.select("Borough", F.to_date("PickupTime").alias("d"), "CabNumber", "TotalAmount").collect():
        trips[r[0], r[1]].append((r[2].strip().upper(), r[3]))
    found = daily.rolling_activity(spark, folder, zones).collect()
    assert {(r["Borough"], r["trip_date"]) for r in found} == set(trips) and len(found) == len(trips)
    for r in found:
        week = [t for k in range(7) for t in trips.get((r["Borough"], r["trip_date"] - dt.timedelta(days=k)), [])]
        amounts, cabs = sorted(a for _, a in week), len({c for c, _ in week})
        assert r["rides"] == len(week) and abs(r["cabs"] - cabs) <= 0.05 * cabs
        assert r["p50"] == amounts[-(-len(week) // 2) - 1] and r["p90"] == amounts[-(-9 * len(week) // 10) - 1]
