"""Approximate answers against exact ones computed by brute force."""

import bisect
from collections import defaultdict

from laketrail.taxi import queries, tables, yellow


def test_distinct_cabs_within_error_bounds(spark, sf001):
    got = {r["PickupLocationId"]: r["cabs"] for r in queries.approx_distinct_cabs_by_zone(spark, sf001).collect()}
    silver = yellow.silver_rows(tables.yellow_trips(spark, sf001), extra=["CabNumber"])
    exact = defaultdict(set)
    for r in silver.select("PickupLocationId", "CabNumber").collect():
        exact[r["PickupLocationId"]].add(r["CabNumber"].strip().upper())
    assert set(got) == set(exact)
    errors = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_amount_quantiles_are_actual_values_near_the_exact_rank(spark, sf001):
    got = {r["Borough"]: r for r in queries.amount_quantiles_by_borough(spark, sf001).collect()}
    silver = yellow.silver_rows(tables.yellow_trips(spark, sf001))
    zones = {r["LocationID"]: r["Borough"] for r in yellow.zones_silver(tables.taxi_zones(spark, sf001)).collect()}
    amounts = defaultdict(list)
    for r in silver.select("PickupLocationId", "TotalAmount").collect():
        if r["PickupLocationId"] in zones:
            amounts[zones[r["PickupLocationId"]]].append(r["TotalAmount"])
    assert set(got) == set(amounts)
    for borough, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[borough]["rides"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            v = got[borough][col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert hi > lo, f"{v} is not an amount of {borough}"
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_trip_minute_quantiles_per_zone_pair(spark, sf001):
    from laketrail.taxi import green

    got = {(r["PickupZone"], r["DropZone"]): r for r in queries.zone_pair_trip_minutes(spark, sf001).collect()}
    zones = {r["LocationID"]: r["Zone"] for r in tables.taxi_zones(spark, sf001).collect()}
    minutes = defaultdict(list)
    clean = green.green_trips(tables.green_trips(spark, sf001))
    for r in clean.select("PickupLocationId", "DropLocationId", "TripTimeInMinutes").collect():
        if r["PickupLocationId"] in zones and r["DropLocationId"] in zones:
            minutes[(zones[r["PickupLocationId"]], zones[r["DropLocationId"]])].append(r["TripTimeInMinutes"])
    assert set(got) == set(minutes)
    for pair, values in minutes.items():
        values.sort()
        n = len(values)
        assert got[pair]["trips"] == n
        for q, col in [(0.5, "p50_minutes"), (0.9, "p90_minutes")]:
            v = got[pair][col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert hi > lo and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
