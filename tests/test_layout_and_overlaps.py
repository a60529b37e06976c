"""Clustered storage and overlapping intervals."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from laketrail.operators.intervals import overlapping
from laketrail.operators.quality import RuleViolation
from laketrail.session import run_dir
from laketrail.taxi import clustered, pipeline, tables, yellow

ZERO = dt.datetime(2025, 1, 1, 22)


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(8)
    rows = []
    for k in range(700):
        start = ZERO + dt.timedelta(minutes=draw.randrange(0, 4000, 5))
        cab = draw.choice(["busy", "busy", "busy", "a", "b", None])
        rows.append((k, cab, start, start + dt.timedelta(minutes=draw.choice([-5, 0, 5, 10, 30, 30, 200]))))
    rows.append((700, "a", dt.datetime(2002, 1, 1), dt.datetime(2041, 1, 1)))
    real = [r for r in rows if r[3] > r[2]]
    expected = []
    for a in real:
        n = sum(a[0] != b[0] and a[1] == b[1] and a[2] < b[3] and b[2] < a[3] for b in real)
        expected += [(*a, n)] if n and a[1] else []
    table = spark.createDataFrame(rows, "id long, cab string, start timestamp, stop timestamp")
    found = overlapping(table, "id", "cab", "start", "stop")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_reads_of_clustered_trips_open_few_files(spark, sf001):
    root = run_dir(spark, "clustered-test")
    store = pipeline.open_store(spark, "clustered_" + root.rsplit("-", 1)[-1], root)
    source = tables.table_path(sf001, "yellow_trips")
    trips = clustered.store_clustered(store, source)
    silver = yellow.silver_rows(tables.yellow_trips(spark, sf001)).drop("CreatedOn")
    assert trips.drop("CreatedOn").exceptAll(silver).isEmpty() and silver.exceptAll(trips.drop("CreatedOn")).isEmpty()
    busiest = trips.groupBy("PickupLocationId").count().orderBy(F.desc("count")).first()[0]
    date = dt.date(2025, 1, 14)
    day = F.to_date("PickupTime") == F.lit(date)
    shares = []
    for wanted, condition in (({"location": busiest}, F.col("PickupLocationId") == busiest), ({"date": date}, day), ({"location": busiest, "date": date}, (F.col("PickupLocationId") == busiest) & day)):
        assert sorted(map(tuple, clustered.trips_at(store, **wanted).collect())) == sorted(map(tuple, trips.where(condition).collect()))
        shares.append(clustered.share_of_files(store, **wanted))
    assert shares[0] < 0.3 and shares[1] < 0.3 and shares[2] < min(shares[:2]) / 2
    assert clustered.trips_at(store, date=dt.date(1990, 1, 1)).count() == 0

    bad = f"{root}/bad"
    tables.yellow_trips(spark, sf001).withColumn("RideId", F.lit(0).cast("long")).write.parquet(bad)
    with pytest.raises(RuleViolation):
        clustered.store_clustered(store, bad)
    assert store.read(clustered.TRIPS).count() == trips.count()
