"""Summaries from changed trips against a recomputation from all trips."""

import random

import pytest
from pyspark.sql import functions as F

from laketrail.functions import exact_sum
from laketrail.operators.quality import RuleViolation
from laketrail.session import run_dir
from laketrail.taxi import changes, pipeline, tables, yellow


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sums_do_not_depend_on_order(spark):
    draw = random.Random(1)
    values = [round(draw.uniform(-1000, 1000), 2) for _ in range(5000)] + [None]
    found = set()
    for parts in (1, 3, 7):
        draw.shuffle(values)
        table = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
        found.add(table.agg(exact_sum("x")).first()[0])
    assert found == {sum(round(v * 100) for v in values if v is not None) / 100}
    odd = spark.createDataFrame([(1e300,), (2.5,), (None,)], "x double")
    assert odd.agg(exact_sum("x")).first()[0] == 1e300
    assert odd.where("x IS NULL").agg(exact_sum("x")).first()[0] is None


def test_changed_trips_give_what_all_trips_give(spark, sf0001):
    root = run_dir(spark, "changes-test")
    store = pipeline.open_store(spark, "changes_" + root.rsplit("-", 1)[-1], root)
    store.refresh(pipeline.zones_bronze_view(tables.table_path(sf0001, "taxi_zones")))
    store.refresh(pipeline.zones_silver_view())
    trips = tables.yellow_trips(spark, sf0001)
    group = F.col("RideId") % 10
    # Made up for the test: new rides, withdrawn ones, and amounts corrected to zero or upwards.
    corrected = trips.where(group == 2).withColumn("TotalAmount", F.when(F.col("RideId") % 20 == 2, 0.0).otherwise(F.coalesce("TotalAmount", F.lit(0.0)) + 7.25))
    was, now = trips.where(group.isin(1, 2)), trips.where(group == 0).union(corrected)
    changed = was.withColumn("Change", F.lit(-1)).union(now.withColumn("Change", F.lit(1)))
    parts = changed.randomSplit([0.3, 0.7], seed=3)
    effects = f"{root}/effects"
    changes.apply_trips(store, effects, trips.where(group != 0))
    for name, part in (("b", parts[1]), ("a", parts[0]), ("b", parts[1])):
        changes.apply_trips(store, effects, part, name)

    after = yellow.silver_rows(trips.where(~group.isin(0, 1, 2)).union(now))
    by_location, by_zone = yellow.gold_by_location(after), yellow.gold_by_zone(after, store.read(pipeline.ZONES_SILVER))
    assert rows(store.read(pipeline.GOLD_BY_LOCATION)) == rows(by_location)
    assert rows(store.read(pipeline.GOLD_BY_ZONE)) == rows(by_zone)

    # The summaries are made from stored effects, not from trips.
    plan = changes._by_location(spark.read.parquet(effects)).inputFiles()
    assert plan and all(path.startswith(("file:", "/")) and "/effects/" in path for path in plan)

    with pytest.raises(RuleViolation):
        changes.apply_trips(store, effects, parts[0].withColumn("RideId", F.lit(0).cast("long")), "c")
    assert rows(store.read(pipeline.GOLD_BY_LOCATION)) == rows(by_location)
