"""Gold summaries kept current from files of changed trips.

A change file holds every changed trip as it was and as it is: bronze columns and
``Change``, -1 for a row that no longer counts and 1 for one that now does.  Only
those rows are read.  What a file adds to and takes from each location pair is
stored under the file's name, next to what the first load gave, and the summaries
are the sums over all of that.  So a file that is applied again replaces its own
effect, and neither the order of files nor their number matters.

Sums are decimals: what was added is taken away again to the last digit.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.operators.quality import FAIL, raise_on_fail_rules, violation_counts
from laketrail.plans.views import RefreshResult, View, ViewStore
from laketrail.taxi import pipeline, yellow

CHANGE = "Change"
FIRST_LOAD = "first load"
PAIR = ["PickupLocationId", "DropLocationId"]


def _effect(trips: DataFrame) -> DataFrame:
    """What the trips add to each location pair's rides, distance and amount."""
    silver = yellow.silver_rows(trips, extra=[CHANGE])

    def total(value: str) -> Column:
        return F.sum(F.col(value).cast("decimal(28,10)") * F.col(CHANGE).cast("decimal(1,0)")).cast("decimal(38,10)").alias(value)

    return silver.groupBy(*PAIR).agg(F.sum(CHANGE).alias("rides"), total("TripDistance"), total("TotalAmount"))


def _by_location(effects: DataFrame) -> DataFrame:
    """The summary per location pair; a pair without trips has no row."""
    totals = effects.groupBy(*PAIR).agg(*(F.sum(c).alias(c) for c in ("rides", "TripDistance", "TotalAmount"))).where("rides > 0")
    return totals.select(
        *PAIR,
        F.col("rides").alias("TotalRides"),
        F.col("TripDistance").cast("double").alias("TotalDistance"),
        F.col("TotalAmount").cast("double").alias("TotalAmount"),
    )


def _by_zone(by_location: DataFrame, zones: DataFrame) -> DataFrame:
    """The summary per pickup zone, from that per location pair."""
    trips = by_location.withColumnsRenamed({"TotalDistance": "TripDistance"})
    return yellow.zone_totals(trips.groupBy("PickupLocationId").agg(F.sum("TotalRides").alias("TotalRides"), *yellow.sums()), zones)


def apply_trips(store: ViewStore, effects: str, trips: DataFrame, name: str = FIRST_LOAD) -> list[RefreshResult]:
    """Bring both stored gold summaries up to date with ``trips``.

    ``trips`` is the first load, or a change file with a ``Change`` column.
    ``effects`` is the folder that keeps what each load and file did; a new first
    load needs a new one.  Raises ``RuleViolation``, with the summaries as they
    were, if a trip has no valid ride ID.  The store must hold silver zones.
    """
    must_hold = [r for r in yellow.SILVER_RULES if r.action == FAIL]
    raise_on_fail_rules(violation_counts(trips, must_hold), must_hold, f"summaries from {name}")
    if CHANGE not in trips.columns:
        trips = trips.withColumn(CHANGE, F.lit(1))
    _effect(trips).write.mode("overwrite").parquet(f"{effects}/source={quote(name, safe='')}")
    when = dt.datetime.now(dt.timezone.utc)
    views = [
        View(pipeline.GOLD_BY_LOCATION, lambda s: _by_location(s.spark.read.parquet(effects))),
        View(pipeline.GOLD_BY_ZONE, lambda s: _by_zone(s.read(pipeline.GOLD_BY_LOCATION), s.read(pipeline.ZONES_SILVER))),
    ]
    return [store.refresh(view, when) for view in views]
