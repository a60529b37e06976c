"""The layered trip pipeline: six stored datasets refreshed in dependency order.

    zones file   -> TaxiZones_Bronze -> TaxiZones_Silver ----------------+
    yellow files -> YellowTaxis_Bronze -> YellowTaxis_Silver -+-----------+-> YellowTaxis_SummaryByZone_Gold
                                                              +-> YellowTaxis_SummaryByLocation_Gold

Silver is written once and both gold datasets read the stored silver.
A silver refresh that breaks its fail rule leaves silver and both gold
datasets at their previous results; the zone datasets still refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.plans.views import RefreshResult, View, ViewStore, refresh_in_order
from laketrail.taxi import yellow
from laketrail.taxi.schemas import YELLOW_BRONZE, YELLOW_SILVER

ZONES_BRONZE = "TaxiZones_Bronze"
ZONES_SILVER = "TaxiZones_Silver"
YELLOW_BRONZE_VIEW = "YellowTaxis_Bronze"
YELLOW_SILVER_VIEW = "YellowTaxis_Silver"
GOLD_BY_LOCATION = "YellowTaxis_SummaryByLocation_Gold"
GOLD_BY_ZONE = "YellowTaxis_SummaryByZone_Gold"

# Table descriptions stored with the datasets.
ZONES_BRONZE_COMMENT = "Live Bronze table for Taxi Zones"
ZONES_SILVER_COMMENT = "Silver table for Taxi Zones"
YELLOW_BRONZE_COMMENT = "Bronze table for YellowTaxis"

DEPENDS_ON = {
    ZONES_SILVER: [ZONES_BRONZE],
    YELLOW_SILVER_VIEW: [YELLOW_BRONZE_VIEW],
    GOLD_BY_LOCATION: [YELLOW_SILVER_VIEW],
    GOLD_BY_ZONE: [YELLOW_SILVER_VIEW, ZONES_SILVER],
}


def zones_bronze_view(zones_path: str) -> View:
    return View(
        ZONES_BRONZE,
        lambda store: store.spark.read.parquet(zones_path),
        comment=ZONES_BRONZE_COMMENT,
    )


def zones_silver_view() -> View:
    return View(
        ZONES_SILVER,
        lambda store: store.read(ZONES_BRONZE),
        rules=yellow.ZONE_RULES,
        comment=ZONES_SILVER_COMMENT,
    )


def yellow_bronze_view(yellow_path: str, load_time: dt.datetime) -> View:
    return View(
        YELLOW_BRONZE_VIEW,
        lambda store: yellow.read_yellow_with_lineage(store.spark, yellow_path, F.lit(load_time)),
        schema=YELLOW_BRONZE,
        partition_by=["VendorId"],
        comment=YELLOW_BRONZE_COMMENT,
    )


def yellow_silver_view(load_time: dt.datetime, bronze: str = YELLOW_BRONZE_VIEW) -> View:
    return View(
        YELLOW_SILVER_VIEW,
        lambda store: yellow.silver_candidates(store.read(bronze), F.lit(load_time)),
        schema=YELLOW_SILVER,
        rules=yellow.SILVER_RULES,
        partition_by=["PickupLocationId"],
    )


def gold_by_location_view() -> View:
    return View(GOLD_BY_LOCATION, lambda store: yellow.gold_by_location(store.read(YELLOW_SILVER_VIEW)))


def gold_by_zone_view() -> View:
    return View(
        GOLD_BY_ZONE,
        lambda store: yellow.gold_by_zone(store.read(YELLOW_SILVER_VIEW), store.read(ZONES_SILVER)),
    )


def layered_views(zones_path: str, yellow_path: str, load_time: dt.datetime) -> list[View]:
    """All six datasets in dependency order."""
    return [
        zones_bronze_view(zones_path),
        zones_silver_view(),
        yellow_bronze_view(yellow_path, load_time),
        yellow_silver_view(load_time),
        gold_by_location_view(),
        gold_by_zone_view(),
    ]


def refresh_all(store: ViewStore, zones_path: str, yellow_path: str,
                load_time: dt.datetime | None = None) -> list[RefreshResult]:
    """One full refresh, all-or-nothing per dataset."""
    when = load_time or dt.datetime.now(dt.timezone.utc)
    return refresh_in_order(store, layered_views(zones_path, yellow_path, when), DEPENDS_ON, when)


def open_store(spark: SparkSession, database: str, root: str) -> ViewStore:
    return ViewStore(spark, database, root)


def stored_comments(store: ViewStore) -> DataFrame:
    """Table-level descriptions of the stored datasets that declare one."""
    rows = []
    for name in [ZONES_BRONZE, ZONES_SILVER, YELLOW_BRONZE_VIEW, YELLOW_SILVER_VIEW, GOLD_BY_LOCATION, GOLD_BY_ZONE]:
        if store.exists(name):
            comment = store.spark.catalog.getTable(store.table_name(name)).description
            if comment:
                rows.append((name, comment))
    return store.spark.createDataFrame(rows, "table_name string, comment string")
