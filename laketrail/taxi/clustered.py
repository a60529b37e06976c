"""Silver yellow trips stored for reading by pickup location and date.

The trips lie in files that each cover few locations and a short time, so a read
for a location, a date or both opens a small share of them.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.operators import layout
from laketrail.plans.views import View, ViewStore
from laketrail.taxi import yellow
from laketrail.taxi.schemas import YELLOW_SILVER

TRIPS = "YellowTaxis_Clustered"
COLUMNS = ["PickupLocationId", "PickupTime"]


def store_clustered(store: ViewStore, yellow_path: str, load_time: dt.datetime | None = None,
                    rows_per_file: int = 1_000_000, least_files: int = 64) -> DataFrame:
    """Replace the stored trips by the silver rows of the yellow trips in
    ``yellow_path``; returns them.  If a trip has no valid ride ID, this raises
    ``RuleViolation`` and the stored trips stay as they were."""
    when = load_time or dt.datetime.now(dt.timezone.utc)

    def arrange(rows: DataFrame) -> DataFrame:
        return layout.clustered(rows, *COLUMNS, files=max(math.ceil(rows.count() / rows_per_file), least_files))

    def silver(store: ViewStore) -> DataFrame:
        return yellow.silver_candidates(yellow.read_yellow(store.spark, yellow_path), F.lit(when))

    stored = store.refresh(View(TRIPS, silver, schema=YELLOW_SILVER, rules=yellow.SILVER_RULES, arrange=arrange), when)
    layout.record_ranges(store.spark, stored.location, COLUMNS)
    return store.read(TRIPS)


def _wanted(location: int | None, date: dt.date | None) -> dict[str, tuple]:
    ranges = {}
    if location is not None:
        ranges["PickupLocationId"] = (location, location)
    if date is not None:
        start = dt.datetime.combine(date, dt.time(), dt.timezone.utc)
        ranges["PickupTime"] = (start, start + dt.timedelta(days=1, microseconds=-1))
    return ranges


def _folder(store: ViewStore) -> str:
    where = store.spark.sql(f"DESCRIBE TABLE EXTENDED {store.table_name(TRIPS)}").where("col_name = 'Location'")
    return where.first()["data_type"]


def trips_at(store: ViewStore, location: int | None = None, date: dt.date | None = None) -> DataFrame:
    """The stored trips picked up at a location, on a UTC date, or both."""
    return layout.read_range(store.spark, _folder(store), **_wanted(location, date)).select(*YELLOW_SILVER.fieldNames())


def share_of_files(store: ViewStore, location: int | None = None, date: dt.date | None = None) -> float:
    """The share of the table's files that ``trips_at`` opens."""
    files = layout.files_for(store.spark, _folder(store), **_wanted(location, date))
    return files.agg(F.avg(F.col("may_hold").cast("int"))).first()[0] or 0.0
