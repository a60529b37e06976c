"""Reports over clean green trips, silver yellow trips and the zone dimension.

Each report is a DataFrame function.  Where a report joins trips to the
small zone or payment dimension, trips are aggregated first whenever the
result allows it, so the join touches one row per key instead of one per
trip, and the dimension is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laketrail.functions import exact_sum, normalized_code, rounded_minutes
from laketrail.operators.intervals import overlapping
from laketrail.operators.profile import repeated_keys
from laketrail.taxi.green import SERVICE_END, SERVICE_START


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Total amount per day of month (``TripDay``), latest day first."""
    return clean.groupBy("TripDay").agg(exact_sum("TotalAmount").alias("total")).orderBy(F.desc("TripDay"))


def trips_with_pickup_zone(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner join of trips to their pickup zone; both keys kept, trips with
    no zone lost.  Columns: the 15 trip columns, then the zone's four."""
    z = zones
    joined = clean.join(z, clean["PickupLocationId"] == z["LocationID"], "inner")
    return joined.select(*[clean[c] for c in clean.columns], z["LocationID"], z["Borough"], z["Zone"], z["service_zone"])


def route_average_amount(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Average amount and trip count per (pickup zone name, drop zone name).

    Trips need both zones (inner joins).  Trips are summed per location
    pair first; the zone names are then attached to those few rows and the
    pairs re-grouped by name, so zone IDs sharing a name merge.
    """
    pairs = clean.groupBy("PickupLocationId", "DropLocationId").agg(
        F.count(F.lit(1)).alias("_trips"),
        F.count("TotalAmount").alias("_n"),
        exact_sum("TotalAmount").alias("_sum"),
    )
    z = zones.select("LocationID", "Zone")
    pick = z.withColumnsRenamed({"LocationID": "_pid", "Zone": "PickupZone"})
    drop = z.withColumnsRenamed({"LocationID": "_did", "Zone": "DropZone"})
    named = pairs.join(pick, pairs["PickupLocationId"] == pick["_pid"], "inner").join(
        drop, pairs["DropLocationId"] == drop["_did"], "inner"
    )
    return named.groupBy("PickupZone", "DropZone").agg(
        F.sum("_trips").cast("long").alias("trips"),
        (exact_sum("_sum") / F.sum("_n")).alias("avg_amount"),
    ).select("PickupZone", "DropZone", "trips", "avg_amount")


def payment_type_mix(clean: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Trips, revenue and share of all trips per payment code, with the
    code's label (NULL for an unknown code)."""
    per_code = clean.groupBy(F.col("PaymentType").alias("payment_type")).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("TotalAmount").alias("revenue")
    )
    labels = payment_types.select("PaymentTypeID", F.col("PaymentType").alias("label"))
    joined = per_code.join(labels, per_code["payment_type"] == labels["PaymentTypeID"], "left")
    # The per-code result has one row per payment code, so the global
    # total over it is a tiny single-partition window.
    total = F.sum("trips").over(Window.partitionBy())
    return joined.select(
        "payment_type", "label", "trips", "revenue", (F.col("trips") / total).alias("share")
    )


def shared_trip_share_by_day(clean: DataFrame) -> DataFrame:
    """Shared and solo trips per day and the shared fraction."""
    return (
        clean.groupBy("TripYear", "TripMonth", "TripDay")
        .agg(
            F.count_if(F.col("TripType") == "SharedTrip").alias("shared"),
            F.count_if(F.col("TripType") == "SoloTrip").alias("solo"),
        )
        .withColumn("shared_share", F.col("shared") / (F.col("shared") + F.col("solo")))
    )


def trip_minutes_histogram(clean: DataFrame) -> DataFrame:
    """Trips per whole-minute duration (negative and zero included)."""
    return clean.groupBy("TripTimeInMinutes").agg(F.count(F.lit(1)).alias("trips"))


def fleet_daily_summary(clean_green: DataFrame, silver_yellow: DataFrame) -> DataFrame:
    """Rides, revenue and distance per fleet and pickup date (UTC)."""
    green = clean_green.select(
        F.lit("green").alias("fleet"), F.to_date("PickupTime").alias("trip_date"), "TotalAmount", "TripDistance"
    )
    yellow = silver_yellow.select(
        F.lit("yellow").alias("fleet"), F.to_date("PickupTime").alias("trip_date"), "TotalAmount", "TripDistance"
    )
    return green.unionByName(yellow).groupBy("fleet", "trip_date").agg(
        F.count(F.lit(1)).alias("rides"),
        exact_sum("TotalAmount").alias("revenue"),
        exact_sum("TripDistance").alias("distance"),
    )


def late_trip_report(
    green_raw: DataFrame, yellow_raw: DataFrame, start: str = SERVICE_START, end: str = SERVICE_END
) -> DataFrame:
    """Trips outside the service period, by fleet and pickup year/month.

    Outside means pickup before the start or drop-off at/after the end.
    ``ends_after`` counts those whose drop-off is at/after the end.
    """
    s = F.lit(start).cast("timestamp")
    e = F.lit(end).cast("timestamp")
    green = green_raw.where(F.col("lpep_pickup_datetime").isNotNull()).select(
        F.lit("green").alias("fleet"),
        F.col("lpep_pickup_datetime").alias("pickup"),
        F.col("lpep_dropoff_datetime").alias("dropoff"),
    )
    yellow = yellow_raw.select(
        F.lit("yellow").alias("fleet"), F.col("PickupTime").alias("pickup"), F.col("DropTime").alias("dropoff")
    )
    trips = green.unionByName(yellow)
    # A filter keeps only rows where the condition is TRUE (a NULL drop-off
    # alone does not make a trip late); the plain comparison reaches both
    # Parquet scans through the union.
    outside = (F.col("pickup") < s) | (F.col("dropoff") >= e)
    return (
        trips.where(outside)
        .groupBy("fleet", F.year("pickup").alias("pickup_year"), F.month("pickup").alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("outside"), F.count_if(F.col("dropoff") >= e).alias("ends_after"))
    )


def redelivered_rides(yellow_raw: DataFrame) -> DataFrame:
    """Ride IDs delivered more than once, with copy count and whether all
    copies are identical."""
    return repeated_keys(yellow_raw, "RideId")


def unmatched_zone_ids(yellow_raw: DataFrame, green_raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip zone IDs (per fleet and role) that have no zone row, with trip
    counts.  Trips are counted per ID first; only those few rows meet the
    zone table in the anti-join."""
    uses = [
        yellow_raw.select(F.lit("yellow").alias("fleet"), F.lit("pickup").alias("role"), F.col("PickupLocationId").alias("location_id")),
        yellow_raw.select(F.lit("yellow").alias("fleet"), F.lit("drop").alias("role"), F.col("DropLocationId").alias("location_id")),
        green_raw.select(F.lit("green").alias("fleet"), F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
        green_raw.select(F.lit("green").alias("fleet"), F.lit("drop").alias("role"), F.col("DOLocationID").alias("location_id")),
    ]
    all_uses = uses[0]
    for u in uses[1:]:
        all_uses = all_uses.unionByName(u)
    counts = all_uses.where(F.col("location_id").isNotNull()).groupBy("fleet", "role", "location_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    known = zones.select(F.col("LocationID").alias("location_id"))
    return counts.join(known, "location_id", "left_anti").select("fleet", "role", "location_id", "trips")


def top_routes_by_revenue(gold_location: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` location pairs with the highest revenue; ties by pickup then
    drop ID.  A top-k (per-partition heaps, then a merge), never a sort of
    the whole input."""
    top = gold_location.orderBy(
        F.desc_nulls_last("TotalAmount"), F.asc("PickupLocationId"), F.asc("DropLocationId")
    ).limit(n)
    order = Window.orderBy(F.desc_nulls_last("TotalAmount"), F.asc("PickupLocationId"), F.asc("DropLocationId"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "PickupLocationId",
        "DropLocationId",
        "TotalRides",
        "TotalAmount",
    )


def _distinct_rides(silver_with_cab: DataFrame) -> DataFrame:
    # Rows equal in RideId are copies, so grouping by the ride and the
    # values used below keeps one row per ride; a hash aggregate with a
    # map-side merge, no sort.
    return silver_with_cab.select("RideId", "CabNumber", "PickupTime", "PickupLocationId", "TotalAmount").distinct()


def cab_daily_activity(silver_with_cab: DataFrame) -> DataFrame:
    """Distinct rides and their revenue per normalized cab and pickup date."""
    rides = _distinct_rides(silver_with_cab)
    return rides.groupBy(normalized_code("CabNumber").alias("cab"), F.to_date("PickupTime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("rides"), exact_sum("TotalAmount").alias("revenue")
    )


def approx_distinct_cabs_by_zone(silver_with_cab: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalized cab numbers per pickup zone
    (HyperLogLog++; ``rsd`` is the relative standard deviation)."""
    return silver_with_cab.groupBy("PickupLocationId").agg(
        F.approx_count_distinct(normalized_code("CabNumber"), rsd).alias("cabs")
    )


def amount_quantiles_by_borough(silver: DataFrame, zones: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of trip amount per pickup
    borough, with exact ride counts.  ``percentile_approx`` returns actual
    values whose rank error is at most 1/accuracy of the group size."""
    z = zones.select("LocationID", "Borough")
    joined = silver.join(z, silver["PickupLocationId"] == z["LocationID"], "inner")
    q = F.percentile_approx("TotalAmount", [0.5, 0.9], accuracy)
    return joined.groupBy("Borough").agg(F.count(F.lit(1)).alias("rides"), q.alias("_q")).select(
        "Borough", "rides", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def hourly_demand_by_borough(clean_green: DataFrame, silver_yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Rides and revenue per fleet, pickup borough and pickup hour (UTC).

    Trips are counted per (fleet, pickup ID, hour) first, so the zone join
    sees at most a few thousand rows; trips whose pickup has no zone row
    are left out.
    """
    def per_zone_hour(df, fleet):
        return df.select(
            F.lit(fleet).alias("fleet"), "PickupLocationId", F.hour("PickupTime").alias("pickup_hour"), "TotalAmount"
        )

    trips = per_zone_hour(clean_green, "green").unionByName(per_zone_hour(silver_yellow, "yellow"))
    counted = trips.groupBy("fleet", "PickupLocationId", "pickup_hour").agg(
        F.count(F.lit(1)).alias("_rides"), exact_sum("TotalAmount").alias("_revenue")
    )
    z = zones.select("LocationID", "Borough")
    joined = counted.join(z, counted["PickupLocationId"] == z["LocationID"], "inner")
    return joined.groupBy("fleet", "Borough", "pickup_hour").agg(
        F.sum("_rides").cast("long").alias("rides"), exact_sum("_revenue").alias("revenue")
    )


def trip_speed_by_borough(silver_yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Distance-weighted average speed (miles per hour) of trips with a
    positive duration, per pickup borough: total miles over total hours."""
    seconds = F.unix_timestamp("DropTime") - F.unix_timestamp("PickupTime")
    timed = silver_yellow.where(seconds > 0).select(
        "PickupLocationId", "TripDistance", (seconds / F.lit(3600.0)).alias("_hours")
    )
    per_id = timed.groupBy("PickupLocationId").agg(
        F.count(F.lit(1)).alias("_trips"), exact_sum("TripDistance").alias("_miles"), F.sum("_hours").alias("_h")
    )
    z = zones.select("LocationID", "Borough")
    joined = per_id.join(z, per_id["PickupLocationId"] == z["LocationID"], "inner")
    return joined.groupBy("Borough").agg(
        F.sum("_trips").cast("long").alias("trips"),
        exact_sum("_miles").alias("total_miles"),
        F.sum("_h").alias("total_hours"),
    ).withColumn("avg_mph", F.col("total_miles") / F.col("total_hours"))


def zone_pair_trip_minutes(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, median and 90th percentile of trip minutes per (pickup zone
    name, drop zone name); trips need both zones.

    Trips are first counted per pair of locations and whole minute.  A
    quantile is the shortest duration that its share of the trips does not
    exceed, found from running counts over the few durations of a pair.
    """
    z = zones.select("LocationID", "Zone")
    pick = z.withColumnsRenamed({"LocationID": "_pid", "Zone": "PickupZone"})
    drop = z.withColumnsRenamed({"LocationID": "_did", "Zone": "DropZone"})
    counts = clean.groupBy("PickupLocationId", "DropLocationId", "TripTimeInMinutes").agg(F.count(F.lit(1)).alias("n"))
    named = counts.join(pick, F.col("PickupLocationId") == F.col("_pid")).join(drop, F.col("DropLocationId") == F.col("_did"))
    pair = ["PickupZone", "DropZone"]
    per_minute = named.groupBy(*pair, "TripTimeInMinutes").agg(F.sum("n").alias("n"))
    window = Window.partitionBy(*pair)
    ranked = per_minute.withColumns({"upto": F.sum("n").over(window.orderBy("TripTimeInMinutes")), "trips": F.sum("n").over(window)})

    def quantile(share: float) -> Column:
        return F.min(F.when(F.col("upto") >= F.col("trips") * share, F.col("TripTimeInMinutes")))

    return ranked.groupBy(*pair, "trips").agg(quantile(0.5).alias("p50_minutes"), quantile(0.9).alias("p90_minutes"))


def trip_facts(clean: DataFrame, silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean green and silver yellow trips in the same columns, repeats kept,
    with the names of their zones.  A trip without a known zone stays, with
    NULL names; green trips have no ``RideId``."""
    shared = ["VendorId", "PickupTime", "DropTime", "PickupLocationId", "DropLocationId", "TripDistance", "TotalAmount"]
    minutes = rounded_minutes("PickupTime", "DropTime").alias("TripTimeInMinutes")
    green = clean.select(F.lit("green").alias("Fleet"), F.lit(None).cast("long").alias("RideId"), *shared, minutes)
    trips = green.unionByName(silver.select(F.lit("yellow").alias("Fleet"), "RideId", *shared, minutes))
    for end in ("Pickup", "Drop"):
        names = zones.select(F.col("LocationID").alias(f"_{end}"), F.col("Borough").alias(f"{end}Borough"), F.col("Zone").alias(f"{end}Zone"))
        trips = trips.join(names, F.col(f"{end}LocationId") == F.col(f"_{end}"), "left")
    return trips.select(
        "Fleet", "RideId", "VendorId", "PickupTime", "DropTime", "PickupLocationId", "PickupBorough", "PickupZone",
        "DropLocationId", "DropBorough", "DropZone", "TripDistance", "TotalAmount", "TripTimeInMinutes",
    )


def restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date in two states of the trip table."""
    rows = before.select("PickupTime", "TotalAmount", F.lit(0).alias("later")).union(after.select("PickupTime", "TotalAmount", F.lit(1).alias("later")))
    sums = []
    for later, name in enumerate(("before", "after")):
        own = F.col("later") == later
        sums += [(f"trips_{name}", F.count_if(own)), (f"revenue_{name}", F.coalesce(exact_sum(F.when(own, F.col("TotalAmount"))), F.lit(0.0)))]
    by_date = rows.groupBy(F.to_date("PickupTime").alias("trip_date")).agg(*[column.alias(name) for name, column in sums])
    return by_date.select("trip_date", "trips_before", "trips_after", "revenue_before", "revenue_after")


def overlapping_cab_rides(silver: DataFrame) -> DataFrame:
    """Rides that one cab can't have driven, as it was on another ride at the
    same time, with the number of rides that each overlaps.  ``silver`` needs
    ``CabNumber``; copies of a ride count once."""
    rides = silver.select("RideId", normalized_code("CabNumber").alias("cab"), "PickupTime", "DropTime").distinct()
    return overlapping(rides, "RideId", "cab", "PickupTime", "DropTime")
