"""Physical plans: dimension broadcast, pruning, and no Python in the path."""

from laketrail.sinks import files as sink_files
from laketrail.session import run_dir
from laketrail.taxi import queries, schemas, tables


def plan_text(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_zone_join_is_broadcast(spark, sf0001):
    plan = plan_text(queries.trips_with_pickup_zone(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def test_reports_run_without_python_workers(spark, sf0001):
    for fn in [queries.daily_revenue, queries.route_average_amount, queries.cab_daily_activity,
               queries.green_quarantine, queries.redelivered_rides]:
        plan = plan_text(fn(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_period_filter_reaches_the_scan(spark, sf0001):
    plan = plan_text(queries.daily_revenue(spark, sf0001))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    for term in ["GreaterThan(passenger_count,0)", "GreaterThan(trip_distance,0.0)",
                 "GreaterThanOrEqual(lpep_pickup_datetime", "LessThan(lpep_dropoff_datetime"]:
        assert term in pushed, pushed


def test_reading_one_vendor_prunes_partitions(spark, sf0001):
    out = run_dir(spark, "prune-test")
    sink_files.write_partitioned(tables.green_trips(spark, sf0001), out, ["VendorId"])
    back = sink_files.read_partitioned(spark, out, schemas.GREEN)
    plan = plan_text(back.where(back["VendorId"] == 2))
    assert "PartitionFilters: [isnotnull(VendorId" in plan
    import os
    dirs = sorted(d for d in os.listdir(out.replace("file:", "")) if d.startswith("VendorId="))
    assert "VendorId=__HIVE_DEFAULT_PARTITION__" in dirs or tables.green_trips(spark, sf0001).where(
        "VendorId IS NULL").count() == 0


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(queries.trip_minutes_histogram(spark, sf0001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "fare_amount" in read_schema  # whole-row de-duplication needs every column
    plan = plan_text(queries.late_trip_report(spark, sf0001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "fare_amount" not in read_schema and "lpep_pickup_datetime" in read_schema


def test_merge_reads_only_partitions_the_source_touches(spark):
    from laketrail.plans.versioned import VersionedTable
    from laketrail.taxi.schemas import GREEN, GREEN_MERGE_KEYS
    from tests.rows import frame, trip

    table = VersionedTable(spark, run_dir(spark, "prune-merge"), "p")
    table.create(frame(spark, [trip(vendor=1), trip(vendor=2), trip(vendor=None)]), ["VendorId"], schema=GREEN)
    source = frame(spark, [trip(vendor=2, flag="Y")])
    import re

    plan = plan_text(table.merge_target(source, GREEN_MERGE_KEYS))
    filters = re.sub(r"#\d+", "", plan.split("PartitionFilters: [")[1].split("]")[0])
    assert "(VendorId = 2)" in filters
    assert [r["VendorId"] for r in table.merge_target(source, GREEN_MERGE_KEYS).collect()] == [2]
    table.merge(source, GREEN_MERGE_KEYS, ["store_and_fwd_flag"])
    assert sorted((r["VendorId"] or 0, r["store_and_fwd_flag"]) for r in table.read().collect()) == [
        (0, "N"), (1, "N"), (2, "Y")]
