"""Entry points over a data folder: each takes ``(spark, data_dir)`` and
returns a DataFrame.  ``data_dir`` holds the landed tables as
``<table>.parquet`` (see ``laketrail.taxi.tables``).

These read the whole tables; every limit here is part of a report's
definition (a top-k), never a cap on input.
"""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.operators.profile import profile_columns
from laketrail.operators.quality import FAIL, raise_on_fail_rules, violation_counts
from laketrail.plans import catalog
from laketrail.plans.versioned import MergeConflict, VersionedTable
from laketrail.session import run_dir
from laketrail.sinks import files as sink_files
from laketrail.taxi import clustered, csv_jobs, daily, green, history, jobs, pipeline, reports, schemas, streams, tables, yellow


FORWARD_FLAGS_BY_STATE = """
SELECT 'latest' AS state, VendorId, store_and_fwd_flag, COUNT(*) AS trips FROM GreenTaxis GROUP BY ALL
UNION ALL
SELECT 'version 4' AS state, VendorId, store_and_fwd_flag, COUNT(*) AS trips FROM GreenTaxis_version_4 GROUP BY ALL
"""


def _clean_green(spark: SparkSession, data_dir: str) -> DataFrame:
    return green.green_trips(tables.green_trips(spark, data_dir))


def _silver(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    trips = tables.yellow_trips(spark, data_dir)
    must_hold = [r for r in yellow.SILVER_RULES if r.action == FAIL]
    raise_on_fail_rules(violation_counts(trips, must_hold), must_hold, "silver yellow trips")
    return yellow.silver_rows(trips, extra=extra)


def _silver_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return yellow.zones_silver(tables.taxi_zones(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean green revenue per day of month, latest day first."""
    tables.prepare(spark)
    return reports.daily_revenue(_clean_green(spark, data_dir))


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green row counts before cleaning and after each cleaning step."""
    tables.prepare(spark)
    return green.cleaning_row_counts(tables.green_trips(spark, data_dir))


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of passenger count and distance."""
    tables.prepare(spark)
    return profile_columns(tables.green_trips(spark, data_dir), ["passenger_count", "trip_distance"])


def trips_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean green trips joined to their pickup zone."""
    tables.prepare(spark)
    return reports.trips_with_pickup_zone(_clean_green(spark, data_dir), tables.taxi_zones(spark, data_dir))


def route_average_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average clean green amount per pickup/drop zone-name pair."""
    tables.prepare(spark)
    return reports.route_average_amount(_clean_green(spark, data_dir), tables.taxi_zones(spark, data_dir))


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean green trips, revenue and share per payment code label."""
    tables.prepare(spark)
    return reports.payment_type_mix(_clean_green(spark, data_dir), tables.payment_types(spark, data_dir))


def shared_trip_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared and solo clean green trips per day with the shared fraction."""
    tables.prepare(spark)
    return reports.shared_trip_share_by_day(_clean_green(spark, data_dir))


def trip_minutes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean green trips per whole-minute duration."""
    tables.prepare(spark)
    return reports.trip_minutes_histogram(_clean_green(spark, data_dir))


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow rides, revenue and distance per day side by side."""
    tables.prepare(spark)
    return reports.fleet_daily_summary(_clean_green(spark, data_dir), _silver(spark, data_dir))


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips outside the service month by fleet and pickup month."""
    tables.prepare(spark)
    return reports.late_trip_report(tables.green_trips(spark, data_dir), tables.yellow_trips(spark, data_dir))


def redelivered_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow ride IDs delivered more than once."""
    tables.prepare(spark)
    return reports.redelivered_rides(tables.yellow_trips(spark, data_dir))


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip zone IDs with no silver zone, per fleet and role."""
    tables.prepare(spark)
    return reports.unmatched_zone_ids(
        tables.yellow_trips(spark, data_dir), tables.green_trips(spark, data_dir), _silver_zones(spark, data_dir)
    )


def green_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green rows the cleaning job rejects, with the step that removed them,
    stored beside the clean trip table as taxidb.greentaxis_quarantine."""
    tables.prepare(spark)
    return jobs.green_quarantine_job(spark, tables.table_path(data_dir, "green_trips"))


def top_routes_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten pickup/drop pairs by silver yellow revenue."""
    tables.prepare(spark)
    return reports.top_routes_by_revenue(yellow.gold_by_location(_silver(spark, data_dir)))


def cab_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rides and revenue per cab and pickup date."""
    tables.prepare(spark)
    return reports.cab_daily_activity(_silver(spark, data_dir, extra=["CabNumber"]))


def approx_distinct_cabs_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cabs per pickup zone."""
    tables.prepare(spark)
    return reports.approx_distinct_cabs_by_zone(_silver(spark, data_dir, extra=["CabNumber"]))


def amount_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per borough."""
    tables.prepare(spark)
    return reports.amount_quantiles_by_borough(_silver(spark, data_dir), _silver_zones(spark, data_dir))


def expect_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rule violation counts of the silver rules over all bronze rows."""
    from laketrail.operators.quality import rule_report

    tables.prepare(spark)
    return rule_report(tables.yellow_trips(spark, data_dir), yellow.SILVER_RULES)


def payment_types_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment code list as stored: 64-bit ID and label."""
    tables.prepare(spark)
    return spark.read.parquet(tables.table_path(data_dir, "payment_types"))


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips queried by path with SQL, names and types unchanged."""
    from laketrail.sources.tables import query_parquet_path

    tables.prepare(spark)
    return query_parquet_path(spark, tables.table_path(data_dir, "yellow_trips"))


# ---------------------------------------------------------------------------
# Load jobs and the catalog


def green_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean green trips and replace the managed table taxidb.greentaxis."""
    tables.prepare(spark)
    return jobs.green_trips_job(spark, tables.table_path(data_dir, "green_trips"))


def green_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed month of green CSV files, each cleaned against its own
    period, in taxidb.greentaxis_monthly."""
    tables.prepare(spark)
    return csv_jobs.green_monthly_load(spark.read.parquet(tables.table_path(data_dir, "green_monthly_csv_lines")))


def trip_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trips of both fleets with their zone names, stored as
    taxidb.tripfacts.  A bad ride ID fails the job before it writes."""
    tables.prepare(spark)
    return jobs.trip_fact_job(_clean_green(spark, data_dir), _silver(spark, data_dir), _silver_zones(spark, data_dir))


def zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone dimension into the managed table taxidb.taxizones."""
    tables.prepare(spark)
    return jobs.zones_job(spark, tables.table_path(data_dir, "taxi_zones"))


def database_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create taxidb if missing, run both load jobs and list its tables."""
    tables.prepare(spark)
    jobs.ensure_trip_database(spark)
    jobs.ensure_trip_database(spark)
    jobs.green_trips_job(spark, tables.table_path(data_dir, "green_trips"))
    jobs.zones_job(spark, tables.table_path(data_dir, "taxi_zones"))
    listed = catalog.list_tables(spark, jobs.TRIP_DATABASE)
    return listed.where(listed["table_name"].isin(jobs.GREEN_TABLE, jobs.ZONES_TABLE))


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the green table, drop it (then again with IF EXISTS) and list
    what is left under its name: nothing."""
    tables.prepare(spark)
    jobs.green_trips_job(spark, tables.table_path(data_dir, "green_trips"))
    name = f"{jobs.TRIP_DATABASE}.{jobs.GREEN_TABLE}"
    catalog.drop_table(spark, name)
    catalog.drop_table(spark, name, if_exists=True)
    listed = catalog.list_tables(spark, jobs.TRIP_DATABASE)
    return listed.where(listed["table_name"] == jobs.GREEN_TABLE).select("table_name")


def table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared schema of the loaded trip and zone tables, one row per column."""
    tables.prepare(spark)
    jobs.green_trips_job(spark, tables.table_path(data_dir, "green_trips"))
    jobs.zones_job(spark, tables.table_path(data_dir, "taxi_zones"))
    green_rows = catalog.table_schema_rows(spark, f"{jobs.TRIP_DATABASE}.{jobs.GREEN_TABLE}")
    zone_rows = catalog.table_schema_rows(spark, f"{jobs.TRIP_DATABASE}.{jobs.ZONES_TABLE}")
    return green_rows.unionByName(zone_rows)


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean green trips as temp view GreenTaxiTripData, queried in SQL."""
    tables.prepare(spark)
    _clean_green(spark, data_dir).createOrReplaceTempView("GreenTaxiTripData")
    return spark.sql("SELECT PassengerCount, PickupTime FROM GreenTaxiTripData WHERE PickupLocationID = 1")


# ---------------------------------------------------------------------------
# File writers


def parquet_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean green trips written to a Parquet folder and read back."""
    tables.prepare(spark)
    out = run_dir(spark, "green-parquet")
    sink_files.write_parquet(_clean_green(spark, data_dir), out)
    return spark.read.schema(schemas.CLEAN_GREEN).parquet(out)


def csv_write_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean green trips exported as CSV with a header and read back."""
    tables.prepare(spark)
    out = run_dir(spark, "green-csv")
    sink_files.write_csv(_clean_green(spark, data_dir), out)
    return sink_files.read_csv_back(spark, out, schemas.CLEAN_GREEN)


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw green trips laid out per vendor; vendor 2 read back."""
    tables.prepare(spark)
    out = run_dir(spark, "green-by-vendor")
    sink_files.write_partitioned(tables.green_trips(spark, data_dir), out, ["VendorId"])
    back = sink_files.read_partitioned(spark, out, schemas.GREEN)
    return back.where(back["VendorId"] == 2)


# ---------------------------------------------------------------------------
# Layered pipeline


def _store(spark: SparkSession):
    root = run_dir(spark, "lake")
    return pipeline.open_store(spark, "lake_" + root.rsplit("-", 1)[-1], root)


def _refresh(spark: SparkSession, data_dir: str, names: list[str]):
    store = _store(spark)
    when = dt.datetime.now(dt.timezone.utc)
    views = {
        v.name: v
        for v in pipeline.layered_views(
            tables.table_path(data_dir, "taxi_zones"), tables.table_path(data_dir, "yellow_trips"), when
        )
    }
    for name in names:
        store.refresh(views[name], when)
    return store


def zones_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw zones stored as TaxiZones_Bronze."""
    tables.prepare(spark)
    return _refresh(spark, data_dir, [pipeline.ZONES_BRONZE]).read(pipeline.ZONES_BRONZE)


def zones_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones with a present, positive ID stored as TaxiZones_Silver."""
    tables.prepare(spark)
    store = _refresh(spark, data_dir, [pipeline.ZONES_BRONZE, pipeline.ZONES_SILVER])
    return store.read(pipeline.ZONES_SILVER)


def yellow_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips with file name and load time, stored per vendor."""
    tables.prepare(spark)
    return _refresh(spark, data_dir, [pipeline.YELLOW_BRONZE_VIEW]).read(pipeline.YELLOW_BRONZE_VIEW)


def yellow_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-checked yellow trips with pickup date parts, per pickup zone."""
    tables.prepare(spark)
    store = _refresh(spark, data_dir, [pipeline.YELLOW_BRONZE_VIEW, pipeline.YELLOW_SILVER_VIEW])
    return store.read(pipeline.YELLOW_SILVER_VIEW)


def gold_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored gold summary per pickup and drop location."""
    tables.prepare(spark)
    store = _refresh(
        spark, data_dir, [pipeline.YELLOW_BRONZE_VIEW, pipeline.YELLOW_SILVER_VIEW, pipeline.GOLD_BY_LOCATION]
    )
    return store.read(pipeline.GOLD_BY_LOCATION)


def gold_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored gold summary per pickup zone and borough."""
    tables.prepare(spark)
    store = _refresh(
        spark,
        data_dir,
        [
            pipeline.ZONES_BRONZE,
            pipeline.ZONES_SILVER,
            pipeline.YELLOW_BRONZE_VIEW,
            pipeline.YELLOW_SILVER_VIEW,
            pipeline.GOLD_BY_ZONE,
        ],
    )
    return store.read(pipeline.GOLD_BY_ZONE)


def _require(results: list) -> None:
    """Fail if any dataset failed; the others have been refreshed by then."""
    failed = [f"{r.view}: {r.error}" for r in results if not r.ok]
    if failed:
        raise RuntimeError("refresh failed for " + "; ".join(failed))


def layered_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all six datasets in order; returns the gold-by-zone result."""
    tables.prepare(spark)
    store = _store(spark)
    _require(pipeline.refresh_all(
        store, tables.table_path(data_dir, "taxi_zones"), tables.table_path(data_dir, "yellow_trips")
    ))
    return store.read(pipeline.GOLD_BY_ZONE)


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types, comments and partitioning of the stored silver table."""
    tables.prepare(spark)
    store = _refresh(spark, data_dir, [pipeline.YELLOW_BRONZE_VIEW, pipeline.YELLOW_SILVER_VIEW])
    name = pipeline.YELLOW_SILVER_VIEW
    return catalog.describe_columns(spark, store.table_name(name), order=store.declared_columns(name))


def table_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table descriptions of the datasets after a full refresh."""
    tables.prepare(spark)
    store = _store(spark)
    _require(pipeline.refresh_all(
        store, tables.table_path(data_dir, "taxi_zones"), tables.table_path(data_dir, "yellow_trips")
    ))
    return pipeline.stored_comments(store)


# ---------------------------------------------------------------------------
# The versioned green table


def _green_table(spark: SparkSession, data_dir: str):
    return history.create_green_table(spark, run_dir(spark, history.TABLE_NAME), tables.green_trips(spark, data_dir))


def _scenario(spark: SparkSession, data_dir: str):
    return history.run_scenario(
        spark,
        run_dir(spark, history.TABLE_NAME),
        tables.green_trips(spark, data_dir),
        tables.green_trip_changes(spark, data_dir),
    ).table


def versioned_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips written as a new version of GreenTaxis, per vendor."""
    tables.prepare(spark)
    table = history.open_table(spark, run_dir(spark, history.TABLE_NAME))
    table.overwrite(tables.green_trips(spark, data_dir), history.PARTITION_BY, schema=schemas.GREEN)
    return table.read()


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """GreenTaxis after appending every change row, without de-duplication."""
    tables.prepare(spark)
    table = _green_table(spark, data_dir)
    table.append(tables.green_trip_changes(spark, data_dir))
    return table.read()


def insert_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """GreenTaxis after inserting one literal trip by column list."""
    tables.prepare(spark)
    table = _green_table(spark, data_dir)
    table.insert_values([history.INSERT_ROW])
    return table.read()


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of a rejected insert that do not fit the column types."""
    tables.prepare(spark)
    table = _green_table(spark, data_dir)
    return history.rejected_values(spark, table, [history.BAD_TYPE_ROW])


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """GreenTaxis after the literal insert and setting rate code 2 on vendor 4."""
    tables.prepare(spark)
    table = _green_table(spark, data_dir)
    table.insert_values([history.INSERT_ROW])
    table.update(history.UPDATE_SET, history.UPDATE_WHERE)
    return table.read()


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """GreenTaxis after removing trips with a non-positive distance."""
    tables.prepare(spark)
    table = _green_table(spark, data_dir)
    table.delete(history.DELETE_WHERE)
    return table.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """GreenTaxis after merging the change file.  A merge in which several
    change rows match one trip is rejected; the table then stays as it was
    and that unchanged state is returned."""
    tables.prepare(spark)
    table = _green_table(spark, data_dir)
    try:
        table.merge(tables.green_trip_changes(spark, data_dir), schemas.GREEN_MERGE_KEYS, history.MERGE_UPDATES)
    except MergeConflict:
        pass
    return table.read()


def add_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts to add the passenger rule at 6 and then at 9."""
    tables.prepare(spark)
    table = _green_table(spark, data_dir)
    return history.attempt_rules(table, history.RULE_NAME, [history.RULE_AT_MOST_6, history.RULE_AT_MOST_9])


def enforce_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two writes under the passenger rule: the change rows, then a
    10-passenger trip."""
    tables.prepare(spark)
    table = _green_table(spark, data_dir)
    table.add_constraint(history.RULE_NAME, history.RULE_AT_MOST_9)
    writes = [
        tables.green_trip_changes(spark, data_dir),
        history.literal_rows_frame(spark, [history.TOO_MANY_PASSENGERS_ROW]),
    ]
    return history.checked_writes(table, writes)


def history_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version, operation and row count after replaying the change sequence."""
    tables.prepare(spark)
    return history.version_summary(_scenario(spark, data_dir))


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed operations of the replayed table, newest first."""
    tables.prepare(spark)
    return _scenario(spark, data_dir).history().select("version", "timestamp", "operation", "num_rows")


def read_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed table as of version 4 (just before the merge)."""
    tables.prepare(spark)
    return _scenario(spark, data_dir).read(version=4)


def read_as_of_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed table as of the commit time of version 4."""
    tables.prepare(spark)
    table = _scenario(spark, data_dir)
    when = table.history().where("version = 4").select("timestamp").collect()[0][0]
    return table.read(timestamp=when)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added and removed by the merge (version 4 to 5)."""
    tables.prepare(spark)
    return _scenario(spark, data_dir).diff(4, 5)


def versioned_table_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward flags per vendor in GreenTaxis, latest and at version 4, in SQL."""
    tables.prepare(spark)
    table = _scenario(spark, data_dir)
    table.register()
    table.register(version=4)
    return spark.sql(FORWARD_FLAGS_BY_STATE)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean green trips and revenue per day, before and after the change file."""
    tables.prepare(spark)
    table = _green_table(spark, data_dir)
    before = table.latest_version()
    with contextlib.suppress(MergeConflict):
        table.merge(tables.green_trip_changes(spark, data_dir), schemas.GREEN_MERGE_KEYS, history.MERGE_UPDATES)
    return reports.restatement(green.green_trips(table.read(version=before)), green.green_trips(table.read()))


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed table compacted into files of about a million trips."""
    tables.prepare(spark)
    table = _scenario(spark, data_dir)
    table.compact(target_rows_per_file=1_000_000)
    return table.read()


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows plus bronze rows appended with a new CabNumber column."""
    tables.prepare(spark)
    yellow_raw = tables.yellow_trips(spark, data_dir)
    silver = yellow.silver_rows(yellow_raw).drop("CreatedOn")
    table = VersionedTable(spark, run_dir(spark, "YellowSilver"), "YellowSilver")
    table.create(silver)
    incoming = yellow.silver_candidates(yellow_raw.where("RideId > 0"), extra=["CabNumber"]).drop("CreatedOn")
    table.append(incoming, evolve=True)
    return table.read()


# ---------------------------------------------------------------------------
# Landed CSV lines


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed green lines that do not fit the declared schema, quarantined."""
    tables.prepare(spark)
    return csv_jobs.quarantine_bad_lines(tables.green_csv_lines(spark, data_dir), run_dir(spark, "quarantine"))


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five lines of each landed green file."""
    tables.prepare(spark)
    return csv_jobs.preview(tables.green_csv_lines(spark, data_dir), 5)


# ---------------------------------------------------------------------------
# Incremental loads


def yellow_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow files ingested incrementally into bronze."""
    tables.prepare(spark)
    out = run_dir(spark, "yellow-bronze-stream")
    return streams.yellow_bronze_stream(
        spark, tables.table_path(data_dir, "yellow_trips"), f"{out}/{pipeline.YELLOW_BRONZE_VIEW}",
        f"{out}/_checkpoint"
    )


def gold_by_location_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-location gold summary maintained from a yellow stream."""
    tables.prepare(spark)
    out = run_dir(spark, "gold-stream")
    return streams.gold_by_location_stream(
        spark, tables.table_path(data_dir, "yellow_trips"), f"{out}/gold", f"{out}/_checkpoint"
    )


def green_changes_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows merged into GreenTaxis batch by batch.  A batch in which
    several change rows match one trip stops the stream without changing
    the table; the table as it then stands is returned."""
    tables.prepare(spark)
    table = _green_table(spark, data_dir)
    try:
        return streams.green_changes_stream_merge(
            spark, tables.table_path(data_dir, "green_trip_changes"), table, f"{table.root}/_stream_checkpoint"
        )
    except StreamingQueryException as exc:
        if "MergeConflict" not in str(exc):
            raise
        table.reload()
        return table.read()


# ---------------------------------------------------------------------------
# Further reports


def hourly_demand_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and revenue per fleet, pickup borough and hour of day."""
    tables.prepare(spark)
    return reports.hourly_demand_by_borough(
        _clean_green(spark, data_dir), _silver(spark, data_dir), _silver_zones(spark, data_dir)
    )


def trip_speed_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average yellow trip speed per pickup borough."""
    tables.prepare(spark)
    return reports.trip_speed_by_borough(_silver(spark, data_dir), _silver_zones(spark, data_dir))


def refresh_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dataset, per-rule counts recorded by one full layered refresh:
    input rows and violations of every rule, and the refresh status."""
    tables.prepare(spark)
    store = _store(spark)
    _require(pipeline.refresh_all(
        store, tables.table_path(data_dir, "taxi_zones"), tables.table_path(data_dir, "yellow_trips")
    ))
    return store.refresh_log().select("view", "status", "rule", "action", "input_rows", "violations")


def zone_pair_trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of clean green trip minutes
    per pickup and drop zone pair."""
    tables.prepare(spark)
    return reports.zone_pair_trip_minutes(_clean_green(spark, data_dir), tables.taxi_zones(spark, data_dir))


def trips_clustered_for_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver yellow trips stored by pickup location and time.  The share of
    files that reads open for the busiest location, its busiest date and both is
    kept as the table's ``YellowTaxis_ReadShares``."""
    tables.prepare(spark)
    store = _store(spark)
    trips = clustered.store_clustered(store, tables.table_path(data_dir, "yellow_trips"))
    days = trips.groupBy("PickupLocationId", F.to_date("PickupTime").alias("date")).count()
    busiest = days.orderBy(F.desc("count"), "PickupLocationId", "date").first()
    if busiest:
        reads = {"location": {"location": busiest[0]}, "date": {"date": busiest[1]}, "location and date": {"location": busiest[0], "date": busiest[1]}}
        shares = [(name, clustered.share_of_files(store, **wanted)) for name, wanted in reads.items()]
        catalog.replace_table(spark.createDataFrame(shares, "read_for string, share_of_files double"), store.table_name("YellowTaxis_ReadShares"))
    return trips


def overlapping_cab_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rides during which their cab was on another ride too."""
    tables.prepare(spark)
    return reports.overlapping_cab_rides(_silver(spark, data_dir, extra=["CabNumber"]))


def rolling_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, cabs and typical amounts per borough over each seven days, from
    stored daily summaries."""
    tables.prepare(spark)
    folder = run_dir(spark, "daily-summaries")
    daily.add_days(_silver(spark, data_dir, extra=["CabNumber"]), folder)
    return daily.rolling_activity(spark, folder, _silver_zones(spark, data_dir))
