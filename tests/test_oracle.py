"""Each query against its plain SQL statement, run by DuckDB over the same
tables, on the 0.01 data folder and on the folder of odd rows."""

import pytest

from laketrail.taxi import queries as q
from laketrail.taxi import report_sql as sql
from tests.compare import assert_same_bag

CASES = [
    (q.daily_revenue, sql.DAILY_REVENUE_SQL),
    (q.cleaning_row_counts, sql.CLEANING_ROW_COUNTS_SQL),
    (q.trip_column_profile, sql.TRIP_COLUMN_PROFILE_SQL),
    (q.trips_with_pickup_zone, sql.TRIPS_WITH_PICKUP_ZONE_SQL),
    (q.route_average_amount, sql.ROUTE_AVERAGE_AMOUNT_SQL),
    (q.payment_type_mix, sql.PAYMENT_TYPE_MIX_SQL),
    (q.shared_trip_share_by_day, sql.SHARED_TRIP_SHARE_BY_DAY_SQL),
    (q.trip_minutes_histogram, sql.TRIP_MINUTES_HISTOGRAM_SQL),
    (q.fleet_daily_summary, sql.FLEET_DAILY_SUMMARY_SQL),
    (q.late_trip_report, sql.LATE_TRIP_REPORT_SQL),
    (q.redelivered_rides, sql.REDELIVERED_RIDES_SQL),
    (q.unmatched_zone_ids, sql.UNMATCHED_ZONE_IDS_SQL),
    (q.top_routes_by_revenue, sql.TOP_ROUTES_BY_REVENUE_SQL),
    (q.cab_daily_activity, sql.CAB_DAILY_ACTIVITY_SQL),
    (q.expect_drop_counts, sql.EXPECT_DROP_COUNTS_SQL),
    (q.payment_types_scan, sql.PAYMENT_TYPES_SCAN_SQL),
    (q.parquet_scan, sql.PARQUET_SCAN_SQL),
    (q.sql_over_view, sql.SQL_OVER_VIEW_SQL),
    (q.green_trips_job, sql.GREEN_TRIPS_JOB_SQL),
    (q.trip_fact_job, sql.TRIP_FACTS_SQL),
    (q.parquet_write, sql.GREEN_TRIPS_JOB_SQL),
    (q.csv_write_roundtrip, sql.GREEN_TRIPS_JOB_SQL),
    (q.partitioned_write, sql.PARTITIONED_WRITE_SQL),
    (q.zones_bronze, sql.ZONES_BRONZE_SQL),
    (q.zones_silver, sql.ZONES_SILVER_SQL),
    (q.zones_job, sql.ZONES_BRONZE_SQL),
    (q.gold_by_location, sql.GOLD_BY_LOCATION_SQL),
    (q.gold_by_zone, sql.GOLD_BY_ZONE_SQL),
    (q.layered_refresh, sql.GOLD_BY_ZONE_SQL),
    (q.gold_by_location_stream, sql.GOLD_BY_LOCATION_SQL),
    (q.versioned_overwrite, sql.VERSIONED_OVERWRITE_SQL),
    (q.append_rows, sql.APPEND_ROWS_SQL),
    (q.insert_values, sql.INSERT_VALUES_SQL),
    (q.update_where, sql.UPDATE_WHERE_SQL),
    (q.delete_where, sql.DELETE_WHERE_SQL),
    (q.merge_upsert, sql.MERGE_UPSERT_SQL),
    (q.green_changes_stream_merge, sql.MERGE_UPSERT_SQL),
    (q.raw_preview, sql.RAW_PREVIEW_SQL),
    (q.hourly_demand_by_borough, sql.HOURLY_DEMAND_BY_BOROUGH_SQL),
    (q.trip_speed_by_borough, sql.TRIP_SPEED_BY_BOROUGH_SQL),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, statement):
    assert_same_bag(query(spark, sf001), sf001, statement)


# On the odd rows several change rows match one trip, so both merges are
# rejected there; that case has its own test below.
ODD_CASES = [c for c in CASES if c[0].__name__ not in {"merge_upsert", "green_changes_stream_merge"}]


@pytest.mark.parametrize("query,statement", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, statement):
    assert_same_bag(query(spark, odd), odd, statement)


def test_conflicting_merge_leaves_table_unchanged(spark, odd):
    # The odd folder's change rows repeat merge keys, so some trip is matched
    # by several change rows and the whole merge is rejected.
    assert_same_bag(q.merge_upsert(spark, odd), odd, sql.VERSIONED_OVERWRITE_SQL)
