"""Cleaning job semantics on hand-built trips."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from laketrail.taxi import green
from tests.rows import ALL_NULL, frame, trip


def clean_rows(spark, rows):
    return green.green_trips(frame(spark, rows)).collect()


def test_period_starts_on_pickup_and_ends_on_dropoff(spark):
    rows = [
        trip(pickup="2025-01-01 00:00:00", dropoff="2025-01-01 00:05:00"),
        trip(pickup="2025-01-31 23:50:00", dropoff="2025-02-01 00:00:00"),
        trip(pickup="2024-12-31 23:59:59", dropoff="2025-01-01 00:10:00"),
        trip(pickup="2025-01-20 10:00:00", dropoff="2025-01-20 09:00:00"),
    ]
    out = clean_rows(spark, rows)
    minutes = sorted(r["TripTimeInMinutes"] for r in out)
    assert len(out) == 2
    assert minutes == [-60.0, 5.0]


def test_minutes_round_half_away_from_zero(spark):
    base = "2025-01-10 10:00:00"
    rows = [
        trip(pickup=base, dropoff="2025-01-10 10:00:29", tip=1.0),
        trip(pickup=base, dropoff="2025-01-10 10:00:30", tip=2.0),
        trip(pickup=base, dropoff="2025-01-10 10:02:30", tip=3.0),
        trip(pickup="2025-01-10 10:02:30", dropoff=base, tip=4.0),
    ]
    got = sorted(r["TripTimeInMinutes"] for r in clean_rows(spark, rows))
    assert got == [-3.0, 0.0, 1.0, 3.0]


def test_rows_equal_after_projection_both_stay(spark):
    rows = [trip(tip=1.0), trip(tip=2.0)]
    assert len(clean_rows(spark, rows)) == 2


def test_fill_before_deduplication(spark):
    rows = [trip(payment=5), trip(payment=None), trip(rate=None), trip(rate=1), trip()]
    out = clean_rows(spark, rows)
    assert sorted((r["PaymentType"], r["RatecodeID"]) for r in out) == [(1, 1), (5, 1)]


def test_null_and_non_positive_values_are_filtered(spark):
    rows = [trip(passengers=None), trip(passengers=0), trip(distance=None), trip(distance=-1.0), ALL_NULL, trip()]
    assert len(clean_rows(spark, rows)) == 1


def test_trip_type_from_rate_code(spark):
    rows = [trip(rate=6, tip=1.0), trip(rate=5, tip=2.0), trip(rate=None, tip=3.0)]
    got = Counter(r["TripType"] for r in clean_rows(spark, rows))
    assert got == {"SharedTrip": 1, "SoloTrip": 2}


def test_output_schema(spark):
    df = green.green_trips(frame(spark, [trip()]))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("VendorId", "int"), ("PassengerCount", "int"), ("TripDistance", "double"), ("PickupTime", "timestamp"),
        ("DropTime", "timestamp"), ("PickupLocationId", "int"), ("DropLocationId", "int"), ("RatecodeID", "int"),
        ("TotalAmount", "double"), ("PaymentType", "int"), ("TripYear", "int"), ("TripMonth", "int"),
        ("TripDay", "int"), ("TripTimeInMinutes", "double"), ("TripType", "string"),
    ]


def test_row_counts_match_step_by_step(spark):
    rows = [
        trip(), trip(), trip(payment=None), trip(payment=5), trip(passengers=0), trip(distance=None), ALL_NULL,
        trip(pickup="2024-12-30 10:00:00", dropoff="2024-12-30 10:10:00"), trip(tip=9.0),
    ]
    df = frame(spark, rows)
    counts = {r["step"]: r["rows_after"] for r in green.cleaning_row_counts(df).collect()}
    step = green.keep_positive(df, green.POSITIVE_COLUMNS)
    expected = {"raw": df.count(), "positive_values": step.count()}
    step = green.drop_all_null(step)
    expected["drop_all_null"] = step.count()
    step = green.fill_defaults(step, green.GREEN_DEFAULTS)
    expected["fill_defaults"] = step.count()
    step = green.distinct_rows(step)
    expected["deduplicate"] = step.count()
    expected["period"] = green.keep_period(
        step, "lpep_pickup_datetime", "lpep_dropoff_datetime", green.SERVICE_START, green.SERVICE_END
    ).count()
    assert counts == expected


def test_quarantine_and_clean_rows_add_up(spark, sf0001):
    from laketrail.taxi import queries, tables

    raw = tables.green_trips(spark, sf0001).count()
    rejected = queries.green_quarantine(spark, sf0001)
    clean = queries.green_trips_job(spark, sf0001).count()
    reasons = Counter(r["reason"] for r in rejected.collect())
    assert sum(reasons.values()) + clean == raw
    assert set(reasons) <= {"passenger_count", "trip_distance", "all_null", "duplicate", "period"}
    assert reasons["duplicate"] > 0 and reasons["period"] > 0


def test_quarantine_keeps_first_copy(spark, tmp_path):
    rows = [trip(payment=5, tip=1.0), trip(payment=None, tip=1.0), trip(passengers=0)]
    path = str(tmp_path / "green.parquet")
    frame(spark, rows).coalesce(1).write.parquet(path)
    out = green.quarantine_green(spark, path).collect()
    got = sorted((r["reason"], r["payment_type"]) for r in out)
    assert got == [("duplicate", None), ("passenger_count", 1)]


def _maybe(strategy):
    return st.one_of(st.none(), strategy)


def _random_trips():
    return st.lists(
        st.builds(
            lambda vendor, day, minutes, passengers, distance, rate, payment, tip: trip(
                vendor=vendor, pickup=f"2025-01-{day:02d} 10:00:00", dropoff=f"2025-01-{day:02d} 10:{minutes:02d}:00",
                passengers=passengers, distance=distance, rate=rate, payment=payment, tip=tip,
            ),
            _maybe(st.integers(1, 2)), st.integers(1, 31), st.integers(0, 59), _maybe(st.integers(0, 3)),
            _maybe(st.sampled_from([0.0, 1.5, 2.0])), _maybe(st.sampled_from([1, 6])), _maybe(st.sampled_from([1, 5])),
            st.sampled_from([0.0, 1.0]),
        ),
        min_size=1, max_size=12,
    )


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(_random_trips())
def test_cleaning_is_idempotent(spark, rows):
    once = green.clean_green(frame(spark, rows))
    twice = green.clean_green(once)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
