"""Small hand-built green trips (all made up for the tests)."""

import datetime as dt

from laketrail.taxi.schemas import GREEN

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def trip(vendor=2, pickup="2025-01-10 10:00:00", dropoff="2025-01-10 10:10:00", flag="N", rate=1, pu=74,
         do=42, passengers=1, distance=2.0, tip=1.0, total=15.0, payment=1, trip_type=1):
    return (
        vendor, ts(pickup) if pickup else None, ts(dropoff) if dropoff else None, flag, rate, pu, do, passengers,
        distance, 10.0, 0.5, 0.5, tip, 0.0, None, 1.0, total, payment, trip_type,
    )


ALL_NULL = tuple([None] * 19)


def frame(spark, rows):
    return spark.createDataFrame(rows, GREEN)
