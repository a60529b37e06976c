"""Declared schemas of the trip feeds, the zone dimension and the outputs.

All fields are nullable.  Column order is part of each schema: CSV files
bind to it by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TIMESTAMP = T.TimestampType()


def _schema(*fields) -> T.StructType:
    """Nullable fields from (name, type) or (name, type, metadata) tuples."""
    out = []
    for field in fields:
        metadata = field[2] if len(field) > 2 else {}
        out.append(T.StructField(field[0], field[1], True, metadata))
    return T.StructType(out)


# The green trip feed: 19 columns in the order of the landed CSV files.
GREEN = _schema(
    ("VendorId", INT),
    ("lpep_pickup_datetime", TIMESTAMP),
    ("lpep_dropoff_datetime", TIMESTAMP),
    ("store_and_fwd_flag", STRING),
    ("RatecodeID", INT),
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("passenger_count", INT),
    ("trip_distance", DOUBLE),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("ehail_fee", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("payment_type", INT),
    ("trip_type", INT),
)
GREEN_COLUMNS = GREEN.fieldNames()

# Columns that identify a green trip when change rows are merged.
GREEN_MERGE_KEYS = ["VendorId", "lpep_pickup_datetime", "PULocationID", "DOLocationID"]

# The cleaned green trip fact table (15 columns).
CLEAN_GREEN = _schema(
    ("VendorId", INT),
    ("PassengerCount", INT),
    ("TripDistance", DOUBLE),
    ("PickupTime", TIMESTAMP),
    ("DropTime", TIMESTAMP),
    ("PickupLocationId", INT),
    ("DropLocationId", INT),
    ("RatecodeID", INT),
    ("TotalAmount", DOUBLE),
    ("PaymentType", INT),
    ("TripYear", INT),
    ("TripMonth", INT),
    ("TripDay", INT),
    ("TripTimeInMinutes", DOUBLE),
    ("TripType", STRING),
)

PRIMARY_KEY_COMMENT = {"comment": "This is the primary key column"}

# The yellow trip feed (19 columns).  RideId is 64-bit: the feed's values
# do not fit the 32-bit integer the original table declared.
YELLOW = _schema(
    ("RideId", LONG, PRIMARY_KEY_COMMENT),
    ("VendorId", INT),
    ("PickupTime", TIMESTAMP),
    ("DropTime", TIMESTAMP),
    ("PickupLocationId", INT),
    ("DropLocationId", INT),
    ("CabNumber", STRING),
    ("DriverLicenseNumber", STRING),
    ("PassengerCount", INT),
    ("TripDistance", DOUBLE),
    ("RatecodeId", INT),
    ("PaymentType", INT),
    ("TotalAmount", DOUBLE),
    ("FareAmount", DOUBLE),
    ("Extra", DOUBLE),
    ("MtaTax", DOUBLE),
    ("TipAmount", DOUBLE),
    ("TollsAmount", DOUBLE),
    ("ImprovementSurcharge", DOUBLE),
)

YELLOW_BRONZE = T.StructType(
    YELLOW.fields + [T.StructField("FileName", STRING, True), T.StructField("CreatedOn", TIMESTAMP, True)]
)

YELLOW_SILVER = _schema(
    ("RideId", LONG, PRIMARY_KEY_COMMENT),
    ("VendorId", INT),
    ("PickupTime", TIMESTAMP),
    ("DropTime", TIMESTAMP),
    ("PickupLocationId", INT),
    ("DropLocationId", INT),
    ("TripDistance", DOUBLE),
    ("TotalAmount", DOUBLE),
    ("PickupYear", INT),
    ("PickupMonth", INT),
    ("PickupDay", INT),
    ("CreatedOn", TIMESTAMP),
)

ZONES = _schema(
    ("LocationID", INT),
    ("Borough", STRING),
    ("Zone", STRING),
    ("service_zone", STRING),
)

PAYMENT_TYPES = _schema(
    ("PaymentTypeID", LONG),
    ("PaymentType", STRING),
)
