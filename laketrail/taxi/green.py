"""The green trip job: clean and enrich raw green trips into the trip fact
table (19 columns in, 15 out), plus the views of that job used by reports:
per-step row counts and the quarantine of rejected rows.

Steps, in this order: keep positive passenger counts and distances (NULL
fails), drop all-NULL rows, default a missing payment type to 5 and rate
code to 1, drop whole-row duplicates, keep the service period (pickup on
or after the start and drop-off before the end), then project, rename
and derive the date parts, the rounded duration and the trip type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketrail.functions import all_null, coded_label, date_parts, rounded_minutes, rule_holds
from laketrail.operators.clean import (
    distinct_rows,
    drop_all_null,
    fill_defaults,
    keep_period,
    keep_positive,
    period_condition,
    rename_columns,
)
from laketrail.taxi.schemas import GREEN, GREEN_COLUMNS

# The service month of the trip data.
SERVICE_START = "2025-01-01"
SERVICE_END = "2025-02-01"

# Defaults for missing codes: payment type 5 is "Unknown", rate code 1 is
# the standard rate.
GREEN_DEFAULTS = {"payment_type": 5, "RatecodeID": 1}

# Positions are encoded as file number * this bound + row index; no
# Parquet file holds that many rows.
ROWS_PER_FILE_BOUND = 1 << 40

# Rate code 6 marks a shared ride.
SHARED_RATE_CODE = 6

POSITIVE_COLUMNS = ["passenger_count", "trip_distance"]

RENAMES = {
    "passenger_count": "PassengerCount",
    "trip_distance": "TripDistance",
    "lpep_pickup_datetime": "PickupTime",
    "lpep_dropoff_datetime": "DropTime",
    "PULocationID": "PickupLocationId",
    "DOLocationID": "DropLocationId",
    "total_amount": "TotalAmount",
    "payment_type": "PaymentType",
}


def read_green(spark: SparkSession, path: str) -> DataFrame:
    """Raw green trips from Parquet, bound to the declared 19-column schema."""
    return spark.read.schema(GREEN).parquet(path)


def clean_green(raw: DataFrame, start: str = SERVICE_START, end: str = SERVICE_END) -> DataFrame:
    """Filter, fill, de-duplicate and restrict to the period; 19 columns kept."""
    df = keep_positive(raw, POSITIVE_COLUMNS)
    df = drop_all_null(df)
    df = fill_defaults(df, GREEN_DEFAULTS)
    df = distinct_rows(df)
    return keep_period(df, "lpep_pickup_datetime", "lpep_dropoff_datetime", start, end)


def enrich_green(cleaned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project the 10 kept columns, rename them and add the derived five.
    Columns in ``keep`` go before them unchanged."""
    df = cleaned.select(
        *keep,
        "VendorId",
        F.col("passenger_count").cast("int"),
        F.col("trip_distance"),
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "RatecodeID",
        "total_amount",
        "payment_type",
    )
    df = rename_columns(df, RENAMES)
    df = df.withColumns(date_parts("PickupTime", "Trip"))
    return df.withColumns(
        {
            "TripTimeInMinutes": rounded_minutes("PickupTime", "DropTime"),
            "TripType": coded_label("RatecodeID", SHARED_RATE_CODE, "SharedTrip", "SoloTrip"),
        }
    )


def green_trips(raw: DataFrame, start: str = SERVICE_START, end: str = SERVICE_END) -> DataFrame:
    """The full job as one plan: 19 raw columns in, 15 clean columns out."""
    return enrich_green(clean_green(raw, start, end))


def monthly_green_trips(raw: DataFrame) -> DataFrame:
    """Clean trips of many service months at once: ``raw`` has the month
    (yyyy-MM) in ``ServiceMonth``, and its rows are compared with each other
    and held to the period of that month only."""
    df = distinct_rows(fill_defaults(keep_positive(raw, POSITIVE_COLUMNS), GREEN_DEFAULTS))
    first = F.to_date(F.concat("ServiceMonth", F.lit("-01")))
    in_month = (F.col("lpep_pickup_datetime") >= first) & (F.col("lpep_dropoff_datetime") < F.add_months(first, 1))
    return enrich_green(df.where(in_month), keep=["ServiceMonth"])


def _filled(name: str) -> Column:
    default = GREEN_DEFAULTS.get(name)
    return F.coalesce(F.col(name), F.lit(default)) if default is not None else F.col(name)


def cleaning_row_counts(raw: DataFrame, start: str = SERVICE_START, end: str = SERVICE_END) -> DataFrame:
    """Row counts before cleaning and after each step, in step order.

    Computed in one pass instead of one job per step: rows that fail the
    filters are collapsed to a single group, the others are grouped by
    their filled values (the de-duplication), and a final aggregate adds
    up each stage.  Rows: raw, positive_values, drop_all_null,
    fill_defaults, deduplicate, period.
    """
    positive = rule_holds(F.col("passenger_count") > 0) & rule_holds(F.col("trip_distance") > 0)
    survives = positive & ~all_null(GREEN_COLUMNS)
    in_period = rule_holds(period_condition("lpep_pickup_datetime", "lpep_dropoff_datetime", start, end))
    keyed = raw.select(
        positive.alias("_positive"),
        survives.alias("_survives"),
        *[F.when(survives, _filled(c)).alias(c) for c in GREEN_COLUMNS],
    )
    groups = keyed.groupBy("_positive", "_survives", *GREEN_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    groups = groups.withColumn("_in_period", F.col("_survives") & in_period)
    totals = groups.agg(
        F.sum("_n").alias("raw"),
        F.sum(F.when(F.col("_positive"), F.col("_n"))).alias("positive_values"),
        F.sum(F.when(F.col("_survives"), F.col("_n"))).alias("drop_all_null"),
        F.count_if(F.col("_survives")).alias("deduplicate"),
        F.count_if(F.col("_in_period")).alias("period"),
    )
    steps = ["raw", "positive_values", "drop_all_null", "fill_defaults", "deduplicate", "period"]
    source = {"fill_defaults": "drop_all_null"}
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("step_no"),
            F.lit(step).alias("step"),
            F.coalesce(F.col(source.get(step, step)), F.lit(0)).cast("long").alias("rows_after"),
        )
        for i, step in enumerate(steps)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def quarantine_green(
    spark: SparkSession, path: str, start: str = SERVICE_START, end: str = SERVICE_END
) -> DataFrame:
    """Rows the job rejects, each once, with the first step that removed it.

    Reasons in step order: 'passenger_count', 'trip_distance', 'all_null',
    'duplicate' (an extra copy after filling; the copy that comes first
    in the input files is kept), 'period'.  Columns are the original 19
    (before filling) after ``reason``.  Quarantined rows plus the job's
    output rows add up to the input rows.

    "First" is the position (file path, row index).  Files are numbered
    once (one row per input file, so a small broadcast list) and the
    position becomes one long, so the first copy of each group is a
    hash aggregate's minimum, merged map-side; a group holding a large
    share of the rows never lands in one task.  Rows are then matched back
    on that unique position, which has no hot keys.
    """
    raw = spark.read.schema(GREEN).parquet(path).select(
        *GREEN_COLUMNS,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    )
    files = raw.select("_file").distinct()
    numbered = files.select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).alias("_file_no"))
    located = raw.join(numbered, "_file").withColumn(
        "_at", F.col("_file_no") * F.lit(ROWS_PER_FILE_BOUND) + F.col("_pos")
    )
    early = (
        F.when(~rule_holds(F.col("passenger_count") > 0), F.lit("passenger_count"))
        .when(~rule_holds(F.col("trip_distance") > 0), F.lit("trip_distance"))
        .when(all_null(GREEN_COLUMNS), F.lit("all_null"))
    )
    tagged = located.withColumn("reason", early)
    rejected_early = tagged.where(F.col("reason").isNotNull())
    passing = tagged.where(F.col("reason").isNull()).withColumns(
        {f"_f_{c}": _filled(c) for c in GREEN_DEFAULTS}
    )
    group_cols = [f"_f_{c}" if c in GREEN_DEFAULTS else c for c in GREEN_COLUMNS]
    first_copy = passing.groupBy(*group_cols).agg(F.min("_at").alias("_at")).select("_at", F.lit(True).alias("_first"))
    in_period = rule_holds(period_condition("lpep_pickup_datetime", "lpep_dropoff_datetime", start, end))
    later = passing.join(first_copy, "_at", "left").select(
        F.when(F.col("_first").isNull(), F.lit("duplicate")).when(~in_period, F.lit("period")).alias("reason"),
        *GREEN_COLUMNS,
    )
    rejected_later = later.where(F.col("reason").isNotNull())
    return rejected_early.select("reason", *GREEN_COLUMNS).unionByName(rejected_later)
