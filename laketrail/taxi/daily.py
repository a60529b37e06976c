"""Activity of any period, answered from one stored summary per day and location.

A summary holds what can be added up over days: the number of rides, a sketch of
the cabs seen, and how often each amount was paid.  Money has few different values,
so the amounts of a busy place take far less room than its trips, and quantiles
from them are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketrail.functions import normalized_code

# Bits of the cab sketches' index: a relative error of about 0.8 %.
SKETCH_BITS = 14
DAY = "trip_date"


def add_days(silver: DataFrame, folder: str) -> None:
    """Store the summaries of all dates in ``silver``, which needs ``CabNumber``.
    Dates that are stored already are replaced, and others left alone."""
    trips = silver.withColumn(DAY, F.to_date("PickupTime")).withColumn("cab", normalized_code("CabNumber"))
    keys = [DAY, "PickupLocationId"]
    cabs = trips.groupBy(*keys).agg(F.count("*").alias("rides"), F.hll_sketch_agg("cab", SKETCH_BITS).alias("cabs"))
    amounts = trips.groupBy(*keys, "TotalAmount").agg(F.count("*").alias("rides"))
    for name, summary in (("cabs", cabs), ("amounts", amounts)):
        days = summary.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        days.partitionBy(DAY).parquet(f"{folder}/{name}")


def rolling_activity(spark: SparkSession, folder: str, zones: DataFrame, days: int = 7) -> DataFrame:
    """Per borough and date with trips: ``rides``, distinct ``cabs`` (estimated)
    and the median and 90th percentile of the amounts, ``p50`` and ``p90``, over
    that date and the ``days`` - 1 before it."""
    boroughs = zones.select(F.col("LocationID").alias("PickupLocationId"), "Borough")
    cabs, amounts = (spark.read.parquet(f"{folder}/{name}").withColumn(DAY, F.col(DAY).cast("date")).join(boroughs, "PickupLocationId") for name in ("cabs", "amounts"))
    active = cabs.select("Borough", DAY).distinct()

    def periods(summary: DataFrame) -> DataFrame:
        """Each summary once for every period that its day belongs to."""
        ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.date_add(DAY, k)))
        return summary.withColumn("end", ends).drop(DAY).withColumnRenamed("end", DAY).join(active, ["Borough", DAY], "left_semi")

    per_day = cabs.groupBy("Borough", DAY).agg(F.sum("rides").alias("rides"), F.hll_union_agg("cabs").alias("cabs"))
    counted = periods(per_day).groupBy("Borough", DAY).agg(F.sum("rides").alias("rides"), F.hll_sketch_estimate(F.hll_union_agg("cabs")).alias("cabs"))
    paid = periods(amounts.groupBy("Borough", DAY, "TotalAmount").agg(F.sum("rides").alias("n"))).groupBy("Borough", DAY, "TotalAmount").agg(F.sum("n").alias("n"))
    # At most as many rows as there are different amounts meet in a period.
    upto = F.sum("n").over(Window.partitionBy("Borough", DAY).orderBy("TotalAmount"))
    ranked = paid.withColumn("upto", upto).join(counted, ["Borough", DAY])
    marks = [F.min(F.when(F.col("upto") >= share * F.col("rides"), F.col("TotalAmount"))).alias(name) for name, share in (("p50", 0.5), ("p90", 0.9))]
    return ranked.groupBy("Borough", DAY, "rides", "cabs").agg(*marks)
