"""Intervals that overlap others of their group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlapping(rows: DataFrame, key: str, group: str, start: str, end: str) -> DataFrame:
    """Rows whose time from ``start`` to ``end`` overlaps that of others of
    their ``group``, with the number of these ``overlaps``.

    Two intervals overlap if each begins before the other ends.  ``key`` is
    unique.  Rows without a group, and those whose end isn't after their start,
    are left out.

    The others that an interval overlaps are those that begin before it ends,
    less those that end by the time it begins.  Both numbers come from running
    counts of beginnings and ends.  The counts run within an hour of a group,
    and each hour starts from the totals of the hours before, so neither a
    group with very many rows nor a pair of rows has to meet in one task.
    """
    timed = rows.where(F.col(group).isNotNull() & (F.col(end) > F.col(start))).select(key, group, start, end)
    begins = F.struct(F.col(start).alias("at"), F.lit(1).alias("begins"))
    ends = F.struct(F.col(end).alias("at"), F.lit(0).alias("begins"))
    moments = timed.select("*", F.explode(F.array(begins, ends)).alias("moment")).select(*timed.columns, "moment.*")
    moments = moments.withColumn("hour", F.date_trunc("hour", "at"))

    hours = moments.groupBy(group, "hour").agg(F.sum("begins").alias("begun"), F.sum(1 - F.col("begins")).alias("ended"))
    before = Window.partitionBy(group).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    totals = hours.select(group, "hour", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("begun", "ended")))

    # Of equal times, ends come first: they don't overlap what begins then.
    running = Window.partitionBy(group, "hour").orderBy("at", "begins")
    counted = moments.select("*", F.sum("begins").over(running).alias("b"), F.sum(1 - F.col("begins")).over(running).alias("e"))
    part = F.when(F.col("begins") == 1, -F.col("e") - F.col("ended")).otherwise(F.col("b") + F.col("begun"))
    found = counted.join(totals, [group, "hour"]).groupBy(*timed.columns).agg((F.sum(part) - 1).alias("overlaps"))
    return found.where("overlaps > 0")
