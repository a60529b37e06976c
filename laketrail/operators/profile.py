"""Column profiles and duplicate analysis, each as one aggregation pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_STATS = ("count", "mean", "stddev", "min", "max")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of numeric columns.

    Like ``describe`` but typed: one row per statistic (``summary``) and
    one double column per input column.  NULLs are ignored by every
    statistic; ``count`` counts non-NULL values.  One pass, partial
    aggregation on the map side, then a 5-row unpivot.
    """
    aggs = []
    for c in columns:
        col = F.col(c).cast("double")
        aggs += [
            F.count(col).cast("double").alias(f"{c}__count"),
            F.avg(col).alias(f"{c}__mean"),
            F.stddev_samp(col).alias(f"{c}__stddev"),
            F.min(col).alias(f"{c}__min"),
            F.max(col).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(stat).alias("summary"), *[F.col(f"{c}__{stat}").alias(c) for c in columns])
        for stat in PROFILE_STATS
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once, with their copy count and whether all
    copies are equal in every column (NULLs equal).

    Rows are compared by two hashes of all their values (96 bits together), so
    one aggregation over the key and four numbers is enough: whole rows are
    never shuffled, and a key holding a large share of the rows is merged on
    the map side.
    """
    values = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    hashed = df.select(key, F.xxhash64(*values).alias("_long"), F.hash(*values).alias("_short"))
    per_key = hashed.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        ((F.min("_long") == F.max("_long")) & (F.min("_short") == F.max("_short"))).alias("identical"),
    )
    return per_key.where(F.col("copies") > 1)
