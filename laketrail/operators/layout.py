"""Tables whose files each cover a narrow range of two columns.

Rows are put in order along a curve that visits neighbouring cells of a grid one
after the other, and files are cut along it.  The grid's lines are quantiles, so a
few far-off values don't stretch it, and a frequent value still spreads over
several files by the other column.  The range of both columns in each file is kept
beside the files; a read opens only those that can hold what it looks for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Cells on each side of the grid, a power of two.
SIDE = 64
RANGES = "_ranges"


def _curve(side: int) -> list[int]:
    """The place on a Hilbert curve of each cell (x, y), at ``x * side + y``."""

    def place(x: int, y: int) -> int:
        at, half = 0, side // 2
        while half:
            right, up = bool(x & half), bool(y & half)
            at += half * half * ((3 * right) ^ up)
            if not up:
                if right:
                    x, y = side - 1 - x, side - 1 - y
                x, y = y, x
            half //= 2
        return at

    return [place(x, y) for x in range(side) for y in range(side)]


def _cell(value: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by halving."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < F.lit(bounds[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(bounds))


def clustered(rows: DataFrame, x: str, y: str, files: int) -> DataFrame:
    """``rows`` dealt to ``files`` tasks, each with a narrow range of both the
    numeric columns ``x`` and ``y``; nulls come first."""
    quantiles = [F.percentile_approx(F.col(c).cast("double"), [k / SIDE for k in range(1, SIDE)], 10_000) for c in (x, y)]
    bounds = rows.agg(*quantiles).first()
    cells = [F.when(F.col(c).isNull(), 0).otherwise(_cell(F.col(c).cast("double"), b or [])) for c, b in zip((x, y), bounds, strict=True)]
    place = F.element_at(F.lit(_curve(SIDE)), cells[0] * SIDE + cells[1] + 1)
    return rows.withColumn("_place", place).repartitionByRange(files, "_place", x, y).sortWithinPartitions(x, y).drop("_place")


def record_ranges(spark: SparkSession, folder: str, columns: list[str]) -> None:
    """Store the least and greatest value of ``columns`` in each file of the
    table in ``folder``, for ``files_for``."""
    rows = spark.read.parquet(folder)
    ends = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("most", F.max))]
    rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(*ends).write.mode("overwrite").parquet(f"{folder}/{RANGES}")


def files_for(spark: SparkSession, folder: str, **ranges: tuple) -> DataFrame:
    """All files of a table, and whether each ``may_hold`` rows with the columns
    named in ``ranges`` between the two values given, ends included."""
    near = [(F.col(f"least_{c}") <= F.lit(high)) & (F.col(f"most_{c}") >= F.lit(low)) for c, (low, high) in ranges.items()]
    may_hold = reduce(lambda a, b: a & b, near, F.lit(True))
    return spark.read.parquet(f"{folder}/{RANGES}").select("file", F.coalesce(may_hold, F.lit(False)).alias("may_hold"))


def read_range(spark: SparkSession, folder: str, **ranges: tuple) -> DataFrame:
    """The rows with the columns named in ``ranges`` between the two values
    given, ends included, from the files that can hold any."""
    files = [r["file"] for r in files_for(spark, folder, **ranges).where("may_hold").collect()]
    schema = spark.read.parquet(folder).schema
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return reduce(lambda df, c: df.where(F.col(c).between(*map(F.lit, ranges[c]))), ranges, rows)
