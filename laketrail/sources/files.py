"""File-level views of a landing folder: inventory and per-file record counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.sources.csv import relative_name


def file_inventory(spark: SparkSession, root: str, relative: bool = True) -> DataFrame:
    """Landed files with their size in bytes and their number of lines.

    Sizes come from the file listing (the binary reader with its content
    column pruned, so no file body is loaded); line counts come from one
    text scan that counts newline-separated lines per file, empty lines
    included.  ``file_name`` is relative to ``root`` unless ``relative`` is
    False.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select(F.col("path"), F.col("length").alias("bytes"))
    )
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    per_file = text.select(F.col("_metadata.file_path").alias("path")).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines")
    )

    def name(c):
        return relative_name(F.col(c), root) if relative else F.col(c)

    sizes = listing.select(name("path").alias("file_name"), "bytes")
    counts = per_file.select(name("path").alias("file_name"), "lines")
    return sizes.join(counts, "file_name", "left").select(
        "file_name", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), F.col("bytes").cast("long")
    )


def records_per_file(records: DataFrame, file_col: str = "file_name",
                     null_counts: dict[str, str] | None = None) -> DataFrame:
    """Records per source file, plus, for each ``name: column`` of
    ``null_counts``, how many records have that column NULL."""
    aggs = [F.count(F.lit(1)).alias("records")]
    for name, column in (null_counts or {}).items():
        aggs.append(F.count_if(F.col(column).isNull()).alias(name))
    return records.groupBy(file_col).agg(*aggs)
