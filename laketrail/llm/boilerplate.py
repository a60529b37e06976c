"""Removal of lines that many sites share.

How many sites a line is on is estimated by a HyperLogLog sketch per line,
built within each partition and merged by aggregation, so that a line on a
million pages costs no more than a line on ten.  Only lines whose estimate is
close to the threshold have their sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.llm.storage import written

# Registers of a sketch (2^10) and the relative distance from the threshold
# within which sites are counted: over six standard errors of the estimate.
SKETCH_BITS = 10
NEAR = 0.2


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.explode(F.split("text", "\n")).alias("line")).where(F.trim("line") != "").select("doc_id", "source", _line_hash(F.col("line")).alias("line"))


def line_spread(docs: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` sites: ``line`` (hash) and ``sites``.

    ``sites`` is an estimate except close to the threshold.
    """
    lines = _lines(docs).select("line", "source")
    sketches = lines.groupBy("line").agg(F.count("source").alias("n"), F.hll_sketch_agg("source", F.lit(SKETCH_BITS)).alias("sketch"))
    # A line in fewer rows than that can't be on so many sites.
    repeated = sketches.where(F.col("n") >= min_sites).select("line", F.hll_sketch_estimate("sketch").alias("sites"))
    estimates = written(repeated.where(F.col("sites") >= min_sites * (1 - NEAR)), "line-estimates")
    near = estimates.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = lines.distinct().join(near, "line", "left_semi").groupBy("line").agg(F.count("source").alias("sites"))
    return exact.where(F.col("sites") >= min_sites).union(estimates.where(F.col("sites") > min_sites * (1 + NEAR)))


def without_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Documents without the lines that are on at least ``min_sites`` sites.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the site); other
    columns are ignored whatever their names.  Lines are equal when they are
    once blanks around them are deleted; empty lines always stay.  Returns one
    row per input row, repeated ones included: ``doc_id``, ``text`` with its
    other lines, ``n_lines`` and ``n_removed``.  A null text stays null, with no
    lines; rows without a ``source`` count for no site but are cleaned too.
    """
    docs = docs.select("doc_id", "text", "source")
    common = written(line_spread(docs, min_sites), "common-lines")
    found = _lines(docs).join(common, "line").groupBy("doc_id").agg(F.collect_set("line").alias("common")).withColumnRenamed("doc_id", "found_in")
    lines = F.split("text", "\n")
    stay = F.filter(lines, lambda line: ~F.array_contains("common", _line_hash(line)) | (F.trim(line) == ""))
    cleaned = docs.join(found, docs["doc_id"].eqNullSafe(found["found_in"]), "left").withColumn("stay", F.when(F.col("common").isNull(), lines).otherwise(stay))
    count = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines))
    return cleaned.select(
        "doc_id",
        F.array_join("stay", "\n").alias("text"),
        count.cast("long").alias("n_lines"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines) - F.size("stay")).cast("long").alias("n_removed"),
    )
