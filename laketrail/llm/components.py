"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.llm.storage import written


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the labels of nodes linked by ``a[i] - b[i]``; the smallest stays.

    ``labels[i]`` is a node of the same set as node ``i``, and its own label.
    """
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link.

    ``links`` holds two long columns ``a`` and ``b``; direction, repeats and
    links of a node to itself don't matter.  Returns ``node`` and
    ``component``.

    Each round points every node's larger neighbours, then its smaller ones,
    to the smallest node around it.  Paths shrink to stars in a number of
    rounds that grows with the logarithm of their length.  A minimum per node
    is combined before the shuffle, so no node's neighbours meet in one task,
    and the join back can split a node with many neighbours.
    """
    edges = written(links.select("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = written(larger.where("a <> b").distinct(), "large-stars")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        smaller = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
        edges = written(smaller.where("a <> b").distinct(), "small-stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
