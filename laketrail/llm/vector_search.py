"""A set of queries against every row of a table of integer vectors.

The rows are dealt into parts that a task can hold.  Each part's task reads its
rows first and then lets the queries pass, so memory is bounded by the part
whatever the number of queries.  Queries travel to every part; when there are
very many, they are dealt into slices, each with a copy of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laketrail.llm.storage import written
from laketrail.session import parallelism

# Numbers of one part's vectors, and queries of one slice.
PART_NUMBERS = 1 << 23
SLICE_QUERIES = 200_000

TASK = ["size", "part", "slice"]


def integer_vectors(vectors: DataFrame, scale: int, *carried: str) -> DataFrame:
    """``vectors`` with every component x as floor(``scale`` * x), written out.

    Returns ``vec_id``, the ``carried`` columns, ``size`` and ``vector``.  Rows
    without an id, and vectors that are null, empty or hold a null or non-finite
    component, are left out.  So are vectors with a scaled component of
    sqrt(2**62 / length) or more, as their products may not fit a long.  Of
    rows with one ``vec_id``, the one with the smallest values stays.
    """
    number = F.col("embedding").cast("array<double>")
    size = F.size("embedding")
    limit = F.sqrt(F.lit(2.0**62) / F.greatest(size, F.lit(1)))
    usable = (size > 0) & F.forall(number, lambda x: F.coalesce(F.abs(x) * scale < limit, F.lit(False)))
    whole = F.transform(number, lambda x: F.floor(x * scale).cast("int"))
    given = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(usable)
    one = given.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(*carried, size.alias("size"), whole.alias("vector"))).alias("row"))
    return written(one.select("vec_id", "row.*"), "integer-vectors")


def search(rows: DataFrame, queries: DataFrame, load: Callable, find: Callable, schema: str) -> DataFrame:
    """Let all ``queries`` pass by all ``rows``; both hold ``size``, ``vector``
    and what the functions need besides.

    ``load(table)`` prepares the rows of one part, and ``find(loaded, table)``
    returns a record batch of ``schema`` with what some queries find in them.
    Only vectors of one length meet.
    """
    numbers = rows.agg(F.sum("size")).first()[0] or 0
    parts = max(math.ceil(numbers / PART_NUMBERS), 2 * parallelism(rows.sparkSession))
    slices = max(math.ceil(queries.count() / SLICE_QUERIES), 1)

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    here = rows.withColumn("part", dealt(parts)).withColumn("slice", each(slices)).withColumn("asks", F.lit(False))
    passing = queries.withColumn("slice", dealt(slices)).withColumn("part", each(parts)).withColumn("asks", F.lit(True))
    both = here.unionByName(passing, allowMissingColumns=True)
    tasks = both.repartition(2 * parts * slices, *TASK).sortWithinPartitions(*TASK, "asks")
    return tasks.mapInArrow(lambda batches: _pass_by(batches, load, find), schema)


def _pass_by(batches: Iterator[pa.RecordBatch], load: Callable, find: Callable) -> Iterator[pa.RecordBatch]:
    task, held, loaded = None, [], None
    for batch in batches:
        keys = [batch[c].to_numpy(zero_copy_only=False) for c in (*TASK, "asks")]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if start == end:
                continue
            piece = batch.slice(start, end - start)
            if task != (now := tuple(k[start] for k in keys[:-1])):
                task, held, loaded = now, [], None
            if not keys[-1][start]:
                held.append(piece)
            elif held or loaded is not None:
                if loaded is None:
                    loaded, held = load(pa.Table.from_batches(held)), []
                yield find(loaded, pa.Table.from_batches([piece]))


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of ``table``, all of one length, in rows."""
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), table["size"][0].as_py())


def exact_type(size: int, *tops: float) -> type:
    """The fastest type in which inner products of ``size`` components, of at
    most the magnitudes ``tops`` on each side, have no rounding."""
    most = size * math.prod(tops)
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, best first; smaller ids win ties."""
    if len(scores) > count:
        last = np.partition(scores, -count)[-count]
        above, level = np.flatnonzero(scores > last), np.flatnonzero(scores == last)
        spare = count - len(above)
        if len(level) > spare:
            level = level[np.argpartition(ids[level], spare - 1)[:spare]]
        places = np.r_[above, level]
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))]


def ranked(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """The ``count`` best rows for each of ``keys``, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
