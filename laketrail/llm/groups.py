"""Comparing rows within groups of any size, spread over tasks.

A group with more rows than a task should hold is split into parts, and every
two of its parts meet in a task of their own.  Small groups share tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEETING = ["first", "second"]


def deal_groups(rows: DataFrame, keys: list[str], part_by: str, limit: int, few_groups: bool = False) -> DataFrame:
    """``rows`` dealt to the tasks in which they meet, sorted by group.

    Adds ``first`` and ``second``, the two parts that meet, and ``side``: 0 if
    the row meets its own part, else 1 or 2 for the part it belongs to.  Rows
    that are alone in their group are left out.  ``part_by`` is the column
    whose hash chooses a row's part.  Set ``few_groups`` only where the number
    of groups is bounded: their sizes are then broadcast.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys, F.ceil(F.col("n") / limit).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64(part_by), F.col("parts")).cast("int")

    def meeting(other):
        side = F.when(other == part, 0).when(part < other, 1).otherwise(2)
        return F.struct(F.least(part, other).alias("first"), F.greatest(part, other).alias("second"), side.alias("side"))

    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), meeting)
    sized = rows.join(F.broadcast(sizes) if few_groups else sizes, keys)
    dealt = sized.select(*rows.columns, F.explode(meets).alias("meeting")).select(*rows.columns, "meeting.*")
    return dealt.repartition(*keys, *MEETING).sortWithinPartitions(*keys, *MEETING)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 200_000) -> Iterator[pa.Table]:
    """Tables of whole groups with about ``rows`` rows, from sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        if held and sum(map(len, held)) + len(batch) > rows:
            last = [held[-1][c][-1].as_py() for c in (*keys, *MEETING)]
            new = np.flatnonzero(np.any([batch[c].to_numpy() != v for c, v in zip((*keys, *MEETING), last, strict=True)], axis=0))
            if len(new):
                yield pa.Table.from_batches([*held, batch.slice(0, int(new[0]))])
                held, batch = [], batch.slice(int(new[0]))
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def group_numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    """A number for each row's group and meeting; rows are sorted by them."""
    columns = [table[c].to_numpy() for c in (*keys, *MEETING)]
    return np.cumsum(np.r_[False, np.any([c[1:] != c[:-1] for c in columns], axis=0)]) if len(table) else np.zeros(0, dtype=np.int64)
