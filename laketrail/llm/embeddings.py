"""Near-duplicate vectors by random-hyperplane hashing.

The signs of a vector's products with random hyperplanes make a signature;
vectors at a small angle often share it.  Several tables with hyperplanes of
their own make it likely that a close pair shares one somewhere.  Within a
bucket all pairs are compared exactly, by matrix products.  A pair is counted
in the first table in which it meets, so nothing has to be gathered to count
each link once.  Equal vectors are compared as one, with their number.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.llm.components import connected_components, join_labels
from laketrail.llm.groups import deal_groups, group_numbers, whole_groups
from laketrail.llm.storage import written

# Rows of one bucket in one task, and rows of a block of products.
BUCKET_ROWS = 8_000
BLOCK = 1_024

# Tables and buckets whose sizes may be broadcast together.
FEW_BUCKETS = 1 << 20

MARKED = "vec_id long, same binary, vector {vector}"
SIGNED = "node long, weight long, size int, signs array<int>, vector {vector}"
FOUND = "a long, b long, links long"


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors with a digest of their direction; null for those that link with nothing."""
    for batch in batches:
        digests = []
        for x in batch["vector"]:
            v = np.array(x.as_py() or [], dtype=np.float64)
            top = np.abs(v).max(initial=0.0)
            if np.isfinite(top) and top > 0:
                v = v / top
                digests.append(hashlib.blake2b((v / np.sqrt(v @ v)).tobytes(), digest_size=16).digest())
            else:
                digests.append(None)
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(digests, pa.binary()), batch["vector"]], ["vec_id", "same", "vector"])


@lru_cache(maxsize=4)
def _planes(size: int, tables: int, bits: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, tables * bits))


def _sign(batches: Iterator[pa.RecordBatch], tables: int, bits: int, seed: int) -> Iterator[pa.RecordBatch]:
    """The signature of each vector in each table."""
    worth = 1 << np.arange(bits)
    for batch in batches:
        sizes = np.fromiter(map(len, batch["vector"]), dtype=np.int32, count=len(batch))
        signs = np.zeros((len(batch), tables), dtype=np.int32)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            vectors = _units(batch["vector"].take(pa.array(rows)), int(size))
            signs[rows] = ((vectors @ _planes(int(size), tables, bits, seed) > 0).reshape(len(rows), tables, bits) * worth).sum(axis=2)
        listed = pa.ListArray.from_arrays(pa.array(np.arange(0, signs.size + 1, tables, dtype=np.int32)), pa.array(signs.ravel()))
        yield pa.RecordBatch.from_arrays([batch["node"], batch["weight"], pa.array(sizes), listed, batch["vector"]], ["node", "weight", "size", "signs", "vector"])


def _units(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length, scaled to length one in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _bucket_links(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """From each bucket: linked nodes, joined as far as needed to connect them
    (``a``, ``b``), and how many vectors each node links to (``a``, ``links``)."""
    keys = ["t", "bucket"]
    for table in whole_groups(batches, keys, rows=50_000):
        node, weight, side, t, sizes = (table[c].to_numpy() for c in ("node", "weight", "side", "t", "size"))
        signs = table["signs"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        given = table["vector"].combine_chunks()
        group = group_numbers(table, keys)
        cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(group)]
        links, labels = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
        for start, end in zip(cuts, cuts[1:], strict=False):
            for size in np.unique(sizes[start:end]):
                rows = start + np.flatnonzero(sizes[start:end] == size)
                vectors = _units(given.take(pa.array(rows)), int(size))
                for a in range(0, len(rows), BLOCK):
                    for b in range(a, len(rows), BLOCK):
                        x, y = np.nonzero(vectors[a : a + BLOCK] @ vectors[b : b + BLOCK].T >= cosine)
                        x, y = rows[x + a], rows[y + b]
                        fits = (x < y) & ((side[x] == 0) | (side[x] != side[y]))
                        x, y = x[fits], y[fits]
                        new = (signs[x, : t[start]] != signs[y, : t[start]]).all(axis=1)
                        x, y = x[new], y[new]
                        links += np.bincount(x, weights=weight[y], minlength=len(node)).astype(np.int64)
                        links += np.bincount(y, weights=weight[x], minlength=len(node)).astype(np.int64)
                        labels = join_labels(labels, x, y)
        joined, linked = np.flatnonzero(labels != np.arange(len(node))), np.flatnonzero(links)
        a = np.r_[node[joined], node[linked]]
        b = pa.concat_arrays([pa.array(node[labels[joined]]), pa.nulls(len(linked), pa.int64())])
        n = pa.concat_arrays([pa.nulls(len(joined), pa.int64()), pa.array(links[linked])])
        yield pa.RecordBatch.from_arrays([pa.array(a), b, n], ["a", "b", "links"])


def signature_sizes(count: int, cosine: float, recall: float) -> tuple[int, int]:
    """Tables and bits of signatures for ``count`` vectors.

    Twice the vectors get one more bit, so that buckets don't grow, and as many
    tables as it takes to find a pair at ``cosine`` with probability ``recall``.
    """
    bits = min(max(10, count.bit_length() - 6), 30)
    shared = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - shared)), bits


def near_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.9965, seed: int = 7) -> DataFrame:
    """Links and classes of vectors whose cosine is at least ``cosine``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored
    whatever their names.  Returns one row per input row: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest ``vec_id`` reachable) and ``kept``.  Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, and
    neither do rows without a ``vec_id`` (kept, with a null class).  Vectors of
    different lengths are never compared.  Repeated rows count one by one.

    No pair below ``cosine`` is linked.  A pair at the threshold is found with
    probability ``recall``, a closer one more surely.
    """
    # Vectors travel as they are stored: single precision takes half the room.
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("vector"))
    given = given.withColumn("vector", F.when(F.exists("vector", F.isnull), None).otherwise(F.col("vector")))
    marked = written(given.mapInArrow(_mark, MARKED.format(vector=kind)), "marked-vectors")
    usable = marked.where("same IS NOT NULL AND vec_id IS NOT NULL")
    groups = written(usable.groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")), "distinct-vectors")
    one_each = usable.join(groups, (usable["same"] == groups["same"]) & (F.col("vec_id") == F.col("node"))).select("node", "weight", "vector").dropDuplicates(["node"])
    tables, bits = signature_sizes(groups.count(), cosine, recall)
    signed = written(one_each.mapInArrow(lambda b: _sign(b, tables, bits, seed), SIGNED.format(vector=kind)), "signatures")
    rows = signed.select("node", "weight", "size", "signs", "vector", F.posexplode("signs").alias("t", "bucket"))
    dealt = deal_groups(rows, ["t", "bucket"], "node", BUCKET_ROWS, few_groups=tables << bits <= FEW_BUCKETS)
    found = written(dealt.mapInArrow(lambda b: _bucket_links(b, cosine), FOUND), "vector-links")
    classes = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    degrees = found.where("links IS NOT NULL").groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    of_group = groups.join(degrees, "node", "left").join(classes, "node", "left").select(
        "same", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    alone = marked.where("same IS NULL OR vec_id IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = usable.join(of_group, "same").select("vec_id", "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
