"""Exact search for the highest inner products, block by block.

The rows of a part are put in ranges of like vectors.  For each range the
largest and smallest value of every dimension is kept; their products with a
query's components add up to a bound on the range's scores.  A query visits its
ranges from the highest bound down, scores all vectors of a visited range, and
stops once no bound left reaches its last place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.llm.vector_search import best, exact_type, integer_vectors, matrix, ranked, search

# Vectors of a range, ranges visited at once at most, and queries at a time.
RANGE = 128
VISITS = 32
QUERIES = 256

FOUND = "query_id long, vec_id long, score long"


def _like_order(vectors: np.ndarray) -> np.ndarray:
    """An order that puts vectors side by side that lie on the same sides of
    the directions in which all of them vary most."""
    centred = vectors - vectors.mean(axis=0, dtype=np.float64)
    directions = np.linalg.eigh(centred.T @ centred)[1][:, -10:]
    return np.lexsort((centred @ directions > 0).T)


def _load(table: pa.Table) -> tuple:
    vectors = matrix(table)
    order = _like_order(vectors)
    vectors, ids = vectors[order], table["vec_id"].to_numpy()[order]
    starts = np.arange(0, len(ids), RANGE)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    return vectors, ids, highest, lowest


def _find(loaded: tuple, queries: pa.Table, count: int) -> pa.RecordBatch:
    """The ``count`` best rows of one part for each query."""
    vectors, ids, highest, lowest = loaded
    asked, asking = matrix(queries), queries["vec_id"].to_numpy()
    kind = exact_type(vectors.shape[1], float(np.abs(vectors).max(initial=0)), float(np.abs(asked).max(initial=0)))
    vectors, highest, lowest, asked = (x.astype(kind) for x in (vectors, highest, lowest, asked))
    found = []
    for start in range(0, len(asked), QUERIES):
        some, names = asked[start : start + QUERIES], asking[start : start + QUERIES]
        bounds = np.maximum(some, 0) @ highest.T + np.minimum(some, 0) @ lowest.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        kept = [(np.zeros(0, dtype=kind), np.zeros(0, dtype=np.int64)) for _ in some]
        open_, at, step = np.arange(len(some)), 0, 1
        while len(open_) and at < order.shape[1]:
            visits = order[open_, at : at + step]
            for q, scores, places in _visit(vectors, some[open_], visits):
                q = open_[q]
                other = ids[places] != names[q]
                scores, rows = np.r_[kept[q][0], scores[other]], np.r_[kept[q][1], ids[places[other]]]
                top = best(scores, rows, count)
                kept[q] = scores[top], rows[top]
            at, step = at + step, min(2 * step, VISITS)
            if at < order.shape[1]:
                open_ = np.array([q for q in open_ if len(kept[q][0]) < count or bounds[q, order[q, at]] >= kept[q][0][-1]], dtype=np.int64)
        found += [(np.full(len(rows), name), rows, scores) for name, (scores, rows) in zip(names, kept, strict=True)]
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "vec_id", "score"])


def _visit(vectors: np.ndarray, queries: np.ndarray, visits: np.ndarray):
    """Each query's scores in the ranges it visits, and the rows they belong to.
    Queries that visit one range at the same time share a matrix product."""
    scores = np.empty((*visits.shape, RANGE), dtype=vectors.dtype)
    flat = np.argsort(visits, axis=None, kind="stable")
    ranges, cuts = np.unique(visits.ravel()[flat], return_index=True)
    for block, places in zip(ranges, np.split(flat, cuts[1:]), strict=True):
        q, v = np.divmod(places, visits.shape[1])
        rows = vectors[block * RANGE : (block + 1) * RANGE]
        scores[q, v, : len(rows)] = queries[q] @ rows.T
    places = visits[:, :, None] * RANGE + np.arange(RANGE)
    for q in range(len(queries)):
        real = places[q] < len(vectors)
        yield q, scores[q][real], places[q][real]


def highest_products(vectors: DataFrame, queries: Column, count: int = 20, scale: int = 64) -> DataFrame:
    """The ``count`` rows with the highest inner product for every query.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored
    whatever their names.  ``queries`` is a condition on ``vec_id`` that picks
    the rows to search for.  Components count as floor(``scale`` * x).  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; smaller ids win
    ties, a query never finds itself, and one with fewer than ``count`` other
    rows gets all of them.

    Rows without an id, null or empty vectors and vectors with null or non-finite
    components take no part, only vectors of one length are compared, and a
    repeated ``vec_id`` counts once.  An empty table gives an empty result.
    """
    rows = integer_vectors(vectors, scale)
    found = search(rows, rows.where(queries), _load, lambda loaded, table: _find(loaded, table, count), FOUND)
    return ranked(found, ["query_id"], "score", "vec_id", count).select("query_id", "rank", "vec_id", "score")
