"""Hard negatives: rows of another label that score almost as high as a positive.

Vectors are held by dimension.  For each anchor the dimensions are read from its
largest component down.  After every few, the least and the most that those not
yet read can add bound each row's score, and rows that can't reach a place leave
the candidates.  What is left at the end has exact scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.llm.storage import written
from laketrail.llm.vector_search import best, exact_type, integer_vectors, matrix, ranked, search

# Dimensions read between two looks at the candidates.
STEP = 8

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = f"{POSITIVES}, negative_id long, negative_score long"
ANY = [(-(2**62), 2**62)]


def _load(table: pa.Table) -> tuple:
    columns = np.ascontiguousarray(matrix(table).T)
    return columns, columns.min(axis=1), columns.max(axis=1), table["vec_id"].to_numpy(), table["label"].to_numpy()


def _scan(anchor: np.ndarray, loaded: tuple, rows: np.ndarray, windows: list[tuple[int, int]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the ``count`` best of ``rows`` in each window of scores."""
    columns, lowest, highest, ids, _ = loaded
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * lowest, anchor * highest], axis=0)[:, order]
    left = ends.sum(axis=1)
    scores = np.zeros(len(rows), dtype=anchor.dtype)
    for start in range(0, len(order), STEP):
        read = order[start : start + STEP]
        scores += anchor[read] @ (columns[read] if len(rows) == len(ids) else columns[np.ix_(read, rows)])
        left = left - ends[:, start : start + STEP].sum(axis=1)
        least, most = scores + left[0], scores + left[1]
        stay = np.zeros(len(rows), dtype=bool)
        for bottom, top in windows:
            inside = least[(least >= bottom) & (most <= top)]
            if len(inside) >= count:
                bottom = np.partition(inside, -count)[-count]
            stay |= (most >= bottom) & (least <= top)
        rows, scores = rows[stay], scores[stay]
    found = []
    for bottom, top in windows:
        inside = np.flatnonzero((scores >= bottom) & (scores <= top))
        places = inside[best(scores[inside], ids[rows[inside]], count)]
        found.append((ids[rows[places]], scores[places].astype(np.int64)))
    return found


def _exact(loaded: tuple, anchors: pa.Table) -> tuple[tuple, np.ndarray]:
    """Rows and anchors in a type whose sums have no rounding."""
    columns, lowest, highest, *rest = loaded
    given = matrix(anchors)
    kind = exact_type(len(columns), float(np.abs(columns).max(initial=0)), float(np.abs(given).max(initial=0)))
    return (columns.astype(kind), lowest.astype(kind), highest.astype(kind), *rest), given.astype(kind)


def _positives(loaded: tuple, anchors: pa.Table, count: int) -> pa.RecordBatch:
    """The best rows of each anchor's own label in one part."""
    loaded, given = _exact(loaded, anchors)
    ids, labels = loaded[3:]
    found = [np.zeros((3, 0), dtype=np.int64)]
    for name, label, anchor in zip(anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), given, strict=True):
        [(rows, scores)] = _scan(anchor, loaded, np.flatnonzero((labels == label) & (ids != name)), ANY, count)
        found.append(np.stack([np.full(len(rows), name), rows, scores]))
    return pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), ["anchor_id", "positive_id", "positive_score"])


def _negatives(loaded: tuple, anchors: pa.Table, count: int, percent: tuple[int, int]) -> pa.RecordBatch:
    """The best rows of other labels in each positive's window, in one part."""
    loaded, given = _exact(loaded, anchors)
    labels = loaded[4]
    found = [np.zeros((5, 0), dtype=np.int64)]
    for name, label, positives, anchor in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_numpy(), anchors["positives"].to_pylist(), given, strict=True):
        windows = [(-(-percent[0] * p["positive_score"] // 100), percent[1] * p["positive_score"] // 100) for p in positives]
        for p, (rows, scores) in zip(positives, _scan(anchor, loaded, np.flatnonzero(labels != label), windows, count), strict=True):
            same = [np.full(len(rows), x) for x in (name, p["positive_id"], p["positive_score"])]
            found.append(np.stack([*same, rows, scores]))
    return pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), NEGATIVES.replace(" long", "").split(", "))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives for every anchor and each of its closest positives.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored whatever their names.  ``anchors`` is a condition on ``vec_id``.
    Components count as floor(``scale`` * x), and a row's score is its inner
    product with the anchor; smaller ids win ties.  An anchor's positives are
    its best other rows of the same label.  A negative has another label and a
    score between the two ``percent`` of the positive's score, ends included.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  A positive below zero has no
    negatives, since its window is empty.  Rows without an id or label, null
    or empty vectors and vectors with null or non-finite components take no part, only
    vectors of one length are compared, and a repeated ``vec_id`` counts once.
    An empty table gives an empty result.
    """
    rows = integer_vectors(vectors.where("label IS NOT NULL").withColumn("label", F.col("label").cast("long")), scale, "label")
    asking = rows.where(anchors)
    close = search(rows, asking, _load, lambda loaded, table: _positives(loaded, table, positives), POSITIVES)
    chosen = ranked(close, ["anchor_id"], "positive_score", "positive_id", positives)
    listed = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = written(asking.join(listed, "vec_id"), "anchors")
    found = search(rows, paired, _load, lambda loaded, table: _negatives(loaded, table, negatives, percent), NEGATIVES)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(*columns)
