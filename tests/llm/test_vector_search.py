"""Vector searches against comparisons of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from laketrail.llm import vector_search
from laketrail.llm.hard_negatives import hard_negatives
from laketrail.llm.top_k import highest_products

SCHEMA = "vec_id long, embedding array<double>, label int, score string, rank string, size string, part string"


@pytest.fixture(scope="module")
def rows():
    """Made up for the tests: clustered, repeated, tied and unusable vectors."""
    draw = np.random.default_rng(6)
    centres = draw.standard_normal((9, 24)) / 4
    vectors = [(centres[k % 9] + draw.standard_normal(24) / 12).tolist() for k in range(900)]
    vectors += [vectors[0]] * 150 + [[0.0] * 24, [-x for x in vectors[0]], [0.5] * 3, [0.25] * 3, [1e5] * 24]
    odd = [None, [], [float("nan")] * 24, [float("inf")] * 24, [None] * 24, [1e300] * 24]
    labels = [None if k % 50 == 7 else k % 4 for k in range(len(vectors) + len(odd))]
    return [(k, v, labels[k], "a", "b", "c", "d") for k, v in enumerate([*vectors, *odd])] + [(None, vectors[0], 1, "a", "b", "c", "d")]


def whole(rows, scale):
    """Usable rows as whole numbers."""
    fine = [(r[0], r[2], r[1]) for r in rows if r[0] is not None and r[1] and None not in r[1] and all(abs(x) < 1e6 for x in r[1])]
    return [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in fine]


def scores(row, others):
    found = [(-sum(a * b for a, b in zip(row[2], o[2], strict=True)), o[0]) for o in others if o[0] != row[0] and len(o[2]) == len(row[2])]
    return sorted(found)


@pytest.mark.parametrize("numbers", [vector_search.PART_NUMBERS, 3_000])
def test_highest_products(monkeypatch, spark, rows, numbers):
    monkeypatch.setattr(vector_search, "PART_NUMBERS", numbers)
    monkeypatch.setattr(vector_search, "SLICE_QUERIES", 20)
    given = whole(rows, 64)
    expected = [(q[0], k + 1, i, -s) for q in given if q[0] % 20 == 0 for k, (s, i) in enumerate(scores(q, given)[:20])]
    table = spark.createDataFrame(rows + rows[:30], SCHEMA)
    assert sorted(map(tuple, highest_products(table, F.col("vec_id") % 20 == 0).collect())) == sorted(expected)


def test_hard_negatives(spark, rows):
    given = [r for r in whole(rows, 256) if r[1] is not None]
    expected = []
    for anchor in (r for r in given if r[0] % 30 == 0):
        same, others = ([r for r in given if (r[1] == anchor[1]) == alike] for alike in (True, False))
        far = scores(anchor, others)
        for positive, p in scores(anchor, same)[:5]:
            fits = [(-s, i) for s, i in far if 30 * -positive <= 100 * -s <= 90 * -positive]
            expected += [(anchor[0], p, k + 1, i, -positive, s) for k, (s, i) in enumerate(fits[:10])]
    table = spark.createDataFrame(rows + rows[:30], SCHEMA)
    assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 30 == 0).collect())) == sorted(expected)


def test_no_vectors(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert highest_products(table, F.lit(True)).count() == hard_negatives(table, F.lit(True)).count() == 0
