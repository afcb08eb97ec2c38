"""Nearest neighbours against all distances; the vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseclock.llm.neighbours import NeighbourParameters, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def all_neighbours(rows, query):
    v = np.array(dict(rows)[query], np.float64)
    ids = np.array([i for i, _ in rows if i != query])
    scores = np.sqrt(((np.array([x for i, x in rows if i != query], np.float64) - v) ** 2).sum(axis=1))
    order = np.lexsort((ids, scores))[:10]
    return list(zip(ids[order].tolist(), scores[order].tolist()))


def answers(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_copies_ties_and_unusable_vectors(spark):
    r = np.random.default_rng(1)
    rows = [(i, x) for i, x in enumerate(r.integers(-1, 2, (400, 5)).astype(float).tolist()) if any(x)]
    rows += [(i, [1.0, 2.0, 3.0, 4.0, 5.0]) for i in range(1000, 1200)]
    odd = [(2000, None), (2020, [0.0] * 5), (2040, [1.0, None, 1.0, 1.0, 1.0]), (2060, [float("nan")] * 5), (2080, [float("inf")] * 5), (2100, [1.0]), (None, [1.0] * 5)]
    df = spark.createDataFrame([(*x, "own") for x in rows + odd], SCHEMA)
    found = answers(nearest_neighbours(df, F.col("vec_id") % 20 == 0))
    assert set(found) == {i for i, _ in rows if i % 20 == 0}
    for query, near in found.items():
        want = all_neighbours(rows, query)
        assert [i for i, _ in near] == [i for i, _ in want], query
        assert np.allclose([s for _, s in near], [s for _, s in want], rtol=1e-12)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_recall_in_small_blocks(spark, spread):
    r = np.random.default_rng(2)
    points = (r.normal(size=(30, 16))[r.integers(0, 30, 6000)] + spread * r.normal(size=(6000, 16))).astype(np.float32)
    rows = list(enumerate(points.tolist()))
    df = spark.createDataFrame([(*x, "own") for x in rows], SCHEMA)
    p = NeighbourParameters(min_entries=50, sample=3000, centroids=16, block=100)
    found = answers(nearest_neighbours(df, F.col("vec_id") % 40 == 0, p))
    hits = [len({i for i, _ in near} & {i for i, _ in all_neighbours(rows, q)}) for q, near in found.items()]
    assert len(hits) == 150 and np.mean(hits) > 9


def test_small_tables(spark):
    df = spark.createDataFrame([(0, [1.0], "own"), (1, [3.0], "own")], SCHEMA)
    assert [tuple(r) for r in nearest_neighbours(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2.0)]
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
