"""Neighbours found in the graph are nearly always those of a full comparison."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from entityforge.llm import nearest


def by_comparison(rows, query, count):
    own = dict(rows)[query]
    scored = [(math.dist(own, v), i) for i, v in rows if i != query and len(v) == len(own)]
    return sorted(scored)[:count]


def test_recall_and_exact_distances(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 300)
    monkeypatch.setattr(nearest, "QUERY_BLOCK_ROWS", 20)
    monkeypatch.setattr(nearest, "SEARCH_ROWS", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    points = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 16)) * 0.4
    points[100:160] = points[100]  # many copies of one vector
    rows = [(i, [float(np.float32(x)) for x in p]) for i, p in enumerate(points)]
    odd = [(2000, None), (2020, []), (2040, [0.0] * 16), (2060, [math.nan] * 16), (2080, [None] * 16), (None, rows[0][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 as size")
    got = {}
    for r in nearest.nearest(frame, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 900, 20))
    hits = 0
    for query, found in got.items():
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert all(math.isclose(s, math.dist(points[query], points[i]), abs_tol=1e-5) for _, i, s in found)
        hits += len({i for _, i, _ in found} & {i for _, i in by_comparison(rows, query, 10)})
    assert hits >= 0.97 * 10 * len(got)


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 2.0]), (20, [1.0, 0.5]), (40, [3.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest(frame, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 20, 1.5), (20, 1, 0, 1.5)]
    assert nearest.nearest(frame.where("false"), F.lit(True)).collect() == []
