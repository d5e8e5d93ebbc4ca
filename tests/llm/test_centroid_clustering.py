"""Clustering with bounds against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from searchlens.llm.centroid_clustering import assign, cluster_vectors, squared_distances

ROWS = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(vectors: dict[int, list[float]], k: int, rounds: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    points = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:k]]

    def nearest(p: list[int]) -> tuple[int, int]:
        apart = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids]
        return apart.index(min(apart)), min(apart)

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for p in points.values():
            groups[nearest(p)[0]].append(p)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return {i: nearest(p) for i, p in points.items()}, centroids


def test_equals_plain_version(spark):
    rng = random.Random(1)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    vectors = {i: [x + rng.gauss(0, 0.2) for x in rng.choice(centres)] for i in range(300)}
    vectors |= {1000 + i: vectors[5] for i in range(40)}  # ties and copies
    odd = [(2000, None), (2001, [0.0] * 7), (2002, [None] + [0.0] * 7), (2003, [math.nan] * 8), (2004, [math.inf] * 8), (2005, [1e30] * 8)]
    rows = spark.createDataFrame([(i, v, "clashes") for i, v in [*vectors.items(), *odd]], ROWS).repartition(4)
    want, centroids = plain_clusters(vectors, 9, 4)
    found = cluster_vectors(rows, k=9, rounds=4, dims=8)
    assert {r.id: (r.cluster, r.distance) for r in found.rows.collect()} == want
    assert found.centroids.tolist() == centroids


def test_few_or_no_vectors(spark):
    one = cluster_vectors(spark.createDataFrame([(1, [0.5, 0.25], "")], ROWS), dims=2)
    assert [tuple(r) for r in one.rows.collect()] == [(1, 0, 0)] and one.centroids.tolist() == [[128, 64]]
    none = cluster_vectors(spark.createDataFrame([], ROWS), dims=2)
    assert none.rows.count() == 0 and len(none.centroids) == 0


def test_bounds_spare_comparisons_and_stay_exact():
    """Points far from other centroids keep the round of their last full comparison."""
    rng = np.random.default_rng(0)
    centres = rng.integers(-5000, 5000, (10, 16))
    points = centres[rng.integers(0, 10, 2000)] + rng.integers(-100, 100, (2000, 16))
    n = len(points)
    state, history = [np.zeros(n, np.int32), np.full(n, -1, np.int32), np.zeros(n), np.zeros(n)], centres[None]
    for _ in range(5):
        state = assign(points, state, history)
        assert (state[0] == squared_distances(points, history[-1]).argmin(axis=1)).all()
        history = np.concatenate([history, history[-1:] + rng.integers(-20, 20, (1, 10, 16))])
    assert (state[1] == 0).mean() > 0.9
