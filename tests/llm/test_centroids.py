"""Clusters against a plain k-means in Python's integers."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.llm.centroids import cluster_vectors, measure

SCHEMA = "vec_id long, vector array<long>, cluster string"


def _plain(vectors, k, rounds):
    centres = [list(v) for v in vectors[:k]]
    for r in range(rounds + 1):
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for v in vectors]
        nearest = [row.index(min(row)) for row in apart]
        if r < rounds:
            for j in range(k):
                own = [v for v, c in zip(vectors, nearest) if c == j]
                if own:
                    centres[j] = [sum(x) // len(own) for x in zip(*own)]
    return [(c, row[c]) for c, row in zip(nearest, apart)], centres


@pytest.mark.parametrize("scale", [20, 10**8])
def test_equals_plain_k_means(spark, scale):
    rng = np.random.default_rng(5)
    middles = rng.integers(-scale, scale, (6, 8))
    vectors = (middles[rng.integers(0, 6, 400)] + rng.integers(-scale // 4, scale // 4, (400, 8))).tolist()
    vectors[50:90] = [vectors[3]] * 40  # repeated rows, and two equal centroids at the start
    vectors[5] = vectors[3]
    rows = spark.createDataFrame([(i, v, "taken name") for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    found, centres = cluster_vectors(rows, lambda v: v.orderBy("vec_id").limit(9), 5)
    expected, middle = _plain(vectors, 9, 5)
    assert [(r.cluster, r.distance) for r in found.orderBy("vec_id").collect()] == expected
    assert centres.tolist() == middle


def test_bounds_save_most_measurements_and_use_the_whole_displacement():
    rng = np.random.default_rng(1)
    middles = rng.integers(-1000, 1000, (20, 8))
    vectors = middles[rng.integers(0, 20, 500)] + rng.integers(-30, 30, (500, 8))
    lower, measured = np.full((500, 20), -1, dtype=np.int32), np.zeros((500, 20), dtype=np.int8)
    cluster, _, n = measure(vectors, np.zeros(500, dtype=int), lower, measured, middles[None])
    assert n == 500 * 20
    # Centroids go far away and come back almost to where they were.
    history = np.stack((middles, middles + 900, middles + 1))
    again, _, n = measure(vectors, cluster, lower, measured, history)
    assert (again == cluster).all() and n < 500 * 2


def test_empty_table(spark):
    found, centres = cluster_vectors(spark.createDataFrame([], SCHEMA), lambda v: v.limit(3), 2)
    assert found.count() == 0 and found.columns == ["vec_id", "cluster", "distance"] and len(centres) == 0
