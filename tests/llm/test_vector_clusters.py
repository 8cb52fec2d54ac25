"""Clusters of small tables equal plain integer arithmetic."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from polder.llm import vector_clusters


def plain(ids, vectors, clusters, rounds):
    def at(i):
        return hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), vectors[i].tolist()

    centroids = vectors[sorted((i for i in range(len(ids)) if ids[i] is not None), key=at)[:clusters]].copy()
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        cluster = distances.argmin(1)
        for c in set(cluster.tolist()) if step < rounds else ():
            centroids[c] = vectors[cluster == c].sum(0) // (cluster == c).sum()
    return cluster, distances.min(1), centroids


@pytest.mark.parametrize("largest", [1, 40, 2**20 - 1])
def test_clusters_equal_plain_arithmetic(spark, largest):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest, (300, 64), endpoint=True)
    vectors[50:150] = vectors[50]  # a third of all rows are copies
    ids = [*range(298), 5, None]
    rows = [(i, v.tolist(), 9) for i, v in zip(ids, vectors, strict=True)]
    bad = [None, [], [1] * 63, [1] * 65, [None] + [1] * 63, [2**20] + [1] * 63]
    table = spark.createDataFrame(rows + [(1000 + i, v, 9) for i, v in enumerate(bad)], "vec_id long, vector array<long>, cluster int")
    assigned, facts = vector_clusters.cluster_vectors(table, clusters=7, rounds=3)
    cluster, distance, centroids = plain(ids, vectors, 7, 3)
    assert sorted(map(tuple, assigned.collect()), key=str) == sorted(zip(ids, cluster.tolist(), distance.tolist(), strict=True), key=str)
    want = [(c, int((cluster == c).sum()), int(distance[cluster == c].sum()), centroids[c].tolist()) for c in range(7)]
    assert [tuple(r) for r in facts.orderBy("cluster").collect()] == want


def test_fewer_vectors_than_clusters(spark):
    table = spark.createDataFrame([(1, [3] * 64), (2, None)], "vec_id long, vector array<long>")
    assigned, facts = vector_clusters.cluster_vectors(table)
    assert [tuple(r) for r in assigned.collect()] == [(1, 0, 0)] and facts.count() == 1
    assigned, facts = vector_clusters.cluster_vectors(table.limit(0))
    assert assigned.count() == facts.count() == 0


def test_inner_products_of_bit_planes():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-128, 128, (20, 64)), rng.integers(-128, 128, (3, 64))
    planes = vector_clusters.to_planes(a, 8), vector_clusters.to_planes(b, 8)
    assert (vector_clusters.inner_products(planes[0][:, None], planes[1][None]) == a @ b.T).all()
