"""Clusters equal those of a plain search for the nearest centroid, in Python's whole numbers."""

import hashlib
from math import floor, inf, nan

import numpy as np

from tidewater.llm.centroid_clusters import LARGEST, SCALE, Bisectors, cluster_vectors, clustered_vectors

SCHEMA = "label string, embedding array<double>, vec_id bigint, cluster string"


def plain_clusters(rows, clusters, rounds, width, seed=3):
    kept = [(i, [floor(SCALE * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and abs(x * SCALE) < LARGEST for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b)**2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c
                     for n, c in enumerate(centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {n: sum(d for _, m, d in found if m == n) for _, n, _ in found}
    return sorted((i, n, d, inertia[n], sum(inertia.values()), centroids[n]) for i, n, d in found)


def test_equals_plain_clusters_with_odd_and_repeated_vectors(spark):
    rng = np.random.default_rng(5)
    # Few different values, so that many vectors lie on a plane between two centroids.
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 3) / 4]) for i in range(300)]
    rows += [(7, rows[7][1]), (301, [0.0] * 3), (302, None), (303, [0.1, None, 0.2]), (304, [nan, 0.0, 0.0]),
             (305, [inf, 0.0, 0.0]), (306, [1.0, 2.0]), (307, []), (308, [1e300, 0.0, 0.0]), (309, [-0.0001, 9.0, 9.0])]
    table = spark.createDataFrame([("x", v, i, "clash") for i, v in rows], SCHEMA).repartition(5)
    for rounds in (0, 1, 10):
        got = cluster_vectors(table, clusters=5, rounds=rounds, width=3).collect()
        assert sorted(map(tuple, got)) == plain_clusters(rows, 5, rounds, 3)


def test_few_vectors_and_none(spark):
    two = spark.createDataFrame([("x", [1.0, 0.0], 1, ""), ("x", [0.0, 1.0], None, "")], SCHEMA)
    assert sorted((r.vec_id or 0, r.distance) for r in cluster_vectors(two, width=2).collect()) == [(0, 0), (1, 0)]
    assert cluster_vectors(two.limit(0), width=2).collect() == []
    assert cluster_vectors(two, width=9).collect() == []


def test_equally_near_centroids_go_to_the_smaller_number():
    planes = Bisectors(np.array([[4, 0], [0, 0], [0, 0], [2, 2]]))
    assert planes.nearest(np.array([[2, 0], [0, 0], [0, 9], [1, 1]])).tolist() == [0, 1, 3, 1]


def test_all_embeddings(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = [tuple(r) for r in clustered_vectors(spark, odd).collect()]
    want = [(*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest())
            for r in plain_clusters(rows, 8, 10, 64)]
    assert sorted(got) == want
