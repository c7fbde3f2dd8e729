"""Exact clustering against plain arithmetic on invented vectors."""

import hashlib
import random

import numpy as np
import pytest

from churnscope.llm.clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"     # "cluster" clashes with a result column


def expected(rows, clusters, rounds, dims, scale):
    """Members and inertia per cluster by comparing every vector with every centroid."""
    kept = [(i, [int(np.floor(scale * float(x))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    places = [v for _, v in kept[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(places)) for _, v in kept]

    for _ in range(rounds):
        chosen = [c for _, c in assign()]
        for c in range(len(places)):
            own = [v for (_, v), at in zip(kept, chosen) if at == c]
            if own:
                places[c] = [sum(x) // len(own) for x in zip(*own)]
    members = sorted(((i, c, d) for (i, _), (d, c) in zip(kept, assign())), key=repr)
    return members, {c: places[c] for _, c, _ in members}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vectors = [(i, [rng.gauss(i % 5, 0.6) for _ in range(4)], "x") for i in range(300)]
    same = [(1000 + i, [0.5, 0.5, 0.5, 0.5], None) for i in range(150)]      # a third of all rows is one vector
    odd = [(None, [1.0, 1.0, 1.0, 1.0], None), (7, vectors[7][1], "x"), (2000, None, None), (2001, [1.0, None, 1.0, 1.0], None),
           (2002, [float("nan")] * 4, None), (2003, [float("inf")] * 4, None), (2004, [1.0], None), (2005, [], None),
           (2006, [-900.0, 40000.0, 0.0, -0.01], None)]
    return vectors + same + odd


def test_clusters_equal_full_comparison(spark, rows):
    members, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), 6, 3, 4, 64.0)
    want, places = expected(spark.createDataFrame(rows, SCHEMA).collect(), 6, 3, 4, 64.0)
    assert sorted(map(tuple, members.collect()), key=repr) == want
    found = {r.cluster: r for r in centroids.collect()}
    assert {c: r.centroid for c, r in found.items()} == places
    assert sum(r["size"] for r in found.values()) == len(want)
    assert sum(r.inertia for r in found.values()) == sum(d for *_, d in want)


def test_fewer_vectors_than_clusters_and_none(spark, rows):
    members, _ = cluster_vectors(spark.createDataFrame(rows[:3], SCHEMA), 16, 2, 4)
    assert sorted(r.distance for r in members.collect()) == [0, 0, 0]
    members, centroids = cluster_vectors(spark.createDataFrame([], SCHEMA), dims=4)
    assert members.count() == 0 and centroids.count() == 0
