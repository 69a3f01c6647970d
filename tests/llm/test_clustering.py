"""K-means on whole numbers against a plain computation."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm.clustering import CentroidLists, cluster_points, whole_points


@settings(max_examples=80, deadline=None)
@given(st.integers(1, 6), st.integers(1, 9), st.integers(0, 30), st.integers(0, 10**6))
def test_threshold_search_finds_the_nearest(dims, k, n, seed):
    numbers = np.random.default_rng(seed)
    spread = int(numbers.choice([3, 1000]))
    centroids, points = numbers.integers(-spread, spread, (k, dims)), numbers.integers(-spread, spread, (n, dims))
    cluster, distance = CentroidLists(centroids).nearest(points)
    squares = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert cluster.tolist() == squares.argmin(axis=1).tolist()
    assert distance.tolist() == squares.min(axis=1).tolist()


def plain_clusters(points, k, rounds, seed):
    """The same rounds over a list of (id, components)."""
    drawn = sorted(points, key=lambda p: (hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p[1] for p in drawn[:k]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, x in points:
            members.setdefault(nearest(x)[1], []).append(x)
        for i, xs in members.items():
            centroids[i] = [sum(column) // len(xs) for column in zip(*xs)]
    found = [(i, *nearest(x)[::-1]) for i, x in points]
    total = {c: sum(d for _, b, d in found if b == c) for _, c, _ in found}
    return sorted((i, c, d, total[c], sum(total.values()), centroids[c]) for i, c, d in found)


def test_clusters_equal_a_plain_computation(spark):
    numbers = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in numbers.normal(i % 5, 1, 3)], "x") for i in range(300)]
    vectors += [(300, [0.5, -0.5, 0.0], "x")] * 3  # repeated rows
    odd = [(400, None, "x"), (401, [1.0, 2.0], "x"), (402, [1.0, None, 2.0], "x"), (403, [1.0, float("nan"), 2.0], "x"),
           (404, [float("inf"), 0.0, 0.0], "x"), (405, [], "x")]
    # The column "cluster" must not clash with the result's.
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, cluster string")
    found = cluster_points(whole_points(frame, dimension=3), k=8, rounds=4)
    points = [(i, np.floor(np.array(x, np.float32).astype(float) * 1024).astype(int).tolist()) for i, x, _ in vectors]
    assert sorted(map(tuple, found.collect())) == plain_clusters(points, 8, 4, "3")


def test_few_and_no_points(spark):
    frame = spark.createDataFrame([(1, [1, 1]), (2, [1, 1]), (None, [5, 5])], "id long, point array<long>")
    found = {r.id: (r.cluster_inertia, r.inertia) for r in cluster_points(frame).collect()}
    assert found == {1: (0, 0), 2: (0, 0), None: (0, 0)}
    assert cluster_points(frame.limit(0)).collect() == []
