"""Exact k-means against a plain calculation with Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from cellframe.llm.centroids import CentroidTree, cluster_vectors


def test_tree_finds_the_first_of_the_nearest():
    chance = np.random.default_rng(1)
    for k in (1, 2, 3, 8, 60, 300):
        centroids = chance.integers(-6, 6, (k, 3))  # many ties and equal centroids
        vectors = chance.integers(-8, 8, (500, 3))
        distance = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
        number, best = CentroidTree(centroids).nearest(vectors)
        assert (number == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()
    far = np.array([[1 << 26] * 4, [(1 << 26) - 1] * 4])
    assert CentroidTree(far).nearest(far)[1].tolist() == [0, 0]


def _plain(vectors: dict, k: int, rounds: int) -> dict:
    held = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    centroids = [held[i] for i in sorted(held, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    assign = lambda: {i: min(range(len(centroids)), key=lambda c: (away(v, centroids[c]), c)) for i, v in held.items()}
    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            members = [held[i] for i, own in found.items() if own == c]
            if members:
                centroids[c] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = assign()
    distance = {i: away(held[i], centroids[c]) for i, c in found.items()}
    own = lambda c: sum(distance[i] for i, x in found.items() if x == c)
    return {i: (c, distance[i], own(c), sum(distance.values()), centroids[c]) for i, c in found.items()}


def test_clusters_equal_plain_calculation(spark):
    chance = np.random.default_rng(5)
    good = {i: (chance.normal(size=6) + i % 4).tolist() for i in range(200)}
    good |= {i: good[7] for i in range(200, 240)}  # copies
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [math.nan] * 6), (904, [1.0, None] * 3), (905, [math.inf] * 6), (906, [1e30] * 6)]
    schema = "vec_id bigint, embedding array<double>, cluster string, distance int"
    table = spark.createDataFrame([(i, v, "clash", 0) for i, v in [*good.items(), *odd]], schema).repartition(5)
    found = {x.vec_id: tuple(x)[1:] for x in cluster_vectors(table, components=6, k=8, rounds=4).collect()}
    assert found == _plain(good, 8, 4)
    few = cluster_vectors(table.where("vec_id < 3"), components=6)
    assert {x.vec_id: x.distance for x in few.collect()} == {0: 0, 1: 0, 2: 0}
    assert cluster_vectors(table.where("vec_id >= 900"), components=6).count() == 0
