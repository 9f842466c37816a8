"""Exact vector search and clustering against plain numpy versions."""

from __future__ import annotations

import hashlib

import numpy as np

from cohortflow.llm import bit_slices, sphere_clusters

SCHEMA = "vec_id bigint, embedding array<double>, rank int, cluster string"
ODD = [None, [], [1.0, None], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [1e300] * 4]


def _table(spark, vectors, first_id=0):
    """Vectors with ids and columns whose names clash with the results'."""
    return spark.createDataFrame([(first_id + i, v, 1, "x") for i, v in enumerate(vectors)], SCHEMA)


def _vectors(n, size, seed):
    """Vectors with repeats and rounded components, so that ties occur."""
    drawn = np.random.default_rng(seed).normal(size=(n, size)).round(1)
    drawn[n // 3:n // 2] = drawn[0]
    return drawn


def test_sliced_sums_equal_inner_products():
    for n, size, spread, seed in ((300, 5, 3, 1), (64, 1, 1, 2), (1, 3, 9, 3), (130, 64, 10_000, 4)):
        values = np.floor(np.random.default_rng(seed).normal(size=(n, size)) * spread).astype(np.int64)
        index = bit_slices.SlicedIndex.build(values)
        for query in [*values[:5], np.zeros(size, np.int64)]:
            rows, products = index.top(query, 7, np.zeros_like(index.rows))
            best = np.lexsort((np.arange(n), -(values @ query)))[:7]
            order = np.lexsort((rows, -products))
            assert rows[order].tolist() == best.tolist()
            assert products[order].tolist() == (values @ query)[best].tolist()


def test_search_finds_the_largest_products(spark):
    drawn = _vectors(150, 4, 5)
    table = _table(spark, [*drawn.tolist(), *ODD, [1.0, 2.0]])
    table = table.union(table.where("vec_id = 7"))
    whole = np.floor(1024 * drawn).astype(int)
    # Stripes and groups this small make every query meet several of each.
    found = bit_slices.top_products(table, table.where("vec_id % 10 = 0"), k=6, stripe_rows=40, group_queries=5)
    got = {}
    for r in found.collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 150, 10))
    for query, rows in got.items():
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[query]) if i != query)[:6]
        assert sorted(rows) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_few_or_no_vectors(spark):
    two = _table(spark, [[1.0, 0.0], [0.5, 0.5]])
    assert [(r.query_id, r.vec_id, r.score) for r in bit_slices.top_products(two, two.where("vec_id = 0")).collect()] \
        == [(0, 1, 1024 * 512)]
    assert bit_slices.top_products(two.limit(0), two.limit(0)).count() == 0
    assert sphere_clusters.centroid_clusters(two.limit(0)).count() == 0
    assert sphere_clusters.centroid_clusters(two).count() == 0
    assert {r.cluster for r in sphere_clusters.centroid_clusters(two, size=2).collect()} == {0, 1}


def _lloyd(ids, x, count, rounds):
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:count]
    points = x[first]
    for left in reversed(range(rounds + 1)):
        squares = ((x[:, None] - points[None])**2).sum(axis=2)
        own = squares.argmin(axis=1)
        if left:
            points = np.array([x[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else p
                               for c, p in enumerate(points)])
    return own, squares.min(axis=1), points


def test_clusters_equal_plain_rounds(spark):
    drawn = np.vstack([_vectors(200, 4, 6), _vectors(100, 4, 7) + 3])
    table = _table(spark, [*drawn.tolist(), *ODD, [1.0, 2.0]]).repartition(5)
    own, squares, points = _lloyd(range(300), np.floor(1024 * drawn).astype(int), 5, 6)
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points.tolist()]
    got = {r.vec_id: tuple(r)[1:] for r in sphere_clusters.centroid_clusters(table, count=5, rounds=6, size=4).collect()}
    assert got == {i: (c, d, squares[own == c].sum(), squares.sum(), digests[c])
                   for i, (c, d) in enumerate(zip(own, squares))}


def test_moves_near_a_sphere_by_less_than_the_drift():
    rng = np.random.default_rng(8)
    tighter = 0
    for _ in range(500):
        centre, old, move = rng.normal(size=(3, 3)) * np.array([[4], [2], [1]])
        radius = abs(rng.normal())
        bound, drift = sphere_clusters.closer_by(centre, radius, old, old + move), np.linalg.norm(move)
        inside = rng.normal(size=(300, 3))
        inside = centre + inside / np.linalg.norm(inside, axis=1)[:, None] * radius * rng.random((300, 1))**(1 / 3)
        nearer = np.linalg.norm(inside - old, axis=1) - np.linalg.norm(inside - old - move, axis=1)
        assert nearer.max() <= bound + 1e-9 <= drift + 2e-9
        tighter += bound < 0.8 * drift
    assert tighter > 250


def test_settled_vectors_are_not_compared():
    rng = np.random.default_rng(9)
    points = np.vstack([rng.integers(-20, 20, (50, 2)), rng.integers(980, 1020, (50, 2))]).astype(np.int32)
    block = sphere_clusters.Block(np.arange(100), points, *np.zeros((3, 100)))
    block.own = block.own.astype(np.int32)
    old, still = np.array([[0, 0], [900, 900]]), np.zeros(2)
    assert block.assign(sphere_clusters.Centroids(old, still, still)) == 100
    reach = np.array([block.upper[block.own == c].max() for c in range(2)])
    assert block.assign(sphere_clusters.Centroids.moved(old, np.array([[1, 1], [1000, 1000]]), reach)) == 0
