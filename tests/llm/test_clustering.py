"""Clustering compared with a plain version that measures every distance."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridpanel.llm.clustering import LARGEST, Centroids, cluster, embedding_clusters, scaled


def plain_nearest(vectors, centres):
    distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for v in vectors]
    return [d.index(min(d)) for d in distances], [min(d) for d in distances]


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 5), st.integers(1, 12), st.integers(0, 2**32), st.sampled_from([2, 50, LARGEST]))
def test_search_equals_measuring_every_distance(width, count, seed, size):
    draw = np.random.default_rng(seed)
    centres, vectors = draw.integers(-size, size + 1, (count, width)), draw.integers(-size, size + 1, (40, width))
    number, distance = Centroids(centres).nearest(vectors)
    assert (number.tolist(), distance.tolist()) == plain_nearest(vectors.tolist(), centres.tolist())


def plain_clusters(rows, count, rounds):
    rows = sorted(rows, key=lambda r: (r[0] is None, sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    vectors = [r[1] for r in rows]
    centres = vectors[:count]
    for _ in range(rounds):
        number, _ = plain_nearest(vectors, centres)
        for k in range(len(centres)):
            own = [v for v, n in zip(vectors, number) if n == k]
            centres[k] = [sum(c) // len(own) for c in zip(*own)] if own else centres[k]
    return sorted(zip([r[0] for r in rows], *plain_nearest(vectors, centres)), key=str), centres


def test_clusters_equal_a_plain_version(spark):
    draw = np.random.default_rng(5)
    rows = [(i // 2 if i < 20 else i, draw.integers(-9, 10, 6).tolist()) for i in range(300)]
    rows += [(400, rows[7][1]), (None, [1] * 6), (401, [0] * 6), (401, [0] * 6)]  # shared ids, no id, repeats
    found, centres = cluster(spark.createDataFrame(rows, "vec_id long, vector array<int>"), count=7, rounds=3)
    expected, expected_centres = plain_clusters(rows, 7, 3)
    assert centres.tolist() == expected_centres
    assert sorted(map(tuple, found.collect()), key=str) == expected


def test_only_usable_vectors_take_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.26]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [1.0, -inf]), (7, [1e300, 0.0]), (8, [])]
    found = scaled(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), width=2, scale=4)
    assert sorted(map(tuple, found.collect())) == [(1, [2, -2]), (7, [LARGEST, 0])]


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_vectors_than_centroids(spark, tmp_path, count):
    rows = [(i, [float(i)] * 64, "x", 1) for i in range(count)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string, distance int")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = embedding_clusters(spark, str(tmp_path)).collect()
    assert sorted(r.vec_id for r in found) == list(range(count))
    assert all((r.distance, r.cluster_inertia, r.inertia) == (0, 0, 0) for r in found)
    assert {r.centroid_sha256 for r in found} == {sha256(",".join([str(64 * i)] * 64).encode()).hexdigest() for i in range(count)}
