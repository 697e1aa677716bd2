"""Nearest neighbours against a brute-force search on rows built here."""

from __future__ import annotations

import numpy as np
import pytest

from gridpanel.operators.neighbors import knn


def _points(seed: int = 7):
    rng = np.random.default_rng(seed)
    dense = rng.normal(0, 0.001, size=(150, 4))
    spread = rng.normal(0, 3, size=(60, 4))
    line = np.zeros((40, 4))
    line[:, 0] = np.arange(40) * 0.0002
    pts = np.vstack([dense, spread, line])
    pts[5] = pts[6]  # an exact duplicate: distance 0 still counts
    groups = np.array([i % 2 for i in range(len(pts))])
    return pts, groups


def _brute(pts, groups, k, by_group):
    out = {}
    n = len(pts)
    for i in range(n):
        cand = []
        for j in range(n):
            if j == i or (by_group and groups[j] != groups[i]):
                continue
            cand.append((float(np.sqrt(((pts[i] - pts[j]) ** 2).sum())), j))
        cand.sort()
        out[i] = cand[:k]
    return out


def _frame(spark, pts, groups):
    rows = [(int(i), int(g), *map(float, p)) for i, (p, g) in enumerate(zip(pts, groups))]
    return spark.createDataFrame(rows, "id bigint, g int, a double, b double, c double, d double")


@pytest.mark.parametrize("by_group", [False, True])
def test_exact_knn_matches_brute_force(spark, by_group):
    pts, groups = _points()
    df = _frame(spark, pts, groups)
    by = ["g"] if by_group else None
    res = knn(df, ["id"], ["a", "b", "c", "d"], k=5, by=by).collect()
    want = _brute(pts, groups, 5, by_group)
    got = {}
    for r in res:
        got.setdefault(r["id"], []).append((r["rank"], r["distance"], r["nb_id"]))
    assert set(got) == set(want)
    for i, lst in got.items():
        lst.sort()
        assert [x[0] for x in lst] == [1, 2, 3, 4, 5]
        assert np.allclose([x[1] for x in lst], [d for d, _ in want[i]], rtol=0, atol=1e-12)
        # Ties in distance go to the smaller neighbour key, so the ids match too.
        assert [x[2] for x in lst] == [j for _, j in want[i]]


def test_approximate_knn_returns_distinct_true_distances(spark):
    pts, groups = _points(3)
    df = _frame(spark, pts, groups)
    res = knn(df, ["id"], ["a", "b", "c", "d"], k=5, exact=False).collect()
    by_row = {}
    for r in res:
        by_row.setdefault(r["id"], []).append(r)
    assert len(by_row) == len(pts)
    for i, lst in by_row.items():
        nbs = [r["nb_id"] for r in lst]
        assert len(nbs) == 5 and len(set(nbs)) == 5 and i not in nbs
        for r in lst:
            assert r["distance"] == pytest.approx(float(np.sqrt(((pts[i] - pts[r["nb_id"]]) ** 2).sum())), abs=1e-12)


def test_small_group_takes_all_other_rows(spark):
    rows = [(1, 0, 0.0), (2, 0, 1.0), (3, 0, 3.0), (4, 1, 0.0), (5, 1, 10.0)]
    df = spark.createDataFrame(rows, "id bigint, g int, a double")
    res = knn(df, ["id"], ["a"], k=5, by=["g"]).collect()
    got = sorted((r["id"], r["rank"], r["nb_id"], r["distance"]) for r in res)
    assert got == [
        (1, 1, 2, 1.0), (1, 2, 3, 3.0), (2, 1, 1, 1.0), (2, 2, 3, 2.0), (3, 1, 2, 2.0), (3, 2, 1, 3.0),
        (4, 1, 5, 10.0), (5, 1, 4, 10.0),
    ]
