"""Nearest neighbours over blocks against a search through all pairs, on rows built here."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from gridpanel.operators.box_search import k_nearest, leaf_numbers, median_splits


def every_pair(keys, points, k, decimals=9):
    found = []
    for i, p in enumerate(points):
        near = sorted((round(float(np.sqrt(((p - q) ** 2).sum())), decimals), keys[j]) for j, q in enumerate(points) if j != i)
        found += [(*keys[i], rank + 1, *key, d) for rank, (d, key) in enumerate(near[:k])]
    return sorted(found)


def tables():
    draw = np.random.default_rng(2)
    lattice = np.stack(np.meshgrid(np.arange(30) * 0.001, np.arange(5) * 0.3, [0.0]), -1).reshape(-1, 3)
    yield "lattice with outliers", np.vstack([lattice, draw.normal(0, 4, (60, 3)), lattice[:40] + [0, 0, 1.5]])
    yield "mostly equal rows", np.vstack([np.zeros((200, 3)), draw.normal(0, 1, (50, 3)), np.ones((3, 3))])
    yield "few rows", draw.normal(0, 1, (4, 3))
    yield "one row", np.ones((1, 3))
    yield "no rows", np.ones((0, 3))


@pytest.mark.parametrize("points", [p for _, p in tables()], ids=[n for n, _ in tables()])
def test_equals_a_search_through_all_pairs(spark, points):
    keys = [(date(2020, 1, 31) + timedelta(days=i % 7), i // 7) for i in range(len(points))]
    df = spark.createDataFrame([(*key, *map(float, p)) for key, p in zip(keys, points)], "month date, cell_id long, a double, b double, c double")
    found = k_nearest(df, ["month", "cell_id"], ["a", "b", "c"], k=5, block_rows=16)
    assert sorted(map(tuple, found.collect())) == every_pair(keys, points, 5)


def test_splits_deal_rows_evenly():
    points = np.random.default_rng(4).normal(0, 1, (4000, 4))
    leaf = leaf_numbers(median_splits(points, 16), points)
    assert np.bincount(leaf).min() > 100 and leaf.max() == 15


def test_own_block_alone_finds_most(spark):
    points = np.random.default_rng(8).normal(0, 1, (3000, 2))
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id long, a double, b double")
    exact, quick = (k_nearest(df, ["id"], ["a", "b"], k=5, block_rows=300, exact=e).toPandas() for e in (True, False))
    limit = exact.groupby("id")["distance"].max()
    assert (quick.groupby("id").size() == 5).all() and len(limit) == 3000
    assert (quick["distance"] <= quick["id"].map(limit)).mean() > 0.9
