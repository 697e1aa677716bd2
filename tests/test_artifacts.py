"""Exported files of the preprocessing run, and the neighbour table of severity levels."""

from __future__ import annotations

import os

import pytest

from gridpanel.plans import artifacts, heatmap
from gridpanel.sources.generations import published


def test_artifacts_are_published_and_described(spark, sf001, scratch):
    rows = artifacts.preprocessing_artifacts(spark, sf001, scratch).collect()
    found = {(r["artifact"], r["column"]): r for r in rows}
    assert len(found) == len(rows) and {r["format"] for r in rows} == {"csv", "parquet", "json"}
    files = {r["artifact"] for r in rows}
    assert len(files) == 12 and files == {n for n in os.listdir(published(spark, scratch)) if not n.startswith(".")}
    assert [r["column"] for r in sorted(rows, key=lambda r: r["position"]) if r["artifact"] == "train"] == list(
        artifacts.PANEL_COLUMNS)
    n = found["train", "month"]["rows"]
    assert (n + found["test", "month"]["rows"]) % 20_000 == 0
    # Standardised columns have a mean square of 1; turning them into components keeps the sum of squares.
    assert found["x_train_scaled", "x_deaths"]["square_sum"] == pytest.approx(n, rel=1e-6)
    assert found["pca_train", "pc1"]["square_sum"] == found["pca_train", "pc15"]["square_sum"] == pytest.approx(15 * n, rel=1e-6)
    assert found["pca_components", "loading"]["square_sum"] == pytest.approx(15)
    assert found["pca_components", "feature"]["square_sum"] is None and found["class_balance", "rows"]["rows"] == 8
    assert all(r["non_null"] == r["rows"] for r in rows)


def test_neighbour_levels_mirror_each_other(spark, sf001):
    table = {(r.direction, r.level, r.neighbor_level): r for r in heatmap.neighbor_level_contingency(spark, sf001).collect()}
    assert len(table) == 64
    frames = heatmap.observed_month_frames(spark, sf001).count()
    for one, other, cells in (("north", "south", 19_800), ("east", "west", 20_000)):
        assert sum(r.pairs for r in table.values() if r.direction == one) == cells * frames
        for a in range(4):
            assert sum(table[one, a, b].expected for b in range(4)) == pytest.approx(sum(table[one, a, b].pairs for b in range(4)))
            assert all(table[one, a, b].pairs == table[other, b, a].pairs for b in range(4))
    assert table["east", 1, 1].pairs > 0
