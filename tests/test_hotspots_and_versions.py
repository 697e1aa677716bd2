"""Connected regions, spells and event versions on small tables made up here, against plain versions."""

from __future__ import annotations

import os
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridpanel.grid import NORTH_GRID, GridSpec
from gridpanel.operators.regions import region_labels
from gridpanel.plans import hotspots, versions
from gridpanel.sources.generations import publish, published


def walk(cells, grid):
    """Regions by walking from cell to cell."""
    left, label = set(cells), {}
    for first in sorted(cells):
        open_ = [first] if first in left else []
        left.discard(first)
        while open_:
            cell = open_.pop()
            label[cell] = first
            r, c = divmod(cell, grid.cols)
            near = [r * grid.cols + (c + s) % grid.cols for s in (1, -1)] + [cell + s * grid.cols for s in (1, -1) if 0 <= r + s < grid.rows]
            open_ += [n for n in near if n in left]
            left -= set(near)
    return [label[c] for c in cells]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 47), unique=True), st.sampled_from([GridSpec(6, 8), GridSpec(8, 6), GridSpec(48, 1)]))
def test_regions_equal_a_walk(cells, grid):
    assert region_labels(np.array(cells, np.int64), grid).tolist() == walk(cells, grid)


def test_a_long_winding_chain_is_one_region():
    rows = [r * 200 + c for r in range(0, 100, 2) for c in range(1, 199)]
    joints = [(r + 1) * 200 + (198 if r % 4 == 0 else 1) for r in range(0, 98, 2)]
    labels = region_labels(np.random.default_rng(0).permutation(rows + joints), NORTH_GRID)
    assert set(labels.tolist()) == {1}


def active(spark, rows):
    table = [(m, r, c, d, level, r * 200 + c, f) for m, r, c, d, level, f in rows]
    return spark.createDataFrame(table, "month date, grid_r int, grid_c int, deaths double, level int, cell_id long, frame int")


def test_regions_close_at_the_date_line_but_not_at_the_poles(spark):
    m = date(2020, 1, 1)
    rows = [(m, 5, 199, 2.0, 1, 0), (m, 5, 0, 9.0, 2, 0), (m, 6, 0, 9.0, 2, 0), (m, 7, 1, 1.0, 1, 0), (m, 0, 50, 1.0, 1, 0), (m, 99, 50, 1.0, 1, 0)]
    found = sorted(map(tuple, hotspots.regions(active(spark, rows)).collect()))
    assert found == [(0, 50, m, 1, 1.0, 1, 50), (0, 1000, m, 3, 20.0, 2, 1000), (0, 1401, m, 1, 1.0, 1, 1401), (0, 19850, m, 1, 1.0, 1, 19850)]


def test_spells_break_at_quiet_months(spark):
    months = [(date(2019, 11, 1), 1, 2), (date(2019, 12, 1), 4, 3), (date(2020, 1, 1), 2, 3), (date(2020, 4, 1), 7, 1)]
    rows = [(m, 3, 4, float(d), level, i) for i, (m, d, level) in enumerate(months)] + [(date(2020, 2, 1), 3, 5, 1.0, 1, 9)]
    found = sorted(map(tuple, hotspots.spells(active(spark, rows)).collect()))
    assert found == [(3, 4, date(2019, 11, 1), date(2020, 1, 1), 3, 7.0, 3, date(2019, 12, 1), None),
                     (3, 4, date(2020, 4, 1), date(2020, 4, 1), 1, 7.0, 1, date(2020, 4, 1), 2),
                     (3, 5, date(2020, 2, 1), date(2020, 2, 1), 1, 1.0, 1, date(2020, 2, 1), None)]


def test_all_active_cell_months_are_in_one_spell_and_one_region(spark, sf001):
    rows = hotspots.active_cell_months(spark, sf001)
    assert hotspots.spells(rows).selectExpr("sum(months)").first()[0] == rows.count() == hotspots.regions(rows).selectExpr("sum(cells)").first()[0]


def test_versions_are_merged_across_releases(spark, scratch):
    day = lambda d: datetime(2024, 1, d)
    schema = "id long, best double, ingested_at timestamp_ntz, note string"
    one = spark.createDataFrame([(1, 3.0, day(1), "a"), (1, 3.0, day(1), "a"), (2, None, day(1), None), (3, float("nan"), day(2), None),
                                 (3, float("nan"), day(2), None)], schema)
    two = spark.createDataFrame([(1, 5.0, day(4), "b"), (1, 9.0, day(4), "c"), (2, -4.0, day(3), None), (1, 3.0, day(1), "a")], schema)
    folder = os.path.join(scratch, "events")
    versions.update_versions(one, folder)
    first = published(spark, folder)
    versions.update_versions(one, folder)
    assert published(spark, folder) == first  # nothing new, nothing changed
    current, history = versions.update_versions(two, folder)
    assert sorted((r.id, r.note) for r in current.collect()) == [(1, "c"), (2, None), (3, None)]
    assert sorted((r.id, str(r.note)) for r in history.collect()) == [(1, "a"), (1, "b"), (2, "None")]
    assert sorted(map(tuple, versions.changes(current.unionByName(history)).collect())) == [
        (1, 3, day(1), day(4), 3.0, 9.0, 6.0), (2, 2, day(1), day(3), None, None, None), (3, 1, day(2), day(2), None, None, None)]


def test_a_stopped_write_leaves_the_published_tables(spark, scratch):
    folder = os.path.join(scratch, "set")
    kept = publish(spark, folder, lambda at: spark.range(3).write.parquet(f"{at}/a"))

    def stopped(at):
        spark.range(5).write.parquet(f"{at}/a")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        publish(spark, folder, stopped)
    assert published(spark, folder) == kept and spark.read.parquet(f"{kept}/a").count() == 3


def test_wide_rows_stay_in_place_when_versions_are_divided(spark):
    rows = spark.createDataFrame(
        [(1, 1, 5.0, 11), (1, 2, 4.0, 12), (2, 1, None, 21), (None, 1, 1.0, 31)],
        f"id long, day int, best double, {versions.DIGEST} long").selectExpr(
        "*", "timestamp_ntz'2024-01-01' + make_dt_interval(day) AS ingested_at")
    current, history = versions.divide(rows)
    assert sorted(r[versions.DIGEST] for r in current.collect()) == [12, 21]
    assert sorted(r[versions.DIGEST] for r in history.collect()) == [11, 31]
    for table in (current, history):
        assert "hashpartitioning" not in table._jdf.queryExecution().executedPlan().toString()
