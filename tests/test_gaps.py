"""Filled series and rasters: every position present, and no dense row shuffled."""

from __future__ import annotations

import random
from contextlib import redirect_stdout
from datetime import date
from io import StringIO

from pyspark.sql import functions as F

from gridpanel.grid import GridSpec
from gridpanel.operators import clean, stencil
from gridpanel.operators.gaps import fill_positions
from gridpanel.operators.panel import dense_panel, month_number, month_of_number
from gridpanel.operators.spread import spread_over_months
from gridpanel.plans.heatmap import level_rasters


def plan_above_expansion(df) -> str:
    """The part of the physical plan that works on expanded rows."""
    text = StringIO()
    with redirect_stdout(text):
        df.explain()
    plan = text.getvalue()
    assert "Generate explode(sequence(" in plan
    return plan[:plan.index("Generate explode(sequence(")]


def test_every_position_of_a_range_is_filled(spark):
    rng = random.Random(5)
    ranges = {k: (rng.randrange(-3, 3), rng.randrange(3, 12)) for k in range(20)}
    known = {(k, p): rng.random() for k, (lo, hi) in ranges.items() for p in range(lo, hi + 1) if rng.random() < k / 20}
    rows = spark.createDataFrame([(*key, v) for key, v in known.items()] + [(99, 1, 0.5)], "k int, p int, v double")
    spans = spark.createDataFrame([(k, *r) for k, r in ranges.items()], "k int, first int, last int")
    found = sorted((r.k, r.p, r.v) for r in fill_positions(rows, spans, "k", "p").collect())
    assert found == [(k, p, known.get((k, p))) for k, (lo, hi) in ranges.items() for p in range(lo, hi + 1)]
    assert fill_positions(rows, spans.limit(0), "k", "p").count() == 0


def test_months_survive_numbering(spark):
    days = [date(1999, 12, 31), date(2000, 1, 31), date(2000, 2, 29), date(2001, 2, 28)]
    df = spark.createDataFrame([(d,) for d in days], "m date").select("m", month_number(F.col("m")).alias("n"))
    rows = df.select("m", "n", month_of_number(F.col("n")).alias("back")).orderBy("m").collect()
    assert [r.back for r in rows] == days and [r.n - rows[0].n for r in rows] == [0, 1, 2, 14]


def test_panel_windows_need_no_shuffle_of_dense_rows(spark):
    sparse = spark.createDataFrame(
        [(date(2020, 1, 31), 3, 5.0, 1, 0.0, 1.0, 2.0), (date(2020, 4, 30), 1, 2.0, 2, 1.0, 4.0, 6.0)],
        "month date, cell_id bigint, deaths double, events bigint, deaths_civilians double, lat_sum double, lon_sum double")
    panel = dense_panel(sparse, GridSpec(2, 3))
    assert "hashpartitioning" not in plan_above_expansion(panel)
    rows = {(r.cell_id, r.month.month): r for r in panel.collect()}
    assert len(rows) == 6 * 4
    assert (rows[3, 2].deaths, rows[3, 2].deaths_lag1, rows[3, 4].deaths_lag3) == (0.0, 5.0, 5.0)
    assert (rows[1, 4].lat_mean, rows[1, 4].lon_mean, rows[1, 4].events) == (2.0, 3.0, 2)


def test_next_levels_and_neighbours_need_no_shuffle_of_rasters(spark):
    grid = GridSpec(3, 4, "north")
    rng = random.Random(2)
    months = [date(2020, m, 1) for m in (1, 2, 5, 6)]
    spread = spark.createDataFrame(
        [(rng.choice(months), rng.randrange(3), rng.randrange(4), rng.choice([0.5, 8.0, 60.0, 400.0])) for _ in range(25)]
        + [(m, 0, 0, 1.0) for m in months], "month date, grid_r int, grid_c int, share double")
    covariates = spark.createDataFrame(
        [(r, c, 0.1 * r, 0.2 * c) for r in range(3) for c in range(4)],
        "grid_r int, grid_c int, pop_density double, gdp_per_head double")
    levels = level_rasters(spread, grid)
    direct = stencil.training_set(levels, covariates, grid=grid, next_value="next_level")
    assert "hashpartitioning" not in plan_above_expansion(direct)
    looked_up = stencil.training_set(levels, covariates, grid=grid)
    rows = sorted(map(tuple, direct.collect()), key=str)
    assert len(rows) == 3 * 12 and rows == sorted(map(tuple, looked_up.collect()), key=str)
    assert len({r[-1] for r in rows}) > 1


def test_repeats_are_dropped_behind_the_shuffle(spark):
    """Files of wide rows would otherwise be held whole by the tasks that read them."""
    from gridpanel.operators.clean import dedupe_rows

    rows = dedupe_rows(spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (2, "a")], "id int, `a.b` string"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange"):]
    assert plan.count("Exchange") == 1 and "Aggregate" not in below
    assert sorted(map(tuple, rows.collect()), key=str) == [(1, "a"), (1, None), (2, "a")]


def test_tasks_that_drop_repeats_stay_small(spark, monkeypatch):
    monkeypatch.setattr(clean, "TASK_ROWS", 100)
    rows = clean.dedupe_rows(spark.range(5000).selectExpr("id % 2500 AS id", "string(id % 5) AS text"))
    sizes = rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert sum(sizes) == 2500 and len(sizes) == 50 and max(sizes) < 200


def test_repeats_are_judged_by_columns_that_are_not_kept(spark):
    rows = spark.createDataFrame(
        [(1, "a", 0.0), (1, "a", -0.0), (1, "b", 0.0), (1, None, 0.0), (1, None, 0.0), (1, "a", None), (2, "a", 0.0)], "id int, `a.b` string, v double")
    assert sorted(r.id for r in clean.dedupe_rows(rows, ["id"]).collect()) == sorted(r.id for r in clean.dedupe_rows(rows).collect()) == [1] * 4 + [2]


def test_dates_are_not_worked_out_again_to_test_for_months(spark):
    rows = spark.createDataFrame([("2020-01-15", "2020-03-02", 6.0), (None, None, 1.0)], "date_start string, date_end string, best double")
    months = spread_over_months(clean.parse_dates(rows.repartition(2)))
    text = StringIO()
    with redirect_stdout(text):
        months.explain(True)
    physical = text.getvalue().split("== Physical Plan ==")[1]
    assert not any("Filter" in line and "RLIKE" in line for line in physical.splitlines())
    assert sorted((r.month, r.share) for r in months.collect()) == [(date(2020, 2, 1), 3.0), (date(2020, 3, 1), 3.0)]
