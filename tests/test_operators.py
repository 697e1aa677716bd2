"""Hand-worked cases for the column and table operators, on small rows built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpanel.functions.dates import duration_seconds, parse_timestamp_text
from gridpanel.functions.grid import point_cell
from gridpanel.functions.labels import HEATMAP_EDGES, severity_class
from gridpanel.functions.text import trim_unicode
from gridpanel.grid import NORTH_GRID, SOUTH_GRID, GridSpec
from gridpanel.operators import clean as C
from gridpanel.operators import profile as P
from gridpanel.operators import scores as S
from gridpanel.operators.quantile import winsorize
from gridpanel.operators.scale import apply_standard, fit_standard, log_normalize, minmax_scale
from gridpanel.operators.spread import OVERLAP, month_frames, spread_over_months
from gridpanel.operators.stencil import neighbours


def test_parse_dates_keeps_only_valid_iso_text(spark):
    texts = ["2019-03-14 00:00:00.000", " 2019-03-14", "2019-02-30", "14/03/2019", "unknown", "NaT", "", None,
             "2020-01-01 12:30:45.123456", "\t2021-05-06 01:02:03"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp_text(F.col("t")).cast("string")).collect()]
    assert got == ["2019-03-14 00:00:00", "2019-03-14 00:00:00", None, None, None, None, None, None,
                   "2020-01-01 12:30:45.123456", "2021-05-06 01:02:03"]


def test_trim_removes_unicode_white_space_only_at_the_ends(spark):
    texts = ["  Sudan\t", "  South  Sudan ", " ", None, "Côte d'Ivoire　"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(trim_unicode(F.col("t"))).collect()]
    assert got == ["Sudan", "South  Sudan", "", None, "Côte d'Ivoire"]


def test_grid_cells_follow_both_numberings(spark):
    pts = [(-90.0, -180.0), (90.0, 180.0), (8.1, 36.9), (95.0, -181.5), (None, 1.0), (float("nan"), 1.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    rs, c, cs = point_cell(F.col("lat"), F.col("lon"), SOUTH_GRID)
    rn, _, cn = point_cell(F.col("lat"), F.col("lon"), NORTH_GRID)
    got = [tuple(r) for r in df.select(rs, rn, c, cs, cn).collect()]
    assert got[0] == (0, 99, 0, 0, 19800)
    assert got[1][3] == 19999
    assert got[2][:3] == (54, 45, 120)
    assert got[3][0] == 99 and got[3][2] == 0
    assert got[4] == (None, None, None, None, None)
    assert got[5] == (None, None, None, None, None)


def test_severity_classes_are_right_closed(spark):
    vals = [0.0, 1e-12, 5.0, 5.0000000001, 20.0, 21.0, -1.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert [r[0] for r in df.select(severity_class(F.col("x"))).collect()] == [0, 0, 1, 1, 2, 3, 0, 0]
    assert [r[0] for r in df.select(severity_class(F.col("x"), HEATMAP_EDGES)).collect()] == [0, 0, 1, 1, 2, 2, 0, 0]


def test_winsorize_caps_at_interpolated_quantile(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "best double")
    rows = winsorize(df).orderBy("best").collect()
    assert rows[0]["cap"] == pytest.approx(96.16)
    assert [r["best_w"] for r in rows] == pytest.approx([1, 2, 3, 4, 96.16])


def test_dedupe_treats_nan_and_null_as_equal_and_keeps_white_space(spark):
    rows = [(1, float("nan"), None, "a"), (1, float("nan"), None, "a"), (1, float("nan"), None, "a "), (2, 1.0, 1, "b")]
    df = spark.createDataFrame(rows, "id int, x double, y int, s string")
    assert C.dedupe_rows(df).count() == 3


def test_normalized_names_reject_collisions():
    assert C.normalized_names([" Date_Start", "LATITUDE"]) == ["date_start", "latitude"]
    with pytest.raises(ValueError):
        C.normalized_names(["Best", " best "])


def test_spread_examples(spark):
    rows = [(1, "2020-01-01", "2020-03-01"), (2, "2020-01-15", "2020-03-10"), (3, "2020-01-15", "2020-01-15"),
            (4, "2024-12-31", "2024-12-31")]
    df = spark.createDataFrame(rows, "id int, s string, e string").select(
        "id", F.col("s").cast("timestamp_ntz").alias("date_start"), F.col("e").cast("timestamp_ntz").alias("date_end"),
        F.lit(9.0).alias("best"))
    got = sorted((r["id"], str(r["month"]), r["share"]) for r in spread_over_months(df).collect())
    assert got == [(1, "2020-01-01", 3.0), (1, "2020-02-01", 3.0), (1, "2020-03-01", 3.0),
                   (2, "2020-02-01", 4.5), (2, "2020-03-01", 4.5), (3, "2020-02-01", 9.0), (4, "2025-01-01", 9.0)]
    ov = sorted((r["id"], str(r["month"]), r["share"]) for r in spread_over_months(df, mode=OVERLAP).collect())
    assert [x for x in ov if x[0] == 2] == [(2, "2020-01-01", 3.0), (2, "2020-02-01", 3.0), (2, "2020-03-01", 3.0)]
    assert [x for x in ov if x[0] == 3] == [(3, "2020-01-01", 9.0)]
    frames = [(str(r["month"]), r["frame"]) for r in month_frames(spread_over_months(df)).orderBy("frame").collect()]
    assert frames == [("2020-01-01", 0), ("2020-02-01", 1), ("2020-03-01", 2), ("2025-01-01", 3)]


def test_stencil_on_a_three_by_three_grid(spark):
    grid = GridSpec(3, 3, "north")
    rows = [(0, r, c, r * 3 + c + 1) for r in range(3) for c in range(3)]
    df = spark.createDataFrame(rows, "frame int, grid_r int, grid_c int, level int")
    got = {(r["grid_r"], r["grid_c"]): (r["level"], r["north"], r["south"], r["east"], r["west"])
           for r in neighbours(df, grid=grid).collect()}
    assert got[(1, 1)] == (5, 2, 8, 6, 4)
    assert got[(0, 2)] == (3, None, 6, 1, 2)
    assert got[(2, 0)] == (7, 4, None, 8, 9)


def test_standard_scale_fits_on_train_only(spark):
    df = spark.createDataFrame([(1.0, "train"), (2.0, "train"), (3.0, "train"), (4.0, "test")], "x double, split string")
    fitted = fit_standard(df.filter("split = 'train'"), ["x"])
    got = [r["x_x"] for r in apply_standard(df, fitted, ["x"]).orderBy("x").collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745, 2.449490], abs=1e-6)
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert fit_standard(const, ["x"]).collect()[0]["divisor"] == 1.0


def test_minmax_and_log_normalize(spark):
    df = spark.createDataFrame([(0, 0, 1.0), (0, 1, None), (1, 0, 3.0), (1, 1, 5.0)], "grid_r int, grid_c int, value double")
    got = {(r["grid_r"], r["grid_c"]): r["scaled"] for r in minmax_scale(df).collect()}
    assert got == {(0, 0): 0.0, (0, 1): None, (1, 0): 0.5, (1, 1): 1.0}
    const = spark.createDataFrame([(7.0,), (7.0,)], "value double")
    assert [r["scaled"] for r in minmax_scale(const).collect()] == [0.0, 0.0]
    ln = spark.createDataFrame([(0.0,), (1.0,), (math.e,), (math.e ** 2,)], "value double")
    got = sorted((r["value"], r["intensity"]) for r in log_normalize(ln).collect())
    assert got[0][1] is None
    assert [g[1] for g in got[1:]] == pytest.approx([0.0, 0.5, 1.0])


def test_moments_match_the_worked_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "x double")
    r = P.moments(df, ["x"], "t").collect()[0]
    assert r["mean"] == pytest.approx(22.0)
    assert r["variance"] == pytest.approx(1902.5)
    assert r["skewness"] == pytest.approx(2.232396, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(4.986866, abs=1e-6)
    const = spark.createDataFrame([(3.0,)] * 4, "x double")
    c = P.moments(const, ["x"], "t").collect()[0]
    assert c["skewness"] == 0.0 and c["kurtosis"] == 0.0


def test_quantiles_interpolate_and_ignore_nan(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = P.describe(df, ["x"], "t").collect()[0]
    want = np.percentile([1, 2, 3, 4, 100], [25, 50, 75])
    assert (r["count"], r["p25"], r["p50"], r["p75"]) == (5, *want)
    assert r["std"] == pytest.approx(np.std([1, 2, 3, 4, 100], ddof=1))


def test_histogram_and_kde_against_numpy(spark):
    rng = np.random.default_rng(1)
    xs = np.round(rng.normal(10, 3, 300), 2)
    df = spark.createDataFrame([(float(v),) for v in xs] + [(None,)], "x double")
    long = P.long_values(df, ["x"], kind="double")
    hist = [r["rows"] for r in P.histogram(long, ["column"], 15).orderBy("bin").collect()]
    counts, _ = np.histogram(xs, bins=15, range=(xs.min(), xs.max()))
    assert hist == list(counts)
    curve = P.kde_curve(long, ["column"], 200, 15).orderBy("point").collect()
    h = xs.std(ddof=1) * len(xs) ** (-0.2)
    grid = np.linspace(xs.min(), xs.max(), 200)
    dens = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / h) ** 2).sum(1) / (len(xs) * h * math.sqrt(2 * math.pi))
    assert [r["density"] for r in curve] == pytest.approx(list(dens), rel=1e-9)
    width = (xs.max() - xs.min()) / 15
    assert curve[17]["curve"] == pytest.approx(dens[17] * len(xs) * width, rel=1e-9)


def test_sentinels_match_whole_cells_only(spark):
    rows = [(" ?", 1), ("?", 2), ("  ?", 3), ("n/a", 4), ("N/A", 5), ("missing", 6), ("Missing", 7), (None, 8)]
    df = spark.createDataFrame(rows, "s string, n bigint")
    hits = {r["column"]: r["hits"] for r in P.sentinel_hits(df, "t").collect()}
    assert hits == {"s": 4, "n": 0}
    got = [r["s"] for r in P.replace_sentinels(df).orderBy("n").collect()]
    assert got == [None, None, "  ?", "n/a", None, None, "Missing", None]


def test_distinct_counts_ignore_nan_and_null(spark):
    rows = [(1.0, " a"), (float("nan"), "a"), (None, "a"), (1.0, " a"), (2.0, None)]
    df = spark.createDataFrame(rows, "x double, s string")
    got = {r["column"]: r["distinct"] for r in P.distinct_counts(df, "t").collect()}
    assert got == {"x": 2, "s": 2}
    approx = {r["column"]: r["approx_distinct"] for r in P.approx_distinct_counts(df, "t").collect()}
    assert approx == got


def test_kendall_chi2_and_mutual_information_examples(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (3.0, 3.0)], "x double, y double")
    tau = S.kendall_tau_b(S.combination_counts(df, ["x", "y"]), ["x", "y"], [("x", "y")]).collect()[0]
    assert tau["tau"] == pytest.approx(0.8)
    df2 = spark.createDataFrame([(1.0, 0), (1.0, 0), (0.0, 1), (0.0, 1)], "x double, y int")
    combos = S.combination_counts(df2, ["x", "y"])
    assert S.chi2_scores(combos, ["x"], "y").collect()[0]["chi2"] == pytest.approx(2.0)
    assert S.mutual_info_discrete(combos, ["x"], "y").collect()[0]["mi"] == pytest.approx(math.log(2))


def test_kendall_matrix_is_symmetric_with_null_for_constant(spark):
    rng = np.random.default_rng(4)
    rows = [(float(a), float(b), 1.0) for a, b in rng.integers(0, 4, size=(60, 2))]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    m = {(r["a"], r["b"]): r["tau"] for r in S.kendall_matrix(S.combination_counts(df, ["a", "b", "c"]), ["a", "b", "c"]).collect()}
    assert m[("a", "b")] == pytest.approx(m[("b", "a")])
    assert m[("a", "a")] == 1.0 and m[("a", "c")] is None
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    conc = disc = 0
    for i in range(len(x)):
        for j in range(i + 1, len(x)):
            s = np.sign(x[i] - x[j]) * np.sign(y[i] - y[j])
            conc += s > 0
            disc += s < 0
    n0 = len(x) * (len(x) - 1) / 2
    tx = sum(c * (c - 1) / 2 for c in np.unique(x, return_counts=True)[1])
    ty = sum(c * (c - 1) / 2 for c in np.unique(y, return_counts=True)[1])
    assert m[("a", "b")] == pytest.approx((conc - disc) / math.sqrt((n0 - tx) * (n0 - ty)))


def test_select_k_best_ties_go_to_later_position(spark):
    scores = spark.createDataFrame([("a", 1, 2.0), ("b", 2, 2.0), ("c", 3, None), ("d", 4, 1.0)],
                                   "feature string, position int, score double")
    got = {r["feature"]: r["selected"] for r in S.select_k_best(scores, 1).collect()}
    assert got == {"a": False, "b": True, "c": False, "d": False}


def test_durations_to_seconds(spark):
    texts = ["0 days 00:01:36.087918", "0 days 01:00:00", "1 days 00:00:01.5", None, "bad"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(duration_seconds(F.col("t"))).collect()]
    assert got == [96.087918, 3600.0, 86401.5, None, None]


def test_training_set_drops_each_splits_last_frame_and_takes_next_level(spark):
    from gridpanel.operators.stencil import training_set

    grid = GridSpec(2, 3, "north")
    frames = [0, 1, 2, 348, 349, 350, 351, 500]
    rows = [(f, r, c, float((f + r + c) % 4)) for f in frames for r in range(2) for c in range(3)]
    levels = spark.createDataFrame(rows, "frame int, grid_r int, grid_c int, level double").repartition("frame")
    cov = spark.createDataFrame([(0, 0, 0.5, 0.25)], "grid_r int, grid_c int, pop_density double, gdp_per_head double")
    out = {(r["frame"], r["grid_r"], r["grid_c"]): r for r in training_set(levels, cov, grid=grid).collect()}
    assert sorted({k[0] for k in out}) == [0, 1, 2, 349, 350]
    r = out[(2, 0, 0)]
    assert r["split"] == "train" and r["target"] == ((348 + 0) % 4) / 3
    assert r["c"] == 2 / 3 and r["n"] is None and r["s"] == 3 / 3 and r["e"] == 3 / 3 and r["w"] == (2 + 2) % 4 / 3
    assert r["pop_density"] == 0.5 and out[(2, 1, 1)]["pop_density"] is None
    assert out[(350, 1, 2)]["split"] == "test" and out[(350, 1, 2)]["target"] == ((351 + 3) % 4) / 3
