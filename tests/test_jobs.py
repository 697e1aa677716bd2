"""Jobs that write artifacts, run over the smallest stored tables."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from gridpanel.operators import clean
from gridpanel.plans import covariates, events, heatmap, model, scores


def _lines(path: str) -> list[str]:
    with open(path) as fh:
        return fh.read().split("\n")


def test_level_frame_files_are_100_by_200_matrices(spark, sf001, scratch):
    out = os.path.join(scratch, "frames")
    written = heatmap.level_frame_files(spark, sf001, out)
    names = os.listdir(out)
    assert "union_grid.csv" in names and "grid_0.csv" in names
    lines = _lines(os.path.join(out, "grid_0.csv"))
    assert len(lines) == 101 and lines[-1] == ""
    assert all(len(line.split(",")) == 200 and set(line.split(",")) <= {"0.0", "1.0", "2.0", "3.0"} for line in lines[:-1])
    union = _lines(os.path.join(out, "union_grid.csv"))[:-1]
    assert len(union) == 100 and {v for line in union for v in line.split(",")} <= {"0", "1"}
    assert [r["line"] for r in written.filter("file_name = 'union_grid.csv'").orderBy("line_no").collect()] == union


def test_covariate_rasters_are_written(spark, sf001, scratch):
    out = os.path.join(scratch, "cov")
    cells = covariates.covariate_grid(spark, sf001, out)
    names = [n for n in os.listdir(out) if not n.startswith(".")]
    assert len(names) == 5 and all(len(_lines(os.path.join(out, n))) == 101 for n in names)
    one = cells.filter("gdp_2000 is not null").orderBy("cell_id").first()
    field = _lines(os.path.join(out, "gdp_grid_2000.csv"))[one["grid_r"]].split(",")[one["grid_c"]]
    assert float(field) == pytest.approx(one["gdp_2000"]) and len(field.split(".")[1]) == 9


def test_raster_fields_are_plain_and_quoted_only_where_needed(spark):
    rows = [(0, 0, 'A,"B', 1234.5, 0.0, 1e-12, None), (0, 1, None, float("nan"), 1e9, 1.0, 0.5)]
    cov = spark.createDataFrame(rows, "grid_r int, grid_c int, country_code string, gdp_2000 double, "
                                      "density_2000 double, gdp_norm double, density_norm double")
    lines = {r["file_name"]: r["line"] for r in covariates.raster_lines(cov).collect()}
    assert lines == {
        "country_codes.csv": '"A,""B",', "gdp_grid_2000.csv": "1234.500000000,",
        "pop_grid_2000.csv": "0.000000000,1000000000.000000000",
        "gdp_grid_normalized.csv": "0.000000000,1.000000000", "pop_grid_normalized.csv": ",0.500000000"}


def test_cleaning_logs_the_rows_of_each_rule(spark, sf001, caplog):
    with caplog.at_level("INFO", logger="gridpanel.plans.events"):
        kept = events.clean_events(spark, sf001).count()
    audit = {r["reason"]: r["rows"] for r in events.cleaning_audit(spark, sf001).collect()}
    assert audit["kept"] == kept and str(audit) in caplog.text
    empty, counts = clean.clean_events_observed(events.raw_events(spark, sf001).limit(0))
    assert empty.count() == 0 and set(counts.as_dict().values()) == {0}


def test_stencil_tables_are_written_per_split(spark, sf001, scratch):
    rows = heatmap.stencil_training_set(spark, sf001, scratch)
    key = ["split", "frame", "grid_r", "grid_c"]
    features, targets = (spark.read.parquet(os.path.join(scratch, n)) for n in ("features", "targets"))
    assert set(targets.columns) == {*key, "target"} and "target" not in features.columns
    assert features.count() == targets.count() == rows.count()


def test_selected_stencils_keep_original_order(spark, sf001, scratch):
    out = os.path.join(scratch, "sel")
    chosen = scores.select_k_best(spark, sf001, out).filter("scorer = 'chi2' and selected").orderBy("position")
    keep = [r["feature"] for r in chosen.collect()]
    order = ["c", "n", "s", "e", "w", "pop_density", "gdp_per_head"]
    assert len(keep) == 5 and keep == [f for f in order if f in keep]
    assert spark.read.parquet(os.path.join(out, "chi2", "split=train")).columns == [
        "frame", "grid_r", "grid_c", *keep, "target"]


def test_preprocessing_writes_every_artifact_and_reruns_replace(spark, sf001, scratch):
    out = os.path.join(scratch, "prep")
    result = model.run_preprocessing(spark, sf001, out)
    for name in ("panel", "train", "test", "labels_train", "labels_test", "scaler", "scaled", "class_balance",
                 "pca_loadings", "pca_train", "pca_test", "config"):
        assert os.path.isdir(os.path.join(out, name)), name
    config = json.loads(spark.read.text(os.path.join(out, "config")).collect()[0][0])
    assert config["n_components"] == 15 and config["n_components_requested"] == 20
    shares = [r["share"] for r in result["class_balance"]]
    assert sum(shares) == pytest.approx(1.0)
    n_train = spark.read.parquet(os.path.join(out, "train")).count()
    model.run_preprocessing(spark, sf001, out)
    assert spark.read.parquet(os.path.join(out, "train")).count() == n_train
    scaled = spark.read.parquet(os.path.join(out, "scaled")).filter(F.col("split") == "train")
    means = scaled.agg(F.avg("x_deaths"), F.stddev_pop("x_deaths")).collect()[0]
    assert means[0] == pytest.approx(0.0, abs=1e-9) and means[1] == pytest.approx(1.0)
    with pytest.raises(ValueError):
        model.run_preprocessing(spark, sf001, out, balance_method="bootstrap")
