"""Model-ready datasets from the feature panel: time split, standard scaling, PCA, balancing, export.

The panel is split by month, scaled with statistics fitted on train rows
only, and reduced or balanced from there.  Only fitted statistics (15 means
and deviations, a 15 × 15 covariance, four class counts) reach the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators import balance
from gridpanel.operators.panel import FEATURE_COLUMNS, class_balance, temporal_split
from gridpanel.operators.reduce import PCAModel, fit_pca
from gridpanel.operators.scale import apply_standard, fit_standard
from gridpanel.plans.events import DEFAULT_TEST_START, MEASURED, cleaned_events, feature_panel
from gridpanel.session import fresh_dir, job_dir, materialize
from gridpanel.sources.sinks import write_parquet

KEYS = ["month", "cell_id"]
FEATURES = list(FEATURE_COLUMNS)
SCALED = [f"x_{f}" for f in FEATURES]
DEFAULT_COMPONENTS = 20
BALANCE_METHODS = (None, "smote", "undersample")


def split_panel(spark: SparkSession, root: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    """The feature panel with its split, computed once into the shared folder.

    Fitting the scaler and applying it both read the panel, so it is
    materialised rather than rebuilt (aggregation, densification and the
    per-cell window) for each pass.
    """
    return materialize(temporal_split(feature_panel(cleaned_events(spark, root, MEASURED)), test_start))


def scale_splits(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fitted scaler table, panel with x_ features), fitted on train rows only."""
    fitted = fit_standard(panel.filter(F.col("split") == "train"), FEATURES)
    scaled = apply_standard(panel, fitted, FEATURES)
    return fitted, scaled


def model_ready(spark: SparkSession, root: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    _, scaled = scale_splits(split_panel(spark, root, test_start))
    return scaled.select(*KEYS, "split", "label", *SCALED)


def model_ready_splits(spark: SparkSession, root: str, out_dir: str | None = None,
                       test_start: str = DEFAULT_TEST_START, q: float = 0.99) -> DataFrame:
    """Every panel row with its split, label and the 15 features standardised on train.

    Runs the whole preprocessing job, which writes its artifacts to ``out_dir`` (by default a new
    folder below the shared one), and returns the scaled rows as written.
    """
    out = run_preprocessing(spark, root, out_dir or fresh_dir(spark, "preprocessing"), test_start, q)["out_dir"]
    return spark.read.parquet(f"{out}/scaled").select(*KEYS, "split", "label", *SCALED)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """The scaler: per feature n_train, mean, population std and divisor (1 when std is 0)."""
    panel = temporal_split(feature_panel(cleaned_events(spark, root, MEASURED)), DEFAULT_TEST_START)
    return fit_standard(panel.filter(F.col("split") == "train"), FEATURES)


def scaled_train(spark: SparkSession, root: str) -> DataFrame:
    return model_ready(spark, root).filter(F.col("split") == "train").drop("split")


def write_components(scaled: DataFrame, train: DataFrame, out: str, n_components: int) -> PCAModel:
    """Fit components on ``train``; write their loadings with variance ratios and both splits' projections."""
    model = fit_pca(train, SCALED, n_components)
    write_parquet(model.loadings(scaled.sparkSession), f"{out}/pca_loadings")
    for split in ("train", "test"):
        write_parquet(model.transform(scaled.filter(F.col("split") == split), KEYS), f"{out}/pca_{split}")
    return model


def pca_projection(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Loadings, eigenvalues and variance ratios of the components of the scaled train rows.

    Both splits' projections are written beside them in ``out_dir``, by default a new folder.
    """
    out = (out_dir or fresh_dir(spark, "pca_projection")).rstrip("/")
    scaled = materialize(model_ready(spark, root), "scaled")
    write_components(scaled, scaled.filter(F.col("split") == "train"), out, DEFAULT_COMPONENTS)
    return spark.read.parquet(f"{out}/pca_loadings")


def undersample_balance(spark: SparkSession, root: str, seed: int = balance.DEFAULT_SEED) -> DataFrame:
    """Every label of the scaled train rows cut to the minority count, by seeded draws."""
    train = materialize(scaled_train(spark, root))
    return balance.undersample(train, KEYS, "label", seed).select(*KEYS, "label", *SCALED)


def check_balance(method: str | None) -> None:
    if method not in BALANCE_METHODS:
        raise ValueError(f"balance must be one of {BALANCE_METHODS}, not {method!r}")


def run_preprocessing(spark: SparkSession, root: str, out_dir: str | None = None,
                      test_start: str = DEFAULT_TEST_START, q: float = 0.99,
                      balance_method: str | None = None, n_components: int = DEFAULT_COMPONENTS,
                      seed: int = balance.DEFAULT_SEED) -> dict:
    """The whole preprocessing job: every artifact written below ``out_dir``.

    Artifacts: unscaled train and test panels, scaled features (Parquet),
    labels per split, train class counts and shares, PCA loadings, variance
    ratios and both projections, and the run configuration as JSON.  Every
    artifact is written with overwrite, so a rerun after a stop replaces
    what an interrupted run left.  The panel is written once and read back,
    which cuts its lineage before the several readers that follow.
    """
    check_balance(balance_method)
    out = (out_dir or job_dir(spark, "preprocessing")).rstrip("/")
    panel = temporal_split(feature_panel(cleaned_events(spark, root, MEASURED), q=q), test_start)
    write_parquet(panel, f"{out}/panel")
    panel = spark.read.parquet(f"{out}/panel")
    for split in ("train", "test"):
        part = panel.filter(F.col("split") == split).drop("split")
        write_parquet(part.select(*KEYS, *[c for c in part.columns if c not in KEYS]), f"{out}/{split}")
        write_parquet(part.select(*KEYS, "label"), f"{out}/labels_{split}")
    fitted, scaled = scale_splits(panel)
    write_parquet(fitted, f"{out}/scaler")
    write_parquet(scaled.select(*KEYS, "split", "label", *SCALED), f"{out}/scaled", partition_by=["split"])
    scaled = spark.read.parquet(f"{out}/scaled")
    train = scaled.filter(F.col("split") == "train").drop("split")
    if balance_method == "undersample":
        train = balance.undersample(train, KEYS, "label", seed)
    elif balance_method == "smote":
        from gridpanel.plans.neighbors import oversample

        train = oversample(train, seed=seed)
    # Without balancing the table is empty, so that none of an earlier run stays.
    write_parquet(train if balance_method else train.filter(F.lit(False)), f"{out}/train_balanced")
    counts = class_balance(scaled.filter(F.col("split") == "train")).filter(F.col("split") == "train")
    write_parquet(counts, f"{out}/class_balance")
    model = write_components(scaled, train, out, n_components)
    config = {
        "test_start": test_start, "winsor_quantile": q, "balance": balance_method,
        "n_components_requested": n_components, "n_components": int(model.components.shape[0]),
        "seed": seed, "features": FEATURES, "grid": {"rows": 100, "cols": 200, "origin": "south"},
        "variance_ratio": model.variance_ratio.tolist(),
    }
    spark.createDataFrame([(json.dumps(config),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{out}/config"
    )
    return {"out_dir": out, "class_balance": [r.asDict() for r in counts.collect()], "config": config}
