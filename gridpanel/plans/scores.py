"""Feature scores of the stencil training set against next frame's level.

The target is the integer level ``round(target · 3)``.  Features keep their
order c, n, s, e, w, pop_density, gdp_per_head (positions 1 to 7).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators import scores as S
from gridpanel.plans.heatmap import stencil_rows
from gridpanel.session import fresh_dir, materialize
from gridpanel.sources.sinks import write_parquet

FEATURES = ["c", "n", "s", "e", "w", "pop_density", "gdp_per_head"]
MATRIX_COLUMNS = FEATURES + ["y"]
STRONG = 0.65
CHI2_K = 5
MI_K = 10


def with_level_target(stencil: DataFrame) -> DataFrame:
    return stencil.withColumn("y", F.round(F.col("target") * 3).cast("int"))


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return with_level_target(stencil_rows(spark, root).filter(F.col("split") == "train"))


def combos(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (features, y) combinations of the train rows with counts, computed once.

    Every score reads only this table, so the stencil set behind it is
    built once however many scores follow.
    """
    return materialize(S.combination_counts(train_rows(spark, root), MATRIX_COLUMNS))


def kendall_matrix(spark: SparkSession, root: str) -> DataFrame:
    return S.kendall_matrix(combos(spark, root), MATRIX_COLUMNS)


def strong_correlations(spark: SparkSession, root: str) -> DataFrame:
    return S.strong_pairs(kendall_matrix(spark, root), MATRIX_COLUMNS, STRONG)


def chi2_scores(spark: SparkSession, root: str) -> DataFrame:
    return S.chi2_scores(combos(spark, root), FEATURES, "y")


def mutual_info_discrete(spark: SparkSession, root: str) -> DataFrame:
    return S.mutual_info_discrete(combos(spark, root), FEATURES, "y")


def mutual_info_knn(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-neighbour mutual information estimate (k = 3) per stencil feature, floored at 0."""
    return S.mutual_info_knn(combos(spark, root), FEATURES, "y", 3)


def selections(c: DataFrame) -> DataFrame:
    """(scorer, feature, position, score, selected) for chi2 with k = 5 and mi with k = 10, clamped."""
    chi = S.select_k_best(S.chi2_scores(c, FEATURES, "y").withColumnRenamed("chi2", "score"),
                          min(CHI2_K, len(FEATURES)))
    mi = S.select_k_best(S.mutual_info_discrete(c, FEATURES, "y").withColumnRenamed("mi", "score"),
                         min(MI_K, len(FEATURES)))
    return chi.select(F.lit("chi2").alias("scorer"), "*").unionByName(
        mi.select(F.lit("mi").alias("scorer"), "*")).select("scorer", "feature", "position", "score", "selected")


def select_k_best(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each scorer's scores and choice of features.

    The stencil rows reduced to the chosen columns, in their original order, are written per scorer and
    split to ``out_dir/<scorer>/split=<split>``, by default in a new folder below the shared one.
    """
    out = (out_dir or fresh_dir(spark, "select_k_best")).rstrip("/")
    rows = materialize(stencil_rows(spark, root), "stencil_rows")
    train = with_level_target(rows.filter(F.col("split") == "train"))
    chosen = materialize(selections(materialize(S.combination_counts(train, MATRIX_COLUMNS))), "selections")
    picks = chosen.filter("selected").orderBy("position").collect()  # at most one row per scorer and feature
    for scorer in ("chi2", "mi"):
        keep = [r["feature"] for r in picks if r["scorer"] == scorer]
        write_parquet(rows.select("split", "frame", "grid_r", "grid_c", *keep, "target"), f"{out}/{scorer}",
                      partition_by=["split"])
    return chosen


def stencil_feature_scores(spark: SparkSession, root: str) -> DataFrame:
    """Kendall tau-b with y, chi-square, exact mutual information and the five chosen by chi-square."""
    c = combos(spark, root)
    tau = S.kendall_tau_b(c, MATRIX_COLUMNS, [(f, "y") for f in FEATURES]).select(
        F.col("a").alias("feature"), F.col("tau").alias("kendall_tau"))
    chi = S.chi2_scores(c, FEATURES, "y")
    mi = S.mutual_info_discrete(c, FEATURES, "y").select("feature", F.col("mi").alias("mutual_info"))
    chosen = S.select_k_best(chi.withColumnRenamed("chi2", "score"), CHI2_K).select(
        "feature", F.col("selected").alias("chosen"))
    out = chi.join(tau, "feature", "left").join(mi, "feature", "left").join(chosen, "feature")
    return out.select("feature", "position", "kendall_tau", "chi2", "mutual_info", "chosen")
