"""Scaling: standard scores fitted on train rows, min-max and log intensity over a whole raster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_standard(train: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: n_train, mean, population std and the divisor (1 when std is 0).

    One aggregate pass over the train rows; the result is a tiny table.
    ``ml.StandardScaler`` would use the sample std instead.
    """
    aggs = [F.count(F.lit(1)).alias("n_train")]
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs)
    stack = ", ".join(f"'{f}', `m_{f}`, `s_{f}`" for f in features)
    fitted = row.selectExpr("n_train", f"stack({len(features)}, {stack}) AS (feature, mean, std)")
    return fitted.select(
        "feature", F.col("n_train").cast("bigint").alias("n_train"), "mean", "std",
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("divisor"),
    )


def apply_standard(df: DataFrame, fitted: DataFrame, features: list[str], prefix: str = "x_") -> DataFrame:
    """Add ``prefix + feature = (x - mean) / divisor`` using a fitted one-row-per-feature table."""
    wide = fitted.groupBy().pivot("feature", features).agg(
        F.first(F.struct("mean", "divisor"))
    )
    wide = wide.select(*[F.col(f).alias(f"_fit_{f}") for f in features])
    out = df.crossJoin(F.broadcast(wide))
    cols = {
        f"{prefix}{f}": (F.col(f).cast("double") - F.col(f"_fit_{f}.mean")) / F.col(f"_fit_{f}.divisor")
        for f in features
    }
    return out.withColumns(cols).drop(*[f"_fit_{f}" for f in features])


def minmax_scale(df: DataFrame, value: str = "value", out: str = "scaled", by: list[str] | None = None) -> DataFrame:
    """``(v - lo) / (hi - lo)`` with lo, hi over all non-NULL values (per ``by`` group).

    NULL stays NULL; a constant input gives 0.  ``ml.MinMaxScaler`` would map a
    constant to 0.5.  The statistics are a small aggregate joined back.
    """
    by = by or []
    stats = df.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    j = df.crossJoin(F.broadcast(stats)) if not by else df.join(F.broadcast(stats), by, "left")
    v, lo, hi = F.col(value), F.col("_lo"), F.col("_hi")
    scaled = F.when(v.isNull(), None).when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo))
    return j.withColumn(out, scaled).drop("_lo", "_hi")


def log_normalize(df: DataFrame, value: str = "value", out: str = "intensity", by: list[str] | None = None) -> DataFrame:
    """``(ln v - ln vmin) / (ln vmax - ln vmin)`` with vmin the smallest positive value.

    Non-positive values give NULL, and so does every cell when vmax = vmin or
    no value is positive.
    """
    by = by or []
    stats = df.groupBy(*by).agg(
        F.min(F.when(F.col(value) > 0, F.col(value))).alias("_vmin"), F.max(value).alias("_vmax")
    )
    j = df.crossJoin(F.broadcast(stats)) if not by else df.join(F.broadcast(stats), by, "left")
    v, vmin, vmax = F.col(value), F.col("_vmin"), F.col("_vmax")
    ok = (v > 0) & vmin.isNotNull() & (vmax > vmin)
    inten = F.when(ok, (F.log(v) - F.log(vmin)) / (F.log(vmax) - F.log(vmin)))
    return j.withColumn(out, inten).drop("_vmin", "_vmax")


def frame_numbers(months: DataFrame, month: str = "month") -> DataFrame:
    """Number distinct months from 0 in time order (a calendar-bounded table)."""
    return months.select(month).distinct().withColumn(
        "frame", (F.row_number().over(Window.orderBy(month)) - 1).cast("int")
    )
