"""Column profiles of any table: shape, distinct values, frequencies, quantiles and moments.

Every profile is one or two aggregate passes over the table.  Statistics that
only need a running state (counts, sums, moments) are computed in one wide
aggregate, so each row is read once and partially aggregated on its own
partition.  Statistics that need the values themselves as keys (distinct
counts, frequencies, exact quantiles, histograms) unpivot the columns into
long ``(column, value)`` rows first, so that Spark can hash-partition the work
by column and value rather than funnelling a whole column into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
)

from gridpanel.functions.text import SENTINEL_TOKENS
from gridpanel.session import materialize

INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
FLOATING = (FloatType, DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating-point columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGRAL + FLOATING)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN taken as missing (NULL)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, FLOATING):
        return F.when(~F.isnan(c), c)
    return c


def as_text(df: DataFrame, name: str) -> Column:
    """A column's values as text for use as a grouping key, NaN as NULL.

    Integers print in plain decimal and doubles with a round-trip exact
    representation, so distinct values stay distinct; -0.0 is folded into 0.0
    as numeric comparison does.
    """
    dtype = df.schema[name].dataType
    c = present(df, name)
    if isinstance(dtype, FLOATING):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def long_values(df: DataFrame, columns: list[str], value: Column | None = None,
                kind: str = "string") -> DataFrame:
    """Rows ``(column, value)`` for each input row and listed column.

    ``kind='string'`` keys values as text (see :func:`as_text`);
    ``kind='double'`` casts them to double with NaN as NULL.
    """
    if kind == "string":
        cols = [as_text(df, c).alias(c) for c in columns]
    else:
        cols = [present(df, c).cast("double").alias(c) for c in columns]
    wide = df.select(*cols)
    return wide.unpivot([], columns, "column", "value")


def type_names(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, type, the table's rows and columns, non-NULL cells.

    A single aggregate pass: ``count(c)`` for every column and ``count(*)``.
    NaN is a value here, not a missing cell.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(names)]
    row = df.agg(*aggs)
    types = type_names(df)
    entries = ", ".join(
        f"{i}, '{_sql_str(c)}', '{types[c]}', `_nn{i}`" for i, c in enumerate(names)
    )
    out = row.selectExpr("_rows", f"stack({len(names)}, {entries}) AS (position, column, type, non_null)")
    return out.select(
        F.lit(table_name).alias("table_name"), "column", F.col("position").cast("int").alias("position"),
        "type", F.col("_rows").cast("bigint").alias("rows"), F.lit(len(names)).cast("int").alias("n_columns"),
        F.col("non_null").cast("bigint").alias("non_null"),
    )


def _sql_str(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def distinct_counts(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct non-NULL, non-NaN values per column.

    Long ``(column, value)`` rows are reduced to distinct pairs by a hash
    aggregate (partial on every partition, so repeats never cross the
    network twice), then counted per column.  Every column of the table gets
    a row, 0 when it holds no value.
    """
    columns = columns or df.columns
    pairs = long_values(df, columns).filter(F.col("value").isNotNull()).distinct()
    counts = pairs.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (
        F.broadcast(names).join(counts, "column", "left")
        .select(F.lit(table_name).alias("table_name"), "column",
                F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"))
    )


# log2 of the hashes a sketch keeps: counts are exact up to about 16,000 and within 1% (one deviation) beyond.
SKETCH_BITS = 14


def approx_distinct_counts(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct counts from one theta sketch per column, built in one pass and merged across partitions."""
    columns = columns or df.columns
    # A sketch skips empty texts, so every value gets a first character.
    values = long_values(df, columns).select("column", F.concat(F.lit("="), "value").alias("value"))
    counts = values.groupBy("column").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("value", SKETCH_BITS)).alias("approx"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return F.broadcast(names).join(counts, "column", "left").select(
        F.lit(table_name).alias("table_name"), "column",
        F.coalesce("approx", F.lit(0)).cast("bigint").alias("approx_distinct"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency, share and rank of every non-NULL value of the listed columns.

    Long rows are counted per (column, value) with partial aggregation; the
    share divides by the column's non-NULL rows and rank orders values by
    frequency within the column (the window holds one column's distinct
    values, which are few for the columns this is asked of).
    """
    counts = (
        long_values(df, columns).filter(F.col("value").isNotNull())
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    )
    per_col = Window.partitionBy("column")
    ranked = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("value"))
    return counts.select(
        "column", "value", F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / F.sum("rows").over(per_col)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def value_counts_with_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column, value) with NULL as a value of its own; sums equal the row count."""
    counts = long_values(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("column", "value", F.col("rows").cast("bigint").alias("rows"))


def sentinel_hits(df: DataFrame, table_name: str, tokens: tuple[str, ...] = SENTINEL_TOKENS) -> DataFrame:
    """Per column: cells equal to a token (whole cell, exact) and whether there is any.

    One aggregate pass; non-string columns report 0.
    """
    strings = set(string_columns(df))
    aggs = [
        (F.count_if(F.col(c).isin(*tokens)) if c in strings else F.lit(0)).cast("bigint").alias(f"_h{i}")
        for i, c in enumerate(df.columns)
    ]
    row = df.agg(*aggs)
    entries = ", ".join(f"'{_sql_str(c)}', {i}, `_h{i}`" for i, c in enumerate(df.columns))
    out = row.selectExpr(f"stack({len(df.columns)}, {entries}) AS (column, position, hits)")
    return out.select(
        F.lit(table_name).alias("table_name"), "column", F.col("hits").cast("bigint").alias("hits"),
        (F.col("hits") > 0).alias("has_sentinel"), F.col("position").cast("int").alias("position"),
    )


def replace_sentinels(df: DataFrame, tokens: tuple[str, ...] = SENTINEL_TOKENS) -> DataFrame:
    """String cells equal to a token become NULL; everything else is unchanged."""
    strings = set(string_columns(df))
    return df.select(*[
        (F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) if c in strings else F.col(c))
        for c in df.columns
    ])


# ---------------------------------------------------------------- numeric summaries

def moments(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """n, mean, sample variance and std, bias-corrected skewness and excess kurtosis per column.

    One wide aggregate pass.  Spark's ``skewness`` and ``kurtosis`` are the
    population forms g1 and g2 (NULL on a constant column); they are
    corrected here to the sample estimators, NULL below 3 and 4 values and 0
    for a constant column.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = present(df, c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.var_samp(v).alias(f"v{i}"),
            F.skewness(v).alias(f"g1_{i}"), F.kurtosis(v).alias(f"g2_{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs)
    entries = ", ".join(
        f"'{_sql_str(c)}', `n{i}`, `m{i}`, `v{i}`, `g1_{i}`, `g2_{i}`, `lo{i}`, `hi{i}`"
        for i, c in enumerate(columns)
    )
    long = row.selectExpr(f"stack({len(columns)}, {entries}) AS (column, n, mean, variance, g1, g2, lo, hi)")
    n = F.col("n").cast("double")
    const = F.col("lo") == F.col("hi")
    skew = (
        F.when(F.col("n") < 3, F.lit(None).cast("double"))
        .when(const, F.lit(0.0))
        .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    )
    kurt = (
        F.when(F.col("n") < 4, F.lit(None).cast("double"))
        .when(const, F.lit(0.0))
        .otherwise(((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )
    return long.select(
        F.lit(table_name).alias("table_name"), "column", F.col("n").cast("bigint").alias("n"),
        "mean", "variance", F.sqrt("variance").alias("std"),
        skew.alias("skewness"), kurt.alias("kurtosis"),
    )


def exact_quantiles(long: DataFrame, keys: list[str], probs: tuple[float, ...],
                    value: str = "value") -> DataFrame:
    """Linearly interpolated quantiles at position ``p·(n−1)`` per key group; keys are not NULL.

    Values are first reduced to (key, value, count) by a hash aggregate and
    written once, divided into ranges of values.  Counts per range tell which
    ranges hold the wanted order statistics, and only those are ordered: the
    value at 0-based index i is the smallest one whose running count exceeds
    i.  So no task sees a whole group.  Returns one row per group with ``n``
    and ``q0, q1, ...``.
    """
    counts = long.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_k"))
    parts = int(long.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(
        counts.repartitionByRange(parts, *keys, value).withColumn("_range", F.spark_partition_id()), "value_counts")
    by_range = Window.partitionBy(*keys).orderBy("_range")
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_k").alias("_in")).select(  # at most one row per range and key
        *keys, "_range", "_in", (F.sum("_in").over(by_range) - F.col("_in")).alias("_before"),
        F.sum("_in").over(Window.partitionBy(*keys)).alias("_n"))
    held = F.lit(False)
    for p in probs:
        for index in (F.floor(F.lit(p) * (F.col("_n") - 1)), F.ceil(F.lit(p) * (F.col("_n") - 1))):
            held = held | ((index >= F.col("_before")) & (index < F.col("_before") + F.col("_in")))
    run = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(ranges.where(held), [*keys, "_range"]).select(
        *keys, value, (F.col("_before") + F.sum("_k").over(run)).alias("_cum"), "_n")
    aggs = [F.first("_n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo_idx = F.floor(pos)
        hi_idx = F.ceil(pos)
        aggs += [
            F.min(F.when(F.col("_cum") > lo_idx, F.col(value))).alias(f"_lo{i}"),
            F.min(F.when(F.col("_cum") > hi_idx, F.col(value))).alias(f"_hi{i}"),
            F.first(pos - lo_idx).alias(f"_fr{i}"),
        ]
    g = ranked.groupBy(*keys).agg(*aggs)
    outs = [
        (F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
        for i in range(len(probs))
    ]
    return g.select(*keys, F.col("n").cast("bigint").alias("n"), *outs)


def describe(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    Moments come from one wide aggregate; quartiles from
    :func:`exact_quantiles` over the long values.  A column without values
    has count 0 and NULL statistics.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = present(df, c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    entries = ", ".join(f"'{_sql_str(c)}', `n{i}`, `m{i}`, `s{i}`, `lo{i}`, `hi{i}`" for i, c in enumerate(columns))
    stats = df.agg(*aggs).selectExpr(f"stack({len(columns)}, {entries}) AS (column, count, mean, std, min, max)")
    q = exact_quantiles(long_values(df, columns, kind="double"), ["column"], (0.25, 0.5, 0.75))
    j = stats.join(q.select("column", "q0", "q1", "q2"), "column", "left")
    return j.select(
        F.lit(table_name).alias("table_name"), "column", F.col("count").cast("bigint").alias("count"),
        "mean", "std", "min", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max",
    )


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 1000) -> DataFrame:
    """Quartiles within rank error ``n / accuracy`` from one bounded pass of sketches.

    ``percentile_approx`` keeps a fixed-size summary per column, merged
    across partitions, so memory does not follow the data.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = present(df, c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    entries = ", ".join(f"'{_sql_str(c)}', `n{i}`, `q{i}`" for i, c in enumerate(columns))
    long = df.agg(*aggs).selectExpr(f"stack({len(columns)}, {entries}) AS (column, count, q)")
    return long.select(
        "column", F.col("count").cast("bigint").alias("count"),
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def value_ranges(long: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: n, min, max and sample std of ``value``."""
    return long.filter(F.col("value").isNotNull()).groupBy(*keys).agg(
        F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.stddev_samp("value").alias("sd"),
    )


def histogram(long: DataFrame, keys: list[str], bins: int = 15) -> DataFrame:
    """Equal-width bin counts from min to max per group, empty bins included.

    Bin i covers [lo + i·w, lo + (i+1)·w) and the last bin also holds the
    maximum; equal min and max widen to [lo − 0.5, hi + 0.5].  The per-group
    ranges are a small table broadcast to the rows, which are then counted
    per (group, bin) with partial aggregation.
    """
    spark = long.sparkSession
    r = value_ranges(long, keys).select(
        *keys,
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    v = long.filter(F.col("value").isNotNull()).join(F.broadcast(r), keys)
    b = F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int")
    counts = v.select(*keys, b.alias("bin")).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = r.crossJoin(F.broadcast(spark.range(bins).select(F.col("id").cast("int").alias("bin"))))
    out = grid.join(counts, keys + ["bin"], "left")
    return out.select(
        *keys, "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def kde_curve(long: DataFrame, keys: list[str], points: int = 200, bins: int = 15) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced points per group.

    Bandwidth ``s·n^(−1/5)`` (Scott's rule, s the sample std).  The curve is
    the density scaled to histogram counts, ``density·n·w`` with w the
    equal-width bin width.  Values are reduced to distinct (value, count)
    first; each distinct value then meets the group's evaluation points,
    a broadcast table of ``points`` rows per group, and its weighted
    kernel terms are summed per point with partial aggregation.  Groups with
    fewer than two distinct values give no rows.
    """
    spark = long.sparkSession
    counts = long.filter(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("k"))
    stats = value_ranges(long, keys).filter(F.col("hi") > F.col("lo")).select(
        *keys, "n", "lo", "hi", (F.col("sd") * F.pow(F.col("n").cast("double"), -0.2)).alias("h"),
        ((F.col("hi") - F.col("lo")) / bins).alias("w"),
    )
    grid = stats.crossJoin(F.broadcast(spark.range(points).select(F.col("id").cast("int").alias("point"))))
    grid = grid.withColumn("x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
    pairs = counts.join(F.broadcast(grid.select(*keys, "point", "x", "h")), keys)
    z = (F.col("x") - F.col("value")) / F.col("h")
    term = F.col("k") * F.exp(-0.5 * z * z)
    sums = pairs.groupBy(*keys, "point").agg(F.sum(term).alias("_s"))
    out = grid.join(sums, keys + ["point"])
    density = F.col("_s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return out.select(
        *keys, "point", "x", density.alias("density"), (density * F.col("n") * F.col("w")).alias("curve"),
    )


def is_numeric(dtype) -> bool:
    return isinstance(dtype, NumericType) and not isinstance(dtype, BooleanType)
