"""Profiling jobs over the raw tables: schemas, distinct values, sentinels and numeric summaries.

The census sample is the survey-style table with sentinel tokens for missing
answers; the conflict events are the large event table.  Deaths are profiled
after cleaning, as ``clean_events.best``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators import clean as C
from gridpanel.operators import profile as P
from gridpanel.sources.tables import read_table

CENSUS = "census_sample"
EVENTS = "conflict_events"
PROFILED_TABLES = (EVENTS, CENSUS, "race_laps", "car_telemetry")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, types and non-NULL cells of each raw table."""
    return _union([P.table_profile(read_table(spark, root, t), t) for t in PROFILED_TABLES])


def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Each column's trimmed lower-case name; a collision in a table is an error."""
    rows = []
    for t in (EVENTS, CENSUS):
        source = read_table(spark, root, t).columns
        for i, (src, dst) in enumerate(zip(source, C.normalized_names(source))):
            rows.append((t, i, src, dst))
    return spark.createDataFrame(rows, "table_name string, position int, source_name string, name string")


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-missing values per column of the census sample and raw events."""
    return _union([P.distinct_counts(read_table(spark, root, t), t) for t in (CENSUS, EVENTS)])


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct counts, exact for small cardinalities."""
    return _union([P.approx_distinct_counts(read_table(spark, root, t), t) for t in (CENSUS, EVENTS)])


# Columns with fewer than this many distinct values get a frequency table.
LOW_CARDINALITY = 20


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of every value of the census columns with fewer than 20 distinct values."""
    census = read_table(spark, root, CENSUS)
    counts = P.distinct_counts(census, CENSUS).filter(F.col("distinct") < LOW_CARDINALITY)
    low = [r["column"] for r in counts.collect()]
    return P.value_counts(census, low)


def replace_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """The census sample with whole-cell sentinel tokens in text columns as NULL."""
    return P.replace_sentinels(read_table(spark, root, CENSUS))


def sentinel_free_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Value frequencies of the census text columns after sentinels become NULL (NULL counted)."""
    census = P.replace_sentinels(read_table(spark, root, CENSUS))
    return P.value_counts_with_null(census, P.string_columns(census))


def sentinel_scan(spark: SparkSession, root: str) -> DataFrame:
    """Cells equal to a sentinel token per column of the census sample and raw events."""
    frames = [P.sentinel_hits(read_table(spark, root, t), t) for t in (CENSUS, EVENTS)]
    return _union(frames).select("table_name", "column", "hits", "has_sentinel")


def census_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per census column: type, filled and distinct counts, sentinels before and after replacement."""
    census = read_table(spark, root, CENSUS)
    replaced = P.replace_sentinels(census)
    prof = P.table_profile(census, CENSUS).select("column", "position", "type", "non_null")
    distinct = P.distinct_counts(census, CENSUS).select("column", "distinct")
    before = P.sentinel_hits(census, CENSUS).select("column", F.col("has_sentinel").alias("sentinel_before"))
    after_hits = P.sentinel_hits(replaced, CENSUS).select("column", F.col("has_sentinel").alias("sentinel_after"))
    after_nulls = P.table_profile(replaced, CENSUS).select(
        "column", (F.col("rows") - F.col("non_null")).alias("null_after")
    )
    out = prof.join(distinct, "column").join(before, "column").join(after_hits, "column").join(after_nulls, "column")
    return out.select(
        "column", "position", "type", "non_null", "distinct", "sentinel_before", "sentinel_after",
        F.col("null_after").cast("bigint").alias("null_after"),
    )


def _numeric_sources(spark: SparkSession, root: str) -> list[tuple[str, DataFrame, list[str]]]:
    census = read_table(spark, root, CENSUS)
    events = C.clean_events(read_table(spark, root, EVENTS))
    return [(CENSUS, census, P.numeric_columns(census)), ("clean_events", events, ["best"])]


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max of every numeric column."""
    frames = []
    for t in (CENSUS, EVENTS):
        df = read_table(spark, root, t)
        frames.append(P.describe(df, P.numeric_columns(df), t))
    return _union(frames)


def approx_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of every numeric raw event column in one bounded pass."""
    events = read_table(spark, root, EVENTS)
    return P.approx_quartiles(events, P.numeric_columns(events))


def value_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean, variance, std, skewness and kurtosis of census numbers and cleaned deaths."""
    return _union([P.moments(df, cols, t) for t, df, cols in _numeric_sources(spark, root)])


def _long_numeric(spark: SparkSession, root: str) -> DataFrame:
    frames = [
        P.long_values(df, cols, kind="double").withColumn("table_name", F.lit(t))
        for t, df, cols in _numeric_sources(spark, root)
    ]
    return _union(frames).select("table_name", "column", "value")


def equal_width_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen equal-width bins per numeric census column and cleaned deaths."""
    return P.histogram(_long_numeric(spark, root), ["table_name", "column"], 15)


def kde_curve(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian density at 200 points per numeric census column and cleaned deaths."""
    return P.kde_curve(_long_numeric(spark, root), ["table_name", "column"], 200, 15)
