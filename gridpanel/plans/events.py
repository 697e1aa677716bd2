"""Jobs over the conflict event table: cleaning, grid cells, severity and the feature panel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.dates import parse_timestamp_text
from gridpanel.functions.grid import point_cell
from gridpanel.functions.labels import severity_class
from gridpanel.grid import NORTH_GRID, SOUTH_GRID
from gridpanel.operators import clean as C
from gridpanel.operators.panel import (
    add_cells,
    add_month,
    class_balance,
    dense_panel,
    monthly_cell_aggregate,
    temporal_split,
)
from gridpanel.operators.quantile import fit_cap, winsorize
from gridpanel.session import materialize
from gridpanel.sources.tables import read_table

EVENTS = "conflict_events"
DEFAULT_TEST_START = "2022-01-01"
# The columns that severity and panels are built from.
MEASURED = ["date_start", "latitude", "longitude", "best", "deaths_civilians"]

log = logging.getLogger(__name__)


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EVENTS)


def cleaned_events(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    return C.clean_events(raw_events(spark, root), keep)


# ---------------------------------------------------------------- cleaning steps

def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with exact repeats removed, columns unchanged."""
    return C.dedupe_rows(raw_events(spark, root))


def parse_event_dates(spark: SparkSession, root: str) -> DataFrame:
    """Both raw date texts of every row with their parsed timestamps (no filling)."""
    df = raw_events(spark, root)
    return df.select(
        "id",
        F.col("date_start").alias("date_start_raw"),
        F.col("date_end").alias("date_end_raw"),
        parse_timestamp_text(F.col("date_start")).alias("date_start"),
        parse_timestamp_text(F.col("date_end")).alias("date_end"),
    )


def filter_valid_coords(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with coordinates inside the valid ranges, repeats kept."""
    return C.filter_valid_coords(raw_events(spark, root)).select("id", "latitude", "longitude")


def trim_event_text(spark: SparkSession, root: str) -> DataFrame:
    """The five category columns with Unicode white space stripped at both ends."""
    return C.trim_text(raw_events(spark, root)).select("id", *C.TEXT_COLUMNS)


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned events, written once; the rows that each rule removed are logged."""
    cleaned, counts = C.clean_events_observed(raw_events(spark, root))
    kept = materialize(cleaned, "clean_events")
    log.info("Rows by cleaning rule: %s", counts.as_dict())
    return kept


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return C.cleaning_audit(raw_events(spark, root))


def event_grid_cells(spark: SparkSession, root: str) -> DataFrame:
    """South-first and north-first cells of every raw event."""
    df = raw_events(spark, root)
    lat, lon = F.col("latitude"), F.col("longitude")
    rs, c, cs = point_cell(lat, lon, SOUTH_GRID)
    rn, _, cn = point_cell(lat, lon, NORTH_GRID)
    return df.select(
        "id", "latitude", "longitude",
        rs.alias("row_south"), rn.alias("row_north"), c.alias("col"),
        cs.alias("cell_south"), cn.alias("cell_north"),
    )


# ---------------------------------------------------------------- capping

def winsorize_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ``best`` capped at its exact interpolated 0.99 quantile."""
    return winsorize(cleaned_events(spark, root, ["id", *MEASURED])).select("id", "best", "best_w", "cap")


def approx_winsorize_deaths(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`winsorize_deaths` with an approximate quantile from one bounded pass."""
    return winsorize(cleaned_events(spark, root, ["id", *MEASURED]), exact=False).select("id", "best", "best_w", "cap")


# ---------------------------------------------------------------- severity and panel

def capped_cell_events(events: DataFrame, cap: DataFrame | None = None, q: float = 0.99) -> DataFrame:
    """Cleaned events with ``best_w``, ``month`` and south-first grid cell."""
    df = winsorize(events, q=q, cap=cap)
    df = add_month(df)
    return add_cells(df, SOUTH_GRID)


def severity_table(events: DataFrame) -> DataFrame:
    """Non-empty (month, cell) rows with capped deaths, event count and class.

    The cleaned events are read twice (the cap, then the aggregate), so they
    are written once rather than cleaned twice.
    """
    df = capped_cell_events(materialize(events.select(*MEASURED), "cleaned_events"))
    agg = df.groupBy("month", "cell_id", "grid_r", "grid_c").agg(
        F.count(F.lit(1)).alias("events"), F.sum("best_w").alias("deaths")
    )
    return agg.select(
        "month", "cell_id", "grid_r", "grid_c", "events", "deaths",
        severity_class(F.col("deaths")).alias("label"),
    )


def cell_month_severity(spark: SparkSession, root: str) -> DataFrame:
    """How severe was each grid cell in each month (non-empty cell-months only)."""
    return severity_table(cleaned_events(spark, root, MEASURED))


def deadliest_cell_months(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` cell-months with the most deaths, ranked, with their share of all deaths.

    Ties go to the earlier month, then to the smaller cell.
    """
    events = add_cells(add_month(cleaned_events(spark, root, MEASURED)), SOUTH_GRID)
    totals = materialize(events.groupBy("month", "cell_id").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("best"), F.lit(0.0)).alias("deaths")), "cell_month_totals")
    order = [F.round("deaths", 9).desc(), F.col("month"), F.col("cell_id")]
    every = totals.agg(F.sum("deaths")).first()[0] or 0.0
    share = F.col("deaths") / F.lit(every) if every else F.lit(0.0)
    return totals.orderBy(*order).limit(n).select(  # the window below orders n rows
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "month", "cell_id", "events", "deaths",
        share.alias("share")).orderBy("rank")


def feature_panel(events: DataFrame, cap: DataFrame | None = None,
                  cells: DataFrame | None = None, q: float = 0.99) -> DataFrame:
    """The dense 19-column panel from cleaned events, deaths capped at the ``q`` quantile.

    The cleaned events are written once for their two readers (the cap and
    the aggregate); the sparse aggregate is written once for its two (the
    month range and the dense join).
    """
    events = materialize(events.select(*MEASURED), "cleaned_events")
    sparse = materialize(monthly_cell_aggregate(capped_cell_events(events, cap, q)), "cell_month_aggregate")
    return dense_panel(sparse, SOUTH_GRID, cells=cells)


def event_feature_panel(spark: SparkSession, root: str) -> DataFrame:
    return feature_panel(cleaned_events(spark, root, MEASURED))


def active_cells_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel for cells holding at least one event, with identical values.

    Lags and rolling values only look back along one cell's own months, so
    building the dense months for active cells alone gives the same rows
    without materialising the empty cells at all.
    """
    events = materialize(cleaned_events(spark, root, MEASURED), "cleaned_events")
    sparse = materialize(monthly_cell_aggregate(capped_cell_events(events)), "cell_month_aggregate")
    cells = sparse.select("cell_id").distinct()
    return dense_panel(sparse, SOUTH_GRID, cells=cells)


def temporal_split_panel(spark: SparkSession, root: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    panel = feature_panel(cleaned_events(spark, root, MEASURED))
    return temporal_split(panel, test_start).select("month", "cell_id", "split")


def panel_class_balance(spark: SparkSession, root: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    panel = temporal_split(feature_panel(cleaned_events(spark, root, MEASURED)), test_start)
    return class_balance(panel)


def next_month_label_panel(spark: SparkSession, root: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    """Leak-free panel: the cap is fitted on train-month events only and the
    target is the cell's label in the following month."""
    events = add_month(materialize(cleaned_events(spark, root, MEASURED), "cleaned_events"))
    cut = F.last_day(F.lit(test_start).cast("date"))
    cap = fit_cap(events.filter(F.col("month") < cut))
    panel = temporal_split(feature_panel(events.drop("month"), cap=cap), test_start)
    w = Window.partitionBy("cell_id").orderBy("month")
    out = panel.withColumn("target", F.lead("label", 1).over(w))
    return out.filter(F.col("target").isNotNull()).select(
        "month", "cell_id", "split", "deaths", "events", "label", "deaths_lag1",
        "deaths_roll3_sum", F.col("target").cast("int").alias("target"),
    )


def feature_panel_parquet_write(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature panel as Parquet partitioned by year and read it back.

    A new folder below the shared folder is used unless ``out_dir`` is
    given, in which case a rerun replaces it.  A write error propagates.
    """
    from gridpanel.session import fresh_dir
    from gridpanel.sources.sinks import write_parquet

    panel = event_feature_panel(spark, root)
    out = out_dir or fresh_dir(spark, "feature_panel")
    write_parquet(panel, out, partition_by=["year"])
    return spark.read.parquet(out).select(*panel.columns)
