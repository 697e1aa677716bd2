"""Month x cell panels: aggregation, densification, lags and rolling windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.functions.dates import month_end
from gridpanel.functions.grid import point_cell
from gridpanel.functions.labels import PANEL_EDGES, severity_class
from gridpanel.grid import SOUTH_GRID, GridSpec
from gridpanel.operators.gaps import fill_positions

LAGS = (1, 3, 6)
ROLL = 3

PANEL_COLUMNS = (
    "month", "cell_id", "deaths", "events", "deaths_civilians", "lat_mean", "lon_mean",
    "label", "deaths_lag1", "events_lag1", "deaths_lag3", "events_lag3", "deaths_lag6",
    "events_lag6", "deaths_roll3_mean", "deaths_roll3_sum", "events_roll3_mean",
    "month_num", "year",
)
FEATURE_COLUMNS = tuple(c for c in PANEL_COLUMNS if c not in ("month", "label", "lat_mean", "lon_mean"))


def add_cells(df: DataFrame, grid: GridSpec = SOUTH_GRID, lat: str = "latitude",
              lon: str = "longitude", prefix: str = "grid") -> DataFrame:
    """Add ``<prefix>_r``, ``<prefix>_c`` and ``cell_id`` for each point."""
    r, c, cid = point_cell(F.col(lat), F.col(lon), grid)
    return df.withColumns({f"{prefix}_r": r, f"{prefix}_c": c, "cell_id": cid})


def add_month(df: DataFrame, ts: str = "date_start", out: str = "month") -> DataFrame:
    """Add the month-end date of ``ts``."""
    return df.withColumn(out, month_end(F.col(ts)))


def monthly_cell_aggregate(events: DataFrame, deaths: str = "best_w") -> DataFrame:
    """Per (month, cell_id): capped deaths, events, civilian deaths, summed latitude and longitude.

    The sums of coordinates and the event count are kept so that means stay
    exact after the sparse rows are merged with the zero rows of the dense grid.
    """
    return events.groupBy("month", "cell_id").agg(
        F.sum(deaths).alias("deaths"),
        F.count(F.lit(1)).alias("events"),
        F.sum("deaths_civilians").alias("deaths_civilians"),
        F.sum("latitude").alias("lat_sum"),
        F.sum("longitude").alias("lon_sum"),
    )


def month_number(month: Column) -> Column:
    """Months since the start of year 0, one apart for neighbouring months."""
    return F.year(month) * 12 + F.month(month) - 1


def month_of_number(number: Column) -> Column:
    """The month-end date of a :func:`month_number`."""
    return F.last_day(F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)))


def _clean_numeric(c: Column) -> Column:
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)


def dense_panel(sparse: DataFrame, grid: GridSpec = SOUTH_GRID, edges: tuple[float, ...] = PANEL_EDGES,
                cells: DataFrame | None = None) -> DataFrame:
    """The 19-column feature panel from the sparse month x cell aggregate.

    ``cells`` restricts the grid to a subset of cell ids (a one-column table).
    Every cell gets each month from the first to the last one of ``sparse``.
    Only the sparse rows are shuffled, by cell; the empty months are added
    behind that shuffle, and the windows of lags and rolling values reuse it.
    """
    if cells is None:
        cells = sparse.sparkSession.range(grid.n_cells).withColumnRenamed("id", "cell_id")
    number = month_number(F.col("month"))
    months = sparse.agg(F.min(number).alias("first"), F.max(number).alias("last")).where("first is not null")
    measures = sparse.where(F.col("month").isNotNull()).select(
        "cell_id", number.alias("_month"), "deaths", "events", "deaths_civilians", "lat_sum", "lon_sum")
    merged = fill_positions(measures, cells.crossJoin(F.broadcast(months)), "cell_id", "_month")
    merged = merged.withColumn("month", month_of_number(F.col("_month")))
    ev = F.coalesce(F.col("events"), F.lit(0)).cast("bigint")
    merged = merged.select(
        "month", "cell_id",
        F.coalesce("deaths", F.lit(0.0)).alias("deaths"), ev.alias("events"),
        F.coalesce("deaths_civilians", F.lit(0.0)).alias("deaths_civilians"),
        F.when(ev > 0, F.col("lat_sum") / ev).otherwise(F.lit(0.0)).alias("lat_mean"),
        F.when(ev > 0, F.col("lon_sum") / ev).otherwise(F.lit(0.0)).alias("lon_mean"),
    ).withColumn("label", severity_class(F.col("deaths"), edges))
    return add_lag_features(merged).select(*PANEL_COLUMNS)


def add_lag_features(panel: DataFrame, key: str = "cell_id", order: str = "month") -> DataFrame:
    """Lags 1, 3, 6 of deaths and events (0 without history) and 3-row rolling values.

    All nine share one window specification, so Spark sorts once.  Rows
    equal months only on a dense panel.
    """
    w = Window.partitionBy(key).orderBy(order)
    roll = w.rowsBetween(-(ROLL - 1), Window.currentRow)
    cols = {}
    for k in LAGS:
        cols[f"deaths_lag{k}"] = F.lag("deaths", k, 0.0).over(w)
        cols[f"events_lag{k}"] = F.lag("events", k, 0).over(w)
    cols["deaths_roll3_mean"] = F.avg("deaths").over(roll)
    cols["deaths_roll3_sum"] = F.sum("deaths").over(roll)
    cols["events_roll3_mean"] = F.avg("events").over(roll)
    cols["month_num"] = F.month(order)
    cols["year"] = F.year(order)
    out = panel.withColumns(cols)
    doubles = ["deaths", "deaths_civilians", "lat_mean", "lon_mean", "deaths_roll3_mean",
               "deaths_roll3_sum", "events_roll3_mean"] + [f"deaths_lag{k}" for k in LAGS]
    return out.withColumns({c: _clean_numeric(F.col(c)) for c in doubles})


def temporal_split(panel: DataFrame, test_start: str = "2022-01-01", month: str = "month") -> DataFrame:
    """Add ``split``: 'test' from the last day of ``test_start``'s month on, else 'train'."""
    cut = F.last_day(F.lit(test_start).cast("date"))
    return panel.withColumn("split", F.when(F.col(month) >= cut, "test").otherwise("train"))


def class_balance(panel: DataFrame, labels: tuple[int, ...] = (0, 1, 2, 3),
                  splits: tuple[str, ...] = ("train", "test"), by: str = "split",
                  label: str = "label") -> DataFrame:
    """Rows and share per (split, label); combinations without rows give 0."""
    spark = panel.sparkSession
    counts = panel.groupBy(by, label).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(s, x) for s in splits for x in labels], f"{by} string, {label} int")
    full = (
        F.broadcast(grid).join(counts, [by, label], "left")
        .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    )
    total = F.sum("rows").over(Window.partitionBy(by))
    share = F.when(total > 0, F.col("rows") / total).otherwise(F.lit(0.0))
    return full.withColumn("share", share).select(by, label, "rows", "share")
