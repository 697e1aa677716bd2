"""The heat-map chain: deaths spread over months, north-first monthly level rasters and stencils.

Events (cleaned, uncapped) are split over the month starts their interval
holds, summed per month and north-first cell, and binned into four named,
coloured levels.  Observed months are numbered as frames; rasters are dense
over all 20,000 cells for observed months only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.grid import point_cell
from gridpanel.functions.labels import HEATMAP_EDGES, level_colour, level_name, severity_class
from gridpanel.grid import NORTH_GRID, GridSpec
from gridpanel.operators import stencil
from gridpanel.operators.gaps import fill_positions
from gridpanel.operators.scale import minmax_scale
from gridpanel.operators.spread import MONTH_STARTS, OVERLAP, month_frames, spread_over_months
from gridpanel.plans.covariates import (
    GDP_FILE,
    POP_FILE,
    covariate_table,
    external_values,
    level_frame_series_scan,
)
from gridpanel.plans.events import cleaned_events
from gridpanel.session import fresh_dir, materialize
from gridpanel.sources.sinks import matrix_lines, write_matrix_files, write_parquet

# The columns that spreading deaths over months and cells needs.
LOCATED = ["id", "date_start", "date_end", "latitude", "longitude", "best"]


def spread_events(events: DataFrame, mode: str = MONTH_STARTS, grid: GridSpec = NORTH_GRID) -> DataFrame:
    """One row per cleaned event and month with its share and north-first cell."""
    s = spread_over_months(events, mode=mode)
    r, c, _ = point_cell(F.col("latitude"), F.col("longitude"), grid)
    return s.select("id", "month", "share", "n_months", r.alias("grid_r"), c.alias("grid_c"))


def spread_deaths_over_months(spark: SparkSession, root: str) -> DataFrame:
    s = spread_events(cleaned_events(spark, root, LOCATED))
    return s.select("id", "month", "share", F.col("n_months").cast("int").alias("n_months"))


def spread_deaths_overlap(spark: SparkSession, root: str) -> DataFrame:
    s = spread_events(cleaned_events(spark, root, LOCATED), mode=OVERLAP)
    return s.select("id", "month", "share", F.col("n_months").cast("int").alias("n_months"))


def observed_month_frames(spark: SparkSession, root: str) -> DataFrame:
    return month_frames(spread_events(cleaned_events(spark, root, LOCATED)))


def cell_month_deaths(spread: DataFrame) -> DataFrame:
    """Sparse sums of shares per (month, grid_r, grid_c), partially aggregated before the shuffle."""
    return spread.groupBy("month", "grid_r", "grid_c").agg(F.sum("share").alias("deaths"))


def level_rasters(spread: DataFrame, grid: GridSpec = NORTH_GRID) -> DataFrame:
    """Dense (month, frame, grid_r, grid_c, deaths, level, level_name, colour, next_level) for observed months.

    ``next_level`` is the cell's level in the following frame, NULL in the last one.  It is attached to the
    sparse sums, which are then shuffled by frame; the empty cells are added behind that shuffle.  So dense
    rasters never move, and windows within a frame need no shuffle either.
    """
    sparse = materialize(cell_month_deaths(spread), "cell_month_deaths")
    frames = number_months(sparse)
    sums = sparse.join(F.broadcast(frames), "month").select(
        "frame", (F.col("grid_r") * grid.cols + F.col("grid_c")).alias("_cell"), "deaths")
    ahead = sums.where(F.col("frame") > 0).select(
        (F.col("frame") - 1).alias("frame"), "_cell", F.col("deaths").alias("_next_deaths"))
    both = sums.unionByName(ahead, allowMissingColumns=True).groupBy("frame", "_cell").agg(
        F.max("deaths").alias("deaths"), F.max("_next_deaths").alias("_next_deaths"))
    ranges = frames.select("frame", F.lit(0).alias("first"), F.lit(grid.n_cells - 1).alias("last"))
    dense = fill_positions(both, ranges, "frame", "_cell")
    last = frames.agg(F.max("frame").alias("_last_frame"))
    dense = dense.join(F.broadcast(frames), "frame").crossJoin(F.broadcast(last))
    deaths = F.coalesce(F.col("deaths"), F.lit(0.0))
    level = severity_class(deaths, HEATMAP_EDGES)
    next_level = severity_class(F.coalesce(F.col("_next_deaths"), F.lit(0.0)), HEATMAP_EDGES)
    return dense.select(
        "month", "frame", F.floor(F.col("_cell") / grid.cols).cast("int").alias("grid_r"),
        (F.col("_cell") % grid.cols).cast("int").alias("grid_c"), deaths.alias("deaths"), level.alias("level"),
        level_name(level).alias("level_name"), level_colour(level).alias("colour"),
        F.when(F.col("frame") < F.col("_last_frame"), next_level).alias("next_level"),
    )


def number_months(sparse: DataFrame) -> DataFrame:
    """Distinct months of the sparse sums numbered from 0; a calendar-bounded table."""
    months = sparse.select("month").distinct()
    return months.withColumn("frame", (F.row_number().over(Window.orderBy("month")) - 1).cast("int"))


def heatmap_level_frames(spark: SparkSession, root: str) -> DataFrame:
    return level_rasters(spread_events(cleaned_events(spark, root, LOCATED))).drop("next_level")


def active_mask(spread: DataFrame, grid: GridSpec = NORTH_GRID) -> DataFrame:
    """Per cell: whether, how often and since when its level exceeds 0.

    A level above 0 needs a positive share, so only the sparse sums are
    scanned; the all-cells table is generated and joined to that small
    per-cell summary.
    """
    spark = spread.sparkSession
    sparse = cell_month_deaths(spread)
    hot = severity_class(F.col("deaths"), HEATMAP_EDGES) > 0
    per_cell = sparse.filter(hot).groupBy("grid_r", "grid_c").agg(
        F.count(F.lit(1)).alias("frames_active"), F.min("month").alias("first_month")
    )
    cells = spark.range(grid.n_cells).select(
        (F.col("id") / grid.cols).cast("int").alias("grid_r"), (F.col("id") % grid.cols).cast("int").alias("grid_c")
    )
    j = cells.join(per_cell, ["grid_r", "grid_c"], "left")
    return j.select(
        "grid_r", "grid_c", F.when(F.col("frames_active") > 0, 1).otherwise(0).cast("int").alias("active"),
        F.coalesce("frames_active", F.lit(0)).cast("bigint").alias("frames_active"), "first_month",
    )


def ever_active_mask(spark: SparkSession, root: str) -> DataFrame:
    return active_mask(spread_events(cleaned_events(spark, root, LOCATED)))


def stencil_neighbors(spark: SparkSession, root: str) -> DataFrame:
    levels = heatmap_level_frames(spark, root).select("frame", "grid_r", "grid_c", "level")
    st = stencil.neighbours(levels, "level")
    return st.select("frame", "grid_r", "grid_c", F.col("level").alias("centre"),
                     "north", "south", "east", "west")


def stencil_covariates(spark: SparkSession, root: str) -> DataFrame:
    cov = covariate_table(spark, root)
    return cov.select("grid_r", "grid_c", F.col("density_norm").alias("pop_density"),
                      F.col("gdp_norm").alias("gdp_per_head"))


def stencil_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per split, frame and cell: scaled stencil levels, two covariates and next frame's level."""
    levels = level_rasters(spread_events(cleaned_events(spark, root, LOCATED)))
    return stencil.training_set(levels, stencil_covariates(spark, root), next_value="next_level")


def stencil_training_set(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The rows of :func:`stencil_rows`, with a feature and a target table per split written to ``out_dir``.

    The tables share the key (frame, grid_r, grid_c) and lie in ``features/split=<split>`` and
    ``targets/split=<split>``, by default in a new folder below the shared one.
    """
    out = (out_dir or fresh_dir(spark, "stencil_training_set")).rstrip("/")
    rows = materialize(stencil_rows(spark, root), "stencil_rows")
    write_parquet(rows.drop("target"), f"{out}/features", partition_by=["split"])
    write_parquet(rows.select("split", "frame", "grid_r", "grid_c", "target"), f"{out}/targets", partition_by=["split"])
    return rows


# ---------------------------------------------------------------- frame files

def level_file_lines(levels: DataFrame, mask: DataFrame) -> DataFrame:
    """Lines of grid_<frame>.csv for every frame and of union_grid.csv, one row per file line.

    Levels print as 0.0 to 3.0 and the union mask as 0 or 1; each line holds
    one grid row in column order.
    """
    frames = levels.select(
        F.concat(F.lit("grid_"), F.col("frame").cast("string"), F.lit(".csv")).alias("file_name"),
        "grid_r", "grid_c", F.format_string("%.1f", F.col("level").cast("double")).alias("text"),
    )
    union = mask.select(
        F.lit("union_grid.csv").alias("file_name"), "grid_r", "grid_c", F.col("active").cast("string").alias("text"))
    return matrix_lines(frames.unionByName(union))


def level_frame_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every grid_<frame>.csv and union_grid.csv under ``out_dir`` and return their lines.

    By default they go to a new folder below the shared one; reruns replace files of the same name.
    """
    spread = materialize(spread_events(cleaned_events(spark, root, LOCATED)), "spread_events")
    lines = materialize(level_file_lines(level_rasters(spread), active_mask(spread)), "level_file_lines")
    write_matrix_files(lines, out_dir or fresh_dir(spark, "level_frame_files"))
    return lines


def archived_covariates(spark: SparkSession, root: str, grid: GridSpec = NORTH_GRID) -> DataFrame:
    """The two external covariate rasters, min-max scaled, keyed by north-first cell.

    The files are south-first, so file line ``rows - 1 - grid_r`` is frame row ``grid_r``.
    """
    scaled = minmax_scale(external_values(spark, root), "value", "scaled", by=["file_name"])
    wide = scaled.groupBy("grid_r", "grid_c").agg(
        F.max(F.when(F.col("file_name") == POP_FILE, F.col("scaled"))).alias("pop_density"),
        F.max(F.when(F.col("file_name") == GDP_FILE, F.col("scaled"))).alias("gdp_per_head"),
    )
    return wide.select((F.lit(grid.rows - 1) - F.col("grid_r")).cast("int").alias("grid_r"), "grid_c",
                       "pop_density", "gdp_per_head")


def stencil_from_archived_frames(spark: SparkSession, root: str) -> DataFrame:
    """The stencil training set built from the archived level frames and external rasters."""
    frames = level_frame_series_scan(spark, root).repartition("frame")
    return stencil.training_set(frames, archived_covariates(spark, root))


def neighbor_level_contingency(spark: SparkSession, root: str) -> DataFrame:
    """How often each level lies next to each other level, and how often it would if neighbours were independent.

    All 64 combinations of direction, level and neighbour level are returned.  Rasters are reduced to them
    before anything is shuffled.
    """
    around = ["north", "south", "east", "west"]
    counts = stencil_neighbors(spark, root).groupBy("centre", *around).agg(F.count(F.lit(1)).alias("cells"))
    seen = counts.unpivot(["centre", "cells"], around, "direction", "neighbor_level").where("neighbor_level IS NOT NULL")
    seen = seen.groupBy("direction", F.col("centre").alias("level"), "neighbor_level").agg(F.sum("cells").alias("pairs"))
    levels = [F.explode(F.array(*map(F.lit, range(len(HEATMAP_EDGES) + 1)))).alias(c) for c in ("level", "neighbor_level")]
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, around))).alias("direction"))
    every = every.select("*", levels[0]).select("*", levels[1])
    table = every.join(seen, ["direction", "level", "neighbor_level"], "left").fillna(0, ["pairs"])
    total = [F.sum("pairs").over(Window.partitionBy("direction", *by)) for by in (["level"], ["neighbor_level"], [])]
    return table.withColumn("expected", total[0].cast("double") * total[1] / total[2])
