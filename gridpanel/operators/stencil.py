"""Raster neighbourhoods and next-frame targets on dense (frame, grid_r, grid_c) tables.

A frame is a dense raster.  The four neighbours of every cell come from two
window functions: north and south are the previous and next row within a grid
column, east and west the next and previous column within a grid row, wrapping
around the antimeridian.  Rasters that lie partitioned by frame serve both
windows as they are; others are shuffled for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.grid import NORTH_GRID, GridSpec

TRAIN_FRAMES = (0, 348)
TEST_FRAMES = (349, 432)


def neighbours(levels: DataFrame, value: str = "level", frame: str = "frame",
               grid: GridSpec = NORTH_GRID) -> DataFrame:
    """Add ``north``, ``south``, ``east`` and ``west`` values of each cell's neighbours.

    North is row ``grid_r - 1`` and south ``grid_r + 1`` (NULL beyond the
    first and last rows); east is column ``grid_c + 1`` and west
    ``grid_c - 1``, column ``cols - 1`` wrapping to 0.  Rasters must be dense.
    """
    by_col = Window.partitionBy(frame, "grid_c").orderBy("grid_r")
    by_row = Window.partitionBy(frame, "grid_r").orderBy("grid_c")
    whole_row = by_row.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    v = F.col(value)
    r, c = F.col("grid_r"), F.col("grid_c")
    last_c = grid.cols - 1
    return levels.select(
        "*",
        F.when(r > 0, F.lag(v, 1).over(by_col)).alias("north"),
        F.when(r < grid.rows - 1, F.lead(v, 1).over(by_col)).alias("south"),
        F.when(c == last_c, F.first(v).over(whole_row)).otherwise(F.lead(v, 1).over(by_row)).alias("east"),
        F.when(c == 0, F.last(v).over(whole_row)).otherwise(F.lag(v, 1).over(by_row)).alias("west"),
    )


def frame_split(frame_col: str = "frame", train: tuple[int, int] = TRAIN_FRAMES,
                test: tuple[int, int] = TEST_FRAMES):
    f = F.col(frame_col)
    return F.when(f.between(*train), F.lit("train")).when(f.between(*test), F.lit("test"))


def training_set(levels: DataFrame, covariates: DataFrame, value: str = "level", scale: float = 3.0,
                 grid: GridSpec = NORTH_GRID, next_value: str | None = None) -> DataFrame:
    """Stencil features, covariates and next-frame target per split, frame and cell.

    ``levels``: dense (frame, grid_r, grid_c, level).  ``covariates``:
    (grid_r, grid_c, pop_density, gdp_per_head), one row per cell, a table
    bounded by the grid and broadcast.  Frames outside both splits are
    dropped; each split's last frame has no target and is dropped too.

    ``next_value`` names a column that already holds the value of frame + 1
    (NULL in the last frame).  Without it a window over each cell's frames
    looks the value up, which shuffles the rasters by cell.
    """
    given = [(F.col(next_value) / F.lit(scale)).alias("target")] if next_value else []
    scaled = levels.select("frame", "grid_r", "grid_c", (F.col(value) / F.lit(scale)).alias("c"), *given) \
        .withColumn("split", frame_split()).filter(F.col("split").isNotNull())
    st = neighbours(scaled, "c", grid=grid).withColumnsRenamed(
        {"north": "n", "south": "s", "east": "e", "west": "w"}
    )
    if next_value:
        ends = [last for _, last in (TRAIN_FRAMES, TEST_FRAMES)]
        st = st.filter(F.col("target").isNotNull() & ~F.col("frame").isin(*ends))
    else:
        nxt = Window.partitionBy("split", "grid_r", "grid_c").orderBy("frame")
        st = st.withColumns({"target": F.lead("c", 1).over(nxt), "_next_frame": F.lead("frame", 1).over(nxt)})
        st = st.filter(F.col("_next_frame").isNotNull())
    out = st.join(F.broadcast(covariates), ["grid_r", "grid_c"], "left")
    return out.select("split", "frame", "grid_r", "grid_c", "c", "n", "s", "e", "w",
                      "pop_density", "gdp_per_head", "target")
