"""Where and for how long deaths cluster: connected hot spots of each month and unbroken spells of each cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.labels import EDGE_DECIMALS, HEATMAP_EDGES, severity_class
from gridpanel.grid import NORTH_GRID
from gridpanel.operators.regions import label_regions
from gridpanel.plans.events import cleaned_events
from gridpanel.plans.heatmap import LOCATED, cell_month_deaths, number_months, spread_events
from gridpanel.session import materialize


def active_cell_months(spark: SparkSession, root: str) -> DataFrame:
    """Months and north-first cells whose heat-map level is above 0, with the number of the month's frame.

    Only cells with deaths are read; the dense rasters are never built.
    """
    sparse = materialize(cell_month_deaths(spread_events(cleaned_events(spark, root, LOCATED))), "cell_month_deaths")
    cell = (F.col("grid_r") * NORTH_GRID.cols + F.col("grid_c")).cast("long")
    levels = sparse.withColumns({"level": severity_class(F.col("deaths"), HEATMAP_EDGES), "cell_id": cell})
    return levels.where("level > 0").join(F.broadcast(number_months(sparse)), "month")  # a row for each month


def regions(active: DataFrame) -> DataFrame:
    """One row for each frame and group of adjacent active cells."""
    labelled = label_regions(active.select("frame", "month", "cell_id", "deaths", "level"), by="frame")
    peak = F.max(F.struct(F.round("deaths", EDGE_DECIMALS).alias("deaths"), (-F.col("cell_id")).alias("before")))
    return labelled.groupBy("frame", "region").agg(
        F.min("month").alias("month"), F.count("*").alias("cells"), F.sum("deaths").alias("deaths"),
        F.max("level").alias("peak_level"), (-peak["before"]).alias("peak_cell"))


def hotspot_regions(spark: SparkSession, root: str) -> DataFrame:
    """Each month's connected hot spots: their extent, deaths, highest level and deadliest cell."""
    return regions(active_cell_months(spark, root))


def spells(active: DataFrame) -> DataFrame:
    """One row for each cell and unbroken run of active months.

    A run is found by numbering a cell's active months: within a run, the month and its number grow alike.
    Each cell has one row a month at most, so its window stays small.
    """
    cell = ["grid_r", "grid_c"]
    index = F.year("month") * 12 + F.month("month")
    numbered = active.withColumn("index", index).withColumn(
        "run", F.col("index") - F.row_number().over(Window.partitionBy(*cell).orderBy("month")))
    found = numbered.groupBy(*cell, "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").cast("int").alias("months"),
        F.sum("deaths").alias("deaths"), F.max("level").alias("peak_level"),
        F.max_by("month", F.struct("level", -F.col("index"))).alias("peak_month"),
        F.min("index").alias("begin"), F.max("index").alias("end"))
    before = F.lag("end").over(Window.partitionBy(*cell).orderBy("begin"))
    return found.withColumn("quiet_months", (F.col("begin") - before - 1).cast("int")).select(
        *cell, "first_month", "last_month", "months", "deaths", "peak_level", "peak_month", "quiet_months")


def violence_spells(spark: SparkSession, root: str) -> DataFrame:
    """How long deaths last in each cell without a quiet month, and how long it was quiet before."""
    return spells(active_cell_months(spark, root))
