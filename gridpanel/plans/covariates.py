"""Jobs over outlines, indicators and raster files: country codes and covariate layers per cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.grid import centre_lat, centre_lon
from gridpanel.grid import NORTH_GRID, GridSpec
from gridpanel.operators import geo
from gridpanel.operators.scale import log_normalize, minmax_scale
from gridpanel.operators.sizing import checked_broadcast
from gridpanel.session import fresh_dir, materialize
from gridpanel.sources import rasters
from gridpanel.sources.sinks import matrix_lines, write_matrix_files
from gridpanel.sources.tables import read_table

GDP = "GDP_PC_USD"
DENSITY = "POP_DENS_KM2"
POP_FILE = "external/pop_density_2000.csv"
GDP_FILE = "external/gdp_per_head_2000.csv"
EXTERNAL_FILES = (POP_FILE, GDP_FILE)
# Written raster file -> column of the covariate grid.
NUMBER_LAYERS = {
    "gdp_grid_2000.csv": "gdp_2000",
    "pop_grid_2000.csv": "density_2000",
    "gdp_grid_normalized.csv": "gdp_norm",
    "pop_grid_normalized.csv": "density_norm",
}


def grid_centres(spark: SparkSession, grid: GridSpec = NORTH_GRID) -> DataFrame:
    """Every cell of ``grid`` with its centre point, generated on the executors."""
    cells = spark.range(grid.n_cells).select(
        F.floor(F.col("id") / F.lit(grid.cols)).cast("int").alias("grid_r"),
        (F.col("id") % grid.cols).cast("int").alias("grid_c"),
    )
    return cells.withColumns({
        "centre_lat": centre_lat(F.col("grid_r"), grid),
        "centre_lon": centre_lon(F.col("grid_c"), grid),
        "cell_id": F.col("grid_r").cast("bigint") * grid.cols + F.col("grid_c"),
    })


def outline_vertices(spark: SparkSession, root: str) -> DataFrame:
    return geo.outline_vertices(read_table(spark, root, "country_outlines"))


def cell_codes(spark: SparkSession, outlines: DataFrame, grid: GridSpec = NORTH_GRID) -> DataFrame:
    """Every cell with the code of the outline containing its centre and the number of matches."""
    centres = grid_centres(spark, grid)
    located = geo.locate_points(
        centres.select(F.col("centre_lon").alias("lon"), F.col("centre_lat").alias("lat")), outlines
    )
    first = geo.first_container(located)
    j = centres.join(
        F.broadcast(first),
        (centres.centre_lon == first.lon) & (centres.centre_lat == first.lat),
        "left",
    )
    return j.select(
        "cell_id", "grid_r", "grid_c", "centre_lat", "centre_lon",
        F.col("code").alias("country_code"), F.coalesce("matches", F.lit(0)).alias("matches"),
    )


def cell_country_codes(spark: SparkSession, root: str) -> DataFrame:
    codes = cell_codes(spark, read_table(spark, root, "country_outlines"))
    return codes.select("grid_r", "grid_c", "centre_lat", "centre_lon", "country_code", "matches")


def indicator_long(indicators: DataFrame) -> DataFrame:
    """(country_code, country_name, indicator_code, year, value) for every non-missing yearly cell."""
    years = [c for c in indicators.columns if c.startswith("y") and c[1:].isdigit()]
    ids = ["country_code", "country_name", "indicator_code"]
    long = indicators.select(*ids, *[F.col(y).cast("double").alias(y) for y in years]).unpivot(
        ids, years, "year_col", "value"
    )
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value")).select(
        *ids, F.substring("year_col", 2, 4).cast("int").alias("year"), "value"
    )


def indicator_long_form(spark: SparkSession, root: str) -> DataFrame:
    return indicator_long(read_table(spark, root, "country_indicators"))


def indicator_year(indicators: DataFrame, year: int = 2000) -> DataFrame:
    """One row per code with the year's GDP per head and density; a repeated code and
    indicator is an error rather than a silent last-row-wins."""
    col = f"y{year}"
    wanted = indicators.filter(F.col("indicator_code").isin(GDP, DENSITY))
    repeated = wanted.groupBy("country_code", "indicator_code").count().filter("count > 1").limit(1).collect()
    if repeated:
        r = repeated[0]
        raise ValueError(f"indicator {r['indicator_code']} appears more than once for code {r['country_code']}")
    v = F.when(~F.isnan(F.col(col)), F.col(col))
    return wanted.groupBy("country_code").agg(
        F.max(F.when(F.col("indicator_code") == GDP, v)).alias("gdp"),
        F.max(F.when(F.col("indicator_code") == DENSITY, v)).alias("density"),
    )


def lookup_cells(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    codes = cell_codes(spark, read_table(spark, root, "country_outlines"))
    values = indicator_year(read_table(spark, root, "country_indicators"), year)
    return codes.join(F.broadcast(values), "country_code", "left")


def indicator_lookup(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    return lookup_cells(spark, root, year).select("grid_r", "grid_c", "country_code", "gdp", "density")


def covariate_table(spark: SparkSession, root: str) -> DataFrame:
    cells = lookup_cells(spark, root, 2000).select(
        "cell_id", "grid_r", "grid_c", "centre_lat", "centre_lon", "country_code",
        F.col("gdp").alias("gdp_2000"), F.col("density").alias("density_2000"),
    )
    cells = minmax_scale(cells, "gdp_2000", "gdp_norm")
    return minmax_scale(cells, "density_2000", "density_norm")


def raster_lines(cov: DataFrame) -> DataFrame:
    """Lines of the five covariate layers as headerless CSV matrices, one file each.

    Numbers have nine decimals; a missing value is an empty field.  A code that holds a comma or a double
    quote is quoted.
    """
    code = F.col("country_code")
    quoted = F.concat(F.lit('"'), F.replace(code, F.lit('"'), F.lit('""')), F.lit('"'))
    texts = {"country_codes.csv": F.when(code.rlike('[,"]'), quoted).otherwise(code)}
    for name, column in NUMBER_LAYERS.items():
        value = F.when(~F.isnan(column), F.col(column)).cast("decimal(38,9)")
        texts[name] = F.translate(F.format_number(value, 9), ",", "")
    layers = F.array(*[F.struct(F.lit(name).alias("file_name"), text.alias("text")) for name, text in texts.items()])
    return matrix_lines(cov.select("grid_r", "grid_c", F.inline(layers)))


def covariate_grid(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per north-first cell: country code, year-2000 GDP per head and density, both min-max scaled.

    Each layer is also written as a CSV matrix to ``out_dir``, by default a new folder below the shared one.
    """
    cov = materialize(covariate_table(spark, root), "covariate_grid")
    write_matrix_files(raster_lines(cov), out_dir or fresh_dir(spark, "covariate_rasters"))
    return cov


def covariate_raster_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the covariate layers as CSV matrices for tools that read plain rasters, and return their lines."""
    lines = materialize(raster_lines(covariate_table(spark, root)), "covariate_raster_lines")
    write_matrix_files(lines, out_dir or fresh_dir(spark, "covariate_rasters"))
    return lines


def raster_cells(spark: SparkSession, root: str) -> DataFrame:
    return rasters.matrix_cells(read_table(spark, root, "raster_files"))


def raster_matrix_scan(spark: SparkSession, root: str) -> DataFrame:
    return raster_cells(spark, root)


def level_frame_series_scan(spark: SparkSession, root: str) -> DataFrame:
    return rasters.frame_series(read_table(spark, root, "raster_files"))


def external_values(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "raster_files").filter(F.col("file_name").isin(*EXTERNAL_FILES))
    return rasters.matrix_cells(files).select("file_name", "grid_r", "grid_c", "value")


def minmax_scale_raster(spark: SparkSession, root: str) -> DataFrame:
    return minmax_scale(external_values(spark, root), "value", "scaled", by=["file_name"])


def log_normalize_density(spark: SparkSession, root: str) -> DataFrame:
    vals = external_values(spark, root).withColumn("value", F.coalesce("value", F.lit(0.0)))
    return log_normalize(vals, "value", "intensity", by=["file_name"])


def event_country_match(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned event's containing outline, compared with the country named on the event.

    Containment is tested once per distinct point, so repeated coordinates of
    a busy area cost one test; the per-point answers are written once and
    joined back by coordinates.
    """
    from gridpanel.plans.events import cleaned_events

    events = materialize(cleaned_events(spark, root).select("id", "latitude", "longitude", "country"), "event_points")
    points = events.select(F.col("longitude").alias("lon"), F.col("latitude").alias("lat")).distinct()
    located = geo.first_container(geo.locate_points(points, read_table(spark, root, "country_outlines")))
    # One row per distinct point: broadcast when its size allows, so a busy
    # area's many events are never shuffled onto one key.
    located = checked_broadcast(materialize(located, "located_points"))
    j = events.join(
        located, (events.longitude == located.lon) & (events.latitude == located.lat), "left"
    )
    return j.select(
        "id", "latitude", "longitude", "country", F.col("code").alias("outline_code"), "outline_name",
        F.when(F.col("outline_name").isNotNull(), F.col("outline_name") == F.col("country")).alias("same_country"),
    )
