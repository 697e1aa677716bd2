"""Grid cell expressions for an equal-angle :class:`~gridpanel.grid.GridSpec`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpanel.grid import GridSpec


def finite(c: Column) -> Column:
    """True when ``c`` is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def _clamped_floor(x: Column, upper: int) -> Column:
    return F.least(F.greatest(F.floor(x), F.lit(0)), F.lit(upper)).cast("int")


def grid_row(lat: Column, grid: GridSpec) -> Column:
    """Row of ``lat``, clamped to the grid; NULL for NULL or NaN.

    South-first rows use ``floor((lat + 90) / step)``, north-first rows
    ``floor((90 - lat) / step)``, both in double precision.  The north rule is
    its own formula: ``rows - 1 - south_row`` differs on cell edges.
    """
    step = F.lit(grid.lat_step)
    if grid.origin == "south":
        raw = (lat + F.lit(90.0)) / step
    else:
        raw = (F.lit(90.0) - lat) / step
    return F.when(finite(lat), _clamped_floor(raw, grid.rows - 1))


def grid_col(lon: Column, grid: GridSpec) -> Column:
    """Column of ``lon``: ``floor((lon + 180) / step)``, clamped; NULL for NULL or NaN."""
    raw = (lon + F.lit(180.0)) / F.lit(grid.lon_step)
    return F.when(finite(lon), _clamped_floor(raw, grid.cols - 1))


def cell_id(row: Column, col: Column, grid: GridSpec) -> Column:
    """``row * cols + col`` as bigint."""
    return row.cast("bigint") * F.lit(grid.cols) + col.cast("bigint")


def point_cell(lat: Column, lon: Column, grid: GridSpec) -> tuple[Column, Column, Column]:
    """(row, col, cell_id) of a point; all NULL unless both coordinates are finite."""
    ok = finite(lat) & finite(lon)
    r = F.when(ok, grid_row(lat, grid))
    c = F.when(ok, grid_col(lon, grid))
    return r, c, cell_id(r, c, grid)


def _first_centre(edge: float, step: float) -> float:
    # The centre of the first row or column, written as its shortest decimal
    # (for example -179.1 rather than the sum -180 + 0.9).
    return float(f"{edge + step / 2:.12g}")


def centre_lat(row: Column, grid: GridSpec) -> Column:
    """Latitude of a row's centre, e.g. ``89.1 - 1.8 * row`` for a north-first grid."""
    step = grid.lat_step
    if grid.origin == "south":
        return F.lit(_first_centre(-90.0, step)) + F.lit(step) * row
    return F.lit(-_first_centre(-90.0, step)) - F.lit(step) * row


def centre_lon(col: Column, grid: GridSpec) -> Column:
    """Longitude of a column's centre, ``-179.1 + 1.8 * col`` for 200 columns."""
    step = grid.lon_step
    return F.lit(_first_centre(-180.0, step)) + F.lit(step) * col
