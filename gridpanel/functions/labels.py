"""Severity classes and the named, coloured levels of the heat maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges of the panel's classes 0, 1, 2 (class 3 lies above the last edge).
PANEL_EDGES = (0.0, 5.0, 20.0)
# Upper edges of the heat map's levels 0, 1, 2.
HEATMAP_EDGES = (0.0, 5.0, 100.0)
# Names and colours of heat-map levels 0 to 3.
LEVEL_NAMES = ("Seguro", "Bajo", "Medio", "Alto")
LEVEL_COLOURS = ("white", "yellow", "orange", "red")

# Sums of equal shares can land just above an edge in one summation order
# and not in another; classes are taken after rounding to this many decimals.
EDGE_DECIMALS = 9


def severity_class(x: Column, edges: tuple[float, ...] = PANEL_EDGES) -> Column:
    """Right-closed class of ``x``: 0 up to edges[0], i up to edges[i], then len(edges).

    Rounded first to :data:`EDGE_DECIMALS` decimals.  NULL or NaN gives 0.
    ``Bucketizer`` is left-closed, so it would put 5 in the upper class.
    """
    r = F.round(F.when(~F.isnan(x), x), EDGE_DECIMALS)
    expr = F.when(r.isNull() | (r <= F.lit(edges[0])), F.lit(0))
    for i, edge in enumerate(edges[1:], start=1):
        expr = expr.when(r <= F.lit(edge), F.lit(i))
    return expr.otherwise(F.lit(len(edges)))


def level_name(level: Column, names: tuple[str, ...] = LEVEL_NAMES) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), level + 1)


def level_colour(level: Column, colours: tuple[str, ...] = LEVEL_COLOURS) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in colours]), level + 1)
