"""Polygons as tables, and point-in-polygon as an equi-join on latitude bands.

Outlines arrive as GeoJSON Polygon or MultiPolygon text with positions
[lon, lat].  Each ring becomes edge rows; an edge is copied to every latitude
band its latitude range touches.  A point then meets only the edges of its own
band, and a horizontal ray to the east decides containment by the parity of
the edges it crosses.  Half-open edge rules make a vertex count once; a point
lying on an edge is reported separately and belongs to no outline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.operators.sizing import checked_broadcast

POLYGON_SCHEMA = "struct<type:string, coordinates:array<array<array<double>>>>"
MULTI_SCHEMA = "struct<type:string, coordinates:array<array<array<array<double>>>>>"
BAND_DEGREES = 0.5
#: Points, about, that one task compares with the outlines; each meets all edges of its band.
TASK_POINTS = 10_000


def polygon_parts(geometry: Column) -> Column:
    """array<part> where part = array<ring> and ring = array<[lon, lat]>."""
    kind = F.get_json_object(geometry, "$.type")
    poly = F.from_json(geometry, POLYGON_SCHEMA)["coordinates"]
    multi = F.from_json(geometry, MULTI_SCHEMA)["coordinates"]
    return F.when(kind == "Polygon", F.array(poly)).when(kind == "MultiPolygon", multi)


def _open_ring(ring: Column) -> Column:
    """The ring without its closing position when that repeats the first."""
    n = F.size(ring)
    closed = (n > 1) & (F.element_at(ring, 1) == F.element_at(ring, -1))
    return F.when(closed, F.slice(ring, 1, n - 1)).otherwise(ring)


def outline_rings(outlines: DataFrame, geometry: str = "geometry", keys: tuple[str, ...] = ("iso_a3_eh", "name")) -> DataFrame:
    """One row per outline, part and ring, with the ring's open vertex array."""
    parts = outlines.select(*keys, F.posexplode(polygon_parts(F.col(geometry))).alias("part_id", "rings"))
    rings = parts.select(*keys, "part_id", F.posexplode("rings").alias("ring_id", "ring"))
    return rings.select(
        *keys, F.col("part_id").cast("int").alias("part_id"), F.col("ring_id").cast("int").alias("ring_id"),
        _open_ring(F.col("ring")).alias("ring"),
    )


def outline_vertices(outlines: DataFrame) -> DataFrame:
    rings = outline_rings(outlines)
    v = rings.select("iso_a3_eh", "name", "part_id", "ring_id", F.posexplode("ring").alias("vertex_no", "pos"))
    return v.select(
        "iso_a3_eh", "name", "part_id", "ring_id", F.col("vertex_no").cast("int").alias("vertex_no"),
        F.col("pos")[0].alias("lon"), F.col("pos")[1].alias("lat"),
    )


def ring_edges(rings: DataFrame, keys: tuple[str, ...] = ("iso_a3_eh", "name"),
               band: float = BAND_DEGREES) -> DataFrame:
    """Edge rows (x1, y1, x2, y2) per ring, copied to each latitude band they touch."""
    n = F.size("ring")
    idx = F.sequence(F.lit(0), n - 1)
    edges = F.transform(
        idx,
        lambda i: F.struct(
            F.element_at("ring", i + 1)[0].alias("x1"), F.element_at("ring", i + 1)[1].alias("y1"),
            F.element_at("ring", ((i + 1) % n) + 1)[0].alias("x2"),
            F.element_at("ring", ((i + 1) % n) + 1)[1].alias("y2"),
        ),
    )
    e = rings.filter(n >= 2).select(*keys, "part_id", "ring_id", F.explode(edges).alias("e")).select(
        *keys, "part_id", "ring_id", "e.x1", "e.y1", "e.x2", "e.y2"
    )
    lo = F.floor(F.least("y1", "y2") / F.lit(band))
    hi = F.floor(F.greatest("y1", "y2") / F.lit(band))
    return e.withColumn("band", F.explode(F.sequence(lo, hi)))


def locate_points(points: DataFrame, outlines: DataFrame, x: str = "lon", y: str = "lat",
                  band: float = BAND_DEGREES) -> DataFrame:
    """For distinct points (x, y), every outline strictly containing the point.

    Returns (x, y, iso_a3_eh, name) rows; points inside none are absent.  The
    edge table is broadcast behind a size check.  Points are dealt to tasks of
    about ``TASK_POINTS`` first, because their edge tests take far more room
    than the points; they are folded in the same task without a further shuffle.
    """
    edges = checked_broadcast(ring_edges(outline_rings(outlines), band=band))
    px, py = F.col(x), F.col(y)
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, -(-points.count() // TASK_POINTS))
    pts = points.select(px.alias("px"), py.alias("py")).repartition(tasks, "px", "py")
    pts = pts.withColumn("band", F.floor(F.col("py") / F.lit(band)))
    j = pts.join(edges, "band")
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    pxc, pyc = F.col("px"), F.col("py")
    straddles = (y1 > pyc) != (y2 > pyc)
    crosses = straddles & (pxc < x1 + F.try_divide((pyc - y1) * (x2 - x1), y2 - y1))
    on_edge = (
        ((x2 - x1) * (pyc - y1) == (y2 - y1) * (pxc - x1))
        & pxc.between(F.least(x1, x2), F.greatest(x1, x2))
        & pyc.between(F.least(y1, y2), F.greatest(y1, y2))
    )
    per_ring = j.groupBy("px", "py", "iso_a3_eh", "name", "part_id", "ring_id").agg(
        F.count_if(crosses).alias("crossings"), F.bool_or(on_edge).alias("on_edge")
    )
    odd = (F.col("crossings") % 2) == 1
    per_part = per_ring.groupBy("px", "py", "iso_a3_eh", "name", "part_id").agg(
        F.bool_or((F.col("ring_id") == 0) & odd).alias("in_outer"),
        F.bool_or((F.col("ring_id") > 0) & odd).alias("in_hole"),
        F.bool_or("on_edge").alias("on_edge"),
    )
    inside = per_part.filter(F.col("in_outer") & ~F.col("in_hole") & ~F.col("on_edge"))
    return inside.select(
        F.col("px").alias(x), F.col("py").alias(y), "iso_a3_eh", "name"
    ).distinct()


def first_container(located: DataFrame, x: str = "lon", y: str = "lat") -> DataFrame:
    """One row per located point: smallest code (then name) and the number of containing outlines."""
    return located.groupBy(x, y).agg(
        F.min(F.struct("iso_a3_eh", "name")).alias("_m"), F.count(F.lit(1)).alias("matches")
    ).select(x, y, F.col("_m.iso_a3_eh").alias("code"), F.col("_m.name").alias("outline_name"),
             F.col("matches").cast("int").alias("matches"))
