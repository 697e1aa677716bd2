"""DuckDB statements that state what the outline jobs return, over the raw tables as views.

Containment is stated the brute-force way, every grid centre against every
outline edge, as an independent check of the latitude-band join in
:mod:`gridpanel.operators.geo`.
"""

from gridpanel.plans.profiling_sql import OUTLINE_VERTICES_SQL

from gridpanel.plans.events_sql import CLEAN_EVENTS_SQL


def _containing(points: str, keys: str) -> str:
    """Rows (keys, iso_a3_eh, name) for every outline strictly containing each point (px, py)."""
    return f"""
WITH v AS ({OUTLINE_VERTICES_SQL}),
e AS (
  SELECT iso_a3_eh, name, part_id, ring_id, lon AS x1, lat AS y1,
         coalesce(lead(lon) OVER w, first_value(lon) OVER w) AS x2,
         coalesce(lead(lat) OVER w, first_value(lat) OVER w) AS y2,
         count(*) OVER (PARTITION BY name, part_id, ring_id) AS n
  FROM v WINDOW w AS (PARTITION BY name, part_id, ring_id ORDER BY vertex_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
p AS ({points}),
t AS (
  SELECT {", ".join("p." + k for k in keys.split(", "))}, e.iso_a3_eh, e.name, e.part_id, e.ring_id,
         ((e.y1 > p.py) <> (e.y2 > p.py))
           AND p.px < e.x1 + (p.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) AS crosses,
         ((e.x2 - e.x1) * (p.py - e.y1) = (e.y2 - e.y1) * (p.px - e.x1))
           AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
           AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) AS on_edge
  FROM p JOIN e ON e.n >= 2 AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
),
ring AS (
  SELECT {keys}, iso_a3_eh, name, part_id, ring_id,
         count(*) FILTER (WHERE crosses) % 2 = 1 AS odd, bool_or(on_edge) AS on_edge
  FROM t GROUP BY ALL
),
part AS (
  SELECT {keys}, iso_a3_eh, name, part_id,
         bool_or(ring_id = 0 AND odd) AS in_outer, bool_or(ring_id > 0 AND odd) AS in_hole, bool_or(on_edge) AS on_edge
  FROM ring GROUP BY ALL
)
SELECT DISTINCT {keys}, iso_a3_eh, name FROM part WHERE in_outer AND NOT in_hole AND NOT on_edge
"""


_CENTRES = """
SELECT CAST(range // 200 AS INTEGER) AS grid_r, CAST(range % 200 AS INTEGER) AS grid_c,
       89.1e0 - 1.8e0 * CAST(range // 200 AS DOUBLE) AS py, -179.1e0 + 1.8e0 * CAST(range % 200 AS DOUBLE) AS px
FROM range(20000)
"""

CELL_COUNTRY_CODES_SQL = f"""
WITH c AS ({_containing(_CENTRES, "grid_r, grid_c")}),
first AS (SELECT grid_r, grid_c, min(iso_a3_eh) AS country_code, count(*) AS matches FROM c GROUP BY ALL)
SELECT g.grid_r, g.grid_c, 89.1e0 - 1.8e0 * g.grid_r AS centre_lat, -179.1e0 + 1.8e0 * g.grid_c AS centre_lon,
       first.country_code, CAST(coalesce(first.matches, 0) AS INTEGER) AS matches
FROM (SELECT CAST(range // 200 AS INTEGER) AS grid_r, CAST(range % 200 AS INTEGER) AS grid_c FROM range(20000)) g
LEFT JOIN first USING (grid_r, grid_c)
"""

_LOOKUP = f"""
WITH c AS ({CELL_COUNTRY_CODES_SQL}),
ind AS (
  SELECT country_code,
         max(CASE WHEN indicator_code = 'GDP_PC_USD' AND NOT isnan(y2000) THEN y2000 END) AS gdp,
         max(CASE WHEN indicator_code = 'POP_DENS_KM2' AND NOT isnan(y2000) THEN y2000 END) AS density
  FROM country_indicators WHERE indicator_code IN ('GDP_PC_USD', 'POP_DENS_KM2') GROUP BY country_code
)
SELECT c.*, ind.gdp, ind.density FROM c LEFT JOIN ind USING (country_code)
"""

INDICATOR_LOOKUP_SQL = f"SELECT grid_r, grid_c, country_code, gdp, density FROM ({_LOOKUP})"

COVARIATE_GRID_SQL = f"""
SELECT CAST(grid_r AS BIGINT) * 200 + grid_c AS cell_id, grid_r, grid_c, centre_lat, centre_lon, country_code,
       gdp AS gdp_2000, density AS density_2000,
       CASE WHEN gdp IS NULL THEN NULL WHEN max(gdp) OVER () = min(gdp) OVER () THEN 0.0
            ELSE (gdp - min(gdp) OVER ()) / (max(gdp) OVER () - min(gdp) OVER ()) END AS gdp_norm,
       CASE WHEN density IS NULL THEN NULL WHEN max(density) OVER () = min(density) OVER () THEN 0.0
            ELSE (density - min(density) OVER ()) / (max(density) OVER () - min(density) OVER ()) END AS density_norm
FROM ({_LOOKUP})
"""

EVENT_COUNTRY_MATCH_SQL = f"""
WITH ev AS (SELECT id, latitude, longitude, country FROM ({CLEAN_EVENTS_SQL})),
pts AS (SELECT DISTINCT longitude AS px, latitude AS py FROM ev),
c AS ({_containing("SELECT px, py FROM pts", "px, py")}),
first AS (SELECT px, py, iso_a3_eh, name,
                 row_number() OVER (PARTITION BY px, py ORDER BY iso_a3_eh, name) AS rn FROM c)
SELECT ev.id, ev.latitude, ev.longitude, ev.country, first.iso_a3_eh AS outline_code, first.name AS outline_name,
       CASE WHEN first.name IS NOT NULL THEN first.name = ev.country END AS same_country
FROM ev LEFT JOIN first ON first.px = ev.longitude AND first.py = ev.latitude AND first.rn = 1
"""
