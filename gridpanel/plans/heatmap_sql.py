"""DuckDB statements that state what the heat-map jobs return, over the raw tables as views.

They are independent checks of the Spark plans in :mod:`gridpanel.plans.heatmap`.
"""

from gridpanel.plans.events_sql import CLEAN_EVENTS_SQL, _cell

_RN, _C = _cell("latitude", "longitude", "north")

# Each cleaned event's months: month starts inside [date_start, date_end], or the next month start.
SPREAD_DEATHS_OVER_MONTHS_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
b AS (
  SELECT id, best, latitude, longitude,
         CAST(CASE WHEN date_start = date_trunc('month', date_start) THEN date_trunc('month', date_start)
                   ELSE date_trunc('month', date_start) + INTERVAL 1 MONTH END AS DATE) AS first_m,
         CAST(date_trunc('month', date_end) AS DATE) AS end_m
  FROM c
),
s AS (SELECT *, greatest(first_m, end_m) AS last_m FROM b)
SELECT id, CAST(m AS DATE) AS month, best / n AS share, CAST(n AS INTEGER) AS n_months
FROM (SELECT id, best, unnest(generate_series(first_m, last_m, INTERVAL 1 MONTH)) AS m,
             datediff('month', first_m, last_m) + 1 AS n FROM s)
"""

SPREAD_DEATHS_OVERLAP_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
b AS (SELECT id, best, CAST(date_trunc('month', date_start) AS DATE) AS first_m,
             CAST(date_trunc('month', date_end) AS DATE) AS end_m FROM c),
s AS (SELECT *, greatest(first_m, end_m) AS last_m FROM b)
SELECT id, CAST(m AS DATE) AS month, best / n AS share, CAST(n AS INTEGER) AS n_months
FROM (SELECT id, best, unnest(generate_series(first_m, last_m, INTERVAL 1 MONTH)) AS m,
             datediff('month', first_m, last_m) + 1 AS n FROM s)
"""

_SPREAD_CELLS = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
b AS (
  SELECT id, best, {_RN} AS grid_r, {_C} AS grid_c,
         CAST(CASE WHEN date_start = date_trunc('month', date_start) THEN date_trunc('month', date_start)
                   ELSE date_trunc('month', date_start) + INTERVAL 1 MONTH END AS DATE) AS first_m,
         CAST(date_trunc('month', date_end) AS DATE) AS end_m
  FROM c
),
s AS (SELECT *, greatest(first_m, end_m) AS last_m FROM b)
SELECT id, grid_r, grid_c, CAST(m AS DATE) AS month, best / n AS share
FROM (SELECT id, best, grid_r, grid_c, unnest(generate_series(first_m, last_m, INTERVAL 1 MONTH)) AS m,
             datediff('month', first_m, last_m) + 1 AS n FROM s)
"""

OBSERVED_MONTH_FRAMES_SQL = f"""
WITH sp AS ({_SPREAD_CELLS})
SELECT month, CAST(row_number() OVER (ORDER BY month) - 1 AS INTEGER) AS frame,
       count(*) AS events, sum(share) AS deaths
FROM sp GROUP BY month
"""

_LEVEL = """(CASE WHEN round({x}, 9) <= 0 THEN 0 WHEN round({x}, 9) <= 5 THEN 1
                 WHEN round({x}, 9) <= 100 THEN 2 ELSE 3 END)"""

_LEVELS = f"""
WITH sp AS ({_SPREAD_CELLS}),
f AS (SELECT month, CAST(row_number() OVER (ORDER BY month) - 1 AS INTEGER) AS frame
      FROM (SELECT DISTINCT month FROM sp)),
sums AS (SELECT month, grid_r, grid_c, sum(share) AS deaths FROM sp GROUP BY ALL),
cells AS (SELECT CAST(range // 200 AS INTEGER) AS grid_r, CAST(range % 200 AS INTEGER) AS grid_c FROM range(20000)),
d AS (
  SELECT f.month, f.frame, cells.grid_r, cells.grid_c, coalesce(sums.deaths, 0) AS deaths
  FROM f CROSS JOIN cells LEFT JOIN sums
    ON sums.month = f.month AND sums.grid_r = cells.grid_r AND sums.grid_c = cells.grid_c
)
SELECT *, CAST({_LEVEL.format(x='deaths')} AS INTEGER) AS level FROM d
"""

HEATMAP_LEVEL_FRAMES_SQL = f"""
SELECT month, frame, grid_r, grid_c, deaths, level,
       ['Seguro', 'Bajo', 'Medio', 'Alto'][level + 1] AS level_name,
       ['white', 'yellow', 'orange', 'red'][level + 1] AS colour
FROM ({_LEVELS})
"""

EVER_ACTIVE_MASK_SQL = f"""
SELECT grid_r, grid_c, CAST(max(CASE WHEN level > 0 THEN 1 ELSE 0 END) AS INTEGER) AS active,
       CAST(count(*) FILTER (WHERE level > 0) AS BIGINT) AS frames_active,
       min(month) FILTER (WHERE level > 0) AS first_month
FROM ({_LEVELS}) GROUP BY grid_r, grid_c
"""

STENCIL_NEIGHBORS_SQL = f"""
WITH l AS (SELECT frame, grid_r, grid_c, level FROM ({_LEVELS}))
SELECT l.frame, l.grid_r, l.grid_c, l.level AS centre, n.level AS north, s.level AS south,
       e.level AS east, w.level AS west
FROM l
LEFT JOIN l n ON n.frame = l.frame AND n.grid_r = l.grid_r - 1 AND n.grid_c = l.grid_c
LEFT JOIN l s ON s.frame = l.frame AND s.grid_r = l.grid_r + 1 AND s.grid_c = l.grid_c
LEFT JOIN l e ON e.frame = l.frame AND e.grid_r = l.grid_r AND e.grid_c = (l.grid_c + 1) % 200
LEFT JOIN l w ON w.frame = l.frame AND w.grid_r = l.grid_r AND w.grid_c = (l.grid_c + 199) % 200
"""

# Every raster file as (file_name, grid_r, grid_c, raw, value): lines at LF with a CR before it dropped,
# no phantom line after a final line end, fields at commas, decimal numbers as values.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_RASTER_CELLS = f"""
WITH lines AS (
  SELECT file_name, unnest(generate_series(0, len(ls) - 1)) AS grid_r, unnest(ls) AS line
  FROM (SELECT file_name, string_split(regexp_replace(content, '\\r?\\n$', ''), chr(10)) AS ls FROM raster_files)
),
fields AS (
  SELECT file_name, grid_r, unnest(generate_series(0, len(fs) - 1)) AS grid_c, unnest(fs) AS raw
  FROM (SELECT file_name, grid_r, string_split(regexp_replace(line, '\\r$', ''), ',') AS fs FROM lines)
)
SELECT file_name, CAST(grid_r AS INTEGER) AS grid_r, CAST(grid_c AS INTEGER) AS grid_c, raw,
       CASE WHEN regexp_matches(raw, '{_DECIMAL}') THEN CAST(raw AS DOUBLE) END AS value
FROM fields
"""

STENCIL_FROM_ARCHIVED_FRAMES_SQL = f"""
WITH cells AS ({_RASTER_CELLS}),
lv AS (
  SELECT TRY_CAST(regexp_extract(file_name, '^(?:.*/)?grid_([0-9]+)\\.csv$', 1) AS INTEGER) AS frame,
         grid_r, grid_c, value / 3.0 AS c
  FROM cells WHERE regexp_matches(file_name, '^(?:.*/)?grid_([0-9]+)\\.csv$')
),
sp AS (SELECT *, CASE WHEN frame BETWEEN 0 AND 348 THEN 'train' WHEN frame BETWEEN 349 AND 432 THEN 'test' END AS split
       FROM lv),
ext AS (
  SELECT file_name, grid_r, grid_c, value, min(value) OVER (PARTITION BY file_name) AS lo,
         max(value) OVER (PARTITION BY file_name) AS hi
  FROM cells WHERE file_name IN ('external/pop_density_2000.csv', 'external/gdp_per_head_2000.csv')
),
cov AS (
  SELECT CAST(99 - grid_r AS INTEGER) AS grid_r, grid_c,
         max(CASE WHEN file_name = 'external/pop_density_2000.csv' THEN s END) AS pop_density,
         max(CASE WHEN file_name = 'external/gdp_per_head_2000.csv' THEN s END) AS gdp_per_head
  FROM (SELECT *, CASE WHEN value IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS s
        FROM ext)
  GROUP BY grid_r, grid_c
),
st AS (
  SELECT x.split, x.frame, x.grid_r, x.grid_c, x.c, n.c AS n, s.c AS s, e.c AS e, w.c AS w,
         lead(x.c) OVER (PARTITION BY x.split, x.grid_r, x.grid_c ORDER BY x.frame) AS target,
         lead(x.frame) OVER (PARTITION BY x.split, x.grid_r, x.grid_c ORDER BY x.frame) AS next_frame
  FROM sp x
  LEFT JOIN sp n ON n.frame = x.frame AND n.grid_r = x.grid_r - 1 AND n.grid_c = x.grid_c
  LEFT JOIN sp s ON s.frame = x.frame AND s.grid_r = x.grid_r + 1 AND s.grid_c = x.grid_c
  LEFT JOIN sp e ON e.frame = x.frame AND e.grid_r = x.grid_r AND e.grid_c = (x.grid_c + 1) % 200
  LEFT JOIN sp w ON w.frame = x.frame AND w.grid_r = x.grid_r AND w.grid_c = (x.grid_c + 199) % 200
  WHERE x.split IS NOT NULL
)
SELECT st.split, st.frame, st.grid_r, st.grid_c, st.c, st.n, st.s, st.e, st.w, cov.pop_density, cov.gdp_per_head,
       st.target
FROM st LEFT JOIN cov ON cov.grid_r = st.grid_r AND cov.grid_c = st.grid_c
WHERE st.next_frame IS NOT NULL
"""

RASTER_MATRIX_SCAN_SQL = _RASTER_CELLS

LEVEL_FRAME_SERIES_SCAN_SQL = f"""
SELECT TRY_CAST(regexp_extract(file_name, '^(?:.*/)?grid_([0-9]+)\\.csv$', 1) AS INTEGER) AS frame,
       grid_r, grid_c, value AS level
FROM ({_RASTER_CELLS}) WHERE regexp_matches(file_name, '^(?:.*/)?grid_([0-9]+)\\.csv$')
"""

_EXTERNAL = f"""
SELECT file_name, grid_r, grid_c, value FROM ({_RASTER_CELLS})
WHERE file_name IN ('external/pop_density_2000.csv', 'external/gdp_per_head_2000.csv')
"""

MINMAX_SCALE_RASTER_SQL = f"""
SELECT file_name, grid_r, grid_c, value,
       CASE WHEN value IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS scaled
FROM (SELECT *, min(value) OVER (PARTITION BY file_name) AS lo, max(value) OVER (PARTITION BY file_name) AS hi
      FROM ({_EXTERNAL}))
"""

LOG_NORMALIZE_DENSITY_SQL = f"""
SELECT file_name, grid_r, grid_c, v AS value,
       CASE WHEN v > 0 AND vmin IS NOT NULL AND vmax > vmin THEN (ln(v) - ln(vmin)) / (ln(vmax) - ln(vmin)) END AS intensity
FROM (SELECT *, min(CASE WHEN v > 0 THEN v END) OVER (PARTITION BY file_name) AS vmin,
             max(v) OVER (PARTITION BY file_name) AS vmax
      FROM (SELECT file_name, grid_r, grid_c, coalesce(value, 0.0) AS v FROM ({_EXTERNAL})))
"""

LEVEL_FRAME_FILES_SQL = f"""
WITH l AS (SELECT frame, grid_r, grid_c, level FROM ({_LEVELS}))
SELECT 'grid_' || frame || '.csv' AS file_name, grid_r AS line_no,
       string_agg(printf('%.1f', CAST(level AS DOUBLE)), ',' ORDER BY grid_c) AS line
FROM l GROUP BY frame, grid_r
UNION ALL
SELECT 'union_grid.csv', grid_r, string_agg(a, ',' ORDER BY grid_c)
FROM (SELECT grid_r, grid_c, CASE WHEN max(level) > 0 THEN '1' ELSE '0' END AS a FROM l GROUP BY grid_r, grid_c)
GROUP BY grid_r
"""
