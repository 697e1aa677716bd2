"""DuckDB statements that state what the profiling jobs return, over the raw tables as views.

They are independent checks of the Spark plans in :mod:`gridpanel.plans.profiling` and
:mod:`gridpanel.plans.covariates`.
"""

from gridpanel.plans.events_sql import CLEAN_EVENTS_SQL

# Columns of the census sample and of the conflict events, in schema order, with their types.
CENSUS_COLUMNS = (
    ("age", "bigint"), ("workclass", "string"), ("fnlwgt", "bigint"), ("education", "string"),
    ("education_num", "bigint"), ("marital_status", "string"), ("occupation", "string"),
    ("relationship", "string"), ("sex", "string"), ("capital_gain", "bigint"), ("capital_loss", "bigint"),
    ("hours_per_week", "bigint"), ("income", "string"),
)
EVENT_COLUMNS = (
    ("id", "bigint"), ("relid", "string"), ("year", "int"), ("active_year", "boolean"), ("code_status", "string"),
    ("type_of_violence", "int"), ("conflict_new_id", "bigint"), ("conflict_name", "string"),
    ("dyad_new_id", "bigint"), ("side_a_new_id", "bigint"), ("side_a", "string"), ("side_b_new_id", "bigint"),
    ("side_b", "string"), ("number_of_sources", "int"), ("source_article", "string"),
    ("source_headline", "string"), ("where_prec", "int"), ("where_description", "string"), ("adm_1", "string"),
    ("adm_2", "string"), ("latitude", "double"), ("longitude", "double"), ("priogrid_gid", "bigint"),
    ("country", "string"), ("country_id", "bigint"), ("region", "string"), ("event_clarity", "int"),
    ("date_prec", "int"), ("date_start", "string"), ("date_end", "string"), ("deaths_a", "double"),
    ("deaths_b", "double"), ("deaths_civilians", "double"), ("deaths_unknown", "double"), ("best", "double"),
    ("high", "double"), ("low", "double"), ("ingested_at", "timestamp_ntz"),
)
# Whole-cell tokens for a missing survey answer.
SENTINELS = "(' ?', '? ', '?', 'N/A', 'n.a.', '-', 'missing', '.')"


def _value(col: str, kind: str) -> str:
    return f"CASE WHEN NOT isnan({col}) THEN {col} END" if kind == "double" else col


def _distinct(table: str, cols) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS \"column\", count(DISTINCT {_value(c, k)}) AS \"distinct\" "
             f"FROM {table}" for c, k in cols]
    return " UNION ALL ".join(parts)


DISTINCT_COUNTS_SQL = _distinct("census_sample", CENSUS_COLUMNS) + " UNION ALL " + _distinct("conflict_events", EVENT_COLUMNS)


def _sentinels(table: str, cols) -> str:
    parts = []
    for c, k in cols:
        hits = f"count(*) FILTER (WHERE {c} IN {SENTINELS})" if k == "string" else "count(*) FILTER (WHERE false)"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS \"column\", CAST({hits} AS BIGINT) AS hits, "
                     f"{hits} > 0 AS has_sentinel FROM {table}")
    return " UNION ALL ".join(parts)


SENTINEL_SCAN_SQL = _sentinels("census_sample", CENSUS_COLUMNS) + " UNION ALL " + _sentinels("conflict_events", EVENT_COLUMNS)

REPLACE_SENTINELS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN {SENTINELS} THEN NULL ELSE {c} END AS {c}" if k == "string" else c
    for c, k in CENSUS_COLUMNS
) + " FROM census_sample"

SENTINEL_FREE_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", v AS value, count(*) AS rows FROM "
    f"(SELECT CASE WHEN {c} IN {SENTINELS} THEN NULL ELSE {c} END AS v FROM census_sample) GROUP BY v"
    for c, k in CENSUS_COLUMNS if k == "string"
)


INDICATOR_LONG_FORM_SQL = """
SELECT country_code, country_name, indicator_code, CAST(substr(y, 2, 4) AS INTEGER) AS year, value
FROM (UNPIVOT (SELECT * EXCLUDE (indicator_name) FROM country_indicators)
      ON COLUMNS('^y[0-9]{4}$') INTO NAME y VALUE value)
WHERE value IS NOT NULL AND NOT isnan(value)
"""


def _numeric(cols):
    return [(c, k) for c, k in cols if k in ("bigint", "int", "double")]


def _describe(table: str, cols) -> str:
    parts = []
    for c, k in _numeric(cols):
        v = f"CAST({_value(c, k)} AS DOUBLE)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS \"column\", count({v}) AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS p25, "
            f"quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM {table}")
    return " UNION ALL ".join(parts)


DESCRIBE_COLUMNS_SQL = _describe("census_sample", CENSUS_COLUMNS) + " UNION ALL " + _describe("conflict_events", EVENT_COLUMNS)

_HIST_VALUES = " UNION ALL ".join(
    f"SELECT 'census_sample' AS table_name, '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM census_sample"
    for c, _ in _numeric(CENSUS_COLUMNS)
)

EQUAL_WIDTH_HISTOGRAM_CENSUS_SQL = f"""
WITH v AS ({_HIST_VALUES}),
r AS (SELECT table_name, "column",
             CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM v WHERE value IS NOT NULL GROUP BY ALL),
w AS (SELECT *, (hi - lo) / 15 AS w FROM r),
c AS (SELECT v.table_name, v."column", CAST(least(floor((value - lo) / w), 14) AS INTEGER) AS bin, count(*) AS n
      FROM v JOIN w USING (table_name, "column") WHERE value IS NOT NULL GROUP BY ALL)
SELECT w.table_name, w."column", CAST(b AS INTEGER) AS bin, lo + b * w.w AS bin_lo, lo + (b + 1) * w.w AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM w CROSS JOIN range(15) t(b)
LEFT JOIN c ON c.table_name = w.table_name AND c."column" = w."column" AND c.bin = t.b
"""

# Columns of the lap and telemetry tables, in schema order, with their types.
LAP_COLUMNS = (
    ("event_key", "bigint"), ("session_type", "string"), ("driver", "string"), ("driver_number", "string"),
    ("team", "string"), ("lap_number", "double"), ("stint", "double"), ("lap_time", "string"),
    ("sector1_time", "string"), ("sector2_time", "string"), ("sector3_time", "string"),
    ("lap_start_time", "string"), ("lap_start_date", "timestamp_ntz"), ("pit_in_time", "string"),
    ("pit_out_time", "string"), ("compound", "string"), ("tyre_life", "double"), ("track_status", "string"),
    ("is_personal_best", "boolean"), ("deleted", "boolean"),
)
TELEMETRY_COLUMNS = (
    ("event_key", "bigint"), ("session_type", "string"), ("driver", "string"), ("sample_date", "timestamp_ntz"),
    ("speed", "double"), ("rpm", "double"), ("n_gear", "int"), ("throttle", "double"), ("brake", "boolean"),
    ("drs", "int"),
)


def _profile(table: str, cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS \"column\", CAST({i} AS INTEGER) AS position, '{k}' AS type, "
        f"count(*) AS rows, CAST({len(cols)} AS INTEGER) AS n_columns, count({c}) AS non_null FROM {table}"
        for i, (c, k) in enumerate(cols)
    )


TABLE_PROFILE_SQL = " UNION ALL ".join([
    _profile("conflict_events", EVENT_COLUMNS), _profile("census_sample", CENSUS_COLUMNS),
    _profile("race_laps", LAP_COLUMNS), _profile("car_telemetry", TELEMETRY_COLUMNS),
])


def _moments(table_name: str, source: str, col: str, kind: str) -> str:
    v = f"CAST({_value(col, kind)} AS DOUBLE)"
    n = f"count({v})"
    g1 = f"(avg(power({v} - m, 3)) / power(avg(power({v} - m, 2)), 1.5))"
    g2 = f"(avg(power({v} - m, 4)) / power(avg(power({v} - m, 2)), 2) - 3)"
    return (
        f"SELECT '{table_name}' AS table_name, '{col}' AS \"column\", {n} AS n, avg({v}) AS mean, "
        f"var_samp({v}) AS variance, stddev_samp({v}) AS std, "
        f"CASE WHEN {n} < 3 THEN NULL WHEN min({v}) = max({v}) THEN 0.0 "
        f"ELSE {g1} * sqrt({n} * ({n} - 1.0)) / ({n} - 2.0) END AS skewness, "
        f"CASE WHEN {n} < 4 THEN NULL WHEN min({v}) = max({v}) THEN 0.0 "
        f"ELSE (({n} + 1.0) * {g2} + 6) * ({n} - 1.0) / (({n} - 2.0) * ({n} - 3.0)) END AS kurtosis "
        f"FROM (SELECT *, avg({v}) OVER () AS m FROM {source})"
    )


VALUE_MOMENTS_SQL = " UNION ALL ".join(
    [_moments("census_sample", "census_sample", c, k) for c, k in _numeric(CENSUS_COLUMNS)]
    + [_moments("clean_events", f"({CLEAN_EVENTS_SQL})", "best", "double")]
)

CENSUS_CSV_ROUNDTRIP_SQL = "SELECT * FROM census_sample"

NORMALIZE_COLUMN_NAMES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, CAST({i} AS INTEGER) AS position, '{c}' AS source_name, "
    f"lower(trim('{c}')) AS name"
    for table, cols in (("conflict_events", EVENT_COLUMNS), ("census_sample", CENSUS_COLUMNS))
    for i, (c, _) in enumerate(cols)
)

# Outline vertices from the GeoJSON text: Polygon and MultiPolygon, the ring's closing repeat dropped.
OUTLINE_VERTICES_SQL = """
WITH parts AS (
  SELECT iso_a3_eh, name, 0 AS part_id,
         TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][]) AS rings
  FROM country_outlines WHERE json_extract_string(geometry, '$.type') = 'Polygon'
  UNION ALL
  SELECT iso_a3_eh, name, p - 1 AS part_id, polys[p] AS rings
  FROM (SELECT iso_a3_eh, name, TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) AS polys
        FROM country_outlines WHERE json_extract_string(geometry, '$.type') = 'MultiPolygon'),
       generate_series(1, len(polys)) t(p)
),
rings AS (
  SELECT iso_a3_eh, name, part_id, g - 1 AS ring_id, rings[g] AS ring
  FROM parts, generate_series(1, len(rings)) t(g)
),
open_rings AS (
  SELECT *, CASE WHEN len(ring) > 1 AND ring[1] = ring[len(ring)] THEN len(ring) - 1 ELSE len(ring) END AS n
  FROM rings
)
SELECT iso_a3_eh, name, CAST(part_id AS INTEGER) AS part_id, CAST(ring_id AS INTEGER) AS ring_id,
       CAST(v - 1 AS INTEGER) AS vertex_no, ring[v][1] AS lon, ring[v][2] AS lat
FROM open_rings, generate_series(1, n) t(v)
"""
