"""DuckDB statements that state what the event jobs return.

They run over the raw tables registered as views under their own names and
serve as independent checks of the Spark plans in :mod:`gridpanel.plans.events`.
"""

# Unicode White_Space characters (see gridpanel.functions.text).
_WS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ts(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_matches({t}, '{_ISO}') THEN try_cast({t} AS TIMESTAMP) END)"


def _valid(lat: str = "latitude", lon: str = "longitude") -> str:
    return (f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180 "
            f"AND NOT isnan({lat}) AND NOT isnan({lon}))")


def _cell(lat: str, lon: str, origin: str) -> tuple[str, str]:
    if origin == "south":
        r = f"CAST(least(greatest(floor(({lat} + 90e0) / 1.8e0), 0), 99) AS INTEGER)"
    else:
        r = f"CAST(least(greatest(floor((90e0 - {lat}) / 1.8e0), 0), 99) AS INTEGER)"
    c = f"CAST(least(greatest(floor(({lon} + 180e0) / 1.8e0), 0), 199) AS INTEGER)"
    return r, c


def _label(x: str, edges=(0, 5, 20)) -> str:
    r = f"round({x}, 9)"
    return (f"(CASE WHEN {r} <= {edges[0]} THEN 0 WHEN {r} <= {edges[1]} THEN 1 "
            f"WHEN {r} <= {edges[2]} THEN 2 ELSE 3 END)")


DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM conflict_events"

PARSE_EVENT_DATES_SQL = f"""
SELECT id, date_start AS date_start_raw, date_end AS date_end_raw,
       {_ts('date_start')} AS date_start, {_ts('date_end')} AS date_end
FROM conflict_events
"""

FILTER_VALID_COORDS_SQL = f"""
SELECT id, latitude, longitude FROM conflict_events WHERE {_valid()}
"""

TRIM_EVENT_TEXT_SQL = f"""
SELECT id, {_trim('country')} AS country, {_trim('region')} AS region, {_trim('adm_1')} AS adm_1,
       {_trim('side_a')} AS side_a, {_trim('side_b')} AS side_b
FROM conflict_events
"""

CLEAN_EVENTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM conflict_events),
v AS (SELECT * FROM d WHERE {_valid()}),
p AS (
  SELECT * REPLACE (
    {_ts('date_start')} AS date_start,
    coalesce({_ts('date_end')}, {_ts('date_start')}) AS date_end,
    coalesce(CASE WHEN best >= 0 AND NOT isnan(best) THEN best END, 0) AS best,
    coalesce(CASE WHEN deaths_civilians >= 0 AND NOT isnan(deaths_civilians)
                  THEN deaths_civilians END, 0) AS deaths_civilians,
    {_trim('country')} AS country, {_trim('region')} AS region, {_trim('adm_1')} AS adm_1,
    {_trim('side_a')} AS side_a, {_trim('side_b')} AS side_b
  ) FROM v
)
SELECT * FROM p WHERE date_start IS NOT NULL
"""

CLEANING_AUDIT_SQL = f"""
WITH c AS (SELECT *, count(*) AS n FROM conflict_events GROUP BY ALL),
t AS (
  SELECT CAST(sum(n) - count(*) AS BIGINT) AS duplicate,
         count(*) FILTER (WHERE NOT coalesce({_valid()}, false)) AS invalid_coordinates,
         count(*) FILTER (WHERE coalesce({_valid()}, false) AND {_ts('date_start')} IS NULL) AS missing_start,
         count(*) FILTER (WHERE coalesce({_valid()}, false) AND {_ts('date_start')} IS NOT NULL) AS kept
  FROM c
)
SELECT 'duplicate' AS reason, duplicate AS rows FROM t
UNION ALL SELECT 'invalid_coordinates', invalid_coordinates FROM t
UNION ALL SELECT 'missing_start', missing_start FROM t
UNION ALL SELECT 'kept', kept FROM t
"""

_RS, _C = _cell("latitude", "longitude", "south")
_RN, _ = _cell("latitude", "longitude", "north")
_OK = "(latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))"

EVENT_GRID_CELLS_SQL = f"""
SELECT id, latitude, longitude,
       CASE WHEN {_OK} THEN {_RS} END AS row_south,
       CASE WHEN {_OK} THEN {_RN} END AS row_north,
       CASE WHEN {_OK} THEN {_C} END AS col,
       CASE WHEN {_OK} THEN CAST({_RS} AS BIGINT) * 200 + {_C} END AS cell_south,
       CASE WHEN {_OK} THEN CAST({_RN} AS BIGINT) * 200 + {_C} END AS cell_north
FROM conflict_events
"""

WINSORIZE_DEATHS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
cap AS (SELECT quantile_cont(best, 0.99) AS cap FROM clean)
SELECT id, best, least(best, cap) AS best_w, cap FROM clean, cap
"""

CAPPED_EVENTS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
cap AS (SELECT quantile_cont(best, 0.99) AS cap FROM clean)
SELECT clean.*, least(best, cap) AS best_w, last_day(CAST(date_start AS DATE)) AS month,
       {_RS} AS grid_r, {_C} AS grid_c, CAST({_RS} AS BIGINT) * 200 + {_C} AS cell_id
FROM clean, cap
"""

CELL_MONTH_SEVERITY_SQL = f"""
WITH e AS ({CAPPED_EVENTS_SQL})
SELECT month, cell_id, grid_r, grid_c, count(*) AS events, sum(best_w) AS deaths,
       {_label('sum(best_w)')} AS label
FROM e GROUP BY month, cell_id, grid_r, grid_c
"""


def _panel_sql(capped_sql: str, cells_filter: str = "") -> str:
    return f"""
WITH e AS ({capped_sql}),
s AS (
  SELECT month, cell_id, sum(best_w) AS deaths, count(*) AS events,
         sum(deaths_civilians) AS deaths_civilians, avg(latitude) AS lat_mean, avg(longitude) AS lon_mean
  FROM e GROUP BY month, cell_id
),
m AS (
  SELECT last_day(CAST(g AS DATE)) AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM s),
       generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(date_trunc('month', hi) AS TIMESTAMP),
                       INTERVAL 1 MONTH) t(g)
),
cells AS (SELECT CAST(range AS BIGINT) AS cell_id FROM range(20000) {cells_filter}),
d AS (
  SELECT m.month, cells.cell_id,
         coalesce(s.deaths, 0) AS deaths, coalesce(s.events, 0) AS events,
         coalesce(s.deaths_civilians, 0) AS deaths_civilians,
         coalesce(s.lat_mean, 0) AS lat_mean, coalesce(s.lon_mean, 0) AS lon_mean
  FROM m CROSS JOIN cells LEFT JOIN s ON s.month = m.month AND s.cell_id = cells.cell_id
)
SELECT month, cell_id, deaths, events, deaths_civilians, lat_mean, lon_mean,
       {_label('deaths')} AS label,
       lag(deaths, 1, 0) OVER w AS deaths_lag1, lag(events, 1, 0) OVER w AS events_lag1,
       lag(deaths, 3, 0) OVER w AS deaths_lag3, lag(events, 3, 0) OVER w AS events_lag3,
       lag(deaths, 6, 0) OVER w AS deaths_lag6, lag(events, 6, 0) OVER w AS events_lag6,
       avg(deaths) OVER r AS deaths_roll3_mean, sum(deaths) OVER r AS deaths_roll3_sum,
       avg(events) OVER r AS events_roll3_mean,
       CAST(month(month) AS INTEGER) AS month_num, CAST(year(month) AS INTEGER) AS year
FROM d
WINDOW w AS (PARTITION BY cell_id ORDER BY month),
       r AS (PARTITION BY cell_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


EVENT_FEATURE_PANEL_SQL = _panel_sql(CAPPED_EVENTS_SQL)

ACTIVE_CELLS_PANEL_SQL = _panel_sql(
    CAPPED_EVENTS_SQL, f"WHERE range IN (SELECT cell_id FROM ({CAPPED_EVENTS_SQL}))"
)

TEMPORAL_SPLIT_SQL = f"""
SELECT month, cell_id,
       CASE WHEN month >= last_day(DATE '2022-01-01') THEN 'test' ELSE 'train' END AS split
FROM ({EVENT_FEATURE_PANEL_SQL})
"""

PANEL_CLASS_BALANCE_SQL = f"""
WITH p AS (
  SELECT label, CASE WHEN month >= last_day(DATE '2022-01-01') THEN 'test' ELSE 'train' END AS split
  FROM ({EVENT_FEATURE_PANEL_SQL})
),
g AS (SELECT split, label FROM (VALUES ('train'), ('test')) s(split), (VALUES (0), (1), (2), (3)) l(label)),
c AS (SELECT split, label, count(*) AS n FROM p GROUP BY ALL)
SELECT g.split, g.label, CAST(coalesce(c.n, 0) AS BIGINT) AS rows,
       coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.split) AS share
FROM g LEFT JOIN c USING (split, label)
"""

# Events capped at the 0.99 quantile of the events whose month falls before the
# last day of the test-start month, the cap fitted on train months only.
TRAIN_CAPPED_EVENTS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
cap AS (SELECT quantile_cont(best, 0.99) AS cap FROM clean
        WHERE last_day(CAST(date_start AS DATE)) < last_day(DATE '2022-01-01'))
SELECT clean.*, least(best, cap) AS best_w, last_day(CAST(date_start AS DATE)) AS month,
       {_RS} AS grid_r, {_C} AS grid_c, CAST({_RS} AS BIGINT) * 200 + {_C} AS cell_id
FROM clean, cap
"""

NEXT_MONTH_LABEL_PANEL_SQL = f"""
SELECT month, cell_id,
       CASE WHEN month >= last_day(DATE '2022-01-01') THEN 'test' ELSE 'train' END AS split,
       deaths, events, label, deaths_lag1, deaths_roll3_sum, CAST(target AS INTEGER) AS target
FROM (SELECT *, lead(label) OVER (PARTITION BY cell_id ORDER BY month) AS target
      FROM ({_panel_sql(TRAIN_CAPPED_EVENTS_SQL)}))
WHERE target IS NOT NULL
"""

# Running totals of the cleaned events per month and south-first cell, uncapped.
CELL_MONTH_TOTALS_SQL = f"""
SELECT last_day(CAST(date_start AS DATE)) AS month, CAST({_RS} AS BIGINT) * 200 + {_C} AS cell_id,
       count(*) AS events, sum(best) AS deaths, sum(deaths_civilians) AS deaths_civilians
FROM ({CLEAN_EVENTS_SQL}) GROUP BY ALL
"""

_FEATURES = ("cell_id", "deaths", "events", "deaths_civilians", "deaths_lag1", "events_lag1", "deaths_lag3",
             "events_lag3", "deaths_lag6", "events_lag6", "deaths_roll3_mean", "deaths_roll3_sum",
             "events_roll3_mean", "month_num", "year")

STANDARD_SCALE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, count(*) AS n_train, avg({f}) AS mean, stddev_pop({f}) AS std, "
    f"CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS divisor "
    f"FROM ({EVENT_FEATURE_PANEL_SQL}) WHERE month < last_day(DATE '2022-01-01')"
    for f in _FEATURES
)
