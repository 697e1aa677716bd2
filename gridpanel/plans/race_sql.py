"""DuckDB statements that state what the session jobs return, over the raw tables as views.

They are independent checks of the Spark plans in :mod:`gridpanel.plans.race`.
"""

_DUR = r"^(-?[0-9]+) days ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?$"


def _micros(x: str) -> str:
    parts = [f"CAST(regexp_extract({x}, '{_DUR}', {g}) AS BIGINT)" for g in (1, 2, 3, 4)]
    frac = f"regexp_extract({x}, '{_DUR}', 6)"
    whole = f"((({parts[0]} * 24 + {parts[1]}) * 60 + {parts[2]}) * 60 + {parts[3]})"
    return (f"(CASE WHEN regexp_matches({x}, '{_DUR}') THEN {whole} * 1000000 + "
            f"(CASE WHEN {frac} = '' THEN 0 ELSE CAST(rpad({frac}, 6, '0') AS BIGINT) END) END)")


def _seconds(x: str) -> str:
    return f"({_micros(x)} / 1000000.0)"


_LAP = "event_key, session_type, driver, lap_number"

LAP_DURATIONS_SECONDS_SQL = f"""
SELECT {_LAP}, {_seconds('lap_time')} AS lap_time_s, {_seconds('sector1_time')} AS sector1_time_s,
       {_seconds('sector2_time')} AS sector2_time_s, {_seconds('sector3_time')} AS sector3_time_s,
       {_seconds('lap_start_time')} AS lap_start_time_s, {_seconds('pit_in_time')} AS pit_in_time_s,
       {_seconds('pit_out_time')} AS pit_out_time_s
FROM race_laps
"""

SESSION_LAPS_TAGGED_SQL = f"""
SELECT l.event_key, l.session_type, l.driver, l.lap_number, s.event_name, s.event_date, s.event_format,
       s.year, s.round_number
FROM race_laps l JOIN race_schedule s ON s.event_key = l.event_key
WHERE s.event_format IS DISTINCT FROM 'testing' AND l.session_type IN ('S', 'R', 'Q')
"""

NEAREST_WEATHER_PER_LAP_SQL = f"""
WITH l AS (SELECT {_LAP}, {_seconds('lap_start_time')} AS lap_start_time FROM race_laps),
w AS (SELECT event_key, session_type, {_seconds('time')} AS time, air_temp, track_temp, humidity FROM race_weather),
c AS (
  SELECT l.*, w.time AS weather_time, w.air_temp, w.track_temp, w.humidity,
         row_number() OVER (PARTITION BY l.event_key, l.session_type, l.driver, l.lap_number
                            ORDER BY abs(w.time - l.lap_start_time), w.time) AS rn
  FROM l LEFT JOIN w ON w.event_key = l.event_key AND w.session_type = l.session_type
                     AND l.lap_start_time IS NOT NULL
)
SELECT {_LAP}, lap_start_time, weather_time, air_temp, track_temp, humidity FROM c WHERE rn = 1
"""

LAP_TELEMETRY_SUMMARY_SQL = f"""
WITH l AS (
  SELECT {_LAP}, lap_start_date AS s,
         lap_start_date + to_microseconds({_micros('lap_time')}) AS e
  FROM race_laps
)
SELECT l.event_key, l.session_type, l.driver, l.lap_number, count(t.sample_date) AS samples,
       avg(t.speed) AS avg_speed, max(t.throttle) AS max_throttle, avg(CAST(t.brake AS DOUBLE)) AS avg_brake
FROM l LEFT JOIN car_telemetry t
  ON t.event_key = l.event_key AND t.session_type = l.session_type AND t.driver = l.driver
 AND l.e IS NOT NULL AND t.sample_date BETWEEN l.s AND l.e
GROUP BY l.event_key, l.session_type, l.driver, l.lap_number
"""

ENRICH_RACE_SESSIONS_SQL = f"""
WITH ev AS (SELECT event_key, event_name, event_date FROM race_schedule
            WHERE event_format IS DISTINCT FROM 'testing'),
l AS (SELECT l.*, ev.event_name, ev.event_date FROM race_laps l JOIN ev USING (event_key)
      WHERE l.session_type = 'R'),
w AS ({NEAREST_WEATHER_PER_LAP_SQL}),
t AS ({LAP_TELEMETRY_SUMMARY_SQL})
SELECT l.event_key, l.event_name, l.event_date, l.session_type, l.driver, l.team, l.lap_number,
       {_seconds('l.lap_start_time')} AS lap_start_time, {_seconds('l.lap_time')} AS lap_time,
       {_seconds('l.sector1_time')} AS sector1_time, {_seconds('l.sector2_time')} AS sector2_time,
       {_seconds('l.sector3_time')} AS sector3_time, w.air_temp, w.track_temp, w.humidity,
       t.avg_speed, t.max_throttle, t.avg_brake
FROM l
LEFT JOIN w ON w.event_key = l.event_key AND w.session_type = l.session_type AND w.driver = l.driver
           AND w.lap_number = l.lap_number
LEFT JOIN t ON t.event_key = l.event_key AND t.session_type = l.session_type AND t.driver = l.driver
           AND t.lap_number = l.lap_number
"""
