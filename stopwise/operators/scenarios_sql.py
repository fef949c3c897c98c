"""DuckDB SQL stating the what-if edits for the test suite."""

from stopwise.operators.events_sql import STOP_EVENTS_CTES

PAD_DWELL_SQL = "WITH " + STOP_EVENTS_CTES + """, p AS (
  SELECT trip_id, stop_sequence, route_id,
    CASE WHEN route_id = '10000' THEN dwell_time_seconds + 60.0 ELSE CAST(dwell_time_seconds AS DOUBLE) END AS d,
    total_dwell_time FROM events)
SELECT trip_id, stop_sequence, route_id, d AS dwell_time_seconds, CAST(d > 60 AS INTEGER) AS long_dwell,
  d / 60.0 AS dwell_time_normalized, total_dwell_time FROM p"""

_SPEED = """CASE WHEN t IS NULL THEN NULL WHEN t = 0 THEN CASE WHEN distance_km > 0 THEN 0.0 END
  ELSE distance_km / (t / 3600.0) END"""

RETIME_DEPARTURES_SQL = "WITH " + STOP_EVENTS_CTES + """, r AS (
  SELECT *, CASE WHEN route_id = '10000' THEN 60 ELSE 0 END AS sh FROM events),
s AS (SELECT *, departure_s + sh AS dep, travel_time_seconds - sh AS t FROM r)
SELECT trip_id, stop_sequence, route_id, dep AS departure_s, t AS travel_time_seconds,
  """ + _SPEED + """ AS speed_kmh, (""" + _SPEED + """) / 50.0 AS speed_normalized, slow_speed FROM s"""

STAGGER_TRIPS_SQL = "WITH " + STOP_EVENTS_CTES + """,
firsts AS (
  SELECT trip_id, row_number() OVER (ORDER BY fs, fa, ft, fq) AS pos FROM (
    SELECT trip_id, arg_min(stop_id, (stop_id, arrival_s, trip_id, stop_sequence)) AS fs,
      arg_min(arrival_s, (stop_id, arrival_s, trip_id, stop_sequence)) AS fa,
      trip_id AS ft, arg_min(stop_sequence, (stop_id, arrival_s, trip_id, stop_sequence)) AS fq
    FROM events WHERE route_id = '10000' GROUP BY trip_id) x),
s AS (SELECT e.*, CASE WHEN f.pos % 2 = 1 THEN 30 ELSE 0 END AS sh
      FROM events e LEFT JOIN firsts f ON e.trip_id = f.trip_id),
t AS (SELECT *, departure_s + sh AS dep, travel_time_seconds - sh AS t FROM s)
SELECT trip_id, stop_sequence, dep AS departure_s, t AS travel_time_seconds,
  """ + _SPEED + """ AS speed_kmh, (""" + _SPEED + """) / 50.0 AS speed_normalized FROM t"""
