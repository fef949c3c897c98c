"""DuckDB SQL stating transfer pairs by brute force (every candidate in the window)."""

from stopwise.operators.delays_sql import LABELLED_CTES

_PAIR_SELECT = """
SELECT a.stop_id, a.trip_id AS in_trip_id, a.stop_sequence AS in_stop_sequence, a.route_id AS in_route_id,
  a.arrival_hour AS in_hour, a.is_peak_hour AS in_peak, b.trip_id AS out_trip_id,
  b.stop_sequence AS out_stop_sequence, b.route_id AS out_route_id, b.arrival_hour AS out_hour,
  (b.departure_s - a.arrival_s) / 60.0 AS wait_minutes_sched,
  (b.departure_s - a.arrival_s) / 60.0 + (b.delay_minutes - a.delay_minutes) AS wait_minutes_effective,
  CAST(a.arrival_s + 60 * a.delay_minutes <= b.departure_s + 60 * b.delay_minutes AS INTEGER) AS transfer_success,
  CAST(coalesce(a.route_id = b.route_id, false) AS INTEGER) AS same_route,
  b.arrival_hour - a.arrival_hour AS hour_diff,
  greatest(0.0, 3 - ((b.departure_s - a.arrival_s) / 60.0 + (b.delay_minutes - a.delay_minutes))) AS suggested_offset_min
"""

NEAREST_PAIRS_CTES = LABELLED_CTES + """,
cand AS (
  SELECT a.trip_id AS a_trip, a.stop_sequence AS a_seq, b.trip_id AS b_trip, b.stop_sequence AS b_seq,
    row_number() OVER (PARTITION BY a.trip_id, a.stop_sequence
                       ORDER BY b.departure_s, b.trip_id, b.stop_sequence) AS rn
  FROM labelled a JOIN labelled b ON a.stop_id = b.stop_id
   AND b.departure_s BETWEEN a.arrival_s AND a.arrival_s + 1200),
pairs AS (""" + _PAIR_SELECT + """
  FROM cand c
  JOIN labelled a ON a.trip_id = c.a_trip AND a.stop_sequence = c.a_seq
  JOIN labelled b ON b.trip_id = c.b_trip AND b.stop_sequence = c.b_seq
  WHERE c.rn = 1 AND b.trip_id <> a.trip_id AND b.departure_s - a.arrival_s >= 120)"""

TRANSFER_PAIRS_NEAREST_SQL = "WITH " + NEAREST_PAIRS_CTES + " SELECT * FROM pairs"

TRANSFER_PAIRS_FIRST_ELIGIBLE_SQL = "WITH " + LABELLED_CTES + """,
cand AS (
  SELECT a.trip_id AS a_trip, a.stop_sequence AS a_seq, b.trip_id AS b_trip, b.stop_sequence AS b_seq,
    row_number() OVER (PARTITION BY a.trip_id, a.stop_sequence
                       ORDER BY b.departure_s, b.trip_id, b.stop_sequence) AS rn
  FROM labelled a JOIN labelled b ON a.stop_id = b.stop_id AND a.trip_id <> b.trip_id
   AND b.departure_s BETWEEN a.arrival_s + 120 AND a.arrival_s + 1200)
""" + _PAIR_SELECT + """
FROM cand c
JOIN labelled a ON a.trip_id = c.a_trip AND a.stop_sequence = c.a_seq
JOIN labelled b ON b.trip_id = c.b_trip AND b.stop_sequence = c.b_seq
WHERE c.rn = 1"""

_RELIABILITY = """,
rel AS (SELECT stop_id, in_route_id, out_route_id, avg(transfer_success) AS success_rate,
  avg(wait_minutes_sched) AS avg_wait_sched, count(*) AS n_pairs
FROM pairs WHERE in_route_id IS NOT NULL AND out_route_id IS NOT NULL
GROUP BY stop_id, in_route_id, out_route_id)"""

TRANSFER_RELIABILITY_SQL = "WITH " + NEAREST_PAIRS_CTES + _RELIABILITY + " SELECT * FROM rel"

FRAGILE_TRANSFERS_SQL = "WITH " + NEAREST_PAIRS_CTES + _RELIABILITY + """
SELECT CAST(row_number() OVER (ORDER BY round(success_rate, 9), stop_id, in_route_id, out_route_id) AS INTEGER) AS rank,
  stop_id, in_route_id, out_route_id, success_rate, avg_wait_sched, n_pairs
FROM rel ORDER BY rank LIMIT 10"""

CAP_TRANSFER_PAIRS_SQL = "WITH " + NEAREST_PAIRS_CTES + """,
per_stop AS (SELECT stop_id, count(*) AS n FROM pairs GROUP BY stop_id),
cum AS (SELECT stop_id, sum(n) OVER (ORDER BY stop_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS before
        FROM per_stop)
SELECT p.stop_id, in_trip_id, in_stop_sequence, out_trip_id, out_stop_sequence, transfer_success,
  wait_minutes_sched, wait_minutes_effective
FROM pairs p JOIN cum c ON p.stop_id = c.stop_id WHERE c.before < 100000"""
