"""DuckDB SQL stating settled delays, labels and rule risk for the test suite.

``LABELLED_CTES`` extends ``STOP_EVENTS_CTES`` with ``settled`` and
``labelled`` (events plus delay columns and ``delay_risk``).
"""

from stopwise.operators.events_sql import STOP_EVENTS_CTES

SETTLED_CTE = """
settled AS (
  SELECT trip_id, stop_sequence, delay_minutes, observed_at, report_id, n_reports FROM (
    SELECT *, count(*) OVER (PARTITION BY trip_id, stop_sequence) AS n_reports,
      row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY observed_at DESC, report_id DESC) AS rn
    FROM (SELECT DISTINCT report_id, trip_id, stop_sequence, delay_minutes, observed_at
          FROM delay_reports WHERE delay_minutes IS NOT NULL) d) x
  WHERE rn = 1)"""

LABELLED_CTES = STOP_EVENTS_CTES + "," + SETTLED_CTE + """,
labelled AS (
  SELECT e.*, coalesce(s.delay_minutes, 0) AS delay_minutes,
    CAST(60 * coalesce(s.delay_minutes, 0) AS BIGINT) AS delay_seconds,
    e.arrival_s + CAST(60 * coalesce(s.delay_minutes, 0) AS BIGINT) AS actual_arrival_s,
    CAST(coalesce(s.delay_minutes, 0) > 0 AS INTEGER) AS is_delayed,
    CAST(coalesce(s.delay_minutes, 0) > 3 AS INTEGER) AS delay_target,
    coalesce(s.delay_minutes, 0) / 10.0 AS delay_risk
  FROM events e LEFT JOIN settled s ON e.trip_id = s.trip_id AND e.stop_sequence = s.stop_sequence)"""

SETTLED_DELAYS_SQL = "WITH " + SETTLED_CTE + " SELECT * FROM settled"

LABELLED_EVENTS_SQL = "WITH " + LABELLED_CTES + """
SELECT trip_id, stop_sequence, delay_minutes, delay_seconds, actual_arrival_s, is_delayed,
  delay_target, delay_risk FROM labelled"""

TIERED_CTES = STOP_EVENTS_CTES + """,
cuts AS (SELECT quantile_cont(total_stops, 0.5) AS median_stops,
                quantile_cont(dwell_time_seconds, 0.75) AS dwell_p75 FROM events),
tiered AS (
  SELECT e.trip_id, e.stop_sequence,
    CASE WHEN e.is_peak_hour = 1 AND e.is_bus = 1 AND e.total_stops > c.median_stops
              AND e.dwell_time_seconds > c.dwell_p75 THEN 0.15 * 3
         WHEN (e.is_peak_hour = 1 AND e.is_bus = 1)
              OR (e.total_stops > c.median_stops AND e.dwell_time_seconds > c.dwell_p75) THEN 0.15 * 2
         ELSE 0.15 END AS delay_risk
  FROM events e CROSS JOIN cuts c)"""

TIERED_RISK_SQL = "WITH " + TIERED_CTES + " SELECT * FROM tiered"

ADDITIVE_RISK_SQL = "WITH " + STOP_EVENTS_CTES + """
SELECT trip_id, stop_sequence,
  (10 + 15 * is_peak_hour + 10 * is_bus + CASE WHEN total_stops > 3 THEN 5 ELSE 0 END) / 100.0 AS delay_risk
FROM events"""

LABEL_BALANCE_SQL = "WITH " + LABELLED_CTES + """
SELECT count(*) AS events, count(*) FILTER (WHERE is_delayed = 1) AS delayed_events,
  count(*) FILTER (WHERE delay_target = 1) AS positives,
  CAST(coalesce(sum(delay_minutes), 0) AS BIGINT) AS total_delay_minutes,
  count(*) FILTER (WHERE delay_target = 1) / count(*) AS positive_rate
FROM labelled"""

DELAY_REPORT_QUALITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM delay_reports),
known AS (SELECT DISTINCT trip_id, stop_sequence FROM stop_times)
SELECT (SELECT count(*) FROM delay_reports) AS reports,
  (SELECT count(*) FROM d) AS distinct_reports,
  (SELECT count(*) FROM delay_reports) - (SELECT count(*) FROM d) AS redelivered,
  (SELECT count(*) FROM d WHERE delay_minutes IS NULL) AS null_delay,
  (SELECT count(*) FROM d WHERE epoch_us(received_at) - epoch_us(observed_at) > 600000000) AS late,
  (SELECT count(*) FROM d WHERE NOT EXISTS (
      SELECT 1 FROM known k WHERE k.trip_id = d.trip_id AND k.stop_sequence = d.stop_sequence)) AS unmatched,
  (SELECT count(*) FROM (SELECT DISTINCT trip_id, stop_sequence FROM delay_reports)) AS visits
"""
