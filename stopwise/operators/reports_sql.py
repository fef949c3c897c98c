"""DuckDB SQL stating every risk report over delay-based risk, for the test suite."""

from stopwise.operators.delays_sql import LABELLED_CTES

_W = "WITH " + LABELLED_CTES + "\n"

_ORDER = "CASE WHEN route_id IS NULL THEN 1 ELSE 0 END, route_id, stop_id, arrival_s, trip_id, stop_sequence"

EVENTS_IN_HOURS_SQL = _W + """SELECT trip_id, stop_sequence, arrival_hour, delay_risk
FROM labelled WHERE arrival_hour IN (7, 8, 17)"""

ROUTE_EVENTS_SQL = _W + """SELECT l.trip_id, l.stop_sequence, l.route_id, l.delay_risk, r.route_long_name AS title
FROM labelled l JOIN routes r ON l.route_id = r.route_id WHERE l.route_id = '10000'"""

HIGH_RISK_SEGMENTS_SQL = _W + """SELECT trip_id, stop_sequence, delay_risk, delay_risk > 0.7 AS high_risk
FROM labelled"""

STOP_HOTSPOTS_CTE = """,
hot AS (
  SELECT stop_id, avg(delay_risk) AS avg_delay_risk, count(*) AS trip_count, min(stop_name) AS stop_name,
    min(stop_lat) AS stop_lat, min(stop_lon) AS stop_lon
  FROM labelled WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL GROUP BY stop_id)"""

STOP_HOTSPOTS_SQL = _W.rstrip() + STOP_HOTSPOTS_CTE + """
SELECT *, CASE WHEN round(avg_delay_risk, 9) > 0 AND round(avg_delay_risk, 9) <= 0.3 THEN 'Low Risk'
  WHEN round(avg_delay_risk, 9) > 0.3 AND round(avg_delay_risk, 9) <= 0.5 THEN 'Medium Risk'
  WHEN round(avg_delay_risk, 9) > 0.5 AND round(avg_delay_risk, 9) <= 0.7 THEN 'High Risk'
  WHEN round(avg_delay_risk, 9) > 0.7 AND round(avg_delay_risk, 9) <= 1 THEN 'Very High Risk' END AS risk_category
FROM hot"""

HOTSPOT_LAYER_SQL = _W.rstrip() + STOP_HOTSPOTS_CTE + """
SELECT stop_id, stop_lat, stop_lon,
  CASE WHEN round(avg_delay_risk, 9) < 0.3 THEN 'low' WHEN round(avg_delay_risk, 9) < 0.5 THEN 'medium'
       WHEN round(avg_delay_risk, 9) < 0.7 THEN 'high' ELSE 'very_high' END AS tier,
  least(20.0, greatest(5.0, trip_count / 100.0)) AS marker_size, avg_delay_risk AS heat_weight,
  (SELECT avg(stop_lat) FROM hot) AS center_lat, (SELECT avg(stop_lon) FROM hot) AS center_lon
FROM hot"""

ROUTE_PROFILE_SQL = _W + f"""SELECT stop_sequence, stop_name, avg(delay_risk) AS avg_delay_risk,
  stddev_samp(delay_risk) AS std_delay_risk, count(*) AS trip_count,
  first(stop_lat ORDER BY {_ORDER}) FILTER (WHERE stop_lat IS NOT NULL) AS stop_lat,
  first(stop_lon ORDER BY {_ORDER}) FILTER (WHERE stop_lon IS NOT NULL) AS stop_lon
FROM labelled WHERE stop_name IS NOT NULL GROUP BY stop_sequence, stop_name"""

RISK_HISTOGRAM_SQL = _W + """, b AS (SELECT min(delay_risk) AS lo, max(delay_risk) AS hi FROM labelled),
g AS (SELECT CAST(range AS INTEGER) AS bin, lo, hi, lo + (range - 1) * ((hi - lo) / 30.0) AS lower,
        lo + range * ((hi - lo) / 30.0) AS upper FROM range(1, 31) CROSS JOIN b),
v AS (SELECT delay_risk, count(*) AS n FROM labelled GROUP BY 1)
SELECT g.bin, g.lower, g.upper, CAST(coalesce(sum(v.n), 0) AS BIGINT) AS event_count
FROM g LEFT JOIN v ON CASE WHEN g.hi = g.lo THEN g.bin = 1
  ELSE v.delay_risk >= g.lower AND (v.delay_risk < g.upper OR g.bin = 30) END
GROUP BY 1, 2, 3"""

HOURLY_RISK_SQL = _W + """SELECT arrival_hour, avg(delay_risk) AS avg_delay_risk, count(*) AS event_count,
  CAST(arrival_hour IN (7, 8, 9, 16, 17, 18) AS INTEGER) AS is_peak_hour
FROM labelled GROUP BY arrival_hour"""

PEAK_COMPARISON_SQL = _W + """SELECT is_peak_hour, avg(delay_risk) AS avg_delay_risk,
  stddev_samp(delay_risk) AS std_delay_risk, count(*) AS event_count,
  (SELECT avg(delay_risk) FILTER (WHERE is_peak_hour = 1) - avg(delay_risk) FILTER (WHERE is_peak_hour = 0)
   FROM labelled) AS peak_gap
FROM labelled GROUP BY is_peak_hour"""

HOURLY_RISK_SPREAD_SQL = _W + """, q AS (
  SELECT arrival_hour, quantile_cont(delay_risk, 0.25) AS q1, quantile_cont(delay_risk, 0.5) AS median,
    quantile_cont(delay_risk, 0.75) AS q3 FROM labelled GROUP BY arrival_hour)
SELECT q.arrival_hour, printf('%02d:00', q.arrival_hour) AS hour_label, q1, median, q3,
  min(delay_risk) FILTER (WHERE delay_risk >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(delay_risk) FILTER (WHERE delay_risk <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE delay_risk < q1 - 1.5 * (q3 - q1) OR delay_risk > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM labelled l JOIN q ON l.arrival_hour = q.arrival_hour
GROUP BY q.arrival_hour, q1, median, q3"""

RISK_OVERVIEW_SQL = _W + """SELECT count(*) AS total_events, avg(delay_risk) AS avg_delay_risk,
  count(*) FILTER (WHERE delay_risk > 0.7) AS high_count,
  count(*) FILTER (WHERE delay_risk >= 0.3 AND delay_risk <= 0.7) AS medium_count,
  count(*) FILTER (WHERE delay_risk < 0.3) AS low_count,
  count(*) FILTER (WHERE delay_risk > 0.7) / count(*) AS high_share,
  count(*) FILTER (WHERE delay_risk >= 0.3 AND delay_risk <= 0.7) / count(*) AS medium_share,
  count(*) FILTER (WHERE delay_risk < 0.3) / count(*) AS low_share
FROM labelled"""

ROUTE_RISK_CTE = """,
rr AS (SELECT route_id, route_short_name, avg(delay_risk) AS avg_delay_risk, count(*) AS trip_count,
  count(*) FILTER (WHERE delay_risk > 0.7) AS high_risk_count,
  100.0 * count(*) FILTER (WHERE delay_risk > 0.7) / count(*) AS high_risk_pct
FROM labelled WHERE route_id IS NOT NULL AND route_short_name IS NOT NULL GROUP BY route_id, route_short_name)"""

STOP_RISK_CTE = """,
sr AS (SELECT stop_id, stop_name, avg(delay_risk) AS avg_delay_risk, count(*) AS trip_count,
  count(*) FILTER (WHERE delay_risk > 0.7) AS high_risk_count,
  100.0 * count(*) FILTER (WHERE delay_risk > 0.7) / count(*) AS high_risk_pct
FROM labelled WHERE stop_name IS NOT NULL GROUP BY stop_id, stop_name)"""

ROUTE_RISK_SQL = _W.rstrip() + ROUTE_RISK_CTE + " SELECT * FROM rr"
STOP_RISK_SQL = _W.rstrip() + STOP_RISK_CTE + " SELECT * FROM sr"

HIGH_RISK_BY_ROUTE_SQL = _W + """SELECT route_short_name, count(*) AS high_risk_events,
  round_even(avg(delay_risk), 3) AS avg_delay_risk
FROM labelled WHERE delay_risk > 0.7 AND route_short_name IS NOT NULL GROUP BY route_short_name"""

ROUTE_STATISTICS_SQL = _W + f"""SELECT route_short_name, count(*) AS events,
  round_even(avg(delay_risk), 3) AS avg_delay_risk, round_even(stddev_samp(delay_risk), 3) AS std_delay_risk,
  first(total_stops ORDER BY {_ORDER}) AS total_stops,
  round_even(first(total_distance ORDER BY {_ORDER}), 3) AS total_distance
FROM labelled WHERE route_short_name IS NOT NULL GROUP BY route_short_name"""

STOP_STATISTICS_SQL = _W + """SELECT stop_name, count(*) AS events,
  round_even(avg(delay_risk), 3) AS avg_delay_risk, round_even(stddev_samp(delay_risk), 3) AS std_delay_risk
FROM labelled WHERE stop_name IS NOT NULL GROUP BY stop_name"""

ROUTE_DELAY_TOTALS_SQL = _W + """SELECT route_id, route_short_name, avg(delay_risk) AS avg_delay_risk,
  count(*) AS trip_count, CAST(sum(delay_minutes) AS BIGINT) AS total_delays
FROM labelled WHERE route_id IS NOT NULL AND route_short_name IS NOT NULL GROUP BY route_id, route_short_name"""

NETWORK_SUMMARY_SQL = _W + """SELECT count(*) AS total_events, avg(delay_risk) AS avg_delay_risk,
  count(*) FILTER (WHERE delay_risk > 0.7) AS high_risk_events,
  CAST(coalesce(sum(delay_minutes), 0) AS BIGINT) AS total_delay_minutes,
  avg(delay_risk) FILTER (WHERE is_peak_hour = 1) AS peak_avg_risk,
  avg(delay_risk) FILTER (WHERE is_peak_hour = 0) AS off_peak_avg_risk
FROM labelled"""

TOP_ROUTES_SQL = _W.rstrip() + ROUTE_RISK_CTE + """
SELECT CAST(row_number() OVER (ORDER BY round(avg_delay_risk, 9) DESC, route_id, route_short_name) AS INTEGER) AS rank,
  route_id, route_short_name, avg_delay_risk, trip_count, high_risk_pct
FROM rr ORDER BY rank LIMIT 10"""

TOP_STOPS_SQL = _W.rstrip() + STOP_RISK_CTE + """
SELECT CAST(row_number() OVER (ORDER BY round(avg_delay_risk, 9) DESC, stop_id, stop_name) AS INTEGER) AS rank,
  stop_id, stop_name, avg_delay_risk, trip_count, high_risk_pct
FROM sr ORDER BY rank LIMIT 10"""

ROUTE_NAMES_SQL = """WITH """ + LABELLED_CTES + """
SELECT CAST(row_number() OVER (ORDER BY route_short_name) AS INTEGER) AS position, route_short_name
FROM (SELECT DISTINCT route_short_name FROM events
      WHERE route_short_name IS NOT NULL AND trim(route_short_name) <> '')"""

NETWORK_RULE_SUMMARY_SQL = _W + """, a AS (
  SELECT delay_minutes, is_peak_hour,
    (10 + 15 * is_peak_hour + 10 * is_bus + CASE WHEN total_stops > 3 THEN 5 ELSE 0 END) / 100.0 AS delay_risk
  FROM labelled)
SELECT count(*) AS total_events, avg(delay_risk) AS avg_delay_risk,
  count(*) FILTER (WHERE delay_risk > 0.7) AS high_risk_events,
  CAST(coalesce(sum(delay_minutes), 0) AS BIGINT) AS total_delay_minutes,
  avg(delay_risk) FILTER (WHERE is_peak_hour = 1) AS peak_avg_risk,
  avg(delay_risk) FILTER (WHERE is_peak_hour = 0) AS off_peak_avg_risk
FROM a"""

ROUTE_HOUR_DELAYS_SQL = _W + """SELECT route_id, arrival_hour, count(*) AS events,
  avg(delay_minutes) AS avg_delay_minutes, avg(CAST(is_delayed AS DOUBLE)) AS delayed_share,
  avg(CAST(delay_target AS DOUBLE)) AS late_share
FROM labelled WHERE route_id IS NOT NULL GROUP BY route_id, arrival_hour"""
