"""The jobs on recorded and live delays, stated in DuckDB SQL."""

from stopwise.operators.delays_sql import SETTLED_DELAYS_SQL
from stopwise.operators.events_sql import FILLED_TIMES_SQL, STOP_EVENTS_SQL

SEGMENT_DELAY_GAIN_SQL = f"""
WITH ev AS ({STOP_EVENTS_SQL}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS i FROM ev),
runs AS (
  SELECT a.route_id, a.stop_id, b.stop_id AS next_stop_id, a.is_peak_hour, x.service_date, y.delay_minutes - x.delay_minutes AS gain
  FROM numbered a JOIN numbered b ON b.trip_id = a.trip_id AND b.i = a.i + 1
  JOIN delay_history x ON x.trip_id = a.trip_id AND x.stop_sequence = a.stop_sequence
  JOIN delay_history y ON y.trip_id = b.trip_id AND y.stop_sequence = b.stop_sequence AND y.service_date = x.service_date
  WHERE a.route_id IS NOT NULL)
SELECT route_id, stop_id, next_stop_id, is_peak_hour, count(*) AS runs, count(DISTINCT service_date) AS days,
  avg(gain) AS mean_gain_minutes, avg(CASE WHEN gain > 0 THEN 1 ELSE 0 END) AS losing_share
FROM runs WHERE gain IS NOT NULL GROUP BY ALL
"""

HEADWAY_REGULARITY_SQL = f"""
WITH days AS (SELECT DISTINCT service_date, CAST(strptime(service_date, '%Y%m%d') AS DATE) AS d FROM delay_history),
changed AS (SELECT service_id, date, exception_type FROM calendar_dates),
running AS (
  SELECT service_date, d, service_id FROM calendar c JOIN days ON service_date BETWEEN start_date AND end_date
  WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(d)] = 1
    AND NOT EXISTS (SELECT 1 FROM changed x WHERE x.service_id = c.service_id AND x.date = service_date AND exception_type = 2)
  UNION SELECT service_date, d, service_id FROM changed JOIN days ON service_date = date WHERE exception_type = 1),
ev AS ({STOP_EVENTS_SQL}), times AS ({FILLED_TIMES_SQL}),
visits AS (
  SELECT r.d, ev.route_id, ev.stop_id, ev.trip_id, ev.stop_sequence, times.arrival_s, h.delay_minutes
  FROM ev JOIN times USING (trip_id, stop_sequence) JOIN trips t ON t.trip_id = ev.trip_id JOIN running r ON r.service_id = t.service_id
  LEFT JOIN delay_history h ON h.service_date = r.service_date AND h.trip_id = ev.trip_id AND h.stop_sequence = ev.stop_sequence
  WHERE times.arrival_s IS NOT NULL AND ev.route_id IS NOT NULL),
pairs AS (
  SELECT d, route_id, lead(arrival_s) OVER w - arrival_s AS scheduled, 60 * (lead(delay_minutes) OVER w - delay_minutes) AS change
  FROM visits WINDOW w AS (PARTITION BY d, route_id, stop_id ORDER BY arrival_s, trip_id, stop_sequence))
SELECT d AS service_date, route_id, count(*) AS pairs, avg(scheduled) AS mean_scheduled_seconds, avg(scheduled + change) AS mean_actual_seconds,
  avg(abs(change)) AS mean_deviation_seconds, count(*) FILTER (scheduled + change < 0) AS overtaken
FROM pairs WHERE change IS NOT NULL AND scheduled IS NOT NULL GROUP BY ALL
"""

LIVE_ARRIVALS_SQL = f"""
WITH times AS ({FILLED_TIMES_SQL}), settled AS ({SETTLED_DELAYS_SQL}),
known AS (
  SELECT t.trip_id, t.stop_sequence, t.arrival_s, max_by(s.delay_minutes, s.stop_sequence) AS delay_minutes, max(s.stop_sequence) AS reported_sequence
  FROM times t LEFT JOIN (SELECT s.* FROM settled s SEMI JOIN times USING (trip_id, stop_sequence)) s
    ON s.trip_id = t.trip_id AND s.stop_sequence <= t.stop_sequence GROUP BY ALL)
SELECT trip_id, stop_sequence, arrival_s, delay_minutes, reported_sequence, arrival_s + 60 * coalesce(delay_minutes, 0) AS expected_arrival_s FROM known
"""
