"""DuckDB SQL that states the stop-event table independently of the Spark plan.

The statements read the feed tables as views named ``stop_times``, ``trips``,
``routes`` and ``stops``. They are used by the test suite to check the Spark
operators row by row. ``STOP_EVENTS_CTES`` ends with a CTE named ``events``.
"""

CLOCK_SECONDS_SQL = """coalesce(CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^\\d+:\\d{{2}}:\\d{{2}}$')
  THEN CAST(regexp_extract(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^(\\d+):(\\d{{2}}):(\\d{{2}})$', 1) AS BIGINT) * 3600
     + CAST(regexp_extract(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^(\\d+):(\\d{{2}}):(\\d{{2}})$', 2) AS BIGINT) * 60
     + CAST(regexp_extract(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^(\\d+):(\\d{{2}}):(\\d{{2}})$', 3) AS BIGINT)
  END, 0)"""

NORMALIZED_TIMES_SQL = f"""
SELECT trip_id, stop_sequence, arrival_s, departure_s,
  CAST(floor(arrival_s / 3600) % 24 AS INTEGER) AS arrival_hour,
  CAST(floor(arrival_s / 60) % 60 AS INTEGER) AS arrival_minute,
  CAST(floor(departure_s / 3600) % 24 AS INTEGER) AS departure_hour,
  CAST(floor(departure_s / 60) % 60 AS INTEGER) AS departure_minute,
  greatest(departure_s - arrival_s, 0) AS dwell_time_seconds,
  CAST(greatest(departure_s - arrival_s, 0) > 60 AS INTEGER) AS long_dwell,
  greatest(departure_s - arrival_s, 0) / 60.0 AS dwell_time_normalized,
  CAST(CAST(floor(arrival_s / 3600) % 24 AS INTEGER) IN (7, 8, 9, 16, 17, 18) AS INTEGER) AS is_peak_hour,
  0 AS is_weekend
FROM (SELECT trip_id, stop_sequence, stop_id,
        {CLOCK_SECONDS_SQL.format(c='arrival_time')} AS arrival_s,
        {CLOCK_SECONDS_SQL.format(c='departure_time')} AS departure_s
      FROM stop_times) t
"""

STOP_EVENTS_CTES = f"""
timed AS (
  SELECT trip_id, stop_sequence, stop_id,
    {CLOCK_SECONDS_SQL.format(c='arrival_time')} AS arrival_s,
    {CLOCK_SECONDS_SQL.format(c='departure_time')} AS departure_s
  FROM stop_times),
visits AS (
  SELECT trip_id, stop_sequence, stop_id, arrival_s, departure_s FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, stop_sequence
                                 ORDER BY departure_s, arrival_s, stop_id) AS rn
    FROM timed) WHERE rn = 1),
joined AS (
  SELECT v.*, t.route_id, t.service_id, t.direction_id,
    CASE WHEN trim(r.route_short_name) = '' THEN NULL ELSE r.route_short_name END AS route_short_name,
    r.route_long_name, r.route_type, s.stop_name, s.stop_lat, s.stop_lon
  FROM visits v
  LEFT JOIN trips t ON v.trip_id = t.trip_id
  LEFT JOIN routes r ON t.route_id = r.route_id
  LEFT JOIN stops s ON v.stop_id = s.stop_id),
derived AS (
  SELECT *,
    CAST(floor(arrival_s / 3600) % 24 AS INTEGER) AS arrival_hour,
    CAST(floor(arrival_s / 60) % 60 AS INTEGER) AS arrival_minute,
    CAST(floor(departure_s / 3600) % 24 AS INTEGER) AS departure_hour,
    CAST(floor(departure_s / 60) % 60 AS INTEGER) AS departure_minute,
    greatest(departure_s - arrival_s, 0) AS dwell_time_seconds,
    CAST(greatest(departure_s - arrival_s, 0) > 60 AS INTEGER) AS long_dwell,
    greatest(departure_s - arrival_s, 0) / 60.0 AS dwell_time_normalized,
    CAST(CAST(floor(arrival_s / 3600) % 24 AS INTEGER) IN (7, 8, 9, 16, 17, 18) AS INTEGER) AS is_peak_hour,
    0 AS is_weekend,
    CAST(coalesce(route_type = 3, false) AS INTEGER) AS is_bus,
    CAST(coalesce(route_type = 1, false) AS INTEGER) AS is_train,
    lead(arrival_s) OVER w - departure_s AS travel_time_seconds,
    lead(stop_lat) OVER w AS next_stop_lat,
    lead(stop_lon) OVER w AS next_stop_lon,
    lead(stop_id) OVER w AS next_stop_id,
    lead(stop_sequence) OVER w IS NULL AS is_last_row
  FROM joined
  WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence)),
seg AS (
  SELECT *,
    CASE WHEN is_last_row OR stop_lat IS NULL OR stop_lon IS NULL OR next_stop_lat IS NULL OR next_stop_lon IS NULL
      THEN 0.0
      ELSE 2 * 6371.0 * asin(sqrt(pow(sin(radians(next_stop_lat - stop_lat) / 2), 2)
        + cos(radians(stop_lat)) * cos(radians(next_stop_lat)) * pow(sin(radians(next_stop_lon - stop_lon) / 2), 2)))
    END AS distance_km
  FROM derived),
speed AS (
  SELECT *,
    CASE WHEN travel_time_seconds IS NULL THEN NULL
         WHEN travel_time_seconds = 0 THEN CASE WHEN distance_km > 0 THEN 0.0 END
         ELSE distance_km / (travel_time_seconds / 3600.0) END AS speed_kmh,
    CASE WHEN next_stop_id IS NOT NULL THEN stop_id || '_' || next_stop_id END AS stop_pair
  FROM seg),
totals AS (
  SELECT *,
    CAST(coalesce(speed_kmh < 20, false) AS INTEGER) AS slow_speed,
    speed_kmh / 50.0 AS speed_normalized,
    max(stop_sequence) OVER t AS total_stops,
    coalesce(sum(travel_time_seconds) OVER t, 0) AS total_travel_time,
    coalesce(sum(distance_km) OVER t, 0.0) AS total_distance,
    coalesce(sum(dwell_time_seconds) OVER t, 0) AS total_dwell_time
  FROM speed
  WINDOW t AS (PARTITION BY trip_id)),
positioned AS (
  SELECT *,
    CASE WHEN total_stops <> 0 THEN stop_sequence / total_stops END AS stop_sequence_normalized,
    CAST(stop_sequence = 1 AS INTEGER) AS is_first_stop,
    CAST(stop_sequence = total_stops AS INTEGER) AS is_last_stop,
    least(greatest(stop_sequence - 1, 0), greatest(total_stops - stop_sequence, 0)) AS stops_to_terminal,
    1.0 - least(greatest(stop_sequence - 1, 0), greatest(total_stops - stop_sequence, 0))
      / CASE WHEN total_stops = 0 THEN 1 ELSE total_stops END AS terminal_proximity_norm,
    total_distance / CASE WHEN total_stops = 0 THEN 1 ELSE total_stops END AS avg_segment_km,
    CASE WHEN total_stops > 0 AND total_stops <= 10 THEN 'short'
         WHEN total_stops > 10 AND total_stops <= 20 THEN 'medium'
         WHEN total_stops > 20 AND total_stops <= 50 THEN 'long'
         WHEN total_stops > 50 AND total_stops <= 100 THEN 'very_long' END AS trip_length_category
  FROM totals),
events AS (
  SELECT trip_id, stop_sequence, stop_id, route_id, service_id, direction_id, route_short_name,
    route_long_name, route_type, stop_name, stop_lat, stop_lon, arrival_s, departure_s,
    arrival_hour, arrival_minute, departure_hour, departure_minute, dwell_time_seconds, long_dwell,
    dwell_time_normalized, is_peak_hour, is_weekend, is_bus, is_train, travel_time_seconds,
    next_stop_lat, next_stop_lon, distance_km, speed_kmh, slow_speed, speed_normalized,
    CASE WHEN route_id IS NULL THEN 0 ELSE coalesce(arrival_s - lag(arrival_s) OVER h, 0) END AS headway_prev_seconds,
    CASE WHEN route_id IS NULL THEN 0 ELSE coalesce(lead(arrival_s) OVER h - arrival_s, 0) END AS headway_next_seconds,
    total_stops, total_travel_time, total_distance, total_dwell_time, stop_sequence_normalized,
    is_first_stop, is_last_stop, stops_to_terminal, terminal_proximity_norm, avg_segment_km,
    trip_length_category, stop_pair
  FROM positioned
  WINDOW h AS (PARTITION BY route_id, stop_id ORDER BY arrival_s, trip_id, stop_sequence))
"""

STOP_EVENTS_SQL = f"WITH {STOP_EVENTS_CTES} SELECT * FROM events"

SEGMENT_METRICS_SQL = f"""WITH {STOP_EVENTS_CTES}
SELECT trip_id, stop_sequence, travel_time_seconds, next_stop_lat, next_stop_lon, distance_km,
  speed_kmh, slow_speed, speed_normalized FROM events"""

STOP_HEADWAYS_SQL = f"""WITH {STOP_EVENTS_CTES}
SELECT trip_id, stop_sequence, headway_prev_seconds, headway_next_seconds FROM events"""

TRIP_TOTALS_SQL = f"""WITH {STOP_EVENTS_CTES}
SELECT trip_id, stop_sequence, total_stops, total_travel_time, total_distance, total_dwell_time,
  stop_sequence_normalized, is_first_stop, is_last_stop, stops_to_terminal, terminal_proximity_norm,
  avg_segment_km, trip_length_category FROM events"""

STOP_PAIRS_SQL = f"""WITH {STOP_EVENTS_CTES}
SELECT trip_id, stop_sequence, stop_pair FROM events"""

PUBLISHED_SECONDS_SQL = CLOCK_SECONDS_SQL[len("coalesce("):-len(", 0)")]

FILLED_TIMES_SQL = f"""
WITH published AS (
  SELECT trip_id, stop_sequence, stop_id, {PUBLISHED_SECONDS_SQL.format(c='arrival_time')} AS arr,
    {PUBLISHED_SECONDS_SQL.format(c='departure_time')} AS dep FROM stop_times),
tied AS (
  SELECT trip_id, stop_sequence, stop_id, coalesce(dep, 0) AS d, coalesce(arr, 0) AS a, max(arr) AS arr, max(dep) AS dep
  FROM published GROUP BY ALL),
visits AS (
  SELECT trip_id, stop_sequence, coalesce(arr, dep) AS arr, coalesce(dep, arr) AS dep, arr IS NULL OR dep IS NULL AS missing,
    row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS i
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY d, a, stop_id) AS rn FROM tied) WHERE rn = 1),
neighbours AS (
  SELECT v.*, max(p.i) AS before, min(n.i) AS after FROM visits v
  LEFT JOIN visits p ON p.trip_id = v.trip_id AND p.i < v.i AND p.arr IS NOT NULL AND v.arr IS NULL
  LEFT JOIN visits n ON n.trip_id = v.trip_id AND n.i > v.i AND n.arr IS NOT NULL AND v.arr IS NULL
  GROUP BY ALL),
placed AS (
  SELECT v.*, p.dep + CAST(floor((n.arr - p.dep) * (v.i - v.before) / (v.after - v.before)) AS BIGINT) AS between_s
  FROM neighbours v LEFT JOIN visits p ON p.trip_id = v.trip_id AND p.i = v.before
  LEFT JOIN visits n ON n.trip_id = v.trip_id AND n.i = v.after)
SELECT trip_id, stop_sequence, coalesce(arr, between_s) AS arrival_s, coalesce(dep, between_s) AS departure_s,
  missing AND coalesce(arr, between_s) IS NOT NULL AS filled FROM placed
"""

FEED_CHECKS_SQL = f"""
WITH visits AS (
  SELECT *, {PUBLISHED_SECONDS_SQL.format(c='arrival_time')} AS arr, {PUBLISHED_SECONDS_SQL.format(c='departure_time')} AS dep FROM stop_times)
SELECT 'unknown_trip' AS check_name, 'stop_times' AS table_name, count(*) AS rows,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = v.trip_id)) AS failed FROM visits v
UNION ALL SELECT 'unknown_stop', 'stop_times', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM stops s WHERE s.stop_id = v.stop_id)) FROM visits v
UNION ALL SELECT 'repeated_visit', 'stop_times', count(*), count(*) - count(DISTINCT (trip_id, stop_sequence)) FROM visits
UNION ALL SELECT 'unreadable_time', 'stop_times', count(*), count(*) FILTER (arr IS NULL OR dep IS NULL) FROM visits
UNION ALL SELECT 'reversed_time', 'stop_times', count(*), count(*) FILTER (dep < arr) FROM visits
UNION ALL SELECT 'unknown_route', 'trips', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM routes r WHERE r.route_id = t.route_id)) FROM trips t
UNION ALL SELECT 'unknown_service', 'trips', count(*), count(*) FILTER (
  NOT EXISTS (SELECT 1 FROM calendar c WHERE c.service_id = t.service_id)
  AND NOT EXISTS (SELECT 1 FROM calendar_dates c WHERE c.service_id = t.service_id)) FROM trips t
UNION ALL SELECT 'no_stop_times', 'trips', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM stop_times v WHERE v.trip_id = t.trip_id)) FROM trips t
UNION ALL SELECT 'no_position', 'stops', count(*), count(*) FILTER (
  stop_lat IS NULL OR stop_lon IS NULL OR isnan(stop_lat) OR isnan(stop_lon)) FROM stops
"""

HEADWAYS_BY_DATE_SQL = f"""
WITH days AS (SELECT DISTINCT service_id, CAST(unnest(generate_series(strptime(start_date, '%Y%m%d'), strptime(end_date, '%Y%m%d'), INTERVAL 1 DAY)) AS DATE) AS d,
    [monday, tuesday, wednesday, thursday, friday, saturday, sunday] AS week FROM calendar),
changed AS (SELECT service_id, CAST(strptime(date, '%Y%m%d') AS DATE) AS d, exception_type FROM calendar_dates),
running AS (
  SELECT d, service_id FROM days WHERE week[isodow(d)] = 1
    AND NOT EXISTS (SELECT 1 FROM changed c WHERE c.service_id = days.service_id AND c.d = days.d AND exception_type = 2)
  UNION SELECT d, service_id FROM changed WHERE exception_type = 1),
times AS ({FILLED_TIMES_SQL}),
located AS (SELECT trip_id, stop_sequence, stop_id FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY coalesce(dep, 0), coalesce(arr, 0), stop_id) AS rn FROM (
    SELECT trip_id, stop_sequence, stop_id, {PUBLISHED_SECONDS_SQL.format(c='arrival_time')} AS arr,
      {PUBLISHED_SECONDS_SQL.format(c='departure_time')} AS dep FROM stop_times)) WHERE rn = 1),
visits AS (
  SELECT r.d, t.route_id, trip_id, arrival_s,
    arrival_s - lag(arrival_s) OVER (PARTITION BY r.d, t.route_id, stop_id, arrival_s IS NULL ORDER BY arrival_s) AS gap
  FROM times JOIN located USING (trip_id, stop_sequence) JOIN trips t USING (trip_id) JOIN running r USING (service_id) WHERE t.route_id IS NOT NULL)
SELECT d AS service_date, route_id, count(DISTINCT trip_id) AS trips, count(*) AS events, avg(gap) AS mean_headway_seconds, max(gap) AS longest_headway_seconds
FROM visits GROUP BY ALL
"""
