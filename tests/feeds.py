"""Small hand-built feeds for unit tests (invented stops, routes and times)."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROUTES = "route_id string, route_short_name string, route_long_name string, route_type int"
STOPS = "stop_id string, stop_name string, stop_lat double, stop_lon double"
TRIPS = "trip_id string, route_id string, service_id string, direction_id int"
STOP_TIMES = "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int"


def frames(spark: SparkSession, routes, stops, trips, stop_times):
    return (spark.createDataFrame(routes, ROUTES), spark.createDataFrame(stops, STOPS),
            spark.createDataFrame(trips, TRIPS), spark.createDataFrame(stop_times, STOP_TIMES))


# A made-up line along the equator: stops 0.01 degrees (1.112 km) apart, two trips of
# four stops, ten minutes from stop to stop and 45 s at each.
LINE_STOPS = [(f"Q{k}", f"Mile {k}", 0.0, 0.01 * k) for k in range(4)]
LINE_ROUTES = [("L", "L", "Equator Line", 3), ("M", "M", "Metro Line", 1)]
LINE_TRIPS = [("l1", "L", "WK", 0), ("l2", "L", "WK", 0), ("m1", "M", "SA", 1)]
LINE_STOP_TIMES = [(trip, f"{hour}:{10 * k + minute:02}:00", f"{hour}:{10 * k + minute:02}:45", f"Q{k}", k + 1)
                   for trip, hour, minute in (("l1", 6, 25), ("l2", 7, 5), ("m1", 12, 0)) for k in range(4)]
