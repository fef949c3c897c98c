"""Checks of a schedule feed before it is used.

Each table is read once for all its checks. The failing rows come with the name
of the check, once for every check that they fail.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.functions.clock import clock_seconds
from stopwise.sources.feed import Feed

#: The checks of each table.
CHECKS = {
    "stop_times": ["unknown_trip", "unknown_stop", "repeated_visit", "unreadable_time", "reversed_time"],
    "trips": ["unknown_route", "unknown_service", "no_stop_times"],
    "stops": ["no_position"],
}


def _marked(rows: DataFrame, key: str, known: DataFrame, check: str) -> DataFrame:
    """``rows`` with a column ``check`` that is true where ``known`` lacks the key."""
    ids = known.select(key).where(F.col(key).isNotNull()).distinct().withColumn(check, F.lit(False))
    return rows.join(ids, key, "left").withColumn(check, F.col(check).isNull())


def _failing(rows: DataFrame, table: str, columns: list[str], conditions: dict[str, Column]) -> DataFrame:
    failed = [F.when(conditions.get(check, F.col(check)), check) for check in CHECKS[table]]
    return rows.select(F.explode(F.array_compact(F.array(*failed))).alias("check_name"), *columns)


def failing_rows(feed: Feed) -> dict[str, DataFrame]:
    """For each checked table its failing rows, with ``check_name`` and all their columns.

    ``unknown_*`` and ``no_stop_times``: an id, compared as exact text, is absent from
    the other table. ``repeated_visit``: a row beyond the first of its trip and
    sequence. ``unreadable_time``: arrival or departure is missing or no time of day.
    ``reversed_time``: departure before arrival. ``no_position``: latitude or longitude
    is null or not a number.
    """
    visits, trips, stops = feed.stop_times, feed.trips, feed.stops
    services = feed.calendar.select("service_id").unionByName(feed.calendar_dates.select("service_id"))
    arrival, departure = (clock_seconds(F.col(time), "null") for time in ("arrival_time", "departure_time"))
    by_visit = Window.partitionBy("trip_id", "stop_sequence").orderBy("departure_time", "arrival_time", "stop_id")
    checked = _marked(_marked(visits, "trip_id", trips, "unknown_trip"), "stop_id", stops, "unknown_stop")
    unlocated = lambda degrees: F.col(degrees).isNull() | F.isnan(degrees)
    return {
        "stop_times": _failing(checked.withColumn("repeated_visit", F.row_number().over(by_visit) > 1), "stop_times", visits.columns,
                               {"unreadable_time": arrival.isNull() | departure.isNull(), "reversed_time": departure < arrival}),
        "trips": _failing(_marked(_marked(_marked(trips, "route_id", feed.routes, "unknown_route"), "service_id", services, "unknown_service"),
                                  "trip_id", visits, "no_stop_times"), "trips", trips.columns, {}),
        "stops": _failing(stops, "stops", stops.columns, {"no_position": unlocated("stop_lat") | unlocated("stop_lon")}),
    }


def check_summary(feed: Feed, failing: dict[str, DataFrame]) -> DataFrame:
    """One row per check, also where nothing fails: all ``rows`` of its table and those that ``failed``."""
    parts = []
    for table, checks in CHECKS.items():
        counts = failing[table].groupBy("check_name").agg(F.count(F.lit(1)).alias("failed"))
        size = feed.table(table).agg(F.count(F.lit(1)).alias("rows"))
        every = size.select(F.explode(F.array(*map(F.lit, checks))).alias("check_name"), F.lit(table).alias("table_name"), "rows")
        parts.append(every.join(F.broadcast(counts), "check_name", "left").select(
            "check_name", "table_name", "rows", F.coalesce("failed", F.lit(0).cast("bigint")).alias("failed")))
    return reduce(DataFrame.unionByName, parts)
