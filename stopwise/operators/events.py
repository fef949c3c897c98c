"""The stop-event fact table: one row per scheduled stop visit.

Plan shape, chosen for a large cluster. Only keys, stop ids and times are
shuffled; everything derived from them is computed after the last shuffle:

* Visits are partitioned by ``trip_id`` to remove repeats and find the route.
* Headways are a series per (route, stop). A busy interchange is shared by many
  routes, so no task holds all its visits. ``bucket_seconds`` also cuts the series
  into time buckets: neighbours are then found inside each bucket, and a per-bucket
  summary supplies the neighbour across bucket edges.
* Stops are looked up for these narrow rows, by broadcast when they are small.
* Visits go back to their trips for the next stop and the trip totals. Trip and
  route attributes join there, once per trip. Rows come out ordered by trip, which
  lets the stored columns compress well.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.functions.bands import trip_length_category
from stopwise.functions.clock import PEAK_HOURS, clock_seconds_trimmed, hour_of_day, is_peak, minute_of_hour, trim_space
from stopwise.functions.geo import haversine_km

LONG_DWELL_SECONDS = 60
SLOW_SPEED_KMH = 20
SPEED_SCALE_KMH = 50

EVENT_KEY = ["trip_id", "stop_sequence"]

EVENT_COLUMNS = [
    "trip_id", "stop_sequence", "stop_id", "route_id", "service_id", "direction_id",
    "route_short_name", "route_long_name", "route_type", "stop_name", "stop_lat", "stop_lon",
    "arrival_s", "departure_s", "arrival_hour", "arrival_minute", "departure_hour",
    "departure_minute", "dwell_time_seconds", "long_dwell", "dwell_time_normalized",
    "is_peak_hour", "is_weekend", "is_bus", "is_train", "travel_time_seconds",
    "next_stop_lat", "next_stop_lon", "distance_km", "speed_kmh", "slow_speed",
    "speed_normalized", "headway_prev_seconds", "headway_next_seconds", "total_stops",
    "total_travel_time", "total_distance", "total_dwell_time", "stop_sequence_normalized",
    "is_first_stop", "is_last_stop", "stops_to_terminal", "terminal_proximity_norm",
    "avg_segment_km", "trip_length_category", "stop_pair",
]

TIME_COLUMNS = [
    "trip_id", "stop_sequence", "arrival_s", "departure_s", "arrival_hour", "arrival_minute",
    "departure_hour", "departure_minute", "dwell_time_seconds", "long_dwell",
    "dwell_time_normalized", "is_peak_hour", "is_weekend",
]


def trip_window() -> Window:
    return Window.partitionBy("trip_id").orderBy("stop_sequence")


def dwell_seconds(arrival_s: Column, departure_s: Column) -> Column:
    """Departure minus arrival, floored at 0; null when either time is null."""
    return F.when(arrival_s.isNotNull() & departure_s.isNotNull(),
                  F.greatest(departure_s - arrival_s, F.lit(0).cast("bigint")))


def dwell_flags(dwell: Column) -> list[Column]:
    return [
        (dwell > LONG_DWELL_SECONDS).cast("int").alias("long_dwell"),
        (dwell / F.lit(60.0)).alias("dwell_time_normalized"),
    ]


def _clock_parts(dwell: Column, peak_hours=PEAK_HOURS) -> list[Column]:
    return [
        hour_of_day(F.col("arrival_s")).alias("arrival_hour"),
        minute_of_hour(F.col("arrival_s")).alias("arrival_minute"),
        hour_of_day(F.col("departure_s")).alias("departure_hour"),
        minute_of_hour(F.col("departure_s")).alias("departure_minute"),
        dwell.alias("dwell_time_seconds"),
        *dwell_flags(dwell),
        is_peak(hour_of_day(F.col("arrival_s")), peak_hours).alias("is_peak_hour"),
        F.lit(0).alias("is_weekend"),
    ]


def clock_columns(stop_times: DataFrame, on_bad_time: str = "zero") -> DataFrame:
    """Key, stop and the arrival and departure seconds of each stop-time row."""
    trimmed = stop_times.select(
        "trip_id", "stop_sequence", "stop_id",
        trim_space(F.col("arrival_time")).alias("_arr"), trim_space(F.col("departure_time")).alias("_dep"))
    df = trimmed.select(
        "trip_id", "stop_sequence", "stop_id",
        clock_seconds_trimmed(F.col("_arr"), on_bad_time).alias("arrival_s"),
        clock_seconds_trimmed(F.col("_dep"), on_bad_time).alias("departure_s"),
    )
    return df


def normalize_times(stop_times: DataFrame, peak_hours=PEAK_HOURS, on_bad_time: str = "zero") -> DataFrame:
    """Seconds of the service day, clock parts, dwell and peak flags per stop-time row.

    A blank or malformed time counts as 0 (midnight) by default; with
    ``on_bad_time="null"`` it stays null, and so do the values derived from it.
    """
    df = clock_columns(stop_times, on_bad_time)
    dwell = dwell_seconds(F.col("arrival_s"), F.col("departure_s"))
    return df.select(
        "trip_id", "stop_sequence", "stop_id", "arrival_s", "departure_s", *_clock_parts(dwell, peak_hours))


def distinct_visits(timed: DataFrame) -> DataFrame:
    """One row per (trip_id, stop_sequence).

    Of several rows of a key, the one with the smallest (departure_s, arrival_s,
    stop_id) stays, so verbatim repeats collapse too. The choice is a first-row
    filter over the trip window, which shares its shuffle with the route lookup.
    """
    w = Window.partitionBy("trip_id").orderBy("stop_sequence", "departure_s", "arrival_s", "stop_id")
    prev = F.lag("stop_sequence").over(w)
    return (timed.select(*EVENT_KEY, "stop_id", "arrival_s", "departure_s").withColumn("_prev_seq", prev)
            .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("stop_sequence")))
            .drop("_prev_seq"))


def trip_attributes(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips with the attributes of their route; an unknown route gives nulls."""
    short = F.when(trim_space(F.col("route_short_name")) == "", None).otherwise(F.col("route_short_name"))
    r = routes.select("route_id", short.alias("route_short_name"), "route_long_name", "route_type")
    return trips.select("trip_id", "route_id", "service_id", "direction_id").join(r, "route_id", "left")


def mode_flags(route_type: Column) -> list[Column]:
    return [
        F.coalesce(route_type == 3, F.lit(False)).cast("int").alias("is_bus"),
        F.coalesce(route_type == 1, F.lit(False)).cast("int").alias("is_train"),
    ]


def speed_columns(distance: Column, travel: Column) -> list[Column]:
    """Speed to the next stop: x/0 is 0 (or null without distance), negatives kept."""
    speed = (F.when(travel.isNull(), F.lit(None).cast("double"))
             .when(travel == 0, F.when(distance > 0, F.lit(0.0)))
             .otherwise(distance / (travel / F.lit(3600.0))))
    return [
        speed.alias("speed_kmh"),
        F.coalesce(speed < SLOW_SPEED_KMH, F.lit(False)).cast("int").alias("slow_speed"),
        (speed / F.lit(float(SPEED_SCALE_KMH))).alias("speed_normalized"),
    ]


def segment_metrics(events: DataFrame) -> DataFrame:
    """Travel time, distance and speed to the trip's next stop (one ordered trip window)."""
    w = trip_window()
    df = events.select(
        "*",
        (F.lead("arrival_s").over(w) - F.col("departure_s")).alias("travel_time_seconds"),
        F.lead("stop_lat").over(w).alias("next_stop_lat"),
        F.lead("stop_lon").over(w).alias("next_stop_lon"),
        F.lead("stop_id").over(w).alias("_next_stop_id"),
        F.lead("stop_sequence").over(w).isNull().alias("_is_last"),
    )
    dist = F.when(F.col("_is_last"), F.lit(0.0)).otherwise(
        haversine_km(F.col("stop_lat"), F.col("stop_lon"), F.col("next_stop_lat"), F.col("next_stop_lon")))
    df = df.withColumn("distance_km", dist)
    df = df.select("*", *speed_columns(F.col("distance_km"), F.col("travel_time_seconds")))
    pair = F.when(F.col("_next_stop_id").isNotNull(),
                  F.concat(F.col("stop_id"), F.lit("_"), F.col("_next_stop_id")))
    return df.withColumn("stop_pair", pair).drop("_next_stop_id", "_is_last")


def trip_totals(events: DataFrame) -> DataFrame:
    """Trip totals put back on every event, plus position features (no join)."""
    w = Window.partitionBy("trip_id")
    zero = F.lit(0)
    df = events.select(
        "*",
        F.max("stop_sequence").over(w).alias("total_stops"),
        F.coalesce(F.sum("travel_time_seconds").over(w), zero.cast("bigint")).alias("total_travel_time"),
        F.coalesce(F.sum("distance_km").over(w), F.lit(0.0)).alias("total_distance"),
        F.coalesce(F.sum("dwell_time_seconds").over(w), zero.cast("bigint")).alias("total_dwell_time"),
    )
    return df.select("*", *position_columns(F.col("stop_sequence"), F.col("total_stops"), F.col("total_distance")))


def position_columns(seq: Column, total: Column, total_distance: Column) -> list[Column]:
    k = F.least(F.greatest(seq - 1, F.lit(0)), F.greatest(total - seq, F.lit(0)))
    total_or_one = F.when(total == 0, F.lit(1)).otherwise(total)
    return [
        F.when(total != 0, seq / total).alias("stop_sequence_normalized"),
        (seq == 1).cast("int").alias("is_first_stop"),
        (seq == total).cast("int").alias("is_last_stop"),
        k.cast("int").alias("stops_to_terminal"),
        (F.lit(1.0) - k / total_or_one).alias("terminal_proximity_norm"),
        (total_distance / total_or_one).alias("avg_segment_km"),
        trip_length_category(total).alias("trip_length_category"),
    ]


def stop_headways(events: DataFrame, bucket_seconds: int | None = None,
                  series: tuple[str, ...] = ("route_id", "stop_id")) -> DataFrame:
    """Seconds since the previous and until the next arrival of the series.

    A series is every event with the same ``series`` columns (route and stop
    by default; add ``service_id`` or ``direction_id`` to separate days or
    directions), ordered by arrival_s, trip_id, stop_sequence. Events with a
    null route get 0 and never join a series. The first and last event of a
    series get 0. ``bucket_seconds`` cuts long series into parts of that length.
    """
    keys = list(series)
    in_series = F.col("route_id").isNotNull()
    bucket = F.floor(F.col("arrival_s") / F.lit(bucket_seconds)).cast("bigint") if bucket_seconds else F.lit(0).cast("bigint")
    # Rows outside every series are spread over many small partitions instead of one.
    spread = -1 - F.pmod(F.xxhash64("trip_id", "stop_sequence"), F.lit(4096))
    df = events.withColumn("_hb", F.when(in_series, bucket).otherwise(spread))
    w = Window.partitionBy(*keys, "_hb").orderBy("arrival_s", "trip_id", "stop_sequence")
    local = df.select(
        "*",
        F.lag("arrival_s").over(w).alias("_prev_arr"),
        F.lead("arrival_s").over(w).alias("_next_arr"),
    )
    if bucket_seconds:
        summary = (df.where(in_series).groupBy(*keys, "_hb")
                   .agg(F.min("arrival_s").alias("_first"), F.max("arrival_s").alias("_last")))
        ws = Window.partitionBy(*keys).orderBy("_hb")
        edges = summary.select(
            *keys, "_hb",
            F.lag("_last").over(ws).alias("_bucket_prev"),
            F.lead("_first").over(ws).alias("_bucket_next"),
        )
        local = local.join(edges, [*keys, "_hb"], "left")
    else:
        local = local.withColumns({"_bucket_prev": F.lit(None).cast("bigint"), "_bucket_next": F.lit(None).cast("bigint")})
    arr = F.col("arrival_s")
    prev = F.coalesce(F.col("_prev_arr"), F.col("_bucket_prev"))
    nxt = F.coalesce(F.col("_next_arr"), F.col("_bucket_next"))
    zero = F.lit(0).cast("bigint")
    return (local
            .withColumn("headway_prev_seconds", F.when(in_series, F.coalesce(arr - prev, zero)).otherwise(zero))
            .withColumn("headway_next_seconds", F.when(in_series, F.coalesce(nxt - arr, zero)).otherwise(zero))
            .drop("_hb", "_prev_arr", "_next_arr", "_bucket_prev", "_bucket_next"))


def build_stop_events(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, stops: DataFrame,
                      peak_hours=PEAK_HOURS, headway_bucket_seconds: int | None = None,
                      headway_series: tuple[str, ...] = ("route_id", "stop_id"),
                      on_bad_time: str = "zero") -> DataFrame:
    """The stop-event table with every joined attribute and derived feature.

    ``headway_series`` may add ``service_id`` or ``direction_id`` to keep
    service days or directions apart; ``on_bad_time`` is as in ``normalize_times``.
    """
    timed = stop_times.select("trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time")
    visits = distinct_visits(clock_columns(timed, on_bad_time))
    own = [c for c in dict.fromkeys(["route_id", *headway_series]) if c != "stop_id"]
    df = stop_headways(visits.join(trips.select("trip_id", *own), "trip_id", "left"), headway_bucket_seconds, headway_series).drop(*own)
    df = df.join(stops.select("stop_id", "stop_name", "stop_lat", "stop_lon"), "stop_id", "left")
    df = df.repartition("trip_id").join(trip_attributes(trips, routes), "trip_id", "left")
    dwell = dwell_seconds(F.col("arrival_s"), F.col("departure_s"))
    df = df.select("*", *_clock_parts(dwell, peak_hours), *mode_flags(F.col("route_type")))
    return trip_totals(segment_metrics(df)).select(*EVENT_COLUMNS)


#: Columns of the stop-event table that follow from others of the same row.
ROW_FEATURES = [
    "arrival_hour", "arrival_minute", "departure_hour", "departure_minute", "dwell_time_seconds", "long_dwell",
    "dwell_time_normalized", "is_peak_hour", "is_weekend", "is_bus", "is_train", "speed_kmh", "slow_speed",
    "speed_normalized", "stop_sequence_normalized", "is_first_stop", "is_last_stop", "stops_to_terminal",
    "terminal_proximity_norm", "avg_segment_km", "trip_length_category",
]


def add_row_features(events: DataFrame) -> DataFrame:
    """The stop-event table from a copy without its ``ROW_FEATURES``; further columns stay behind it."""
    dwell = dwell_seconds(F.col("arrival_s"), F.col("departure_s"))
    full = events.select(
        "*", *_clock_parts(dwell), *mode_flags(F.col("route_type")),
        *speed_columns(F.col("distance_km"), F.col("travel_time_seconds")),
        *position_columns(F.col("stop_sequence"), F.col("total_stops"), F.col("total_distance")))
    return full.select(*EVENT_COLUMNS, *[c for c in events.columns if c not in EVENT_COLUMNS])


def services_on(calendar: DataFrame, calendar_dates: DataFrame, date: datetime.date) -> DataFrame:
    """The ``service_id`` of every service that runs on a date.

    A service runs if its weekday flag and date range include the date, unless
    ``calendar_dates`` removes it, or if ``calendar_dates`` adds it.
    """
    changed = calendar_dates.where(F.col("date") == F.lit(date))
    usual = calendar.where((F.col(date.strftime("%A").lower()) == 1)
                           & F.lit(date).between(F.col("start_date"), F.col("end_date"))).select("service_id")
    return (usual.join(changed.where("exception_type = 2"), "service_id", "left_anti")
            .unionByName(changed.where("exception_type = 1").select("service_id")).distinct())


def _on_date(events: DataFrame, date: datetime.date) -> DataFrame:
    return events.withColumn("is_weekend", F.lit(int(date.weekday() >= 5))).select(*EVENT_COLUMNS)


def day_events(events: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, service_date: str) -> DataFrame:
    """The events whose service runs on ``service_date`` (``yyyy-MM-dd``), with headways among them only.

    This shuffles all columns of the events. ``build_day_events`` makes the same rows from the schedule with less.
    """
    date = datetime.date.fromisoformat(service_date)
    kept = events.join(services_on(calendar, calendar_dates, date), "service_id", "left_semi")
    return _on_date(stop_headways(kept.drop("headway_prev_seconds", "headway_next_seconds")), date)


def build_day_events(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, stops: DataFrame, calendar: DataFrame,
                     calendar_dates: DataFrame, service_date: str) -> DataFrame:
    """The stop-event table of the trips that run on ``service_date`` (``yyyy-MM-dd``) alone."""
    date = datetime.date.fromisoformat(service_date)
    running = trips.join(services_on(calendar, calendar_dates, date), "service_id", "left_semi")
    return _on_date(build_stop_events(stop_times.join(running, "trip_id", "left_semi"), running, routes, stops), date)
