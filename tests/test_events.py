"""Hand-worked cases for time parsing, the stop-event table and headways."""

import datetime

import pytest
from pyspark.sql import functions as F

from stopwise.functions.clock import clock_seconds
from stopwise.operators.events import build_day_events, build_stop_events, day_events, stop_headways
from tests import feeds


def _events(spark, routes, stops, trips, stop_times, **kw):
    r, s, t, st = feeds.frames(spark, routes, stops, trips, stop_times)
    return {(e["trip_id"], e["stop_sequence"]): e for e in build_stop_events(st, t, r, s, **kw).collect()}


def test_clock_texts(spark):
    texts = [(" 5:07:00",), ("25:10:00",), ("",), ("soon",), (None,), ("07:00:05 ",), ("7:5:00",)]
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(clock_seconds(F.col("t"))).collect()]
    assert got == [18420, 90600, 0, 0, 0, 25205, 0]


def test_a_regular_line(spark):
    ev = _events(spark, feeds.LINE_ROUTES, feeds.LINE_STOPS, feeds.LINE_TRIPS, feeds.LINE_STOP_TIMES)
    assert len(ev) == 12
    first, last = ev[("l1", 1)], ev[("l1", 4)]
    assert first["travel_time_seconds"] == 555 and first["dwell_time_seconds"] == 45
    assert first["distance_km"] == pytest.approx(1.11195, abs=1e-4)
    assert first["speed_kmh"] == pytest.approx(1.11195 / 555 * 3600, abs=1e-3)
    assert [ev[("l1", k)]["terminal_proximity_norm"] for k in (1, 2, 3, 4)] == [1.0, 0.75, 0.75, 1.0]
    assert last["travel_time_seconds"] is None and last["distance_km"] == 0.0 and last["stop_pair"] is None
    assert first["stop_pair"] == "Q0_Q1" and first["trip_length_category"] == "short"
    assert first["total_travel_time"] == 3 * 555 and first["total_dwell_time"] == 4 * 45
    assert first["total_distance"] == pytest.approx(3 * 1.11195, abs=1e-3)
    assert [ev[(t, 1)]["is_peak_hour"] for t in ("l1", "l2", "m1")] == [0, 1, 0]
    assert first["headway_next_seconds"] == ev[("l2", 1)]["headway_prev_seconds"] == 2400
    assert first["headway_prev_seconds"] == ev[("m1", 1)]["headway_next_seconds"] == 0
    assert ev[("m1", 1)]["is_train"] == 1 and ev[("m1", 1)]["is_bus"] == 0


def test_events_of_one_service_day(spark):
    r, s, t, st = feeds.frames(spark, feeds.LINE_ROUTES, feeds.LINE_STOPS, [*feeds.LINE_TRIPS[:1], ("l2", "L", "X", 0), feeds.LINE_TRIPS[2]],
                               feeds.LINE_STOP_TIMES)
    events = build_stop_events(st, t, r, s)
    day = lambda text: datetime.date.fromisoformat(text)
    week = ", ".join(f"{x} int" for x in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"))
    calendar = spark.createDataFrame([("WK", 1, 1, 1, 1, 1, 0, 0, day("2026-03-01"), day("2026-03-31")),
                                      ("SA", 0, 0, 0, 0, 0, 1, 0, day("2026-03-01"), day("2026-03-31"))],
                                     f"service_id string, {week}, start_date date, end_date date")
    changes = spark.createDataFrame([("WK", day("2026-03-05"), 2), ("X", day("2026-03-05"), 1)],
                                    "service_id string, date date, exception_type int")
    trips = lambda date: {e.trip_id: (e.headway_next_seconds, e.is_weekend) for e in day_events(events, calendar, changes, date).where(
        "stop_sequence = 1").collect()}
    assert trips("2026-03-04") == {"l1": (0, 0)} and trips("2026-03-05") == {"l2": (0, 0)}
    assert trips("2026-03-07") == {"m1": (0, 1)} and trips("2026-04-01") == {}
    for date in ("2026-03-04", "2026-03-05", "2026-03-07"):
        assert set(build_day_events(st, t, r, s, calendar, changes, date).collect()) == set(day_events(events, calendar, changes, date).collect())


def test_edge_rows(spark):
    routes = [("007", "007", "Seven", 2), ("X1", "  ", "Blank short", 715), ("R0", None, "No type", None)]
    stops = [("A", "Alpha", 49.0, -123.0), ("B", "Beta", 49.01, -123.0), ("C", "Gamma", None, -123.0)]
    trips = [("t1", "007", "1", 0), ("t2", "X1", "1", None), ("t3", "R0", "1", 1)]
    stop_times = [
        ("t1", "9:59:59", "9:59:00", "A", 10),     # departure before arrival: dwell 0
        ("t1", "10:00:00", "10:01:00", "B", 20),   # dwell 60: not long
        ("t1", "10:02:00", "10:03:01", "C", 30),   # dwell 61: long; no coordinates
        ("t1", "10:02:00", "10:03:01", "C", 30),   # verbatim repeat
        ("t2", "8:00:00", "8:00:00", "A", 1),
        ("t2", "8:00:00", "8:00:00", "B", 2),      # zero travel with distance: speed 0
        ("t2", "8:00:00", "8:00:00", "B", 3),      # zero travel without distance: null speed
        ("t3", "", "soon", "Z", 1),                # unknown stop, bad times
        ("t9", "8:00:00", "8:05:00", "A", 1),      # unknown trip
        ("t3", "8:10:00", "8:10:00", "A", 2),
        ("t3", "8:10:00", "8:09:00", "A", 2),      # repeated key: smaller departure wins
    ]
    ev = _events(spark, routes, stops, trips, stop_times)
    assert len(ev) == 9
    assert ev[("t1", 10)]["dwell_time_seconds"] == 0 and ev[("t1", 10)]["is_peak_hour"] == 1
    assert ev[("t1", 20)]["long_dwell"] == 0 and ev[("t1", 20)]["is_peak_hour"] == 0
    assert ev[("t1", 30)]["long_dwell"] == 1
    assert ev[("t1", 10)]["total_stops"] == 30 and ev[("t1", 10)]["is_first_stop"] == 0
    assert ev[("t1", 10)]["distance_km"] > 0
    assert ev[("t1", 20)]["next_stop_lat"] is None and ev[("t1", 20)]["distance_km"] == 0.0
    assert ev[("t1", 10)]["is_bus"] == 0 and ev[("t1", 10)]["is_train"] == 0
    assert ev[("t1", 10)]["route_id"] == "007" and ev[("t1", 10)]["route_short_name"] == "007"
    assert ev[("t2", 1)]["route_short_name"] is None
    assert ev[("t2", 1)]["speed_kmh"] == 0.0 and ev[("t2", 1)]["slow_speed"] == 1
    assert ev[("t2", 2)]["speed_kmh"] is None and ev[("t2", 2)]["slow_speed"] == 0
    assert ev[("t3", 1)]["arrival_s"] == 0 and ev[("t3", 1)]["stop_name"] is None
    assert ev[("t3", 2)]["departure_s"] == 8 * 3600 + 9 * 60
    unknown = ev[("t9", 1)]
    assert unknown["route_id"] is None and unknown["headway_prev_seconds"] == 0
    assert unknown["total_travel_time"] == 0 and unknown["trip_length_category"] == "short"


@pytest.mark.parametrize("total,band", [(10, "short"), (11, "medium"), (21, "long"), (100, "very_long"), (101, None)])
def test_trip_length_bands(spark, total, band):
    stops = [("A", "Alpha", 49.0, -123.0)]
    st = [("t", "8:00:00", "8:00:00", "A", total)]
    ev = _events(spark, [("R", "1", "One", 3)], stops, [("t", "R", "1", 0)], st)
    assert ev[("t", total)]["trip_length_category"] == band


def test_headways_across_time_buckets(spark):
    """Bucketed headways equal the plain series window, whatever the bucket width."""
    rows = [(f"t{i}", "R", "S", 3600 * 5 + 97 * i + (i % 7) * 13, i % 3 + 1) for i in range(120)]
    rows += [(f"u{i}", None, "S", 3600 * 6 + 11 * i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "trip_id string, route_id string, stop_id string, arrival_s bigint, "
                                     "stop_sequence int")
    from pyspark.sql import Window
    w = Window.partitionBy("route_id", "stop_id").orderBy("arrival_s", "trip_id", "stop_sequence")
    ref = df.select("trip_id", "stop_sequence",
                    F.when(F.col("route_id").isNull(), 0).otherwise(
                        F.coalesce(F.col("arrival_s") - F.lag("arrival_s").over(w), F.lit(0))).alias("p"),
                    F.when(F.col("route_id").isNull(), 0).otherwise(
                        F.coalesce(F.lead("arrival_s").over(w) - F.col("arrival_s"), F.lit(0))).alias("n"))
    want = {(r[0], r[1]): (r[2], r[3]) for r in ref.collect()}
    for width in (60, 300, 900, 100000):
        got = stop_headways(df, bucket_seconds=width).select(
            "trip_id", "stop_sequence", "headway_prev_seconds", "headway_next_seconds").collect()
        assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want


def test_bad_times_can_stay_null(spark):
    from stopwise.operators.events import normalize_times
    st = spark.createDataFrame([("t", "", "soon", "A", 1), ("t", "8:00:00", "8:01:00", "A", 2)], feeds.STOP_TIMES)
    rows = {r["stop_sequence"]: r for r in normalize_times(st, on_bad_time="null").collect()}
    assert rows[1]["arrival_s"] is None and rows[1]["dwell_time_seconds"] is None
    assert rows[2]["dwell_time_seconds"] == 60


def test_missing_transfer_columns_are_named(spark):
    from stopwise.functions.schema import MissingColumnsError
    from stopwise.operators.transfers import transfer_pairs
    df = spark.createDataFrame([("t", 1)], "trip_id string, stop_sequence int")
    with pytest.raises(MissingColumnsError, match="arrival_s"):
        transfer_pairs(df)


def test_row_features_are_made_again_from_the_stored_columns(spark, smoke_dir):
    from stopwise.operators.events import EVENT_COLUMNS, ROW_FEATURES, add_row_features, build_stop_events
    from stopwise.sources.feed import read_feed
    f = read_feed(spark, smoke_dir)
    events = build_stop_events(f.stop_times, f.trips, f.routes, f.stops).cache()
    again = add_row_features(events.drop(*ROW_FEATURES))
    assert again.columns == EVENT_COLUMNS and again.dtypes == events.dtypes
    assert events.exceptAll(again).count() == 0 and again.count() == events.count()
    events.unpersist()
