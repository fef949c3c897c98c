"""Reading feeds by column name: CSV text with a byte-order mark, odd ids, absent optional table."""

import os

import pytest
from pyspark.sql import functions as F

from stopwise.sources.feed import FeedSchemaError, inspect_feed, preview_stop_times, read_feed


def _write(folder, name, text):
    with open(os.path.join(folder, f"{name}.txt"), "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture()
def csv_feed(scratch):
    # Invented feed rows; routes has reordered and extra columns and a byte-order mark.
    _write(scratch, "routes", "﻿route_type,agency_id,route_long_name,route_id,route_short_name,route_color\n"
                              "3,A,Seven Line,007,007,FF0000\n715,A,Demand,X1,,00FF00\n")
    _write(scratch, "stops", "stop_id,stop_name,stop_lat,stop_lon,zone_id\n-5,Minus Five,49.1,-123.1,Z\n2000,Hub,49.2,-123.2,\n")
    _write(scratch, "trips", "route_id,trip_id,service_id,direction_id,trip_headsign\n007,0042,-999,1,Town\n")
    _write(scratch, "stop_times", "trip_id,stop_sequence,stop_id,arrival_time,departure_time\n"
                                  "0042,2,2000, 5:07:00,25:10:00\n0042,1,-5,,\n")
    _write(scratch, "calendar", "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date\n"
                                "-999,1,1,1,1,1,0,0,20260105,20260628\n")
    return scratch


def test_csv_feed_by_name(spark, csv_feed):
    feed = read_feed(spark, csv_feed, fmt="csv")
    routes = {r["route_id"]: r for r in feed.routes.collect()}
    assert set(routes) == {"007", "X1"} and routes["007"]["route_type"] == 3
    assert routes["007"]["route_short_name"] == "007"
    assert feed.trips.first()["trip_id"] == "0042" and feed.trips.first()["service_id"] == "-999"
    assert feed.calendar_dates.count() == 0
    assert str(feed.calendar.first()["start_date"]) == "2026-01-05"
    prof = {r["table_name"]: (r["rows"], r["missing_columns"]) for r in inspect_feed(spark, csv_feed, "csv").collect()}
    assert prof["calendar_dates"] == (0, []) and prof["stop_times"] == (2, [])


def test_missing_column_is_named(spark, csv_feed):
    _write(csv_feed, "stops", "stop_id,stop_name\nA,Alpha\n")
    with pytest.raises(FeedSchemaError, match="stops.*stop_lat, stop_lon"):
        read_feed(spark, csv_feed, fmt="csv")
    prof = {r["table_name"]: r["missing_columns"] for r in inspect_feed(spark, csv_feed, "csv").collect()}
    assert prof["stops"] == ["stop_lat", "stop_lon"]


def test_preview_order(spark):
    rows = [("b", 1, "8:00:00"), ("a", 2, None), ("a", 2, "7:00:00"), ("a", 1, "9:00:00")]
    df = spark.createDataFrame(rows, "trip_id string, stop_sequence int, departure_time string")
    got = [tuple(r) for r in preview_stop_times(df, 3).collect()]
    assert got == [("a", 1, "9:00:00"), ("a", 2, None), ("a", 2, "7:00:00")]


def test_stored_feed_tables(spark, smoke_dir):
    feed = read_feed(spark, smoke_dir)
    assert feed.stop_times.where(F.col("trip_id").isNull()).count() == 0
    assert dict(feed.routes.dtypes)["route_id"] == "string"
