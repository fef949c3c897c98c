"""Times of untimed stops, and checks of a feed with one planted fault for each."""

from pyspark.sql import functions as F
from stopwise.sources import feed_checks as C
from stopwise.sources.feed import Feed
from tests.feeds import LINE_ROUTES, LINE_STOP_TIMES, LINE_STOPS, LINE_TRIPS, STOP_TIMES, frames


def test_each_check_finds_its_planted_fault(spark):
    fault = [("l1", "6:25:00", "6:25:45", "Q0", 1), ("gone", "6:00:00", "6:00:00", "Q0", 1), ("l1", "9:00:00", "9:00:00", "gone", 5),
             ("l1", "", "9:00:00", "Q0", 6), ("l1", "9:10:00", "9:00:00", "Q0", 7)]
    routes, stops, trips, visits = frames(
        spark, LINE_ROUTES, [*LINE_STOPS, ("nan", "No place", float("nan"), 0.0)],
        [*LINE_TRIPS, ("l3", "gone", "WK", 0), ("l4", "L", "gone", 0)], [*LINE_STOP_TIMES, *fault])
    calendar = spark.createDataFrame([("WK",)], "service_id string")
    feed = Feed(routes, stops, trips, visits, calendar, calendar.select(F.lit("SA").alias("service_id")))
    failing = C.failing_rows(feed)
    counts = {r.check_name: (r.table_name, r.rows, r.failed) for r in C.check_summary(feed, failing).collect()}
    one = {check: (table, {"stop_times": 17, "trips": 5, "stops": 5}[table], 1) for table, checks in C.CHECKS.items() for check in checks}
    assert counts == one | {"no_stop_times": ("trips", 5, 2)}
    rows = {r.check_name: r for r in failing["stop_times"].collect()}
    assert rows["unknown_stop"].stop_id == "gone" and rows["reversed_time"].stop_sequence == 7 and rows["repeated_visit"].trip_id == "l1"
    sound = Feed(*frames(spark, LINE_ROUTES, LINE_STOPS, LINE_TRIPS, LINE_STOP_TIMES), calendar.unionByName(feed.calendar_dates), calendar)
    clean = C.check_summary(sound, C.failing_rows(sound))
    assert clean.count() == 9 and clean.where("failed > 0").count() == 0
