"""Route selection, risk bands and hour filters on built rows."""

from pyspark.sql import functions as F

from stopwise.operators import reports as R

SCORED = ("trip_id string, stop_sequence int, route_id string, route_short_name string, stop_id string, "
          "stop_name string, stop_lat double, stop_lon double, arrival_hour int, delay_risk double")
from stopwise.operators.reports import risk_histogram, route_events
from stopwise.plans.workspace import stored_table
from stopwise.sources.report_files import read_csv, write_csv


def _scored(spark):
    rows = [("a", 1, "0", "7", "S1", "One", 49.0, -123.0, 7, 0.0),
            ("b", 1, "R2", "7", "S1", "One", 49.0, -123.0, 8, 0.3),
            ("c", 1, "R3", "007", "S2", "Two", 49.1, -123.1, 9, 0.7),
            ("d", 1, None, None, "S3", None, None, None, 10, 0.9)]
    return spark.createDataFrame(rows, SCORED)


def _routes(spark):
    return spark.createDataFrame([("0", "7", "Zero line"), ("R2", "7", "Second line"), ("R3", "007", "Third")],
                                 "route_id string, route_short_name string, route_long_name string")


def test_route_by_id_and_short_name(spark):
    sc, routes = _scored(spark), _routes(spark)
    by_id = R.route_events(sc, routes, route_id="0").collect()
    assert [(r["trip_id"], r["title"]) for r in by_id] == [("a", "Zero line")]
    by_name = R.route_events(sc, routes, short_name="7").collect()
    assert [(r["trip_id"], r["title"]) for r in by_name] == [("a", "Zero line")]
    assert R.route_events(sc, routes, short_name="007").first()["trip_id"] == "c"
    assert R.route_events(sc, routes).count() == 4


def test_hotspot_bands(spark):
    hot = {r["stop_id"]: r["risk_category"] for r in R.stop_hotspots(_scored(spark)).collect()}
    assert hot == {"S1": "Low Risk", "S2": "High Risk"}


def test_hour_filter(spark):
    sc = _scored(spark)
    assert R.filter_hours(sc, None).count() == 4
    assert R.filter_hours(sc, []).count() == 0
    assert sorted(r["trip_id"] for r in R.filter_hours(sc, [7, 9]).collect()) == ["a", "c"]


def test_route_risk_drops_null_keys_unless_asked(spark):
    sc = _scored(spark)
    assert R.route_risk(sc).count() == 3
    assert R.route_risk(sc, keep_null_keys=True).where(F.col("route_id").isNull()).count() == 1


def test_histogram_bins_follow_the_returned_edges(spark):
    values = [i * 0.1 / 3 for i in range(-9, 22)] + [0.1, 0.2, 0.3, 0.7]
    bins = risk_histogram(spark.createDataFrame([(v,) for v in values], "delay_risk double")).orderBy("bin").collect()
    for b in bins:
        inside = [v for v in values if b.lower <= v < b.upper or b.bin == 30 and v >= b.lower]
        assert b.event_count == len(inside)
    assert sum(b.event_count for b in bins) == len(values)


def test_events_of_a_route_without_a_route_row(spark):
    events = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3)], "route_id string, n int")
    routes = spark.createDataFrame([("y", "7", "Long Y")], "route_id string, route_short_name string, route_long_name string")
    assert [(r.n, r.title) for r in route_events(events, routes, "x").orderBy("n").collect()] == [(1, None), (2, None)]
    assert [(r.n, r.title) for r in route_events(events, routes, short_name="7").collect()] == [(3, "Long Y")]
    assert route_events(events, routes, short_name="8").count() == 0


def test_report_files_keep_names_as_given(spark, scratch):
    names = ["", "007", "É, ê", "a\r\nb", "  outer spaces ", 'a "quoted", name', "two\nlines", "back\\slash"]
    write_csv(spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, n int"), f"{scratch}/report")
    assert [r.name for r in read_csv(spark, f"{scratch}/report", "name string, n int").orderBy("n").collect()] == names


def test_reports_without_rows_and_missing_reports(spark, scratch):
    schema = "name string, n int"
    write_csv(spark.createDataFrame([], schema), f"{scratch}/empty")
    assert read_csv(spark, f"{scratch}/empty", schema).count() == 0
    assert read_csv(spark, f"{scratch}/none", schema) is None


def test_stored_tables_follow_the_files(spark, scratch):
    source = f"{scratch}/feed"
    count = lambda: stored_table(spark, "test", source, lambda: spark.read.parquet(source)).count()
    spark.range(3).write.parquet(source)
    assert count() == count() == 3
    spark.range(2).write.mode("append").parquet(source)
    assert count() == 5

