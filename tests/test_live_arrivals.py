"""The table of expected arrivals, with small made-up reports."""

import datetime
import shutil

from pyspark.sql import functions as F
from stopwise.sources.delay_feed import DELAY_REPORT_SCHEMA
from stopwise.streaming import live_arrivals as LA
from stopwise.streaming.delay_ingest import report_stream

VISITS = [(trip, stop, 100 * stop if stop != 4 else None) for trip in ("a", "b", "c") for stop in (1, 2, 4, 9)]


def report(report_id, trip, stop, delay, minute):
    at = datetime.datetime(2026, 3, 4, 8, minute)
    return report_id, trip, stop, None, delay, at, at, "avl"


REPORTS = [report(1, "a", 2, 5, 10), report(2, "a", 1, 1, 5), report(1, "a", 2, 5, 10), report(3, "b", 9, -2, 7), report(4, "b", 3, 50, 8),
           report(5, "a", 2, None, 30), report(6, "a", 2, 7, 12), report(7, "gone", 1, 9, 1)]
EXPECTED = [("a", 1, 1, 1, 160), ("a", 2, 7, 2, 620), ("a", 4, 7, 2, None), ("a", 9, 7, 2, 1320),
            ("b", 1, None, None, 100), ("b", 2, None, None, 200), ("b", 4, None, None, None), ("b", 9, -2, 9, 780),
            ("c", 1, None, None, 100), ("c", 2, None, None, 200), ("c", 4, None, None, None), ("c", 9, None, None, 900)]


def start(spark, folder):
    LA.create_table(spark.createDataFrame(VISITS, "trip_id string, stop_sequence int, arrival_s bigint"), folder, buckets=4)


def arrivals(spark, folder):
    rows = LA.read_arrivals(spark, folder).orderBy("trip_id", "stop_sequence").collect()
    return [(r.trip_id, r.stop_sequence, r.delay_minutes, r.reported_sequence, r.expected_arrival_s) for r in rows]


def test_order_repeats_and_batches_change_nothing(spark, scratch):
    for name, order in {"one": [REPORTS], "each": [[r] for r in reversed(REPORTS)], "twice": [REPORTS[:4], REPORTS[:4], REPORTS[4:]]}.items():
        start(spark, f"{scratch}/{name}")
        for batch_id, rows in enumerate(order):
            LA.update(spark.createDataFrame(rows, DELAY_REPORT_SCHEMA), f"{scratch}/{name}", batch_id)
        assert arrivals(spark, f"{scratch}/{name}") == EXPECTED, name


def test_a_batch_rewrites_only_the_buckets_of_its_trips(spark, scratch):
    start(spark, scratch)
    before = LA._versions(spark, scratch)
    LA.update(spark.createDataFrame(REPORTS[:3], DELAY_REPORT_SCHEMA), scratch, 0)
    after = LA._versions(spark, scratch)
    assert before.keys() == after.keys() and sum(before[b] != after[b] for b in before) == 1


def test_a_stopped_stream_goes_on_where_it_was(spark, scratch):
    start(spark, f"{scratch}/table")
    for part in (REPORTS[:5], REPORTS[5:]):
        spark.createDataFrame(part, DELAY_REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        LA.start_updates(report_stream(spark, f"{scratch}/feed", "*.parquet"), f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
    assert arrivals(spark, f"{scratch}/table") == EXPECTED
    batches = spark.read.parquet(f"{scratch}/table/current").agg(F.max("batch")).first()[0]
    assert batches == 1
