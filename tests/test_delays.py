"""Settling delay reports, labels, rule risk and the streaming upsert with restarts."""

import datetime as dt
import os
from datetime import datetime

import pytest

from stopwise.operators.delays import additive_risk, label_events, settle_delays, tiered_risk
from stopwise.sources.delay_feed import DELAY_REPORT_SCHEMA, report_quality
from stopwise.streaming import delay_ingest as SI

T0 = dt.datetime(2026, 3, 4, 8, 0, 0)


def _r(rid, trip, seq, delay, obs_min, recv_min):
    return (rid, trip, seq, None, delay, T0 + dt.timedelta(minutes=obs_min), T0 + dt.timedelta(minutes=recv_min), "avl")


# Invented reports: a re-delivery, a late report, a tie on observed_at and a null delay.
REPORTS = [
    _r(1, "t1", 1, 2, 0, 0), _r(2, "t1", 1, 4, 5, 5), _r(2, "t1", 1, 4, 5, 5),
    _r(3, "t1", 1, 9, 3, 300),
    _r(4, "t2", 1, 1, 10, 10), _r(5, "t2", 1, 6, 10, 11),
    _r(6, "t3", 2, None, 1, 1),
    _r(7, "t4", 1, -2, 1, 1),
]


def test_settle_rules(spark):
    got = {(r["trip_id"], r["stop_sequence"]): r for r in
           settle_delays(spark.createDataFrame(REPORTS, DELAY_REPORT_SCHEMA)).collect()}
    assert set(got) == {("t1", 1), ("t2", 1), ("t4", 1)}
    assert got[("t1", 1)]["delay_minutes"] == 4 and got[("t1", 1)]["n_reports"] == 3
    assert got[("t2", 1)]["delay_minutes"] == 6 and got[("t2", 1)]["report_id"] == 5


def test_quality_row(spark):
    reports = spark.createDataFrame(REPORTS, DELAY_REPORT_SCHEMA)
    st = spark.createDataFrame([("t1", 1), ("t2", 1)], "trip_id string, stop_sequence int")
    summary, quarantine = report_quality(reports, st)
    r = summary.first()
    assert (r["reports"], r["distinct_reports"], r["redelivered"]) == (8, 7, 1)
    assert (r["null_delay"], r["late"], r["unmatched"], r["visits"]) == (1, 1, 2, 4)
    assert quarantine.count() == 2


def test_labels_and_rules(spark):
    ev = spark.createDataFrame(
        [("t1", 1, 100, 1, 1, 5, 10), ("t2", 1, 200, 0, 1, 2, 200), ("t5", 1, 300, 0, 0, 3, 0)],
        "trip_id string, stop_sequence int, arrival_s bigint, is_peak_hour int, is_bus int, total_stops int, "
        "dwell_time_seconds bigint")
    settled = settle_delays(spark.createDataFrame(REPORTS, DELAY_REPORT_SCHEMA))
    lab = {r["trip_id"]: r for r in label_events(ev, settled).collect()}
    assert lab["t1"]["delay_minutes"] == 4 and lab["t1"]["delay_target"] == 1 and lab["t1"]["delay_risk"] == 0.4
    assert lab["t1"]["actual_arrival_s"] == 340 and lab["t5"]["delay_minutes"] == 0
    add = {r["trip_id"]: r["delay_risk"] for r in additive_risk(ev).collect()}
    assert add == {"t1": 0.40, "t2": 0.20, "t5": 0.10}
    tier = {r["trip_id"]: r["delay_risk"] for r in tiered_risk(ev).collect()}
    assert tier["t1"] == pytest.approx(0.30) and tier["t5"] == pytest.approx(0.15)


def test_stream_survives_restart_and_redelivery(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    first, second = REPORTS[:4], REPORTS[2:]
    spark.createDataFrame(first, DELAY_REPORT_SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, "a"))
    for f in os.listdir(os.path.join(inbox, "a")):
        if f.endswith(".parquet"):
            os.rename(os.path.join(inbox, "a", f), os.path.join(inbox, "delay_reports_1.parquet"))
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    SI.start_ingest(SI.report_stream(spark, inbox), table, ckpt).awaitTermination()
    spark.createDataFrame(second, DELAY_REPORT_SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, "b"))
    for f in os.listdir(os.path.join(inbox, "b")):
        if f.endswith(".parquet"):
            os.rename(os.path.join(inbox, "b", f), os.path.join(inbox, "delay_reports_2.parquet"))
    SI.start_ingest(SI.report_stream(spark, inbox), table, ckpt).awaitTermination()
    SI.start_ingest(SI.report_stream(spark, inbox), table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in SI.read_settled(spark, table).select(
        "trip_id", "stop_sequence", "delay_minutes", "report_id", "n_reports").collect())
    want = sorted(tuple(r) for r in settle_delays(spark.createDataFrame(REPORTS, DELAY_REPORT_SCHEMA)).select(
        "trip_id", "stop_sequence", "delay_minutes", "report_id", "n_reports").collect())
    assert got == want


def test_a_report_that_arrives_days_late_is_settled_and_folding_changes_nothing(spark, scratch):
    # Made-up reports: the third day's come first, the first day's two runs later, one of them again after a fold.
    day = lambda n, i, trip, delay: (i, trip, 1, "S", delay, datetime(2026, 3, n, 8), datetime(2026, 3, n, 9), "avl")
    runs = [[day(3, 7, "a", 5)], [day(1, 1, "b", 9), day(1, 2, "a", 1)], [day(1, 1, "b", 9), day(4, 9, "b", 2)]]
    table, inbox = os.path.join(scratch, "table"), os.path.join(scratch, "inbox")
    for n, rows in enumerate(runs):
        frame = spark.createDataFrame([tuple(dict(zip(("report_id", "trip_id", "stop_sequence", "stop_id", "delay_minutes", "observed_at",
                                                       "received_at", "source"), row))[f.name] for f in _fields(spark)) for row in rows], DELAY_REPORT_SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(inbox)
        SI.start_ingest(SI.report_stream(spark, inbox, "*.parquet"), table, os.path.join(scratch, "ckpt")).awaitTermination()
        before = sorted(map(tuple, SI.read_settled(spark, table).collect()))
        if n == 1:
            SI.fold(spark, table)
            assert sorted(map(tuple, SI.read_settled(spark, table).collect())) == before
    assert [(r[0], r[2], r[5]) for r in before] == [("a", 5, 2), ("b", 2, 2)]


def _fields(spark):
    return spark.createDataFrame([], DELAY_REPORT_SCHEMA).schema


def test_a_visit_without_reports_has_no_observed_delay(spark):
    events = spark.createDataFrame([("t1", 1, 0), ("t1", 2, 60)], "trip_id string, stop_sequence int, arrival_s bigint")
    settled = settle_delays(spark.createDataFrame(REPORTS, DELAY_REPORT_SCHEMA))
    found = label_events(events, settled, observed="seen").orderBy("stop_sequence").select("delay_minutes", "seen").collect()
    assert [tuple(r) for r in found] == [(4, 4), (0, None)]


def test_latest_delays_are_the_settled_ones(spark):
    from stopwise.operators.delays import latest_delays
    reports = spark.createDataFrame(REPORTS, DELAY_REPORT_SCHEMA)
    want = settle_delays(reports).select("trip_id", "stop_sequence", "delay_minutes").collect()
    assert want and sorted(map(tuple, latest_delays(reports).collect())) == sorted(map(tuple, want))
