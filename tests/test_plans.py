"""Physical plans of the heavy jobs: no Python in the hot path, no single-task exchange, pruned scans."""

import re
import shutil

import pytest

from stopwise.operators.delays import label_events, settle_delays
from stopwise.operators.events import build_stop_events
from stopwise.operators.features import stratified_split
from stopwise.operators.transfers import transfer_pairs
from stopwise.sources.delay_feed import read_delay_reports
from stopwise.sources.feed import read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffled_columns(df) -> int:
    """The most columns that any shuffle of the plan carries."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    return max(int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", text))


@pytest.fixture(scope="module")
def plans(spark, smoke_dir):
    f = read_feed(spark, smoke_dir)
    events = build_stop_events(f.stop_times, f.trips, f.routes, f.stops)
    settled = settle_delays(read_delay_reports(spark, smoke_dir))
    labelled = label_events(events, settled)
    return {
        "events": _plan(events),
        "settled": _plan(settled),
        "pairs_nearest": _plan(transfer_pairs(labelled, "nearest")),
        "pairs_first_eligible": _plan(transfer_pairs(labelled, "first_eligible")),
    }


@pytest.mark.parametrize("name", ["events", "settled", "pairs_nearest", "pairs_first_eligible"])
def test_no_python_and_no_single_partition(plans, name):
    plan = plans[name]
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_stop_times_scan_is_pruned(plans):
    scans = [line for line in plans["events"].split("\n") if "FileScan" in line and "stop_headsign" in line]
    assert not scans, "stop_times scan reads columns the event table never uses"


def test_events_are_shuffled_before_their_columns_are_derived(spark, smoke_dir):
    f = read_feed(spark, smoke_dir)
    events = build_stop_events(f.stop_times, f.trips, f.routes, f.stops)
    assert _shuffled_columns(events) <= 12


def test_labels_join_without_shuffling_the_events(spark, smoke_dir):
    f = read_feed(spark, smoke_dir)
    events = build_stop_events(f.stop_times, f.trips, f.routes, f.stops)
    assert _shuffled_columns(label_events(events, settle_delays(read_delay_reports(spark, smoke_dir)))) <= 12


def test_splits_do_not_shuffle_the_rows(spark):
    rows = spark.range(100).selectExpr("cast(id as string) trip_id", "1 stop_sequence", "cast(id % 2 as int) delay_target", "id * 0.5 feature")
    assert "Exchange hashpartitioning" not in _plan(stratified_split(rows)) and "Exchange range" not in _plan(stratified_split(rows))
