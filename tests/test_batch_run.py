"""The whole batch in one run, also when the transfer report fails; and what its reports are read from."""

import json
import os

import pytest
from stopwise.sources.feed import read_feed

PARTS = ["events", "model", "scores", "transfers", "hotspots", "hours", "routes", "stops"]


def test_typed_dates_pass_through(spark, smoke_dir, scratch):
    feed = read_feed(spark, smoke_dir)
    for table in ("routes", "stops", "trips", "stop_times", "calendar", "calendar_dates"):
        feed.table(table).limit(50).write.parquet(f"{scratch}/{table}.parquet")
    assert {r.date for r in read_feed(spark, scratch).calendar_dates.collect()} == {r.date for r in feed.calendar_dates.limit(50).collect()} != {None}
