"""Transfer matching: the worked single-stop case and agreement with brute force."""

import random

from pyspark.sql import functions as F

from stopwise.operators.transfers import _match_table, cap_transfer_pairs, transfer_pairs

EVENTS = ("trip_id string, stop_sequence int, stop_id string, route_id string, arrival_s bigint, "
          "departure_s bigint, arrival_hour int, is_peak_hour int, delay_minutes int")


def _ev(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def _one_stop(spark):
    h = 8 * 3600
    rows = [("A", 1, "S", "R1", h, h + 600, 8, 1, 5), ("B", 1, "S", "R2", h + 60, h + 120, 8, 1, 0),
            ("C", 1, "S", "R3", h + 1800, h + 1800, 8, 1, 0), ("D", 1, "S", "R4", h + 3000, h + 3000, 8, 1, 0)]
    return _ev(spark, rows)


def test_nearest_worked_case(spark):
    got = transfer_pairs(_one_stop(spark), "nearest").collect()
    assert len(got) == 1
    p = got[0]
    assert (p["in_trip_id"], p["out_trip_id"]) == ("A", "B")
    assert p["wait_minutes_sched"] == 2 and p["wait_minutes_effective"] == -3
    assert p["transfer_success"] == 0 and p["suggested_offset_min"] == 6


def test_first_eligible_worked_case(spark):
    got = {(r["in_trip_id"], r["out_trip_id"]): r for r in transfer_pairs(_one_stop(spark), "first_eligible").collect()}
    assert set(got) == {("A", "B"), ("B", "A"), ("C", "D")}
    assert got[("B", "A")]["wait_minutes_sched"] == 9 and got[("B", "A")]["wait_minutes_effective"] == 14
    assert got[("B", "A")]["transfer_success"] == 1
    assert got[("C", "D")]["wait_minutes_sched"] == 20 and got[("C", "D")]["transfer_success"] == 1


def _brute(rows, mode):
    out = {}
    for a in rows:
        cands = []
        for b in rows:
            if b[2] != a[2]:
                continue
            wait = b[5] - a[4]
            if mode == "nearest" and 0 <= wait <= 1200:
                cands.append(b)
            if mode == "first_eligible" and b[0] != a[0] and 120 <= wait <= 1200:
                cands.append(b)
        if not cands:
            continue
        best = min(cands, key=lambda b: (b[5], b[0], b[1]))
        if mode == "nearest" and (best[0] == a[0] or best[5] - a[4] < 120):
            continue
        out[(a[0], a[1])] = (best[0], best[1])
    return out


def test_random_feeds_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for t in range(60):
        trip = f"t{rnd.randint(0, 25):02d}"
        for s in range(rnd.randint(1, 4)):
            arr = rnd.choice([0, 1200, 2400, 3000]) + rnd.randint(0, 900)
            dep = arr + rnd.choice([0, 30, 120, 200, 1300, -10])
            rows.append((trip, t * 10 + s, rnd.choice(["S1", "S2"]), rnd.choice(["R1", "R2", None]),
                         arr, dep, 0, 0, rnd.choice([0, 2, -1])))
    df = _ev(spark, rows)
    for mode in ("nearest", "first_eligible"):
        got = {(r["in_trip_id"], r["in_stop_sequence"]): (r["out_trip_id"], r["out_stop_sequence"])
               for r in transfer_pairs(df, mode).collect()}
        assert got == _brute(rows, mode), mode


def test_window_ends_are_inclusive(spark):
    rows = [("A", 1, "S", "R", 1000, 1000, 0, 0, 0), ("B", 1, "S", "R", 1120, 1120, 0, 0, 0),
            ("C", 1, "S", "R", 5000, 5000, 0, 0, 0), ("D", 1, "S", "R", 6200, 6200, 0, 0, 0)]
    got = {(r["in_trip_id"], r["out_trip_id"]) for r in transfer_pairs(_ev(spark, rows), "first_eligible").collect()}
    assert ("A", "B") in got and ("C", "D") in got
    assert transfer_pairs(_ev(spark, rows), "nearest").where(F.col("in_trip_id") == "A").count() == 0


def test_few_departures_are_sent_twice(spark):
    rows = [(f"t{i}", 1, "S", "R", 97 * i, 97 * i + 30, 0, 0, 0) for i in range(800)]
    departures = _match_table(_ev(spark, rows), 0, 1200).where("_kind = 0")
    assert 800 <= departures.count() < 900


def test_capped_pairs_are_those_of_the_first_stops(spark):
    rows = [(f"{stop}{i}", 1, stop, "R", 300 * i, 300 * i, 0, 0, i) for stop in "ABC" for i in range(4)]
    events = _ev(spark, rows)
    for mode in ("nearest", "first_eligible"):
        pairs = transfer_pairs(events, mode)
        at_a = pairs.where("stop_id = 'A'").count()
        want = {tuple(r) for r in pairs.where("stop_id != 'C'").collect()}
        assert {tuple(r) for r in cap_transfer_pairs(events, at_a + 1, mode).select(pairs.columns).collect()} == want
