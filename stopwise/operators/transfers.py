"""Transfer reliability: pair arrivals with departures at the same stop.

The as-of match is computed without enumerating candidate pairs. Departures
and arrival probes are put in one table, partitioned by stop and by a time
bucket of several transfer windows, and sorted by time descending. A
running ``last(..., ignorenulls)`` frame then hands every probe its nearest
departure at or after the probe time; a second running frame carries, for the
same departure, the next departure of a different trip. The departures of a
bucket's first window are also copied into the previous bucket, so that a probe
sees every departure inside its window. Work per partition is linear, and a busy
interchange is split into time buckets instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopwise.functions.schema import require_columns
from stopwise.operators.reports import top_k
from stopwise.plans.prefix import running_total

MIN_WAIT_MINUTES = 2
MAX_WAIT_MINUTES = 20
ALIGHT_BUFFER_MINUTES = 0
COMFORT_WAIT_MINUTES = 3
TRANSFER_CAP = 100_000
#: Transfer windows in one time bucket. Only the departures of the first one are sent twice.
BUCKET_WINDOWS = 12

PAIR_COLUMNS = [
    "stop_id", "in_trip_id", "in_stop_sequence", "in_route_id", "in_hour", "in_peak",
    "out_trip_id", "out_stop_sequence", "out_route_id", "out_hour", "wait_minutes_sched",
    "wait_minutes_effective", "transfer_success", "same_route", "hour_diff", "suggested_offset_min",
]

EVENT_INPUT_COLUMNS = ["trip_id", "stop_sequence", "stop_id", "route_id", "arrival_s", "departure_s",
                       "arrival_hour", "is_peak_hour", "delay_minutes"]

_DEP_FIELDS = ["departure_s", "trip_id", "stop_sequence", "route_id", "arrival_hour", "delay_minutes"]


def _match_table(events: DataFrame, probe_offset: int, window: int) -> DataFrame:
    """Departures (kind 0, those within ``window`` of their bucket's start in the previous one too) and probes (kind 1).

    An event is sent once to each bucket that it has a part in, and becomes a departure, a probe or both there.
    """
    bucket = BUCKET_WINDOWS * window
    bucket_of = lambda seconds: F.floor(seconds / bucket).cast("bigint")
    probe_t = F.col("arrival_s") + F.lit(probe_offset)
    probed, left = bucket_of(probe_t), bucket_of(F.col("departure_s"))
    also = F.when(F.pmod(F.col("departure_s"), F.lit(bucket)) < window, left - 1)
    sent = (events.select(*EVENT_INPUT_COLUMNS, F.explode(F.array_distinct(F.array(probed, left, also))).alias("_b"))
            .where(F.col("_b").isNotNull()).repartition("stop_id", "_b"))
    kinds = F.array_compact(F.array(F.when((left - F.col("_b")).isin(0, 1), F.lit(0)), F.when(probed == F.col("_b"), F.lit(1))))
    is_probe = F.col("_kind") == 1
    return sent.select("*", F.explode(kinds).alias("_kind")).select(
        "stop_id", F.when(is_probe, probe_t).otherwise(F.col("departure_s")).alias("_t"), "_kind", "trip_id", "stop_sequence",
        F.when(~is_probe, F.struct(*_DEP_FIELDS)).alias("_d"), "_b",
        F.when(is_probe, F.struct("arrival_s", "route_id", "arrival_hour", "is_peak_hour", "delay_minutes")).alias("_a"))


def match_departures(events: DataFrame, mode: str = "nearest", min_wait: int = MIN_WAIT_MINUTES,
                     max_wait: int = MAX_WAIT_MINUTES) -> DataFrame:
    """Per arrival event, the departure it is paired with (``_a`` arrival, ``_m`` match).

    ``nearest``: the departure at the stop with the smallest departure_s at or
    after the arrival, the arrival's own departure included (ties by trip_id,
    stop_sequence). ``first_eligible``: the earliest departure of another trip
    at least ``min_wait`` minutes after the arrival. Both are then limited to
    ``max_wait`` minutes.
    """
    if mode not in ("nearest", "first_eligible"):
        raise ValueError(f"unknown match mode: {mode}")
    lo, hi = 60 * min_wait, 60 * max_wait
    offset = 0 if mode == "nearest" else lo
    u = _match_table(events, offset, max(hi - offset, 1))
    w = Window.partitionBy("stop_id", "_b").orderBy(
        F.col("_t").desc(), F.col("_kind").asc(), F.col("trip_id").desc(), F.col("stop_sequence").desc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    u = u.withColumn("_m1", F.last("_d", ignorenulls=True).over(running))
    if mode == "first_eligible":
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        u = u.withColumn("_prev", F.last("_d", ignorenulls=True).over(before))
        run_start = (F.col("_kind") == 0) & (F.col("_prev").isNull() | (F.col("_prev.trip_id") != F.col("trip_id")))
        u = u.withColumn("_other", F.last(F.when(run_start, F.col("_prev")), ignorenulls=True).over(running))
    probes = u.where(F.col("_kind") == 1)
    if mode == "first_eligible":
        m = F.when(F.col("_m1.trip_id") != F.col("trip_id"), F.col("_m1")).otherwise(F.col("_other"))
    else:
        m = F.col("_m1")
    out = probes.select("stop_id", "trip_id", "stop_sequence", "_a", m.alias("_m"))
    wait = F.col("_m.departure_s") - F.col("_a.arrival_s")
    keep = F.col("_m").isNotNull() & (F.col("_m.trip_id") != F.col("trip_id")) & (wait >= lo) & (wait <= hi)
    return out.where(keep)


def transfer_pairs(events: DataFrame, mode: str = "nearest", min_wait: int = MIN_WAIT_MINUTES,
                   max_wait: int = MAX_WAIT_MINUTES, alight_buffer: float = ALIGHT_BUFFER_MINUTES,
                   comfort_wait: float = COMFORT_WAIT_MINUTES) -> DataFrame:
    """Rated transfer pairs from events carrying ``delay_minutes``.

    A transfer succeeds when the delayed arrival plus the alighting buffer is
    no later than the delayed departure. The effective wait ignores the buffer.
    """
    require_columns(events, EVENT_INPUT_COLUMNS, "transfer events")
    m = match_departures(events, mode, min_wait, max_wait)
    a_arr, a_delay = F.col("_a.arrival_s"), F.coalesce(F.col("_a.delay_minutes"), F.lit(0))
    b_dep, b_delay = F.col("_m.departure_s"), F.coalesce(F.col("_m.delay_minutes"), F.lit(0))
    sched = (b_dep - a_arr) / F.lit(60.0)
    eff = sched + (b_delay - a_delay)
    success = (a_arr + a_delay * 60 + F.lit(alight_buffer * 60.0)) <= (b_dep + b_delay * 60)
    same = F.coalesce(F.col("_a.route_id") == F.col("_m.route_id"), F.lit(False))
    return m.select(
        "stop_id",
        F.col("trip_id").alias("in_trip_id"),
        F.col("stop_sequence").alias("in_stop_sequence"),
        F.col("_a.route_id").alias("in_route_id"),
        F.col("_a.arrival_hour").alias("in_hour"),
        F.col("_a.is_peak_hour").alias("in_peak"),
        F.col("_m.trip_id").alias("out_trip_id"),
        F.col("_m.stop_sequence").alias("out_stop_sequence"),
        F.col("_m.route_id").alias("out_route_id"),
        F.col("_m.arrival_hour").alias("out_hour"),
        sched.alias("wait_minutes_sched"),
        eff.alias("wait_minutes_effective"),
        success.cast("int").alias("transfer_success"),
        same.cast("int").alias("same_route"),
        (F.col("_m.arrival_hour") - F.col("_a.arrival_hour")).alias("hour_diff"),
        F.greatest(F.lit(0.0), F.lit(float(comfort_wait)) - eff).alias("suggested_offset_min"),
    )


def transfer_reliability(pairs: DataFrame) -> DataFrame:
    """Success rate, mean scheduled wait and pair count per stop and route pair."""
    return (pairs.where(F.col("in_route_id").isNotNull() & F.col("out_route_id").isNotNull())
            .groupBy("stop_id", "in_route_id", "out_route_id").agg(
                F.avg("transfer_success").alias("success_rate"),
                F.avg("wait_minutes_sched").alias("avg_wait_sched"),
                F.count(F.lit(1)).alias("n_pairs")))


def fragile_transfers(reliability: DataFrame, k: int = 10) -> DataFrame:
    order = [F.round("success_rate", 9).asc(), F.col("stop_id").asc(), F.col("in_route_id").asc(),
             F.col("out_route_id").asc()]
    return top_k(reliability, k, order,
                 ["stop_id", "in_route_id", "out_route_id", "success_rate", "avg_wait_sched", "n_pairs"])


def cap_transfer_pairs(events: DataFrame, cap: int = TRANSFER_CAP, mode: str = "nearest") -> DataFrame:
    """Transfer pairs of whole stops in stop_id order while the pairs before each stop stay under ``cap``.

    The pairs of all stops are matched by key and time alone to count them. Only those
    of the stops that stay, at most ``cap`` and one, are then made with all their columns.
    """
    require_columns(events, EVENT_INPUT_COLUMNS, "transfer events")
    matched_by = ["trip_id", "stop_sequence", "stop_id", "arrival_s", "departure_s"]
    unused = [F.lit(None).cast(events.schema[c].dataType).alias(c) for c in EVENT_INPUT_COLUMNS if c not in matched_by]
    per_stop = match_departures(events.select(*matched_by, *unused), mode).groupBy("stop_id").agg(F.count(F.lit(1)).alias("_n"))
    cum = running_total(per_stop, [F.col("stop_id")], F.col("_n"), "_through")
    kept = cum.where((F.col("_through") - F.col("_n")) < cap).select("stop_id")
    return transfer_pairs(events.join(F.broadcast(kept), "stop_id", "left_semi"), mode)
