"""Settled delays, labels and rule-based delay risk.

Delays enter as data (the realtime report feed). ``settle_delays`` keeps, per
stop visit, the delay of the latest observation; ``label_events`` attaches it
to the stop events. For feeds without delay data or a model, ``tiered_risk``
and ``additive_risk`` give rule-based risk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.operators.events import EVENT_KEY
from stopwise.plans.quantiles import exact_quantiles

LABEL_THRESHOLD_MINUTES = 3
SEVERITY_SCALE_MINUTES = 10.0
BASE_PROBABILITY = 0.15

SETTLED_COLUMNS = ["trip_id", "stop_sequence", "delay_minutes", "observed_at", "report_id", "n_reports"]
LABEL_COLUMNS = [
    "trip_id", "stop_sequence", "delay_minutes", "delay_seconds", "actual_arrival_s",
    "is_delayed", "delay_target", "delay_risk",
]


def settle_delays(reports: DataFrame) -> DataFrame:
    """Per stop visit, the delay of its latest report (ties to the greatest report_id).

    Null delays are ignored and a re-delivered report counts once. Arrival
    order does not matter. Both aggregation steps combine on the map side, so
    neither a repeated message nor a much-reported visit concentrates in one task.
    """
    usable = reports.where(F.col("delay_minutes").isNotNull())
    per_report = (usable.groupBy("trip_id", "stop_sequence", "report_id")
                  .agg(F.max(F.struct("observed_at", "delay_minutes")).alias("r")))
    latest = F.max(F.struct(F.col("r.observed_at").alias("observed_at"), F.col("report_id"),
                            F.col("r.delay_minutes").alias("delay_minutes")))
    return (per_report.groupBy(*EVENT_KEY)
            .agg(latest.alias("s"), F.count(F.lit(1)).alias("n_reports"))
            .select(*EVENT_KEY, F.col("s.delay_minutes").alias("delay_minutes"),
                    F.col("s.observed_at").alias("observed_at"), F.col("s.report_id").alias("report_id"),
                    "n_reports"))


def latest_delays(reports: DataFrame) -> DataFrame:
    """Per stop visit, the delay that ``settle_delays`` settles on, without its report count.

    Repeated messages don't matter for it, so one aggregation does, and less is shuffled.
    """
    latest = F.max(F.struct("observed_at", "report_id", "delay_minutes"))
    return (reports.where(F.col("delay_minutes").isNotNull()).groupBy(*EVENT_KEY).agg(latest.alias("s"))
            .select(*EVENT_KEY, F.col("s.delay_minutes").alias("delay_minutes")))


def label_columns(delay_minutes, arrival_s, threshold: int = LABEL_THRESHOLD_MINUTES,
                  scale: float = SEVERITY_SCALE_MINUTES):
    delay_seconds = (delay_minutes * 60).cast("bigint")
    return [
        delay_minutes.alias("delay_minutes"),
        delay_seconds.alias("delay_seconds"),
        (arrival_s + delay_seconds).alias("actual_arrival_s"),
        (delay_minutes > 0).cast("int").alias("is_delayed"),
        (delay_minutes > threshold).cast("int").alias("delay_target"),
        (delay_minutes / F.lit(scale)).alias("delay_risk"),
    ]


def label_events(events: DataFrame, settled: DataFrame, threshold: int = LABEL_THRESHOLD_MINUTES,
                 observed: str | None = None) -> DataFrame:
    """Events with settled delay (0 without reports), actual arrival, flags and delay-based risk.

    ``observed`` names a further column for the settled delay that is null without reports.

    The delays join as one map per trip: freshly built events lie by trip already, and so stay where they are.
    """
    visits = F.map_from_entries(F.collect_list(F.struct("stop_sequence", "delay_minutes")))
    by_trip = settled.where(F.col("stop_sequence").isNotNull()).groupBy("trip_id").agg(visits.alias("_settled"))
    joined = events.join(by_trip, "trip_id", "left")
    reported = F.try_element_at("_settled", F.col("stop_sequence"))
    return joined.select(*events.columns, *label_columns(F.coalesce(reported, F.lit(0)), F.col("arrival_s"), threshold),
                         *([reported.alias(observed)] if observed else []))


def tier_cuts(events: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """One row: median total_stops and 75th percentile dwell over all events.

    The exact form interpolates linearly between order statistics found by
    distributed running counts. The approximate form uses a quantile sketch.
    """
    if exact:
        stops = exact_quantiles(events, "total_stops", [0.5], names=["median_stops"])
        dwell = exact_quantiles(events, "dwell_time_seconds", [0.75], names=["dwell_p75"])
        return stops.crossJoin(dwell)
    return events.agg(
        F.percentile_approx("total_stops", 0.5, accuracy).cast("double").alias("median_stops"),
        F.percentile_approx("dwell_time_seconds", 0.75, accuracy).cast("double").alias("dwell_p75"),
    )


def tiered_risk(events: DataFrame, p: float = BASE_PROBABILITY, exact: bool = True) -> DataFrame:
    """Three-tier rule risk: 3p, 2p or p from peak, bus, long trip and long dwell."""
    cuts = tier_cuts(events, exact)
    df = events.crossJoin(F.broadcast(cuts))
    long_trip = F.col("total_stops") > F.col("median_stops")
    long_dwell = F.col("dwell_time_seconds") > F.col("dwell_p75")
    peak = F.col("is_peak_hour") == 1
    bus = F.col("is_bus") == 1
    risk = (F.when(peak & bus & long_trip & long_dwell, F.lit(3 * p))
            .when((peak & bus) | (long_trip & long_dwell), F.lit(2 * p))
            .otherwise(F.lit(p)))
    return df.withColumn("delay_risk", risk).drop("median_stops", "dwell_p75")


def additive_risk(events: DataFrame) -> DataFrame:
    """Additive rule risk in whole percent: 10, +15 peak, +10 bus, +5 for more than 3 stops."""
    pct = (F.lit(10) + F.col("is_peak_hour") * 15 + F.col("is_bus") * 10
           + F.when(F.col("total_stops") > 3, 5).otherwise(0))
    return events.withColumn("delay_risk", pct / F.lit(100.0))


def label_balance(labelled: DataFrame) -> DataFrame:
    return labelled.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_delayed") == 1).alias("delayed_events"),
        F.count_if(F.col("delay_target") == 1).alias("positives"),
        F.coalesce(F.sum("delay_minutes"), F.lit(0)).cast("bigint").alias("total_delay_minutes"),
    ).select("*", F.try_divide(F.col("positives"), F.col("events")).alias("positive_rate"))
