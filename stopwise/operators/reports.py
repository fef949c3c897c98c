"""Risk reports over scored events.

A scored event is a stop event with a ``delay_risk`` column, whether the risk
came from observed delays, a rule or a model. Every report is a grouped
aggregate with map-side combining; top-k lists use Spark's ordered take; no
report brings events to the driver. Groups with a null key are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.functions.bands import HIGH_RISK, MEDIUM_RISK, marker_tier, risk_category
from stopwise.functions.clock import PEAK_HOURS, trim_space
from stopwise.plans.prefix import position
from stopwise.plans.quantiles import exact_quantiles

# Display order used when a report needs "the first" event of a group.
DISPLAY_ORDER = ["route_id", "stop_id", "arrival_s", "trip_id", "stop_sequence"]
HISTOGRAM_BINS = 30


def display_order_key() -> Column:
    """Struct that sorts events by route (nulls last), stop, time, trip, sequence."""
    return F.struct(F.col("route_id").isNull().alias("_rn"), *[F.col(c) for c in DISPLAY_ORDER])


def first_in_display_order(value: str) -> Column:
    """First non-null ``value`` of a group in display order."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), display_order_key()))


def _risk_measures(threshold: float = HIGH_RISK) -> list[Column]:
    return [
        F.avg("delay_risk").alias("avg_delay_risk"),
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("delay_risk") > threshold).alias("high_risk_count"),
    ]


def _with_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("high_risk_pct", F.lit(100.0) * F.col("high_risk_count") / F.col("trip_count"))


def flag_high_risk(scored: DataFrame, threshold: float = HIGH_RISK):
    """All events with ``high_risk`` (risk strictly above threshold), and the flagged subset."""
    flagged = scored.withColumn("high_risk", F.coalesce(F.col("delay_risk") > threshold, F.lit(False)))
    return flagged, flagged.where(F.col("high_risk"))


def filter_hours(scored: DataFrame, hours=None) -> DataFrame:
    """Events whose arrival hour is listed; ``None`` keeps all, an empty list none."""
    if hours is None:
        return scored
    if len(hours) == 0:
        return scored.where(F.lit(False))
    return scored.where(F.col("arrival_hour").isin(list(hours)))


def route_events(scored: DataFrame, routes: DataFrame, route_id: str | None = None,
                 short_name: str | None = None) -> DataFrame:
    """One route's events with its long name as ``title``.

    A short name resolves to the smallest route_id carrying exactly that name.
    A route_id that ``routes`` lacks keeps its events, with a null title. With
    neither argument every event is kept under the title "All Routes".
    """
    if route_id is None and short_name is None:
        return scored.withColumn("title", F.lit("All Routes"))
    titles = routes.groupBy("route_id").agg(F.min("route_long_name").alias("title"))
    if route_id is not None:
        chosen = scored.where(F.col("route_id") == F.lit(route_id))
        return chosen.join(F.broadcast(titles.where(F.col("route_id") == F.lit(route_id))), "route_id", "left")
    named = routes.where(F.col("route_short_name") == F.lit(short_name)).agg(F.min("route_id").alias("route_id"))
    return scored.join(F.broadcast(named.join(titles, "route_id")), "route_id")


def stop_hotspots(scored: DataFrame) -> DataFrame:
    """Per stop with a position: mean risk, event count, name, position and risk band."""
    df = scored.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
    agg = df.groupBy("stop_id").agg(
        F.avg("delay_risk").alias("avg_delay_risk"),
        F.count(F.lit(1)).alias("trip_count"),
        F.min("stop_name").alias("stop_name"),
        F.min("stop_lat").alias("stop_lat"),
        F.min("stop_lon").alias("stop_lon"),
    )
    return agg.withColumn("risk_category", risk_category(F.col("avg_delay_risk")))


def hotspot_layer(hotspots: DataFrame) -> DataFrame:
    """Map-ready markers: tier, size and heat weight, with the map centre on every row."""
    centre = hotspots.agg(F.avg("stop_lat").alias("center_lat"), F.avg("stop_lon").alias("center_lon"))
    size = F.least(F.lit(20.0), F.greatest(F.lit(5.0), F.col("trip_count") / F.lit(100.0)))
    return hotspots.crossJoin(F.broadcast(centre)).select(
        "stop_id", "stop_lat", "stop_lon",
        marker_tier(F.col("avg_delay_risk")).alias("tier"),
        size.alias("marker_size"),
        F.col("avg_delay_risk").alias("heat_weight"),
        "center_lat", "center_lon",
    )


def route_profile(scored: DataFrame, route_id: str | None = None) -> DataFrame:
    """Risk along a route per (stop_sequence, stop_name), for one route or all."""
    df = scored if route_id is None else scored.where(F.col("route_id") == F.lit(route_id))
    return (df.where(F.col("stop_name").isNotNull())
            .groupBy("stop_sequence", "stop_name").agg(
                F.avg("delay_risk").alias("avg_delay_risk"),
                F.stddev_samp("delay_risk").alias("std_delay_risk"),
                F.count(F.lit(1)).alias("trip_count"),
                first_in_display_order("stop_lat").alias("stop_lat"),
                first_in_display_order("stop_lon").alias("stop_lon"),
            ))


def risk_histogram(scored: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Event counts in equal-width bins between the smallest and largest risk.

    Bin b covers [lower, upper); the last bin also holds the maximum. All
    bins are listed, empty ones with count 0.
    """
    spark = scored.sparkSession
    bounds = scored.agg(F.min("delay_risk").alias("lo"), F.max("delay_risk").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    # The quotient can round to the other side of an edge, so the bin is set by the edges that are returned.
    near = F.floor((F.col("delay_risk") - F.col("lo")) / width)
    near = near - (F.col("delay_risk") < F.col("lo") + near * width).cast("int")
    near = near + (F.col("delay_risk") >= F.col("lo") + (near + 1) * width).cast("int")
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(near + 1, F.lit(bins))).cast("int")
    counts = (scored.select("delay_risk").crossJoin(F.broadcast(bounds))
              .groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("event_count")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("event_count"), F.lit(0).cast("bigint")).alias("event_count")))


def hourly_risk(scored: DataFrame, peak_hours=PEAK_HOURS) -> DataFrame:
    return (scored.groupBy("arrival_hour")
            .agg(F.avg("delay_risk").alias("avg_delay_risk"), F.count(F.lit(1)).alias("event_count"))
            .withColumn("is_peak_hour", F.col("arrival_hour").isin(list(peak_hours)).cast("int")))


def peak_comparison(scored: DataFrame) -> DataFrame:
    """Peak and off-peak mean, spread and count, with the gap between the means."""
    per = scored.groupBy("is_peak_hour").agg(
        F.avg("delay_risk").alias("avg_delay_risk"),
        F.stddev_samp("delay_risk").alias("std_delay_risk"),
        F.count(F.lit(1)).alias("event_count"),
    )
    gap = scored.agg(
        (F.avg(F.when(F.col("is_peak_hour") == 1, F.col("delay_risk")))
         - F.avg(F.when(F.col("is_peak_hour") == 0, F.col("delay_risk")))).alias("peak_gap"))
    return per.crossJoin(F.broadcast(gap))


def _box(df: DataFrame, keys: list[str]) -> DataFrame:
    """Whiskers and outlier count from per-group q1 and q3 joined onto the rows."""
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    r = F.col("delay_risk")
    return df.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(r >= lo_fence, r)).alias("lower_whisker"),
        F.max(F.when(r <= hi_fence, r)).alias("upper_whisker"),
        F.count_if((r < lo_fence) | (r > hi_fence)).alias("outlier_count"),
    )


def hourly_risk_spread(scored: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Box statistics of risk per arrival hour.

    The exact form interpolates linearly between order statistics found by
    distributed running counts (no hour is gathered in one task). The
    approximate form uses a quantile sketch with rank error 1/accuracy.
    """
    if exact:
        quart = exact_quantiles(scored, "delay_risk", [0.25, 0.5, 0.75], ["arrival_hour"], ["q1", "median", "q3"])
    else:
        q = F.percentile_approx(F.col("delay_risk"), [0.25, 0.5, 0.75], accuracy)
        quart = scored.groupBy("arrival_hour").agg(q.alias("_q")).select(
            "arrival_hour", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    rows = scored.select("arrival_hour", "delay_risk").join(quart, "arrival_hour")
    box = _box(rows, ["arrival_hour"])
    return box.select(
        "arrival_hour", F.format_string("%02d:00", F.col("arrival_hour")).alias("hour_label"),
        "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count")


def risk_overview(scored: DataFrame, high: float = HIGH_RISK, medium: float = MEDIUM_RISK) -> DataFrame:
    r = F.col("delay_risk")
    agg = scored.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.avg(r).alias("avg_delay_risk"),
        F.count_if(r > high).alias("high_count"),
        F.count_if((r >= medium) & (r <= high)).alias("medium_count"),
        F.count_if(r < medium).alias("low_count"),
    )
    share = lambda c: F.try_divide(F.col(c), F.col("total_events"))
    return agg.select("*", share("high_count").alias("high_share"), share("medium_count").alias("medium_share"),
                      share("low_count").alias("low_share"))


def route_risk(scored: DataFrame, threshold: float = HIGH_RISK, keep_null_keys: bool = False) -> DataFrame:
    df = scored if keep_null_keys else scored.where(F.col("route_id").isNotNull() & F.col("route_short_name").isNotNull())
    return _with_pct(df.groupBy("route_id", "route_short_name").agg(*_risk_measures(threshold)))


def stop_risk(scored: DataFrame, threshold: float = HIGH_RISK, keep_null_keys: bool = False) -> DataFrame:
    df = scored if keep_null_keys else scored.where(F.col("stop_name").isNotNull())
    return _with_pct(df.groupBy("stop_id", "stop_name").agg(*_risk_measures(threshold)))


def high_risk_by_route(flagged: DataFrame) -> DataFrame:
    """Flagged events only: count and rounded mean risk per route short name."""
    return (flagged.where(F.col("high_risk") & F.col("route_short_name").isNotNull())
            .groupBy("route_short_name")
            .agg(F.count(F.lit(1)).alias("high_risk_events"), F.bround(F.avg("delay_risk"), 3).alias("avg_delay_risk")))


def route_statistics(scored: DataFrame) -> DataFrame:
    """Per route short name: events, rounded mean and spread, first trip length and distance."""
    key = display_order_key()
    return (scored.where(F.col("route_short_name").isNotNull())
            .groupBy("route_short_name").agg(
                F.count(F.lit(1)).alias("events"),
                F.bround(F.avg("delay_risk"), 3).alias("avg_delay_risk"),
                F.bround(F.stddev_samp("delay_risk"), 3).alias("std_delay_risk"),
                F.min_by("total_stops", key).alias("total_stops"),
                F.bround(F.min_by("total_distance", key), 3).alias("total_distance"),
            ))


def stop_statistics(scored: DataFrame) -> DataFrame:
    """Per stop name (same-named stops merge): events, rounded mean and spread."""
    return (scored.where(F.col("stop_name").isNotNull())
            .groupBy("stop_name").agg(
                F.count(F.lit(1)).alias("events"),
                F.bround(F.avg("delay_risk"), 3).alias("avg_delay_risk"),
                F.bround(F.stddev_samp("delay_risk"), 3).alias("std_delay_risk"),
            ))


def route_delay_totals(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("route_id").isNotNull() & F.col("route_short_name").isNotNull())
            .groupBy("route_id", "route_short_name").agg(
                F.avg("delay_risk").alias("avg_delay_risk"),
                F.count(F.lit(1)).alias("trip_count"),
                F.coalesce(F.sum("delay_minutes"), F.lit(0)).cast("bigint").alias("total_delays"),
            ))


def network_summary(scored: DataFrame, threshold: float = HIGH_RISK) -> DataFrame:
    r = F.col("delay_risk")
    return scored.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.avg(r).alias("avg_delay_risk"),
        F.count_if(r > threshold).alias("high_risk_events"),
        F.coalesce(F.sum("delay_minutes"), F.lit(0)).cast("bigint").alias("total_delay_minutes"),
        F.avg(F.when(F.col("is_peak_hour") == 1, r)).alias("peak_avg_risk"),
        F.avg(F.when(F.col("is_peak_hour") == 0, r)).alias("off_peak_avg_risk"),
    )


def top_k(df: DataFrame, k: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The first k rows in ``order`` with a 1-based ``rank`` (an ordered take of k rows)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def top_routes(route_table: DataFrame, k: int = 10) -> DataFrame:
    order = [F.round("avg_delay_risk", 9).desc(), F.col("route_id").asc(), F.col("route_short_name").asc()]
    return top_k(route_table, k, order,
                 ["route_id", "route_short_name", "avg_delay_risk", "trip_count", "high_risk_pct"])


def top_stops(stop_table: DataFrame, k: int = 10) -> DataFrame:
    order = [F.round("avg_delay_risk", 9).desc(), F.col("stop_id").asc(), F.col("stop_name").asc()]
    return top_k(stop_table, k, order, ["stop_id", "stop_name", "avg_delay_risk", "trip_count", "high_risk_pct"])


def route_names(events: DataFrame) -> DataFrame:
    """Distinct non-blank route short names with their 1-based text order."""
    names = (events.select("route_short_name")
             .where(F.col("route_short_name").isNotNull() & (trim_space(F.col("route_short_name")) != ""))
             .distinct())
    ranked = position(names, [F.col("route_short_name")], "position")
    return ranked.select(F.col("position").cast("int").alias("position"), "route_short_name")


def route_hour_delays(labelled: DataFrame) -> DataFrame:
    """Observed delay per route and arrival hour: events, mean delay minutes, delayed and late shares.

    The measured counterpart of the rule risks, for finding the route-hours
    where schedules run late. Events without a route are left out.
    """
    return (labelled.where(F.col("route_id").isNotNull())
            .groupBy("route_id", "arrival_hour").agg(
                F.count(F.lit(1)).alias("events"),
                F.avg("delay_minutes").alias("avg_delay_minutes"),
                F.avg(F.col("is_delayed").cast("double")).alias("delayed_share"),
                F.avg(F.col("delay_target").cast("double")).alias("late_share"),
            ))
