"""Realtime delay reports: typed batch reader and feed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELAY_REPORT_SCHEMA = (
    "report_id bigint, trip_id string, stop_sequence int, stop_id string, delay_minutes int, "
    "observed_at timestamp, received_at timestamp, source string"
)

DELAY_REPORT_COLUMNS = [c.strip().split(" ")[0] for c in DELAY_REPORT_SCHEMA.split(",")]

LATE_AFTER_SECONDS = 600


def conform_reports(df: DataFrame) -> DataFrame:
    """Select report columns by name with their declared types; ids stay text."""
    types = dict(c.strip().split(" ") for c in DELAY_REPORT_SCHEMA.split(","))
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def read_delay_reports(spark: SparkSession, feed_dir: str) -> DataFrame:
    return conform_reports(spark.read.parquet(f"{feed_dir.rstrip('/')}/delay_reports.parquet"))


def read_delay_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The recorded delays of past service days; ``service_date`` is ``yyyyMMdd`` text."""
    return spark.read.parquet(f"{feed_dir.rstrip('/')}/delay_history.parquet").select(
        F.col("service_date").cast("string"), F.col("trip_id").cast("string"), F.col("stop_sequence").cast("int"), F.col("delay_minutes").cast("int"))


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per report_id; re-deliveries repeat the whole row, so any copy will do.

    The aggregate is partial before the shuffle, so a message delivered many
    times collapses on the map side.
    """
    cols = [c for c in reports.columns if c != "report_id"]
    return reports.groupBy("report_id").agg(*[F.first(c).alias(c) for c in cols])


def report_quality(reports: DataFrame, stop_times: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS):
    """Feed validation row, plus the quarantined reports (unmatched or null delay).

    Returns ``(summary, quarantine)``. A report is late when it arrived more
    than ``late_after_seconds`` after it was observed; unmatched when its
    (trip_id, stop_sequence) occurs in no stop_times row.
    """
    uniq = distinct_reports(reports)
    visits = stop_times.select("trip_id", "stop_sequence").distinct()
    matched = uniq.join(visits.withColumn("_known", F.lit(True)), ["trip_id", "stop_sequence"], "left")
    late = (F.unix_micros("received_at") - F.unix_micros("observed_at")) > late_after_seconds * 1_000_000
    flagged = matched.select(
        "*",
        F.col("_known").isNull().alias("unmatched"),
        F.col("delay_minutes").isNull().alias("null_delay"),
        late.alias("late"),
    ).drop("_known")
    rows = reports.agg(F.count(F.lit(1)).alias("reports"))
    per_report = flagged.agg(
        F.count(F.lit(1)).alias("distinct_reports"),
        F.count_if("null_delay").alias("null_delay"),
        F.count_if("late").alias("late"),
        F.count_if("unmatched").alias("unmatched"),
    )
    visit_count = reports.select("trip_id", "stop_sequence").distinct().agg(F.count(F.lit(1)).alias("visits"))
    summary = rows.crossJoin(per_report).crossJoin(visit_count).select(
        "reports", "distinct_reports",
        (F.col("reports") - F.col("distinct_reports")).alias("redelivered"),
        "null_delay", "late", "unmatched", "visits",
    )
    quarantine = flagged.where(F.col("unmatched") | F.col("null_delay"))
    return summary, quarantine
