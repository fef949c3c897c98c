"""Expected arrivals, kept up to date by the stream of delay reports.

The table holds every scheduled visit with the latest delay known for it and for
the stops before it. It lies in buckets of whole trips. A batch of reports writes a
new version of the buckets that its trips lie in and leaves the others alone; then
one small file names the new versions. Readers open the newest version of each
bucket, so the cost of reading follows the number of visits, not of reports.

A batch that is repeated after a stop finds its own reports in the table and
changes nothing: of two reports on a visit, the one observed last stays. Old
versions are not deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopwise.operators.events import EVENT_KEY

#: Buckets of a new table. A bucket is written by one task, so take more for a large network.
BUCKETS = 64

_FIRST = -1


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("trip_id"), F.lit(buckets)).cast("int")


def _write(visits: DataFrame, table_dir: str, buckets: int, batch_id: int) -> None:
    """Write whole buckets, each of which lies in one partition, as a new version, then make it the current one."""
    version = f"{batch_id}-{uuid.uuid4().hex}"
    path = f"{table_dir}/versions/{version}"
    visits.write.partitionBy("bucket").parquet(path)
    written = visits.sparkSession.read.parquet(path).select("bucket").distinct()
    written.select(F.lit(batch_id).cast("bigint").alias("batch"), F.lit(version).alias("version"), "bucket",
                   F.lit(buckets).alias("buckets")).coalesce(1).write.mode("append").parquet(f"{table_dir}/current")


def create_table(visits: DataFrame, table_dir: str, buckets: int = BUCKETS) -> None:
    """Start a table in a new folder from the visits with their scheduled ``arrival_s``; no delay is known yet."""
    latest = "struct<observed_at: timestamp, report_id: bigint, delay_minutes: int>"
    placed = visits.select(*EVENT_KEY, "arrival_s", _bucket(buckets).alias("bucket")).repartition("bucket")
    _write(placed.select("*", F.lit(None).cast(latest).alias("latest"), F.lit(None).cast("int").alias("delay_minutes"),
                         F.lit(None).cast("int").alias("reported_sequence")), table_dir.rstrip("/"), buckets, _FIRST)


def _versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder of each bucket's newest version."""
    newest = spark.read.parquet(f"{table_dir}/current").groupBy("bucket").agg(F.max(F.struct("batch", "version")).alias("v"))
    return {row.bucket: f"{table_dir}/versions/{row.v.version}/bucket={row.bucket}" for row in newest.collect()}


def update(reports: DataFrame, table_dir: str, batch_id: int) -> None:
    """Bring the trips of some reports up to date. Reports on visits that aren't scheduled are ignored.

    Visits and reports are sent to their buckets together, once; all else happens there.
    """
    spark, table_dir = reports.sparkSession, table_dir.rstrip("/")
    buckets = spark.read.parquet(f"{table_dir}/current").first().buckets
    news = reports.where(F.col("delay_minutes").isNotNull() & F.col("trip_id").isNotNull()).select(
        *EVENT_KEY, F.struct("observed_at", "report_id", "delay_minutes").alias("latest"), _bucket(buckets).alias("bucket"))
    versions = _versions(spark, table_dir)
    touched = [versions[row.bucket] for row in news.select("bucket").distinct().collect() if row.bucket in versions]
    if not touched:
        return
    so_far = Window.partitionBy("bucket", "trip_id").orderBy("stop_sequence")
    known = F.last(F.when(F.col("latest").isNotNull(), F.struct("latest.delay_minutes", "stop_sequence")), ignorenulls=True).over(so_far)
    scheduled = spark.read.parquet(*touched).select(
        *EVENT_KEY, "latest", _bucket(buckets).alias("bucket"), "arrival_s", F.lit(True).alias("scheduled"))
    visits = (scheduled.unionByName(news, allowMissingColumns=True).repartition("bucket").groupBy("bucket", *EVENT_KEY)
              .agg(F.max("latest").alias("latest"), F.max("arrival_s").alias("arrival_s"), F.max("scheduled").alias("scheduled"))
              .where("scheduled"))
    _write(visits.withColumn("known", known).select("bucket", *EVENT_KEY, "arrival_s", "latest", "known.delay_minutes",
                                                    F.col("known.stop_sequence").alias("reported_sequence")), table_dir, buckets, batch_id)


def start_updates(reports: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Update the table from a stream of reports; started again with the same folders, it goes on where it stopped."""
    writer = (reports.writeStream.foreachBatch(lambda batch, batch_id: update(batch, table_dir, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_arrivals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every visit with the delay that its vehicle last had, where that was reported, and when it is expected."""
    visits = spark.read.parquet(*_versions(spark, table_dir.rstrip("/")).values())
    late = F.coalesce(60 * F.col("delay_minutes").cast("bigint"), F.lit(0))
    return visits.select(*EVENT_KEY, "arrival_s", "delay_minutes", "reported_sequence", (F.col("arrival_s") + late).alias("expected_arrival_s"))
