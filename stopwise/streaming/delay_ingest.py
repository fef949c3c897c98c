"""Settle delay reports from a stream into an upsert table.

The feed delivers each message at least once, in any order and at any delay.
Every micro-batch writes its usable reports, one row per ``report_id``, into a
change folder named by batch id. A batch that is replayed after a restart adds its
reports again; nothing that was written before is removed. Reading counts each ``report_id`` once over all changes and keeps the latest
report of each visit by ``observed_at`` (ties to the greatest ``report_id``), so
neither a late first delivery nor a late repeat changes the outcome.

``fold`` merges the changes so far into a new base table, which keeps the
report ids. Readers then merge only the base and the changes after it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopwise.sources.delay_feed import DELAY_REPORT_SCHEMA

VISIT = ["trip_id", "stop_sequence"]
REPORT = [*VISIT, "observed_at", "report_id", "delay_minutes"]


def report_stream(spark: SparkSession, folder: str, file_glob: str = "delay_reports*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DELAY_REPORT_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_ingest(reports: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the settling stream; ``table_dir`` receives one change folder per batch."""
    usable = reports.where(F.col("delay_minutes").isNotNull()).select(*REPORT)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["report_id"]).write.mode("append").parquet(f"{table_dir.rstrip('/')}/changes/batch={batch_id}")

    writer = usable.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _versions(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """The stored reports with the number of their folder; empty when nothing was written yet."""
    schema = f"{spark.createDataFrame([], DELAY_REPORT_SCHEMA).select(*REPORT)._jdf.schema().toDDL()}, {column} bigint"
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _reports(spark: SparkSession, table_dir: str) -> tuple[DataFrame, int]:
    """Every report once, from the newest base and the changes after it; and the last batch among them."""
    root = table_dir.rstrip("/")
    base = _versions(spark, f"{root}/base", "upto")
    changes = _versions(spark, f"{root}/changes", "batch")
    folded = base.agg(F.max("upto")).first()[0]
    folded = -1 if folded is None else folded
    last = changes.agg(F.max("batch")).first()[0]
    newer = changes.where(F.col("batch") > folded).select(*REPORT)
    reports = base.where(F.col("upto") == folded).select(*REPORT).unionByName(newer).dropDuplicates(["report_id"])
    return reports, folded if last is None else max(folded, last)


def read_settled(spark: SparkSession, table_dir: str) -> DataFrame:
    """The settled delay per visit."""
    latest = F.max(F.struct("observed_at", "report_id", "delay_minutes"))
    merged = _reports(spark, table_dir)[0].groupBy(*VISIT).agg(latest.alias("s"), F.count(F.lit(1)).alias("n_reports"))
    return merged.select(*VISIT, "s.delay_minutes", "s.observed_at", "s.report_id", "n_reports")


def fold(spark: SparkSession, table_dir: str) -> None:
    """Write a new base table of all reports so far. Run it between batches, not during one."""
    reports, upto = _reports(spark, table_dir)
    reports.write.parquet(f"{table_dir.rstrip('/')}/base/upto={upto}")
