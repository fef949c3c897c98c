"""Report sinks: CSV tables with a header and timestamped JSON metrics."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Names are kept as given: outer spaces, quotes and line breaks come back unchanged.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> str:
    """Write a report table as CSV files with a header, to a new folder for each table."""
    df.write.options(**CSV_OPTIONS, compression=compression).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Reload a written report with its declared schema; None where no report was saved.

    Spark reads an empty text like a null. It is therefore read as a mark first.
    """
    empty = "\x00"
    try:
        report = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST", emptyValue=empty).csv(path)
        return report.replace(empty, "")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_metrics(spark: SparkSession, metrics: dict, folder: str) -> str:
    """Write a metrics record as JSON in a folder named by the UTC run time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{folder.rstrip('/')}/metrics_{stamp}"
    payload = json.dumps(metrics, default=float)
    spark.createDataFrame([(stamp, payload)], "run_time string, metrics string").coalesce(1).write.json(path)
    return path
