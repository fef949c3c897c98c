"""Where jobs keep the tables they write.

Jobs write intermediate and final tables under the shared folder that the
cluster names in ``spark.checkpoint.dir``; that folder is visible to every
executor, so a lost executor never loses a stored table. A job never invents
a machine-local folder. Each run writes into a fresh sub-folder, so nothing
is overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STORED: dict[tuple[str, ...], str] = {}


class WorkspaceError(RuntimeError):
    pass


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise WorkspaceError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job."""
    return f"{shared_dir(spark)}/stopwise/{name}-{uuid.uuid4().hex[:12]}"


def data_version(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and times of the files in a folder; their contents aren't read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    return str(files.agg(F.sum("file")).first()[0])


def _key(spark: SparkSession, kind: str, source: str) -> tuple[str, ...]:
    return spark.sparkContext.applicationId, kind, source, data_version(spark, source)


def stored_table(spark: SparkSession, kind: str, source: str, build) -> DataFrame:
    """Write ``build()`` once per application and state of the source folder, then read the stored copy.

    Later reports and models read the stored table instead of recomputing
    its plan; the write also cuts the lineage. New or changed files in the
    folder lead to a new copy.
    """
    key = _key(spark, kind, source)
    path = _STORED.get(key)
    if path is None:
        path = run_dir(spark, kind)
        build().write.option("compression", "zstd").parquet(path)
        _STORED[key] = path
    return spark.read.parquet(path)


def stored_path(spark: SparkSession, kind: str, source: str) -> str | None:
    return _STORED.get(_key(spark, kind, source))
