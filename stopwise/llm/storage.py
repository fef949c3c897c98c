"""Tables and files that the corpus operators keep in the cluster's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from stopwise.plans.workspace import run_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under ``spark.checkpoint.dir``, visible to every executor."""
    return run_dir(spark, name)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, which cuts its lineage."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a folder's address, and the folder's path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    if folder.startswith("/"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder)
