"""Schedule feed reader.

A feed is a folder of tables named after the published schedule format
(``routes``, ``stops``, ``trips``, ``stop_times``, ``calendar`` and the
optional ``calendar_dates``), stored as Parquet (``<table>.parquet``) or as
CSV text with a header (``<table>.txt``). Columns are matched by name, never
by position; extra columns are ignored; identifiers always stay text, so
leading zeros, letters and minus signs survive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Declared column types per table: the required columns first, then the
# optional ones that are carried along when present.
REQUIRED_COLUMNS = {
    "routes": ["route_id", "route_short_name", "route_long_name", "route_type"],
    "stops": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
    "trips": ["trip_id", "route_id", "service_id", "direction_id"],
    "stop_times": ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"],
    "calendar": [
        "service_id", "monday", "tuesday", "wednesday", "thursday", "friday",
        "saturday", "sunday", "start_date", "end_date",
    ],
    "calendar_dates": ["service_id", "date", "exception_type"],
}

OPTIONAL_COLUMNS = {
    "routes": ["agency_id", "route_desc", "route_url", "route_color", "route_text_color"],
    "stops": ["stop_code", "stop_desc", "zone_id", "location_type", "parent_station", "wheelchair_boarding"],
    "trips": ["trip_headsign", "block_id", "shape_id", "wheelchair_accessible"],
    "stop_times": ["stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled", "timepoint"],
    "calendar": [],
    "calendar_dates": [],
}

COLUMN_TYPES = {
    "route_type": "int", "direction_id": "int", "stop_sequence": "int",
    "stop_lat": "double", "stop_lon": "double", "shape_dist_traveled": "double",
    "location_type": "int", "wheelchair_boarding": "int", "wheelchair_accessible": "int",
    "pickup_type": "int", "drop_off_type": "int", "timepoint": "int",
    "monday": "int", "tuesday": "int", "wednesday": "int", "thursday": "int",
    "friday": "int", "saturday": "int", "sunday": "int", "exception_type": "int",
    "start_date": "date", "end_date": "date", "date": "date",
}

FEED_TABLES = tuple(REQUIRED_COLUMNS)
OPTIONAL_TABLES = ("calendar_dates",)


class FeedSchemaError(ValueError):
    """A feed table lacks required columns."""


@dataclass(frozen=True)
class Feed:
    routes: DataFrame
    stops: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    calendar: DataFrame
    calendar_dates: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def _column_type(name: str) -> str:
    return COLUMN_TYPES.get(name, "string")


def _typed(col_name: str, present: bool, source_is_text: bool = True):
    kind = _column_type(col_name)
    if not present:
        return F.lit(None).cast(kind).alias(col_name)
    c = F.col(f"`{col_name}`")
    if kind == "date":
        published = F.try_to_date(F.trim(c.cast("string")), "yyyyMMdd")
        typed = F.when(F.typeof(c).isin("date", "timestamp"), F.try_to_date(F.substring(c.cast("string"), 1, 10), "yyyy-MM-dd"))
        return F.coalesce(published, typed).alias(col_name)
    if kind == "string":
        return c.cast("string").alias(col_name)
    if source_is_text:
        return F.trim(c).try_cast(kind).alias(col_name)
    return c.try_cast(kind).alias(col_name)


def _strip_bom(df: DataFrame) -> DataFrame:
    renamed = [c.lstrip("﻿").strip() for c in df.columns]
    if renamed == df.columns:
        return df
    return df.toDF(*renamed)


def read_raw(spark: SparkSession, feed_dir: str, table: str, fmt: str = "parquet") -> DataFrame | None:
    """The table as stored, or None when it is absent."""
    path = f"{feed_dir.rstrip('/')}/{table}.{'parquet' if fmt == 'parquet' else 'txt'}"
    try:
        if fmt == "parquet":
            df = spark.read.parquet(path)
        else:
            df = (spark.read.option("header", True).option("inferSchema", False)
                  .option("encoding", "UTF-8").csv(path))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return _strip_bom(df)


def missing_columns(df: DataFrame | None, table: str) -> list[str]:
    if df is None:
        return []
    have = set(df.columns)
    return sorted(c for c in REQUIRED_COLUMNS[table] if c not in have)


def conform(df: DataFrame | None, spark: SparkSession, table: str, strict: bool = True) -> DataFrame:
    """Select the declared columns by name and cast them to their types.

    An absent table becomes an empty typed frame. With ``strict`` a missing
    required column raises ``FeedSchemaError`` naming the table and columns.
    """
    cols = REQUIRED_COLUMNS[table] + OPTIONAL_COLUMNS[table]
    if df is None:
        schema = ", ".join(f"`{c}` {_column_type(c)}" for c in cols)
        return spark.createDataFrame([], schema)
    missing = missing_columns(df, table)
    if missing and strict:
        raise FeedSchemaError(f"table {table} lacks required columns: {', '.join(missing)}")
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    have = set(df.columns)
    return df.select(*[_typed(c, c in have, c in text) for c in cols])


def read_feed(spark: SparkSession, feed_dir: str, fmt: str = "parquet", strict: bool = True) -> Feed:
    """Read the six schedule tables of a feed by column name into typed frames."""
    frames = {}
    for table in FEED_TABLES:
        raw = read_raw(spark, feed_dir, table, fmt)
        if raw is None and table not in OPTIONAL_TABLES:
            raise FeedSchemaError(f"table {table} is absent from {feed_dir}")
        frames[table] = conform(raw, spark, table, strict=strict)
    return Feed(**frames)


def inspect_feed(spark: SparkSession, feed_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per feed table: its row count and the required columns it lacks."""
    parts = []
    for table in FEED_TABLES:
        raw = read_raw(spark, feed_dir, table, fmt)
        missing = missing_columns(raw, table)
        miss = F.array(*[F.lit(c) for c in missing]).cast("array<string>")
        if raw is None:
            part = spark.range(1).select(F.lit(0).cast("bigint").alias("rows"))
        else:
            part = raw.agg(F.count(F.lit(1)).alias("rows"))
        parts.append(part.select(F.lit(table).alias("table_name"), "rows", miss.alias("missing_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_feed(feed: Feed, out_dir: str) -> dict[str, str]:
    """Write every typed table as Parquet under ``out_dir``; returns the paths."""
    paths = {}
    for table in FEED_TABLES:
        path = f"{out_dir.rstrip('/')}/{table}"
        feed.table(table).write.parquet(path)
        paths[table] = path
    return paths


def preview_stop_times(stop_times: DataFrame, n: int = 10_000) -> DataFrame:
    """The first ``n`` stop-time rows in key order, repeats kept (a top-n, not a scan)."""
    order = [F.col("trip_id").asc(), F.col("stop_sequence").asc(), F.col("departure_time").asc_nulls_first()]
    return stop_times.orderBy(*order).limit(n)
