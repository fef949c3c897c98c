"""Column checks and optional narrowing of measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """A table lacks columns an operator needs."""


def require_columns(df: DataFrame, columns, table: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise naming the table and every missing column."""
    missing = sorted(c for c in columns if c not in set(df.columns))
    if missing:
        raise MissingColumnsError(f"{table} lacks columns: {', '.join(missing)}")
    return df


def narrow_measures(df: DataFrame, columns) -> DataFrame:
    """Cast the listed double measures to float to halve their size (opt-in; never ids)."""
    wanted = set(columns)
    return df.select(*[F.col(c).cast("float").alias(c) if c in wanted else F.col(c) for c in df.columns])
