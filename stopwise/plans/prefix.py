"""Running totals and positions over a total order, without a single-task window.

A window with no partition columns sends every row to one task. Here the rows
are range-partitioned on the order (Spark samples the bounds, so a hot value
range is split), each partition sums its own rows, the per-partition totals
(one row per partition) give each partition its offset, and a small
broadcast join adds the offset back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def running_totals(df: DataFrame, order: list[Column], values: dict[str, Column],
                   partitions: int | None = None) -> DataFrame:
    """Add, for each ``name: value``, the sum of value over all rows up to and including this one.

    ``order`` must be a total order (unique), so the sums are deterministic.
    The range-partitioned rows are checkpointed to the shared checkpoint
    folder so that partition totals and per-row sums see one partitioning.
    """
    tmp = {name: f"_v_{name}" for name in values}
    staged = df
    for name, col in values.items():
        staged = staged.withColumn(tmp[name], col)
    # Without a number, Spark takes the session's shuffle partitions and merges small ones by their size.
    ranged = staged.repartitionByRange(*([partitions] if partitions else []), *order).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("_pid").agg(*[F.sum(t).alias(f"_pt_{name}") for name, t in tmp.items()])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[
        F.coalesce(F.sum(f"_pt_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in values])
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(t).over(w).alias(f"_loc_{name}") for name, t in tmp.items()])
    out = local.join(F.broadcast(offsets), "_pid")
    for name in values:
        out = out.withColumn(name, F.col(f"_loc_{name}") + F.col(f"_off_{name}"))
    drop = ["_pid", *tmp.values(), *[f"_loc_{n_}" for n_ in values], *[f"_off_{n_}" for n_ in values]]
    return out.drop(*drop)


def running_total(df: DataFrame, order: list[Column], value: Column, out: str,
                  partitions: int | None = None) -> DataFrame:
    return running_totals(df, order, {out: value}, partitions)


def position(df: DataFrame, order: list[Column], out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of the row in ``order`` (a total order)."""
    return running_totals(df, order, {out: F.lit(1).cast("bigint")}, partitions)
