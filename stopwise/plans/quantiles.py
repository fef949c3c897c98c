"""Exact quantiles by linear interpolation, without holding a group in one place.

Values are first counted per (group, value), a partial aggregate. A running
count over (group, value) then gives every distinct value its rank window
inside its group. The two order statistics around each quantile position are
picked out with one more aggregate per group, so no task ever holds a whole
group's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.plans.prefix import running_totals


def exact_quantiles(df: DataFrame, value: str, probs: list[float], groups: list[str] | None = None,
                    names: list[str] | None = None) -> DataFrame:
    """Per group, the quantiles of ``value`` at ``probs`` (position p * (n - 1), linear interpolation).

    Null values are ignored. Returns the group columns and one double column
    per probability, named by ``names`` (default ``q0``, ``q1``, ...).
    """
    groups = list(groups or [])
    names = list(names or [f"q{i}" for i in range(len(probs))])
    keys = [F.col(g) for g in groups]
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_totals(counts, [*keys, F.col(value)], {"_cum": F.col("_c")})
    sizes = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    if groups:
        sizes = running_totals(sizes, keys, {"_gcum": F.col("_n")})
        sizes = sizes.withColumn("_goff", F.col("_gcum") - F.col("_n"))
        ranked = cum.join(sizes.select(*groups, "_n", "_goff"), groups)
    else:
        ranked = cum.crossJoin(F.broadcast(sizes.withColumn("_goff", F.lit(0))))
    first = F.col("_cum") - F.col("_goff") - F.col("_c")
    last = F.col("_cum") - F.col("_goff") - 1

    def at_rank(r: Column) -> Column:
        return F.max(F.when((first <= r) & (r <= last), F.col(value).cast("double")))

    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        aggs += [at_rank(F.floor(pos)).alias(f"_lo{i}"), at_rank(F.ceil(pos)).alias(f"_hi{i}"),
                 F.max(pos).alias(f"_pos{i}")]
    picked = ranked.groupBy(*groups).agg(*aggs)
    outs = []
    for i, name in enumerate(names):
        lo, hi, pos = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_pos{i}")
        outs.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return picked.select(*groups, *outs)
