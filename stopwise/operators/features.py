"""Model features: id dictionaries, the training table, splits, caps and scaling.

Dictionaries (id -> code, frequency) are small aggregates joined back to the
events; codes are positions in text order computed with a range-partitioned
running count. Splits and caps rank rows by a seeded hash of the event key,
so the choice is fixed for a seed and independent of row order and
partitioning, and class counts are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.operators.events import EVENT_KEY
from stopwise.plans.prefix import position

# Numeric model features in training order, then the trip-length dummies.
NUMERIC_FEATURES = [
    "route_id_code", "stop_id_code", "route_freq", "stop_freq", "stop_sequence_f",
    "stop_sequence_normalized", "arrival_hour", "arrival_minute", "departure_hour",
    "departure_minute", "dwell_time_seconds", "dwell_time_normalized", "travel_time_seconds",
    "distance_km", "speed_kmh", "speed_normalized", "headway_prev_seconds", "headway_next_seconds",
    "terminal_proximity_norm", "avg_segment_km", "total_stops", "total_travel_time",
    "total_distance", "total_dwell_time", "is_peak_hour", "is_bus", "is_train", "is_first_stop",
    "is_last_stop", "long_dwell", "slow_speed",
]
DUMMY_FEATURES = ["trip_length_medium", "trip_length_long", "trip_length_very_long"]
FEATURES = NUMERIC_FEATURES + DUMMY_FEATURES

DEFAULT_SEED = 42
TEST_SIZE = 0.2
TRAINING_CAP = 300_000


def id_dictionary(events: DataFrame, id_col: str) -> DataFrame:
    """(id, code, freq): zero-based code in text order and the id's event count."""
    counts = events.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count(F.lit(1)).alias("freq"))
    ranked = position(counts, [F.col(id_col)], "_pos")
    return ranked.select(F.col(id_col).alias("id"), (F.col("_pos") - 1).cast("int").alias("code"), "freq")


def apply_dictionary(events: DataFrame, dictionary: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Codes and frequencies for an id column; unseen or null ids get -1 and 0."""
    d = dictionary.select(F.col("id").alias(id_col), F.col("code").alias(f"_{prefix}_code"),
                          F.col("freq").alias(f"_{prefix}_freq"))
    return (events.join(d, id_col, "left")
            .withColumn(f"{prefix}_id_code", F.coalesce(F.col(f"_{prefix}_code"), F.lit(-1)).cast("int"))
            .withColumn(f"{prefix}_freq", F.coalesce(F.col(f"_{prefix}_freq"), F.lit(0)).cast("bigint"))
            .drop(f"_{prefix}_code", f"_{prefix}_freq"))


def encode_ids(events: DataFrame, route_dict: DataFrame, stop_dict: DataFrame) -> DataFrame:
    return apply_dictionary(apply_dictionary(events, route_dict, "route_id", "route"), stop_dict, "stop_id", "stop")


def training_table(encoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key, the 34 features as doubles (null as 0) and ``delay_target``, with further columns to ``keep``."""
    src = {f: F.col(f) for f in NUMERIC_FEATURES}
    src["stop_sequence_f"] = F.col("stop_sequence")
    cat = F.col("trip_length_category")
    src["trip_length_medium"] = F.coalesce(cat == "medium", F.lit(False)).cast("int")
    src["trip_length_long"] = F.coalesce(cat == "long", F.lit(False)).cast("int")
    src["trip_length_very_long"] = F.coalesce(cat == "very_long", F.lit(False)).cast("int")
    feats = [F.coalesce(src[f].cast("double"), F.lit(0.0)).alias(f) for f in FEATURES]
    return encoded.select(*EVENT_KEY, *feats, F.col("delay_target").cast("int").alias("delay_target"), *keep)


def align_features(df: DataFrame, feature_names: list[str], out: str = "features") -> DataFrame:
    """``out`` = array of doubles in the given order; absent columns and nulls give 0."""
    have = set(df.columns)
    cols = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) if f in have else F.lit(0.0) for f in feature_names]
    return df.withColumn(out, F.array(*cols))


def _seeded_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in EVENT_KEY])


#: Equal ranges of the seeded hash. Their sizes tell where a rank lies, so that only one range must be sorted for it.
HASH_RANGES_BITS = 12


def _hash_ranges(df: DataFrame, label: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """Rows with their hash and its range; and per class and range the rows in it, before it and in the class."""
    hashed = df.withColumn("_h", _seeded_hash(seed)).withColumn("_range", F.shiftright("_h", 64 - HASH_RANGES_BITS))
    in_class = Window.partitionBy(label)
    before = in_class.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = hashed.groupBy(label, "_range").agg(F.count(F.lit(1)).alias("_in")).select(
        "*", F.coalesce(F.sum("_in").over(before), F.lit(0)).alias("_before"), F.sum("_in").over(in_class).alias("_n"))
    return hashed, sizes


def _rank() -> Column:
    return F.col("_before") + F.row_number().over(Window.partitionBy("_label", "_range").orderBy("_h", *EVENT_KEY))


def rank_in_class(df: DataFrame, label: str, seed: int) -> DataFrame:
    """Add ``_rank``: 1-based position of the row within its class by seeded hash; and the class size ``_n``."""
    hashed, sizes = _hash_ranges(df, label, seed)
    return (hashed.join(F.broadcast(sizes), [label, "_range"]).withColumn("_label", F.col(label))
            .withColumn("_rank", _rank()).drop("_h", "_range", "_in", "_before", "_label"))


def _mark_first(df: DataFrame, label: str, quota: Column, seed: int, out: str) -> DataFrame:
    """Add ``out``: whether the row is among the first ``quota`` of its class by seeded hash.

    Only the last such row of each class is looked for, so the rows themselves
    aren't shuffled. ``quota`` may use the class size ``_n``. Rows with the same key are marked alike.
    """
    hashed, sizes = _hash_ranges(df.select(*EVENT_KEY, label), label, seed)
    edges = sizes.withColumn("_quota", quota).where((F.col("_before") < F.col("_quota")) & (F.col("_quota") <= F.col("_before") + F.col("_in")))
    last = (hashed.join(F.broadcast(edges), [label, "_range"]).withColumn("_label", F.col(label))
            .withColumn("_rank", _rank()).where(F.col("_rank") == F.col("_quota"))
            .select(label, F.struct("_h", *EVENT_KEY).alias("_last")))
    last = df.sparkSession.createDataFrame(last.collect(), last.schema)
    place = F.struct(_seeded_hash(seed).alias("_h"), *EVENT_KEY)
    return df.join(F.broadcast(last), label, "left").select(*df.columns, F.coalesce(place <= F.col("_last"), F.lit(False)).alias(out))


def stratified_split(df: DataFrame, label: str = "delay_target", test_size: float = TEST_SIZE,
                     seed: int = DEFAULT_SEED, out: str = "is_test") -> DataFrame:
    """Mark round(test_size * n) rows of each class (by seeded hash) as test rows."""
    return _mark_first(df, label, F.round(F.col("_n") * F.lit(test_size)), seed, out)


def stratified_cap(df: DataFrame, label: str = "delay_target", cap: int = TRAINING_CAP,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """At most ``cap`` rows keeping the positive share; all rows when there are fewer."""
    rows, positives = df.agg(F.count(F.lit(1)), F.count_if(F.col(label) == 1)).first()
    if rows <= cap:
        return df
    keep_pos = cap * positives // rows
    quota = F.when(F.col(label) == 1, F.lit(keep_pos)).otherwise(F.lit(cap - keep_pos))
    return _mark_first(df, label, quota, seed, "_kept").where("_kept").select(*df.columns)


def class_weights(df: DataFrame, label: str = "delay_target") -> DataFrame:
    """Weight 1 for negatives; negatives / positives for positives (1 if a class is empty)."""
    counts = df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))
    w1 = F.when((F.col("n0") == 0) | (F.col("n1") == 0), F.lit(1.0)).otherwise(F.col("n0") / F.col("n1"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit(0).alias(label), F.col("n0").alias("n"), F.lit(1.0).alias("weight")),
        F.struct(F.lit(1).alias(label), F.col("n1").alias("n"), w1.alias("weight")),
    )).alias("c")).select("c.*")


def scaling_stats(train: DataFrame, numeric=NUMERIC_FEATURES) -> DataFrame:
    """One row: mean and population standard deviation of every numeric feature.

    The row is computed once and carried as literals: a floating-point sum
    merges partitions in no fixed order, so recomputing it could move the
    statistics by a rounding step between training and scoring.
    """
    aggs = []
    for f in numeric:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__sd")]
    agg = train.agg(*aggs)
    row = agg.first()
    return train.sparkSession.createDataFrame([tuple(row)], agg.schema)


def standardize(df: DataFrame, stats: DataFrame, feature_names=FEATURES, numeric=NUMERIC_FEATURES,
                out: str = "features") -> DataFrame:
    """``out`` = features in order, numeric ones z-scored with ``stats`` (sd 0 read as 1)."""
    joined = df.crossJoin(F.broadcast(stats))
    nums = set(numeric)
    cols = []
    for f in feature_names:
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        if f in nums:
            sd = F.col(f"{f}__sd")
            x = (x - F.col(f"{f}__mean")) / F.when((sd == 0) | sd.isNull(), F.lit(1.0)).otherwise(sd)
        cols.append(x)
    drop = [c for c in stats.columns]
    return joined.withColumn(out, F.array(*cols)).drop(*drop)
