"""Delay model on the smoke tables with a small grid: planted signal, round trip, laws.

The full presets tune 4 or 48 candidates of up to 200 rounds; these tests use
a two-candidate grid with a few rounds so that they run in minutes.
"""

import pytest
from pyspark.sql import functions as F
from stopwise.operators import features as FT
from stopwise.operators import model as M


def test_unknown_model_type():
    with pytest.raises(ValueError):
        M.preset("forest")


def test_isotonic_calibration_reads_a_bounded_number_of_scores(spark, monkeypatch):
    monkeypatch.setattr(M, "SCORE_BINS", 16)
    rows = spark.range(2000).select((F.col("id") / 2000).alias("raw_score"), (F.col("id") >= F.col("id") * 7919 % 2000).cast("int").alias(M.LABEL))
    fitted = M.fit_calibrator(rows)
    assert len(fitted.boundaries) <= 16
    scores = [r.delay_risk for r in M.calibrated(fitted, rows).orderBy("raw_score").collect()]
    assert scores == sorted(scores) and scores[0] < 0.1 and scores[-1] > 0.9


def test_folds_are_even_among_the_rows_that_are_taken(spark, monkeypatch):
    monkeypatch.setattr(FT, "TRAINING_CAP", 300)
    monkeypatch.setattr(FT.stratified_cap, "__defaults__", ("delay_target", 300, FT.DEFAULT_SEED))
    rows = spark.range(3000).select(
        F.col("id").cast("string").alias("trip_id"), F.lit(1).alias("stop_sequence"), (F.col("id") % 4 == 0).cast("int").alias("delay_target"),
        F.lit(False).alias("is_test"), F.lit(False).alias("is_valid"), F.lit(1.0).alias("weight"),
        F.array(*[F.col("id").cast("double")] * len(FT.FEATURES)).alias("features"))
    taken, _ = M.boosting_rows(rows)
    sizes = [r["count"] for r in taken.groupBy("fold").count().collect()]
    assert sum(sizes) == 300 and max(sizes) - min(sizes) <= 2
