"""Metrics on a worked set of eight scores, and the running-total helper."""

import random

import pytest
from pyspark.sql import functions as F

from stopwise.operators import evaluation as V
from stopwise.operators import reports as R
from stopwise.plans.prefix import running_totals

SCORES = [0.05, 0.1, 0.3, 0.3, 0.5, 0.7, 0.8, 0.95]
LABELS = [0, 0, 0, 1, 0, 1, 1, 1]


@pytest.fixture()
def pairs(spark):
    return spark.createDataFrame(list(zip(SCORES, LABELS)), "score double, actual int")


def test_confusion_and_accuracy(pairs):
    cells = {(r["actual"], r["predicted"]): (r["count"], r["accuracy"]) for r in V.confusion_matrix(pairs).collect()}
    assert {k: v[0] for k, v in cells.items()} == {(0, 0): 4, (0, 1): 0, (1, 0): 1, (1, 1): 3}
    assert all(v[1] == pytest.approx(0.875) for v in cells.values())


def test_best_f1(pairs):
    b = V.best_f1_threshold(pairs).first()
    assert b["threshold"] == 0.7 and b["f1"] == pytest.approx(6 / 7)


def test_best_f1_without_rows(spark):
    empty = spark.createDataFrame([], "score double, actual int")
    b = V.best_f1_threshold(empty).first()
    assert b["threshold"] == 0.5 and b["f1"] is None


def test_reliability_bins(pairs):
    bins = {r["bin"]: r["n"] for r in V.reliability_curve(pairs).collect()}
    assert bins == {0: 2, 2: 2, 4: 1, 6: 1, 7: 1, 9: 1}


def test_isotonic_fit(pairs):
    got = {r["score"]: r["calibrated"] for r in V.calibrate_scores(pairs).collect()}
    want = {0.05: 0, 0.1: 0, 0.3: 1 / 3, 0.5: 1 / 3, 0.7: 1, 0.8: 1, 0.95: 1}
    assert got == pytest.approx(want)


def test_roc_curve_laws(pairs):
    rows = sorted(V.roc_curve(pairs).collect(), key=lambda r: r["threshold"])
    assert rows[0]["fpr"] == 1 and rows[0]["tpr"] == 1
    for lo, hi in zip(rows, rows[1:]):
        assert hi["fpr"] <= lo["fpr"] and hi["tpr"] <= lo["tpr"]


def test_risk_overview_counts(spark):
    df = spark.createDataFrame([(s,) for s in SCORES], "delay_risk double")
    r = R.risk_overview(df).first()
    assert (r["low_count"], r["medium_count"], r["high_count"]) == (2, 4, 2)


def test_running_totals_match_cumsum(spark):
    rnd = random.Random(3)
    # one value holds a third of the rows, as a hot key would
    rows = [(i, 7 if i % 3 == 0 else rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v long")
    for parts in (1, 5, 17):
        got = {r["id"]: r["cum"] for r in running_totals(df, [F.col("id")], {"cum": F.col("v")}, parts).collect()}
        total = 0
        for i, v in rows:
            total += v
            assert got[i] == total


def test_sigmoid_calibration_is_monotone(spark, pairs):
    from stopwise.operators.model import calibrated, fit_calibrator
    rows = pairs.select(F.col("score").alias("raw_score"), F.col("actual").alias("delay_target"))
    cal = fit_calibrator(rows, "sigmoid")
    out = [r["delay_risk"] for r in calibrated(cal, rows).orderBy("raw_score").collect()]
    assert all(0 <= v <= 1 for v in out) and out == sorted(out)


def test_exact_quantiles(spark):
    import numpy as np

    from stopwise.plans import quantiles as Q
    rnd = random.Random(11)
    rows = [(g, float(rnd.randint(0, 40))) for g in ("a", "b") for _ in range(301)] + [("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = {}
    for g in ("a", "b", "c"):
        vals = [v for k, v in rows if k == g]
        want[g] = [float(np.quantile(vals, p)) for p in (0.25, 0.5, 0.75)]
    got = {r["g"]: [r["q0"], r["q1"], r["q2"]] for r in Q.exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()}
    assert set(got) == set(want)
    for g in want:
        assert got[g] == pytest.approx(want[g])
    whole = Q.exact_quantiles(df, "v", [0.5]).first()["q0"]
    assert whole == pytest.approx(float(np.quantile([v for _, v in rows], 0.5)))
