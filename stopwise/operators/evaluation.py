"""Classifier evaluation over (score, actual) pairs, exact and distributed.

Curves and areas are built from one aggregate per distinct score and a
range-partitioned running sum in descending score order (no global window).
Average precision is the step sum used for model selection, not MLlib's
trapezoid; ROC AUC counts ties as one half.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.plans.prefix import running_totals

DEFAULT_THRESHOLD = 0.5
RELIABILITY_BINS = 10


def score_counts(pairs: DataFrame) -> DataFrame:
    """Per distinct score t: pos, neg at t and pos_ge, neg_ge (scores >= t), with totals P and N."""
    per = pairs.groupBy(F.col("score").alias("threshold")).agg(
        F.count_if(F.col("actual") == 1).alias("pos"), F.count_if(F.col("actual") != 1).alias("neg"))
    cum = running_totals(per, [F.col("threshold").desc()], {"pos_ge": F.col("pos"), "neg_ge": F.col("neg")})
    totals = pairs.agg(F.count_if(F.col("actual") == 1).alias("P"), F.count_if(F.col("actual") != 1).alias("N"))
    return cum.crossJoin(F.broadcast(totals))


def roc_curve(pairs: DataFrame) -> DataFrame:
    c = score_counts(pairs)
    return c.select("threshold", F.try_divide(F.col("neg_ge"), F.col("N")).alias("fpr"),
                    F.try_divide(F.col("pos_ge"), F.col("P")).alias("tpr"))


def roc_auc(pairs: DataFrame) -> DataFrame:
    """P(random positive scores above random negative), ties one half; null if a class is empty."""
    totals = pairs.agg(F.count_if(F.col("actual") == 1).alias("n_pos"), F.count_if(F.col("actual") != 1).alias("n_neg"))
    c = score_counts(pairs)
    wins = c.agg(F.sum(F.col("pos") * (F.col("N") - F.col("neg_ge") + 0.5 * F.col("neg"))).alias("_w"))
    return totals.crossJoin(wins).select(
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_w") / (F.col("n_pos") * F.col("n_neg")))
        .alias("roc_auc"), "n_pos", "n_neg")


def pr_curve(pairs: DataFrame) -> DataFrame:
    c = score_counts(pairs)
    return c.select(
        "threshold",
        (F.col("pos_ge") / (F.col("pos_ge") + F.col("neg_ge"))).alias("precision"),
        F.coalesce(F.try_divide(F.col("pos_ge"), F.col("P")), F.lit(0.0)).alias("recall"),
        "pos", "P")


def average_precision(pairs: DataFrame) -> DataFrame:
    """Sum over thresholds of (recall gain) x precision."""
    pr = pr_curve(pairs)
    step = F.coalesce(F.try_divide(F.col("pos"), F.col("P")), F.lit(0.0)) * F.col("precision")
    return pr.agg(F.coalesce(F.sum(step), F.lit(0.0)).alias("average_precision"))


def best_f1_threshold(pairs: DataFrame, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Threshold with the greatest F1 (ties to the lowest); ``default`` when there are none."""
    pr = pr_curve(pairs)
    f1 = 2 * F.col("precision") * F.col("recall") / F.greatest(F.col("precision") + F.col("recall"), F.lit(1e-9))
    best = pr.withColumn("f1", f1).agg(F.max_by(
        F.struct("threshold", "f1", "precision", "recall"), F.struct(F.col("f1"), -F.col("threshold"))).alias("b"))
    return best.select(F.coalesce(F.col("b.threshold"), F.lit(default)).alias("threshold"),
                       F.col("b.f1").alias("f1"), F.col("b.precision").alias("precision"),
                       F.col("b.recall").alias("recall"))


def brier_score(pairs: DataFrame) -> DataFrame:
    return pairs.agg(F.avg(F.pow(F.col("score") - F.col("actual"), 2)).alias("brier"),
                     F.count(F.lit(1)).alias("n"))


def reliability_curve(pairs: DataFrame, bins: int = RELIABILITY_BINS) -> DataFrame:
    """Mean score and positive rate in right-closed equal bins; empty bins are left out."""
    b = F.greatest(F.ceil(F.col("score") * bins) - 1, F.lit(0)).cast("int")
    return pairs.groupBy(b.alias("bin")).agg(
        F.avg("score").alias("mean_score"), F.avg("actual").alias("positive_rate"), F.count(F.lit(1)).alias("n"))


def confusion_counts(pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: tn, fp, fn, tp at ``score > threshold``."""
    pred = F.col("score") > threshold
    act = F.col("actual") == 1
    return pairs.agg(F.count_if(~act & ~pred).alias("tn"), F.count_if(~act & pred).alias("fp"),
                     F.count_if(act & ~pred).alias("fn"), F.count_if(act & pred).alias("tp"))


def confusion_matrix(pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    c = confusion_counts(pairs, threshold)
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    acc = F.try_divide(F.col("tn") + F.col("tp"), total)
    cell = lambda a, p, n: F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("count"))
    return c.select(F.explode(F.array(cell(0, 0, "tn"), cell(0, 1, "fp"), cell(1, 0, "fn"), cell(1, 1, "tp")))
                    .alias("c"), acc.alias("accuracy")).select("c.actual", "c.predicted", "c.count", "accuracy")


def class_report(pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means (undefined is 0)."""
    c = confusion_counts(pairs, threshold)
    z = F.lit(0.0)
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), z)
    p1, r1 = ratio(F.col("tp"), F.col("tp") + F.col("fp")), ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    p0, r0 = ratio(F.col("tn"), F.col("tn") + F.col("fn")), ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    f = lambda p, r: ratio(2 * p * r, p + r)
    s0, s1 = F.col("tn") + F.col("fp"), F.col("fn") + F.col("tp")
    total = s0 + s1
    per = c.select(p0.alias("p0"), r0.alias("r0"), f(p0, r0).alias("f0"), s0.alias("s0"),
                   p1.alias("p1"), r1.alias("r1"), f(p1, r1).alias("f1"), s1.alias("s1"), total.alias("t"))
    row = lambda lab, p, r, f_, s: F.struct(F.lit(lab).alias("label"), p.alias("precision"), r.alias("recall"),
                                            f_.alias("f1"), s.cast("bigint").alias("support"))
    col = F.col
    wmean = lambda a, b: ratio(a * col("s0") + b * col("s1"), col("t"))
    return per.select(F.explode(F.array(
        row("0", col("p0"), col("r0"), col("f0"), col("s0")),
        row("1", col("p1"), col("r1"), col("f1"), col("s1")),
        row("macro avg", (col("p0") + col("p1")) / 2, (col("r0") + col("r1")) / 2, (col("f0") + col("f1")) / 2, col("t")),
        row("weighted avg", wmean(col("p0"), col("p1")), wmean(col("r0"), col("r1")), wmean(col("f0"), col("f1")), col("t")),
    )).alias("r")).select("r.*")


def fit_isotonic(pairs: DataFrame):
    """Monotone least-squares map from score to probability (equal scores share a value).

    Pairs are first reduced to one weighted row per distinct score, so the
    estimator sees at most the number of distinct scores.
    """
    per = pairs.groupBy("score").agg(F.avg("actual").alias("label"), F.count(F.lit(1)).alias("n"))
    est = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="n", isotonic=True,
                             predictionCol="calibrated")
    return est.fit(per), per


def calibrate_scores(pairs: DataFrame) -> DataFrame:
    """Per distinct score: the isotonic fit and the number of pairs."""
    model, per = fit_isotonic(pairs)
    return model.transform(per).select(
        "score", F.least(F.greatest(F.col("calibrated"), F.lit(0.0)), F.lit(1.0)).alias("calibrated"), "n")
