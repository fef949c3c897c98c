"""Boosted-tree delay classifier: tuning, early stopping, calibration, bundle, scoring.

Trees are grown by ``boosting`` and saved, loaded and applied by MLlib. The bundle folder holds the GBT model, the isotonic
calibrator, the scaling statistics, the id dictionaries, the feature order,
the chosen parameters, the tuning table, the early-stopping curve and the
metrics, so a reloaded bundle scores exactly like the one just trained.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from itertools import product

from pyspark.ml.classification import GBTClassificationModel, LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.operators import boosting as B
from stopwise.operators import evaluation as V
from stopwise.operators import features as FT
from stopwise.operators.events import EVENT_KEY
from stopwise.plans.workspace import run_dir

LABEL = "delay_target"
HIGH_RISK = 0.7
FOLDS = 3
PATIENCE = 10
VALIDATION_SIZE = 0.2


@dataclass(frozen=True)
class Preset:
    """A tuning setup: the candidate grid, fixed settings and the selection metric."""
    name: str
    weighted: bool
    metric: str
    grid: dict = field(default_factory=dict)
    fixed: dict = field(default_factory=dict)


# Besides the single setting, two are tuned: class-weighted with average precision, plain with ROC AUC.
PRESETS = {
    # One fixed setting without tuning, for a model within minutes.
    "single": Preset(
        "single", True, "average_precision",
        fixed={"maxIter": 60, "maxDepth": 5, "subsamplingRate": 0.8, "stepSize": 0.15, "featureSubsetStrategy": "0.8"}),
    "weighted": Preset(
        "weighted", True, "average_precision",
        grid={"maxDepth": [6, 8], "subsamplingRate": [0.8, 0.9]},
        fixed={"maxIter": 200, "stepSize": 0.1, "featureSubsetStrategy": "0.8"}),
    "plain": Preset(
        "plain", False, "roc_auc",
        grid={"maxIter": [100, 200], "maxDepth": [6, 8, 10], "stepSize": [0.1, 0.2],
              "subsamplingRate": [0.8, 0.9], "featureSubsetStrategy": ["0.8", "0.9"]},
        fixed={}),
}


def preset(name) -> Preset:
    if isinstance(name, Preset):
        return name
    if name not in PRESETS:
        raise ValueError(f"unknown model type: {name!r}; choose one of {sorted(PRESETS)}")
    return PRESETS[name]


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def prepare_rows(table: DataFrame, seed: int, weighted: bool):
    """Split, scale and weight the training table.

    Returns ``(rows, stats)``: every event with ``is_test``, ``is_valid`` and
    scaled ``features``; and the one-row scaling statistics taken over the fit
    rows only.
    """
    split = FT.stratified_split(table, LABEL, FT.TEST_SIZE, seed)
    valid = FT.stratified_split(split.where(~F.col("is_test")), LABEL, VALIDATION_SIZE, seed + 1, "is_valid")
    rows = valid.unionByName(split.where("is_test").withColumn("is_valid", F.lit(False)))
    stats = FT.scaling_stats(rows.where(~F.col("is_test") & ~F.col("is_valid")))
    scaled = FT.standardize(rows, stats)
    if weighted:
        cw = FT.class_weights(rows.where(~F.col("is_test") & ~F.col("is_valid")), LABEL)
        scaled = scaled.join(F.broadcast(cw.select(LABEL, "weight")), LABEL)
    else:
        scaled = scaled.withColumn("weight", F.lit(1.0))
    keep = [*EVENT_KEY, LABEL, "is_test", "is_valid", "weight", "features"]
    return scaled.select(*keep), stats


def boosting_rows(rows: DataFrame, edges: list[list[float]] | None = None, seed: int = FT.DEFAULT_SEED) -> tuple[DataFrame, list[list[float]]]:
    """The training and validation rows that models are fitted on, binned, and the bins' edges.

    Beyond ``features.TRAINING_CAP`` rows a stratified part of them is taken. Those
    of them that aren't for validation are dealt to stratified folds.
    """
    train = rows.where(~F.col("is_test"))
    if train.count() > FT.TRAINING_CAP:
        train = FT.stratified_cap(train, LABEL)
    edges = edges or B.bin_edges(train.where(~F.col("is_valid")), len(FT.FEATURES))
    folds = FT.rank_in_class(train.where(~F.col("is_valid")).select(*EVENT_KEY, LABEL), LABEL, seed + 2)
    train = train.join(folds.select(*EVENT_KEY, (F.col("_rank") % FOLDS).alias("fold")), EVENT_KEY, "left")
    fold = F.when(F.col("is_valid"), B.VALIDATION).otherwise(F.col("fold")).cast("int")
    return B.binned(train.select("features", F.col(LABEL).cast("double").alias("target"), F.col("weight").cast("double").alias("weight"),
                                 fold.alias("fold"), F.xxhash64(*EVENT_KEY).alias("place")), edges), edges


def _fit(params: dict, **options) -> B.Fit:
    return B.Fit(depth=params["maxDepth"], rounds=params["maxIter"], rate=params["stepSize"], rows=params["subsamplingRate"],
                 columns=float(params["featureSubsetStrategy"]), **options)


def tune(rows: DataFrame, p: Preset, seed: int) -> list[dict]:
    """Cross-validated mean metric of every candidate (folds are stratified).

    Candidates that differ in the number of rounds alone share their fits.
    """
    candidates = [dict(zip(p.grid, values)) for values in product(*p.grid.values())]
    rounds = tuple(sorted(p.grid.get("maxIter", [p.fixed.get("maxIter")])))
    settings = list({_fit({**p.fixed, **c, "maxIter": rounds[-1]}, report=rounds, metric=p.metric): None for c in candidates})
    fits = [replace(setting, held_out=fold) for setting in settings for fold in range(FOLDS)]
    metrics = [r["metrics"] for r in B.fit_all(rows, fits, seed)]
    for c in candidates:
        full = {**p.fixed, **c}
        at = FOLDS * settings.index(_fit({**full, "maxIter": rounds[-1]}, report=rounds, metric=p.metric))
        c["metric"] = sum(m[rounds.index(full["maxIter"])] for m in metrics[at:at + FOLDS]) / FOLDS
    best = max(candidates, key=lambda c: (c["metric"], *[-float(c[k]) for k in p.grid]))
    return [{**c, "is_best": c is best} for c in candidates]


def early_stopping(rows: DataFrame, p: Preset, params: dict, seed: int, patience: int = PATIENCE):
    """Fit until the validation loss has not improved for ``patience`` rounds.

    Returns ``(curve, best_round, nodes)``: ``curve`` has round, train_logloss,
    validation_logloss and kept for every round fitted, ``nodes`` the trees up to
    the best round.
    """
    found = B.fit_all(rows, [_fit({**p.fixed, **params}, patience=patience)], seed)[0]
    loss = found["validation_loss"]
    best_round = 1 + loss.index(min(loss))
    curve = [{"round": i, "train_logloss": a, "validation_logloss": b, "kept": i <= best_round}
             for i, (a, b) in enumerate(zip(found["train_loss"], loss), start=1)]
    return curve, best_round, [node for node in found["nodes"] if node["tree"] < best_round]


def raw_scores(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(_vectors(rows)).withColumn("raw_score", vector_to_array("probability")[1])


CALIBRATIONS = ("isotonic", "sigmoid", "none")
#: Equal parts of the scores from 0 to 1 that an isotonic fit tells apart; it gathers one row of each on the driver.
SCORE_BINS = 1 << 16


def fit_calibrator(scored_valid: DataFrame, method: str = "isotonic"):
    """Monotone map from raw score to probability, fitted on validation rows.

    ``isotonic``: least-squares non-decreasing fit on one weighted row, with the
    mean raw score, for each of ``SCORE_BINS``. ``sigmoid``: one-feature logistic regression on the
    raw score (Platt scaling). ``none``: no calibrator.
    """
    if method not in CALIBRATIONS:
        raise ValueError(f"unknown calibration: {method!r}")
    if method == "none":
        return None
    if method == "sigmoid":
        rows = scored_valid.select(array_to_vector(F.array("raw_score")).alias("_rs"),
                                   F.col(LABEL).cast("double").alias("label"))
        return LogisticRegression(featuresCol="_rs", labelCol="label", regParam=0.0,
                                  probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_pred").fit(rows)
    per = scored_valid.groupBy(F.floor(F.col("raw_score") * SCORE_BINS).alias("bin")).agg(
        F.avg("raw_score").alias("raw_score"), F.avg(F.col(LABEL).cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("n"))
    est = IsotonicRegression(featuresCol="raw_score", labelCol="label", weightCol="n",
                             predictionCol="calibrated")
    return est.fit(per)


def calibrated(cal, scored: DataFrame) -> DataFrame:
    """Add ``delay_risk``: the calibrated raw score, clamped to [0, 1]."""
    if cal is None:
        return scored.withColumn("delay_risk", F.col("raw_score"))
    if isinstance(cal, LogisticRegressionModel):
        out = cal.transform(scored.withColumn("_rs", array_to_vector(F.array("raw_score"))))
        return out.withColumn("delay_risk", vector_to_array("_p")[1]).drop("_rs", "_p", "_raw", "_pred")
    out = cal.setFeaturesCol("raw_score").setPredictionCol("_cal").transform(scored)
    return out.withColumn("delay_risk", F.least(F.greatest(F.col("_cal"), F.lit(0.0)), F.lit(1.0))).drop("_cal")


def _pairs(df: DataFrame, score: str = "delay_risk") -> DataFrame:
    return df.select(F.col(score).alias("score"), F.col(LABEL).cast("int").alias("actual"))


@dataclass
class Bundle:
    """A trained model with everything needed to score events the same way later."""
    model: GBTClassificationModel
    calibrator: IsotonicRegressionModel | None
    stats: DataFrame
    route_dictionary: DataFrame
    stop_dictionary: DataFrame
    meta: dict

    @property
    def features(self) -> list[str]:
        return self.meta["features"]


def train_bundle(spark: SparkSession, table: DataFrame, route_dict: DataFrame, stop_dict: DataFrame,
                 model_type: str, seed: int = FT.DEFAULT_SEED, calibration: str = "isotonic") -> Bundle:
    """Split, scale, tune, early-stop, calibrate and evaluate one preset.

    All candidates and folds are fitted at once. A preset without a grid isn't tuned.
    """
    p = preset(model_type)
    rows, stats = prepare_rows(table, seed, p.weighted)
    stored = run_dir(spark, "model_rows")
    rows.write.option("compression", "zstd").parquet(stored)
    rows = spark.read.parquet(stored)
    valid_rows = rows.where(F.col("is_valid"))
    test_rows = rows.where(F.col("is_test"))
    sample, edges = boosting_rows(rows, seed=seed)
    sample = sample.checkpoint(eager=True)
    tuning = tune(sample, p, seed) if p.grid else []
    params = {k: r[k] for r in tuning if r["is_best"] for k in p.grid}
    curve, best_round, nodes = early_stopping(sample, p, params, seed)
    final = GBTClassificationModel.load(B.save_trees(spark, nodes, edges, run_dir(spark, "trees")))
    cal = fit_calibrator(raw_scores(final, valid_rows), calibration)
    valid_scored = calibrated(cal, raw_scores(final, valid_rows))
    threshold = V.best_f1_threshold(_pairs(valid_scored)).first()["threshold"]
    test_scored = calibrated(cal, raw_scores(final, test_rows)).select("delay_risk", "raw_score", LABEL).cache()
    tp = _pairs(test_scored)
    counts = rows.agg(F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test")).first()
    metrics = {
        "model_type": p.name,
        "n_train": int(counts["n_train"]),
        "n_test": int(counts["n_test"]),
        "roc_auc": V.roc_auc(tp).first()["roc_auc"],
        "average_precision": V.average_precision(tp).first()["average_precision"],
        "brier": V.brier_score(tp).first()["brier"],
        "threshold": float(threshold),
        "confusion_matrix": [r.asDict() for r in V.confusion_matrix(tp).collect()],
        "class_report": [r.asDict() for r in V.class_report(tp).collect()],
        "raw_roc_auc": V.roc_auc(_pairs(test_scored, "raw_score")).first()["roc_auc"],
    }
    test_scored.unpersist()
    meta = {
        "model_type": p.name, "features": FT.FEATURES, "numeric_features": FT.NUMERIC_FEATURES,
        "params": {**params, "maxIter": best_round, **{k: v for k, v in p.fixed.items() if k != "maxIter"}},
        "best_round": best_round, "tuned": bool(p.grid), "tuning": tuning, "early_stopping": curve, "metrics": metrics,
        "trained_at": datetime.now(timezone.utc).isoformat(), "seed": seed, "calibration": calibration,
    }
    return Bundle(final, cal, stats, route_dict, stop_dict, meta)


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> str:
    """Write every part of the bundle under one folder; ``meta`` is written last and marks it complete."""
    root = path.rstrip("/")
    bundle.model.write().save(f"{root}/gbt")
    if bundle.calibrator is not None:
        bundle.calibrator.write().save(f"{root}/calibrator")
    bundle.stats.write.parquet(f"{root}/scaler")
    bundle.route_dictionary.write.parquet(f"{root}/route_dictionary")
    bundle.stop_dictionary.write.parquet(f"{root}/stop_dictionary")
    meta = json.dumps({**bundle.meta, "has_calibrator": bundle.calibrator is not None}, default=float)
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.json(f"{root}/meta")
    return root


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    root = path.rstrip("/")
    meta = json.loads(spark.read.json(f"{root}/meta").first()["meta"])
    cal = None
    if meta.get("has_calibrator"):
        kind = LogisticRegressionModel if meta.get("calibration") == "sigmoid" else IsotonicRegressionModel
        cal = kind.load(f"{root}/calibrator")
    return Bundle(
        GBTClassificationModel.load(f"{root}/gbt"), cal, spark.read.parquet(f"{root}/scaler"),
        spark.read.parquet(f"{root}/route_dictionary"), spark.read.parquet(f"{root}/stop_dictionary"), meta)


def score_features(bundle: Bundle, feature_rows: DataFrame, threshold: float = HIGH_RISK, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score rows that carry feature columns (any subset; absent ones are 0), with further columns to ``keep``.

    Works on batch and streaming DataFrames: it is a per-row projection with
    the small scaling row broadcast.
    """
    aligned = feature_rows.select(*EVENT_KEY, *keep, *[F.col(c) for c in bundle.features if c in feature_rows.columns])
    scaled = FT.standardize(aligned, bundle.stats, bundle.features, bundle.meta["numeric_features"])
    scored = calibrated(bundle.calibrator, raw_scores(bundle.model, scaled))
    return scored.select(*EVENT_KEY, *keep, "delay_risk",
                         F.coalesce(F.col("delay_risk") > threshold, F.lit(False)).alias("high_risk"))


def feature_table_for(bundle: Bundle, labelled_events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Training-table features of events, coded with the bundle's saved dictionaries."""
    coded = FT.encode_ids(labelled_events, bundle.route_dictionary, bundle.stop_dictionary)
    return FT.training_table(coded, keep)


def feature_importance(bundle: Bundle, top_n: int = 20) -> list[tuple[int, str, float]]:
    """The model's normalised importances, top ``top_n`` (ties by feature order)."""
    imp = bundle.model.featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    ranked = sorted(enumerate(imp), key=lambda t: (-t[1], t[0]))[:top_n]
    return [(i + 1, bundle.features[j], v / total) for i, (j, v) in enumerate(ranked)]
