"""Boosted trees on binned features, with every setting and fold of a search fitted by a task of its own.

Features are binned once, to a byte each. The rows of each fit are grouped by
Spark, and a task grows the trees level by level from histograms of gradients.
A fit reads a bounded number of rows (``features.TRAINING_CAP``), so that its
task has enough memory at any scale; models are applied to all rows by MLlib,
whose format the trees are saved in.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: Parts of each feature's range that splits can tell apart.
BINS = 64
#: Added to the curvature of a node, so that few rows make small steps.
SHRINK = 1.0
#: The least curvature (for squared loss, weight) of a node.
LEAST_CURVATURE = 1.0

#: Roles of rows beside the folds from 0.
VALIDATION = -1


@dataclass(frozen=True)
class Fit:
    """One model to fit: its setting, and the fold whose rows it must not see."""
    depth: int
    rounds: int
    rate: float
    rows: float
    columns: float
    held_out: int | None = None
    #: Rounds after which the metric on the held-out fold is taken.
    report: tuple[int, ...] = ()
    #: Rounds without a better validation loss before the fit stops.
    patience: int | None = None
    loss: str = "logistic"
    metric: str = "average_precision"


# ---------------------------------------------------------------- bins

def bin_edges(rows: DataFrame, n_features: int) -> list[list[float]]:
    """The upper ends of each feature's bins but the last, from approximate quantiles."""
    shares = [i / BINS for i in range(1, BINS)]
    quantiles = rows.agg(*[F.percentile_approx(F.get("features", F.lit(i)), shares, 10_000).alias(f"f{i}") for i in range(n_features)]).first()
    return [sorted(set(values or [])) for values in quantiles]


def binned(rows: DataFrame, edges: list[list[float]]) -> DataFrame:
    """``rows`` with ``bins``, a byte per feature, in place of ``features``."""
    others = [c for c in rows.columns if c != "features"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy().reshape(batch.num_rows, len(edges))
            bins = np.stack([np.searchsorted(ends, column) for ends, column in zip(edges, values.T)], axis=1).astype(np.uint8)
            yield pa.record_batch([*(batch[c] for c in others), pa.array([row.tobytes() for row in bins], pa.binary())], names=[*others, "bins"])

    return rows.mapInArrow(assign, rows.select(*others, F.lit(b"").alias("bins")).schema)


# ---------------------------------------------------------------- one tree

def best_splits(gradient: np.ndarray, curvature: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the feature, the last bin of the left side and the gain of its best split.

    Both sums come by node, feature and bin. A node without a valid split has no gain.
    """
    left_g, left_h = np.cumsum(gradient, axis=2)[:, :, :-1], np.cumsum(curvature, axis=2)[:, :, :-1]
    g, h = gradient[:, :1].sum(axis=2, keepdims=True), curvature[:, :1].sum(axis=2, keepdims=True)
    score = lambda g, h: g * g / (h + SHRINK)
    gain = score(left_g, left_h) + score(g - left_g, h - left_h) - score(g, h)
    allowed = (left_h >= LEAST_CURVATURE) & (h - left_h >= LEAST_CURVATURE) & columns[None, :, None]
    gain = np.where(allowed, gain, 0.0).reshape(len(gain), -1)
    best = gain.argmax(axis=1)
    return best // (BINS - 1), best % (BINS - 1), gain[np.arange(len(gain)), best]


def _histograms(codes: np.ndarray, node: np.ndarray, values: np.ndarray, nodes: int) -> np.ndarray:
    """Sums of some values by node, feature and bin."""
    features = codes.shape[1]
    keys = (codes + node[:, None] * (features * BINS)).ravel()
    return np.stack([np.bincount(keys, np.repeat(value, features), nodes * features * BINS) for value in values]).reshape(
        len(values), nodes, features, BINS)


def grow_tree(codes: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, depth: int, columns: np.ndarray) -> dict[str, np.ndarray]:
    """A tree as arrays by node; the children of node ``i`` are ``2 i + 1`` and ``2 i + 2``.

    ``codes`` has for each row and feature the bin plus ``BINS`` times the feature.
    A leaf has feature -1. Of two children only the smaller one's histograms are
    summed; the other's are what is left of their parent's.
    """
    size = 2 ** (depth + 1) - 1
    tree = {"feature": np.full(size, -1), "bin": np.zeros(size, int), "gain": np.zeros(size), "count": np.zeros(size), "value": np.zeros(size)}
    rows, node, values = np.arange(len(codes)), np.zeros(len(codes), int), np.stack([gradient, curvature])
    here, sums = np.zeros(1, int), _histograms(codes, node, values, 1)
    tree["count"][0] = len(codes)
    tree["value"][0] = -gradient.sum() / (curvature.sum() + SHRINK)
    for level in range(depth):
        feature, last, gain = best_splits(*sums, columns)
        split = np.flatnonzero(gain > 1e-9)
        if not len(split):
            break
        tree["feature"][here[split]], tree["bin"][here[split]], tree["gain"][here[split]] = feature[split], last[split], gain[split]
        # Rows of nodes that were split go on to the children, numbered by pairs.
        pair = np.full(len(here), -1)
        pair[split] = np.arange(len(split))
        on = pair[node] >= 0
        rows, node = rows[on], node[on]
        right = codes[rows, feature[node]] - feature[node] * BINS > last[node]
        node = 2 * pair[node] + right
        counts = np.bincount(node, minlength=2 * len(split))
        small = (counts[1::2] < counts[::2]).astype(int)
        chosen = node % 2 == small[node // 2]
        part = _histograms(codes[rows[chosen]], node[chosen] // 2, values[:, rows[chosen]], len(split))
        both = np.stack([part, sums[:, split] - part], axis=2)
        order = np.stack([small, 1 - small], axis=1)
        sums = np.empty_like(both)
        sums[:, np.arange(len(split))[:, None], order] = both
        sums = sums.reshape(2, 2 * len(split), *both.shape[3:])
        here = (2 * here[split][:, None] + [1, 2]).ravel()
        tree["count"][here] = counts
        g, h = sums[:, :, 0].sum(axis=2)
        tree["value"][here] = -g / (h + SHRINK)
    return tree


def tree_values(tree: dict[str, np.ndarray], bins: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row of bins falls in."""
    node, rows = np.zeros(len(bins), int), np.arange(len(bins))
    while True:
        feature = tree["feature"][node]
        inner = feature >= 0
        if not inner.any():
            return tree["value"][node]
        node = np.where(inner, 2 * node + 1 + (bins[rows, feature] > tree["bin"][node]), node)


# ---------------------------------------------------------------- one model

def _chances(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def _loss(margin: np.ndarray, target: np.ndarray, kind: str) -> float:
    if not len(target):
        return 0.0
    return float(np.mean((margin - target) ** 2 if kind == "squared" else np.logaddexp(0, np.where(target > 0, -margin, margin))))


def ranking_metric(score: np.ndarray, target: np.ndarray, metric: str) -> float:
    """Average precision or area under the ROC curve; equal scores are one threshold."""
    order = np.argsort(-score, kind="stable")
    last = np.append(np.flatnonzero(np.diff(score[order])), len(score) - 1)
    found = np.cumsum(target[order])[last]
    if metric == "average_precision":
        return float((np.diff(found, prepend=0) * found / (last + 1)).sum() / max(found[-1], 1))
    missed = last + 1 - found
    area = (np.diff(missed, prepend=0) * (found + np.append(0, found[:-1])) / 2).sum()
    return float(area / (found[-1] * missed[-1])) if found[-1] * missed[-1] else 0.5


def boost(bins: np.ndarray, target: np.ndarray, weight: np.ndarray, fold: np.ndarray, fit: Fit, seed: int) -> dict:
    """Fit one model. Returns its trees, the losses by round and the metrics asked for.

    Every round draws its rows and features anew. A first tree without splits holds
    the mean target of a model with squared loss.
    """
    draw = np.random.default_rng(seed)
    train = np.flatnonzero((fold >= 0) & (fold != (-9 if fit.held_out is None else fit.held_out)))
    held_out, validation = np.flatnonzero(fold == fit.held_out), np.flatnonzero(fold == VALIDATION)
    codes = bins.astype(np.int64) + np.arange(bins.shape[1]) * BINS
    trees, losses, metrics, best = [], [], [], (np.inf, 0)
    margin = np.zeros(len(bins))
    if fit.loss == "squared":
        mean = np.average(target[train], weights=weight[train]) if len(train) else 0.0
        trees.append({"feature": np.array([-1]), "bin": np.zeros(1, int), "gain": np.zeros(1), "count": np.array([float(len(train))]), "value": np.array([mean])})
        margin += mean
    for round_ in range(1, fit.rounds + 1):
        rows = train[draw.random(len(train)) < fit.rows]
        columns = draw.permutation(bins.shape[1]) < max(1, round(fit.columns * bins.shape[1]))
        if fit.loss == "squared":
            gradient, curvature = margin[rows] - target[rows], np.ones(len(rows))
        else:
            chance = _chances(margin[rows])
            gradient, curvature = chance - target[rows], chance * (1 - chance)
        tree = grow_tree(codes[rows], gradient * weight[rows], curvature * weight[rows], fit.depth, columns)
        tree["value"] *= fit.rate
        trees.append(tree)
        margin += tree_values(tree, bins)
        if round_ in fit.report:
            metrics.append(ranking_metric(margin[held_out], target[held_out], fit.metric))
        if fit.patience:
            losses.append((_loss(margin[train], target[train], fit.loss), _loss(margin[validation], target[validation], fit.loss)))
            best = min(best, (losses[-1][1], round_))
            if round_ - best[1] >= fit.patience:
                break
    return {"trees": trees, "losses": losses, "metrics": metrics}


# ---------------------------------------------------------------- many models

NODES = "array<struct<tree:int,node:int,feature:int,bin:int,gain:double,count:double,value:double>>"
RESULT = f"fit int, metrics array<double>, train_loss array<double>, validation_loss array<double>, nodes {NODES}"


def _node_rows(trees: list[dict[str, np.ndarray]]) -> list[dict]:
    rows = []
    for i, tree in enumerate(trees):
        waiting = [0]
        while waiting:
            node = waiting.pop()
            rows.append({"tree": i, "node": node, **{k: v[node].item() for k, v in tree.items()}})
            if tree["feature"][node] >= 0:
                waiting += [2 * node + 1, 2 * node + 2]
    return rows


def fit_all(rows: DataFrame, fits: list[Fit], seed: int) -> list[dict]:
    """The results of all fits, in their order; those with patience have their trees.

    ``rows`` has ``bins``, ``target``, ``weight``, ``fold`` and ``place``, a number by
    which the rows of a fit are ordered, so that a seed always draws the same ones.
    """
    spark = rows.sparkSession
    result = to_arrow_schema(spark.createDataFrame([], RESULT).schema)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts).sort_by("place")
        number = table["fit"][0].as_py()
        bins = np.frombuffer(b"".join(table["bins"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
        found = boost(bins, *(table[c].to_numpy() for c in ("target", "weight", "fold")), fits[number], seed)
        train_loss, validation_loss = zip(*found["losses"]) if found["losses"] else ((), ())
        yield from pa.Table.from_pylist([{"fit": number, "metrics": found["metrics"], "train_loss": train_loss, "validation_loss": validation_loss,
                                          "nodes": _node_rows(found["trees"]) if fits[number].patience else []}], schema=result).to_batches()

    validated = [i for i, fit in enumerate(fits) if fit.patience]
    of = F.when(F.col("fold") == VALIDATION, F.array(*map(F.lit, validated)).cast("array<int>")).otherwise(F.array(*map(F.lit, range(len(fits)))))
    copies = rows.withColumn("fit", F.explode(of)).repartitionById(len(fits), F.col("fit"))
    return sorted((row.asDict(recursive=True) for row in copies.mapInArrow(train, RESULT).collect()), key=lambda row: row["fit"])


# ---------------------------------------------------------------- saved models

def save_trees(spark: SparkSession, nodes: list[dict], edges: list[list[float]], path: str, loss: str = "logistic") -> str:
    """Write trees as an MLlib gradient-boosted model, which any Spark language can load and apply."""
    regression = "org.apache.spark.ml.regression"
    kind = f"{regression}.GBTRegressionModel" if loss == "squared" else "org.apache.spark.ml.classification.GBTClassificationModel"
    # The chance of an MLlib classifier is that of twice its margin.
    scale = 1.0 if loss == "squared" else 0.5
    trees: dict[int, list[dict]] = {}
    for row in sorted(nodes, key=lambda row: (row["tree"], row["node"])):
        trees.setdefault(row["tree"], []).append(row)
    rows = []
    for tree, members in trees.items():
        place = {row["node"]: i for i, row in enumerate(members)}
        for row in members:
            inner, n, value = row["feature"] >= 0, row["count"], row["value"] * scale
            split = (row["feature"], [edges[row["feature"]][row["bin"]]], -1) if inner else (-1, [], -1)
            rows.append((tree, (place[row["node"]], value, 0.0, [n, n * value, n * value * value], int(n), row["gain"] / max(n, 1.0) if inner else -1.0,
                                place[2 * row["node"] + 1] if inner else -1, place[2 * row["node"] + 2] if inner else -1, split)))
    about = lambda name, uid: {"class": name, "timestamp": 0, "sparkVersion": spark.version, "uid": uid, "paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
    ensemble = json.dumps(about(kind, "boosted_trees") | {"numFeatures": len(edges), "numTrees": len(trees)})
    of_tree = [(tree, json.dumps(about(f"{regression}.DecisionTreeRegressionModel", f"tree_{tree}")), 1.0) for tree in trees]
    spark.createDataFrame([(ensemble,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame(of_tree, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(rows, "treeID int, nodeData struct<id:int,prediction:double,impurity:double,impurityStats:array<double>,rawCount:long,gain:double,"
                                "leftChild:int,rightChild:int,split:struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>>"
                          ).write.parquet(f"{path}/data")
    return path
