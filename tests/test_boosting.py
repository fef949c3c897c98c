"""Boosted trees against brute force, and the saved model against the trees it was written from."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from stopwise.operators import boosting as B


def made_up(seed, rows=300, features=4, bins=9):
    draw = np.random.default_rng(seed)
    data = draw.integers(0, bins, (rows, features)).astype(np.uint8)
    target = (data[:, 1] + data[:, 2] * (data[:, 0] > 4) + draw.normal(0, 2, rows) > 8).astype(float)
    return draw, data, target


def brute_force(data, gradient, curvature, columns, rows, depth):
    """(feature, last bin of the left side) of each split by the node's place, trying every one on the node's own rows."""
    score = lambda pick: gradient[pick].sum() ** 2 / (curvature[pick].sum() + B.SHRINK)
    found, todo = {}, [(0, rows, 0)]
    while todo:
        node, here, level = todo.pop()
        best = (1e-9, None)
        for feature in np.flatnonzero(columns) if level < depth else []:
            for last in range(data[:, feature].max()):
                left = here[data[here, feature] <= last]
                right = here[data[here, feature] > last]
                if min(curvature[left].sum(), curvature[right].sum()) >= B.LEAST_CURVATURE:
                    gain = score(left) + score(right) - score(here)
                    if gain > best[0] + 1e-9:
                        best = (gain, (feature, last, left, right))
        if best[1]:
            feature, last, left, right = best[1]
            found[node] = (feature, last)
            todo += [(2 * node + 1, left, level + 1), (2 * node + 2, right, level + 1)]
    return found


@pytest.mark.parametrize("seed", range(6))
def test_splits_of_a_tree_equal_brute_force(seed):
    draw, data, target = made_up(seed)
    gradient, curvature = 0.3 - target + draw.normal(0, 0.01, len(target)), draw.uniform(0.1, 0.3, len(target))
    columns = np.array([True, True, seed % 2 == 0, True])
    tree = B.grow_tree(data.astype(np.int64) + np.arange(4) * B.BINS, gradient, curvature, 4, columns)
    inner = np.flatnonzero(tree["feature"] >= 0)
    assert {i: (tree["feature"][i], tree["bin"][i]) for i in inner} == brute_force(data, gradient, curvature, columns, np.arange(len(data)), 4)
    leaves = B.tree_values(tree, data)
    for value in np.unique(leaves):
        own = leaves == value
        assert value == pytest.approx(-gradient[own].sum() / (curvature[own].sum() + B.SHRINK))


def binned_rows(spark, seed, rows=2000):
    _, data, target = made_up(seed, rows)
    fold = np.where(np.arange(rows) % 5 == 4, B.VALIDATION, np.arange(rows) % 3)
    table = spark.createDataFrame([(list(map(float, x)), float(y), 1.0, int(f), i) for i, (x, y, f) in enumerate(zip(data, target, fold))],
                                  "features array<double>, target double, weight double, fold int, place long")
    edges = B.bin_edges(table, data.shape[1])
    return table, B.binned(table, edges), edges


def test_fits_are_apart_and_repeat(spark):
    _, rows, _ = binned_rows(spark, 3)
    fits = [B.Fit(3, 12, 0.2, 0.8, 1.0, held_out=fold, report=(6, 12)) for fold in range(3)] + [B.Fit(3, 60, 0.3, 0.8, 1.0, patience=4)]
    found = B.fit_all(rows, fits, seed=5)
    assert all(len(r["metrics"]) == 2 and min(r["metrics"]) > 0.6 for r in found[:3])
    assert found[1]["metrics"] == B.fit_all(rows.repartition(7), [fits[1]], seed=5)[0]["metrics"]
    losses = found[3]["validation_loss"]
    assert len(losses) - 1 - losses.index(min(losses)) == 4 or len(losses) == 60


@pytest.mark.parametrize("loss,model", [("logistic", GBTClassificationModel), ("squared", GBTRegressionModel)])
def test_saved_trees_give_the_same_values(spark, scratch, loss, model):
    table, rows, edges = binned_rows(spark, 4)
    data = np.stack([np.frombuffer(r.bins, np.uint8) for r in rows.orderBy("place").collect()])
    local = [r for r in rows.orderBy("place").select("target", "weight", "fold").collect()]
    trees = B.boost(data, *(np.array([r[i] for r in local]) for i in range(3)), B.Fit(4, 9, 0.3, 0.8, 0.7, patience=99, loss=loss), 1)["trees"]
    margin = sum(B.tree_values(tree, data) for tree in trees)
    loaded = model.load(B.save_trees(spark, B._node_rows(trees), edges, f"{scratch}/{loss}", loss))
    scored = loaded.transform(table.withColumn("features", array_to_vector("features"))).orderBy("place")
    value = F.col("prediction") if loss == "squared" else vector_to_array("probability")[1]
    assert [r[0] for r in scored.select(value).collect()] == pytest.approx(list(margin if loss == "squared" else 1 / (1 + np.exp(-margin))))
    assert loaded.getNumTrees == len(trees) and loaded.featureImportances.toArray().sum() == pytest.approx(1)
