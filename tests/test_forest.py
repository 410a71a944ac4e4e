"""Forests: splits against a search by brute force, deep trees, and the same quality whether
nodes are finished by one task or split over all of them. Rows are made up."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fleetspark.operators import forest as R


@pytest.fixture(scope="module")
def frame(spark):
    """A curve with a switch, and a third column without meaning."""
    x = np.random.default_rng(5).normal(size=(1500, 3)).round(2)
    rows = [(Vectors.dense(*map(float, r)), float(r[0] ** 2 + (r[1] > 0))) for r in x] + [(Vectors.dense(0.0, 0.0, 0.0), None)]
    return spark.createDataFrame(rows, ["features", "label"]).repartition(3).checkpoint()


def error(model, frame):
    return model.transform(frame).agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]


def slow_tree(bins, y, weight, depth, least):
    """Predictions of a tree that tries every split."""
    best = 1e-9 * (weight * y ** 2).sum(), None
    mean = np.average(y, weights=weight)
    loss = lambda rows: (weight[rows] * (y[rows] - np.average(y[rows], weights=weight[rows])) ** 2).sum()
    for f in range(len(bins)) if depth else ():
        for s in range(bins[f].max()):
            left = bins[f] <= s
            if min(weight[left].sum(), weight[~left].sum()) >= least:
                gain = (weight * (y - mean) ** 2).sum() - loss(left) - loss(~left)
                if gain > best[0] * (1 + 1e-9):
                    best = gain, left
    if best[1] is None:
        return np.full(len(y), mean)
    out = np.zeros(len(y))
    for side in (best[1], ~best[1]):
        out[side] = slow_tree(bins[:, side], y[side], weight[side], depth - 1, least)
    return out


@pytest.mark.parametrize("depth, least", [(0, 1), (2, 1), (6, 4), (12, 2)])
def test_tree_equals_brute_force(depth, least):
    rng = np.random.default_rng(depth)
    bins, y, weight = rng.integers(0, 9, (4, 150)).astype(np.uint8), rng.normal(size=150), rng.integers(1, 4, 150).astype(float)
    tree = R.grow(bins, y, weight, depth, least)
    assert R._values(tree, bins.T) == pytest.approx(slow_tree(bins, y, weight, depth, least))


def test_indicators_are_split_like_other_features():
    rng = np.random.default_rng(8)
    bins, y, weight = (rng.random((5, 150)) < 0.3).astype(np.uint8), rng.normal(size=150), rng.integers(1, 4, 150).astype(float)
    bins[0] = rng.integers(0, 9, 150)
    assert R._values(R.grow(bins, y, weight, 6, 4), bins.T) == pytest.approx(slow_tree(bins, y, weight, 6, 4))


def test_indicators_of_one_category_are_split_like_other_features():
    rng = np.random.default_rng(9)
    category, y, weight = rng.integers(0, 6, 150), rng.normal(size=150), rng.integers(1, 4, 150).astype(float)
    bins = np.stack([*(category == k for k in range(6)), rng.integers(0, 9, 150)]).astype(np.uint8)
    assert R._values(R.grow(bins, y, weight, 5, 4), bins.T) == pytest.approx(slow_tree(bins, y, weight, 5, 4))


def test_nodes_split_in_parts_and_idle_rows_left_out_give_the_same_tree(monkeypatch):
    rng = np.random.default_rng(11)
    bins, y, weight = rng.integers(0, 40, (4, 3000)).astype(np.uint8), rng.normal(size=3000), rng.integers(1, 4, 3000).astype(float)
    whole = R._values(R.grow(bins, y, weight, 10, 5), bins.T)
    monkeypatch.setattr(R, "CELLS", 256)
    monkeypatch.setattr(R, "IDLE_ROWS", 0)
    assert R._values(R.grow(bins, y, weight, 10, 5), bins.T) == pytest.approx(whole)


def test_a_table_is_shuffled_once_for_each_task_not_for_each_tree(frame, monkeypatch):
    monkeypatch.setattr(R, "_rows_by_node", None)
    wide = frame.where("label is not null").crossJoin(frame.sparkSession.range(80))
    model = R.fit_forest(wide, R.Settings(numTrees=5, maxDepth=8))
    assert len(model.trees) == 5 and error(model, frame) < 0.1


def test_large_nodes_are_split_over_all_tasks(frame, monkeypatch):
    settings = R.Settings(numTrees=10, maxDepth=9, minInstancesPerNode=2)
    alone = R.fit_forest(frame, settings)
    monkeypatch.setattr(R, "LOCAL_ROWS", 200)
    spread = R.fit_forest(frame, settings)
    one, other = ([r.prediction for r in m.transform(frame).select("prediction").collect()] for m in (alone, spread))
    # Splits that are equally good may be told apart by rounding.
    assert np.isclose(one, other).mean() > 0.9 and np.abs(np.subtract(one, other)).mean() < 1e-3
    assert error(spread, frame) == pytest.approx(error(alone, frame), rel=0.05)


def test_saved_forest_predicts_the_same(frame, tmp_path):
    model = R.ForestRegressor(numTrees=5, maxDepth=8).fit(frame)
    PipelineModel([model]).write().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model")).stages[0]
    assert error(loaded, frame) == error(model, frame) < 0.1
    assert loaded.featureImportances.toArray().argmin() == 2 and sum(loaded.featureImportances) == pytest.approx(1)
    assert loaded.numFeatures == 3


def test_no_rows_predict_zero_and_equal_labels_their_value(frame):
    settings = R.Settings(numTrees=2)
    empty, constant = R.fit_forest(frame.limit(0), settings), R.fit_forest(frame.withColumn("label", F.lit(7.0)), settings)
    assert {r.prediction for r in empty.transform(frame).collect()} == {0.0}
    assert {r.prediction for r in constant.transform(frame).collect()} == {7.0}
