"""Boosted trees grown together: splits against a search by brute force, and the same
models however many are grown at once and however the rows are spread. Rows are made up."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fleetspark.operators import boosting as B

SETTINGS = B.Settings(maxIter=20, maxDepth=3, stepSize=0.2)


@pytest.fixture(scope="module")
def frames(spark):
    """Two tables of different width: a curve with a switch, and a step."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 3)).round(2)
    wide = [(Vectors.dense(*map(float, r)), float(r[0] ** 2 + (r[1] > 0))) for r in x]
    narrow = [(Vectors.dense(float(i % 10)), 5.0 if i % 10 > 6 else -1.0) for i in range(200)] + [(Vectors.dense(3.0), None)]
    return [spark.createDataFrame(rows, ["features", "label"]).checkpoint() for rows in (wide, narrow)]


def predict(model, frame):
    return np.array([r.prediction for r in model.transform(frame).select("prediction").collect()])


def test_best_split_equals_brute_force():
    rng = np.random.default_rng(3)
    bins, residual = rng.integers(0, 6, (80, 4)), rng.normal(size=80)
    sums = np.zeros((2, 1, 4, B.MAX_BINS))
    for row, r in zip(bins, residual):
        for f, b in enumerate(row):
            sums[:, 0, f, b] += r, 1
    found = B.best_splits(sums)

    def squared_error(f, s):
        sides = residual[bins[:, f] <= s], residual[bins[:, f] > s]
        return sum(((side - side.mean()) ** 2).sum() for side in sides)

    errors = {(f, s): squared_error(f, s) for f in range(4) for s in range(5)}
    best = min(errors, key=errors.get)
    assert (found["feature"][0], found["split"][0]) == best
    assert found["gain"][0] == pytest.approx(((residual - residual.mean()) ** 2).sum() - errors[best])
    assert found["left"][0] == pytest.approx(residual[bins[:, best[0]] <= best[1]].mean())


def test_sums_of_indicators_and_of_rows_taken():
    rng = np.random.default_rng(4)
    bins = np.asfortranarray(np.stack([rng.integers(0, 6, 300), rng.random(300) < 0.1, rng.random(300) < 0.9], axis=1).astype(np.uint8))
    node, residual = rng.integers(0, 4, 300), rng.normal(size=300)
    expected = np.zeros((2, 4, 3, B.MAX_BINS))
    for row, k, r in zip(bins, node, residual):
        for f, b in enumerate(row):
            expected[:, k, f, b] += r, 1
    assert B.sum_bins(bins, node, residual, 4) == pytest.approx(expected)
    some = np.arange(0, 300, 2)
    taken = B.take_rows(bins, some)
    assert (taken == bins[some]).all() and taken[:, 0].flags.c_contiguous
    sample = B._Sample(bins, residual)
    sample.descend(np.array([0]), np.array([2]))
    assert sample.sums == pytest.approx(B.sum_bins(bins, (bins[:, 0] > 2).astype(int), residual, 2))


def test_sums_of_paired_features():
    rng = np.random.default_rng(7)
    bins = np.asfortranarray(rng.integers(0, B.MAX_BINS, (9000, 3)).astype(np.uint8))
    node, residual = rng.integers(0, 2, 9000), rng.normal(size=9000)
    assert B.sum_pairs(B.pair_up(bins), node, residual, 2, 3) == pytest.approx(B.sum_bins(bins, node, residual, 2))


def test_trees_grown_in_one_task_step_towards_what_is_left():
    """Each tree is fitted to the labels less what all trees before it predict, for drawn rows and others."""
    rng = np.random.default_rng(10)
    bins = np.asfortranarray(rng.integers(0, 5, (6000, 3)).astype(np.uint8))
    labels = np.where(bins[:, 0] > 2, 4.0, bins[:, 1])
    settings = B.Settings(maxIter=8, maxDepth=4, stepSize=0.5, subsamplingRate=0.7)
    predicted = np.zeros(len(labels))
    for number, tree in enumerate(B._grow_alone([(0, bins, labels, np.zeros(len(labels)))], {0: settings})):
        drawn = B._drawn(settings, number, 0, 0, len(labels))
        assert tree.value[0] == pytest.approx((labels - predicted)[drawn].mean())
        predicted += settings.stepSize * tree.value[B.find_leaves(tree.feature, tree.split, bins, settings.maxDepth)]
    assert np.abs(labels - predicted).max() < 0.1


def test_indicators_of_one_category_share_a_column():
    rng = np.random.default_rng(6)
    category, other = rng.integers(0, 5, 400), rng.integers(0, 3, 400)
    bins = np.stack([rng.integers(0, 9, 400), *(category == k for k in range(5)), *(other == k for k in range(3))]).astype(np.uint8)
    columns, residual = B.Columns.share(bins), rng.normal(size=400)
    assert [m.tolist() for m in columns.members] == [[0], [1, 2, 3, 4, 5], [6, 7, 8]]
    node, shared = rng.integers(0, 2, 400), columns.fill(bins).T
    assert columns.by_feature(B.sum_bins(shared, node, residual, 2)) == pytest.approx(B.sum_bins(bins.T, node, residual, 2))
    sample = B._Sample(shared, residual, columns)
    sample.descend(np.array([4]), np.array([0]))
    assert (sample.node == bins[4]).all()
    sample.descend(np.array([0, 7]), np.array([3, 0]))
    assert (sample.node == np.where(bins[4], 2 + bins[7], bins[0] > 3)).all()


def test_a_table_wide_with_indicators_is_grown_in_one_task(spark, monkeypatch):
    rows = [(Vectors.dense(*(float(i % 40 == k) for k in range(40))), float(i % 40 > 20)) for i in range(400)]
    monkeypatch.setattr(B, "LOCAL_VALUES", 400 * 8)
    monkeypatch.setattr(B, "_grow_in_jobs", None)
    frame = spark.createDataFrame(rows, ["features", "label"])
    model = B.fit_together([frame], [B.Settings(maxIter=1, maxDepth=1, stepSize=1.0)])[0]
    assert model.numFeatures == 40


def test_models_grown_together_equal_those_grown_alone(frames):
    together = B.fit_together(frames, [SETTINGS, B.Settings(maxIter=5, maxDepth=1, stepSize=1.0)])
    alone = B.fit_together(frames[:1], [SETTINGS])[0]
    assert predict(together[0], frames[0]) == pytest.approx(predict(alone, frames[0]))
    labels = [r.label for r in frames[1].where("label is not null").collect()]
    assert predict(together[1], frames[1].where("label is not null")) == pytest.approx(labels)


def test_rows_spread_over_tasks_give_the_same_model(frames, monkeypatch):
    one = predict(B.fit_together(frames, [SETTINGS] * 2)[0], frames[0])
    monkeypatch.setattr(B, "LOCAL_VALUES", 0)
    monkeypatch.setattr(B, "ROWS_PER_PARTITION", 250)
    spread = [f.repartition(3).checkpoint() for f in frames]
    assert predict(B.fit_together(spread, [SETTINGS] * 2)[0], frames[0]) == pytest.approx(one)


def test_saved_model_predicts_the_same(frames, tmp_path):
    model = B.BoostedTreesRegressor(maxIter=20, maxDepth=3, stepSize=0.2, subsamplingRate=0.8).fit(frames[0])
    PipelineModel([model]).write().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model")).stages[0]
    assert (predict(loaded, frames[0]) == predict(model, frames[0])).all()
    error = loaded.transform(frames[0]).agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    assert error < 0.2
    assert loaded.featureImportances.toArray().argmin() == 2 and sum(loaded.featureImportances) == pytest.approx(1)


def test_no_rows_predict_zero_and_equal_labels_their_value(frames):
    same = frames[0].withColumn("label", F.lit(7.0))
    empty, constant = B.fit_together([frames[0].limit(0), same], [SETTINGS] * 2)
    assert (predict(empty, frames[0]) == 0).all()
    assert predict(constant, same) == pytest.approx(7.0)
