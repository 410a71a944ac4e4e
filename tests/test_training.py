"""Training end to end with small tree settings: saved models, splits and the runs
table; stopped runs go on where they ended, and results follow the input files."""

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import boosting
from fleetspark.operators import modeling as M
from fleetspark.plans import modeling as PM

SMALL = dict(forest=dict(numTrees=3, maxDepth=3, minInstancesPerNode=2),
             boosted=dict(maxIter=2, stepSize=0.1, subsamplingRate=0.8, maxDepth=2))
TASK = dataclasses.replace(M.SOH_TASK, **SMALL)


@pytest.fixture
def battery_dir(spark, sf_mid, tmp_path):
    """A folder of its own for each test, with the battery table."""
    spark.read.parquet(os.path.join(sf_mid, "battery.parquet")).coalesce(1).write.parquet(str(tmp_path / "battery.parquet"))
    return str(tmp_path)


def fitted_algorithms(monkeypatch):
    calls, fit = [], M.fit_candidates

    def record(train, task, numeric, categorical, algorithms, **options):
        calls.append(list(algorithms))
        return fit(train, task, numeric, categorical, algorithms, **options)

    monkeypatch.setattr(M, "fit_candidates", record)
    return calls


def test_saved_model_and_split_give_the_metrics(spark, battery_dir):
    rows = PM.train_task(spark, battery_dir, TASK).collect()
    assert {(r.algorithm, r.split) for r in rows} == {(a, s) for a in M.ALGORITHMS for s in ("validation", "test")}
    assert sum(r.selected for r in rows) == 2  # one algorithm, both splits
    model, run = PM.latest_winner(spark, TASK.target, PM.source_id(spark, battery_dir, TASK))
    split = spark.read.parquet(run["split_path"])
    error = model.transform(split.where("split = 'test'")).select(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    assert abs(round(error, 5) - run["mae"]) < 1e-5
    ids = {s: {r.Battery_ID for r in split.where(F.col("split") == s).select("Battery_ID").collect()} for s in ("train", "validation", "test")}
    assert not (ids["train"] & ids["test"]) and not (ids["train"] & ids["validation"])


def test_stopped_training_goes_on_with_missing_candidates(spark, battery_dir, monkeypatch):
    calls, build = fitted_algorithms(monkeypatch), M.build_estimator

    def stop_at_boosting(algorithm, task):
        if algorithm == "boosted":
            raise KeyboardInterrupt
        return build(algorithm, task)

    with monkeypatch.context() as stopped:
        stopped.setattr(M, "build_estimator", stop_at_boosting)
        with pytest.raises(KeyboardInterrupt):
            PM.train_task(spark, battery_dir, TASK)
    assert PM.train_task(spark, battery_dir, TASK).count() == 6
    PM.train_task(spark, battery_dir, TASK)  # the run before is finished, so this one is new
    assert calls == [list(M.ALGORITHMS), ["boosted"], list(M.ALGORITHMS)]


def test_results_follow_the_input_files(spark, battery_dir, monkeypatch):
    before = PM.residuals(spark, battery_dir, [TASK])
    ids = {r.row_id for r in before.select("row_id").distinct().collect()}
    calls = fitted_algorithms(monkeypatch)
    assert PM.residuals(spark, battery_dir, [TASK]).count() == before.count() and calls == []
    spark.read.parquet(f"{battery_dir}/battery.parquet").withColumn("Battery_ID", F.col("Battery_ID") + 1_000_000).checkpoint().write.mode("append").parquet(f"{battery_dir}/battery.parquet")
    after = {r.row_id for r in PM.residuals(spark, battery_dir, [TASK]).select("row_id").distinct().collect()}
    assert len(calls) == 1 and max(after) > 1_000_000 > max(ids)


def test_stopped_cross_validation_goes_on_with_missing_fits(spark, battery_dir, monkeypatch):
    fits, build = [], M.build_estimator
    grown, grow = [], boosting.fit_together
    monkeypatch.setattr(boosting, "fit_together", lambda frames, settings: grown.append(len(frames)) or grow(frames, settings))

    def stop_at_forests(algorithm, task):
        if algorithm == "forest":
            raise KeyboardInterrupt
        return build(algorithm, task)

    with monkeypatch.context() as stopped:
        stopped.setattr(M, "build_estimator", stop_at_forests)
        with pytest.raises(KeyboardInterrupt):
            PM.cross_validate(spark, battery_dir, [TASK])
    monkeypatch.setattr(M, "build_estimator", lambda algorithm, task: fits.append(algorithm) or build(algorithm, task))
    rows = PM.cross_validate(spark, battery_dir, [TASK]).collect()
    assert {r.algorithm for r in rows} == set(M.ALGORITHMS) and all(r.cv_mae_mean >= 0 for r in rows)
    assert "boosted" not in fits and fits.count("forest") == 5
    assert grown == [5]  # all folds together, and only before the stop
