"""Results belong to the rows they were computed from, and to the names they carry."""

import os

from fleetspark.operators import modeling
from fleetspark.plans import fleet


def test_transition_plan_returns_this_inputs_vehicles(spark, sf_small, tmp_path):
    whole = spark.read.parquet(os.path.join(sf_small, "fleet_readiness.parquet"))
    whole.where("Vehicle_ID % 2 = 0").write.parquet(str(tmp_path / "fleet_readiness.parquet"))
    fleet.vehicle_transition_plan(spark, sf_small)
    half = fleet.vehicle_transition_plan(spark, str(tmp_path))
    assert half.where("vehicle_id % 2 = 1").count() == 0 and half.count() == whole.where("Vehicle_ID % 2 = 0").select("Vehicle_ID").distinct().count()


def test_importance_names_match_the_vector(spark):
    task = next(t for t in vars(modeling).values() if isinstance(t, modeling.ModelTask) and t.clip_target)
    rows = [(float(i), "a" if i % 2 else "b", "xyz"[i % 3], i / 60) for i in range(60)]
    train = modeling.model_frame(spark.createDataFrame(rows, f"n double, c string, d string, {task.target} double"), task, ["c", "d"])
    pipeline, _ = modeling.build_pipeline(train, task, ["n"], ["c", "d"], "linear")
    model = pipeline.fit(train)
    assert modeling.expanded_feature_names(model, ["n"], ["c", "d"]) == ["n", "c_a", "c_b", "d_x", "d_y", "d_z"]
    unseen = modeling.model_frame(spark.createDataFrame([(1.0, "new", "y", 0.5)], f"n double, c string, d string, {task.target} double"), task, ["c", "d"])
    assert list(model.transform(unseen).first().features.toArray()[1:]) == [0, 0, 0, 1, 0]
