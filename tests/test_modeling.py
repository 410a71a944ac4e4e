"""Splits, samples, leakage screen and a small end-to-end model fit. The rows are made up for
the tests, dirty values included on purpose."""

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import modeling as M


def test_group_split_sizes(spark):
    df = spark.range(34).select(F.col("id").alias("Battery_ID")).crossJoin(spark.range(3).select(F.col("id").alias("c")))
    out = M.group_split(df, "Battery_ID").groupBy("split").count().collect()
    assert {r.split: r["count"] for r in out} == {"train": 23, "validation": 5, "test": 6}
    again = {r.Battery_ID: r.split for r in M.group_split(df.repartition(7), "Battery_ID").collect()}
    first = {r.Battery_ID: r.split for r in M.group_split(df, "Battery_ID").collect()}
    assert again == first


def test_stratified_split_shares(spark):
    rows = [(i, "Van" if i % 5 else "Heavy Truck", float(i)) for i in range(1000)] + [(2000, None, 1.0)]
    df = spark.createDataFrame(rows, "Vehicle_ID long, Vehicle_Type string, x double")
    out = M.stratified_split(df, "Vehicle_Type")
    counts = {(r.Vehicle_Type, r.split): r["count"] for r in out.groupBy("Vehicle_Type", "split").count().collect()}
    for vtype, m in (("Van", 800), ("Heavy Truck", 200)):
        test = counts[(vtype, "test")]
        val = counts[(vtype, "validation")]
        assert abs(test - 0.15 * m) <= 1 and abs(val - 0.15 / 0.85 * (m - test)) <= 1
        assert counts[(vtype, "train")] == m - test - val
    assert out.count() == 1001


def test_capped_sample(spark):
    df = spark.range(100).select(F.col("id").alias("k"))
    assert M.capped_sample(df, cap=30).count() == 30
    assert M.capped_sample(df, cap=500).count() == 100
    assert sorted(r.k for r in M.capped_sample(df, cap=30).collect()) == sorted(
        r.k for r in M.capped_sample(df.repartition(5), cap=30).collect())


def test_leakage_screen_verdicts(spark):
    rows = [(float(i), 2.0 * i + (0.5 if i % 2 else -0.5), float(i % 7), 1.0, float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "State_of_Health double, a double, b double, c double, Is_End_of_Life double")
    task = M.ModelTask(target="State_of_Health", dataset="battery", id_column="id",
                       numeric=("a", "b", "c", "Is_End_of_Life", "State_of_Health", "missing"),
                       deny=("State_of_Health", "Is_End_of_Life"))
    out = {r.feature: r for r in M.leakage_screen(df, task).collect()}
    assert set(out) == {"a", "b", "c", "Is_End_of_Life", "State_of_Health"}
    assert out["a"].verdict == "excluded" and out["a"].reason == "correlation"
    assert out["b"].verdict == "safe" and out["c"].abs_r == 0.0
    assert out["Is_End_of_Life"].reason == "deny_list" and out["State_of_Health"].verdict == "excluded"
    assert out["c"].position == 3


@pytest.mark.parametrize("alg", ["linear", "forest"])
def test_pipeline_recovers_linear_target(spark, alg):
    rows = [(float(i % 13), float(i % 7), "x" if i % 2 else None, 3.0 * (i % 13) - 2.0 * (i % 7) + 1.0)
            for i in range(200)]
    df = spark.createDataFrame(rows, "f1 double, f2 double, cat string, y double")
    task = M.ModelTask(target="y", dataset="t", id_column="f1", numeric=("f1", "f2"), categorical=("cat",),
                       forest=dict(numTrees=10, maxDepth=6, minInstancesPerNode=1),
                       boosted=dict(maxIter=5, stepSize=0.1, subsamplingRate=1.0, maxDepth=3))
    frame = M.model_frame(df, task, ["cat"])
    pipe, fitted = M.build_pipeline(frame, task, ["f1", "f2"], ["cat"], alg)
    model = pipe.fit(frame)
    pred = model.transform(frame).select("label", "prediction").collect()
    mae = sum(abs(r.label - r.prediction) for r in pred) / len(pred)
    baseline = sum(abs(r.label - sum(p.label for p in pred) / len(pred)) for r in pred) / len(pred)
    assert mae < (1e-6 if alg == "linear" else 0.5 * baseline)
    assert fitted["f1"]["std"] > 0
    names = M.expanded_feature_names(model, ["f1", "f2"], ["cat"])
    assert names == ["f1", "f2", "cat_Unknown", "cat_x"]


def test_capped_sample_equals_full_ordering(spark):
    df = spark.range(20000).select(F.col("id").alias("k"), (F.col("id") % 13).alias("g"))
    order = [M.seeded_order([F.col("k"), F.col("g")]), F.col("k"), F.col("g")]
    want = [r.k for r in df.orderBy(*order).limit(700).collect()]
    got = sorted(r.k for r in M.capped_sample(df, cap=700).collect())
    assert got == sorted(want)
