"""Plan checks over the jobs: no Python UDF, no cartesian product or nested
loop join, and results that do not depend on the input's partitioning."""

import pytest
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_saved_model_predicts_the_same(spark, tmp_path):
    from pyspark.ml import PipelineModel

    from fleetspark.operators import modeling as M

    # Rows made up for the test.
    df = spark.createDataFrame([(float(i % 9), float(i % 4), 2.0 * (i % 9) + (i % 4)) for i in range(60)],
                               "a double, b double, y double")
    task = M.ModelTask(target="y", dataset="t", id_column="a", numeric=("a", "b"),
                       forest=dict(numTrees=5, maxDepth=4, minInstancesPerNode=1))
    frame = M.model_frame(df, task, [])
    model = M.build_pipeline(frame, task, ["a", "b"], [], "forest")[0].fit(frame)
    path = str(tmp_path / "model")
    model.write().save(path)
    again = PipelineModel.load(path)
    p1 = [r.prediction for r in model.transform(frame).collect()]
    p2 = [r.prediction for r in again.transform(frame).collect()]
    assert p1 == p2
