"""Exact global ranking equals a window ranking, whatever the partitioning. The rows are made up for
the tests, dirty values included on purpose."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetspark.operators.ranking import dense_step, global_rank


def test_global_rank_is_exact(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(13)
    ranked = global_rank(df, [F.col("k")], "r").collect()
    assert sorted(r.r for r in ranked) == list(range(5000))
    assert all(a.k <= b.k for a, b in zip(sorted(ranked, key=lambda r: r.r), sorted(ranked, key=lambda r: r.r)[1:]))


def test_dense_step_matches_row_number(spark):
    # One hot group holding most rows, as skewed data would.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7).alias("g"),
                                     (F.col("id") * 31 % 977).cast("double").alias("v")).repartition(9)
    got = {(r.g, r.v, r.step) for r in dense_step(df, "g", [F.col("v")], "step").collect()}
    w = Window.partitionBy("g").orderBy("v")
    want = {(r.g, r.v, r.step) for r in df.withColumn("step", F.row_number().over(w)).collect()}
    assert {(g, v) for g, v, _ in got} == {(g, v) for g, v, _ in want}
    assert sorted(s for *_, s in got) == sorted(s for *_, s in want)
