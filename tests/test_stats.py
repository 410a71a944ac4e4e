"""The three quantile methods: distributed equals exact, approximate stays
within its rank error. Values are made up for the test, ties and gaps included."""

import random

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import stats as S

PROBS = [0.0, 0.25, 1 / 3, 0.5, 2 / 3, 0.75, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, float("nan"), round(rnd.gauss(10, 4), 2), 5.0]), float(rnd.randrange(7)),
             None) for _ in range(3000)]
    return spark.createDataFrame(rows, "a double, b double, c double").repartition(7)


def test_distributed_equals_exact(spark, values):
    exact = S.quantiles(values, ["a", "b", "c"], PROBS, S.EXACT).first()
    dist = S.quantiles(values, ["a", "b", "c"], PROBS, S.DISTRIBUTED).first()
    for c in ("a", "b"):
        assert [round(x, 9) for x in exact[c]] == [round(x, 9) for x in dist[c]], c
    assert exact["c"] is None and dist["c"] is None


def test_session_setting_selects_method(spark, values):
    spark.conf.set(S.METHOD_SETTING, S.DISTRIBUTED)
    try:
        assert S.resolve_method(values, None) == S.DISTRIBUTED
        got = S.quantiles(values, ["b"], [0.5]).first()["b"]
    finally:
        spark.conf.unset(S.METHOD_SETTING)
    assert got == S.quantiles(values, ["b"], [0.5], S.EXACT).first()["b"]


def test_setting_never_approximates(spark, values):
    spark.conf.set(S.METHOD_SETTING, S.APPROX)
    try:
        with pytest.raises(ValueError):
            S.quantiles(values, ["b"], [0.5])
    finally:
        spark.conf.unset(S.METHOD_SETTING)


def test_groups_are_ranked_apart(spark):
    rows = [("one", 4.0), ("two", 1.0), ("two", 2.0), ("two", 2.0), ("two", 9.0), ("none", None), ("none", float("nan"))]
    df = spark.createDataFrame(rows, "kind string, x double")
    for method in (S.EXACT, S.DISTRIBUTED):
        found = {r.kind: r.quantiles for r in S.grouped_quantiles(df, "kind", "x", [0.5, 0.9], method).collect()}
        assert found["one"] == [4.0, 4.0] and found.get("none") is None
        assert found["two"] == pytest.approx([2.0, 6.9])


def test_approx_within_rank_error(spark, values):
    got = S.quantiles(values, ["a"], [0.5], S.APPROX).first()["a"][0]
    clean = values.where(~F.isnan("a") & F.col("a").isNotNull())
    n = clean.count()
    below = clean.where(F.col("a") < got).count()
    assert abs(below - 0.5 * n) <= 0.01 * n + clean.where(F.col("a") == got).count()
