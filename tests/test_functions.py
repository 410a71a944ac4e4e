"""Column expressions on small hand-built rows. The rows are made up for
the tests, dirty values included on purpose."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetspark.functions import (
    clip,
    haversine_km,
    parse_timestamp_text,
    proximity_decay,
    right_closed_band,
    round_half_even,
    title_case,
    to_double,
)


def one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("raw,want", [
    ("off-road  vEHICLE", "Off-Road  Vehicle"),
    ("o'neil 4x4", "O'Neil 4X4"),
    ("\tdc fast charger ", "Dc Fast Charger"),
    ("END OF LIFE", "End Of Life"),
    ("élan vital", "Élan Vital"),
    ("", ""),
    (None, None),
])
def test_title_case(spark, raw, want):
    assert one(spark, title_case(F.col("v")), "v string", raw) == want


@pytest.mark.parametrize("raw,want", [
    ("12.5", 12.5), (" 7 ", 7.0), ("1e3", 1000.0), ("-.5", -0.5),
    ("150kW", None), ("1,200", None), ("$12.50", None), ("n/a", None), ("1d", None), ("", None), (None, None),
    ("NaN", None),
])
def test_text_to_double(spark, raw, want):
    assert one(spark, to_double(F.col("v"), StringType()), "v string", raw) == want


def test_nan_becomes_null(spark):
    from pyspark.sql.types import DoubleType

    assert one(spark, to_double(F.col("v"), DoubleType()), "v double", float("nan")) is None


@pytest.mark.parametrize("x,digits,want", [(2.675, 2, 2.68), (0.125, 2, 0.12), (0.135, 2, 0.14),
                                           (2.5, 0, 2.0), (3.5, 0, 4.0), (-0.00001, 2, 0.0)])
def test_round_half_even(spark, x, digits, want):
    got = one(spark, round_half_even(F.col("v"), digits), "v double", x)
    assert got == want and math.copysign(1, got) == math.copysign(1, want)


def test_clip_keeps_null(spark):
    rows = spark.createDataFrame([(-1.0,), (0.5,), (2.0,), (None,)], "v double").select(
        clip(F.col("v"), 0, 1).alias("c")).collect()
    assert [r.c for r in rows] == [0.0, 0.5, 1.0, None]


@pytest.mark.parametrize("text,want", [
    ("2024-01-05", "2024-01-05 00:00:00"), ("2024-01-05 10:30", "2024-01-05 10:30:00"),
    ("2024-01-05T10:30:07", "2024-01-05 10:30:07"), ("2023-02-30", None), ("31/31/2024", None),
    ("0000-00-00", None), ("TBD", None), ("", None), (None, None),
])
def test_parse_timestamp(spark, text, want):
    got = one(spark, parse_timestamp_text(F.col("v")), "v string", text)
    assert (str(got) if got is not None else None) == want


def test_right_closed_bands_edges(spark):
    edges, labels = (-1, 3, 8, 14, 200), ("a", "b", "c", "d")
    vals = [-1.0, -0.5, 3.0, 3.0001, 8.0, 14.0, 200.0, 200.1, None]
    rows = spark.createDataFrame([(v,) for v in vals], "v double").select(
        right_closed_band(F.col("v"), edges, labels).alias("b")).collect()
    assert [r.b for r in rows] == ["Unknown", "a", "a", "b", "b", "c", "d", "Unknown", "Unknown"]


def test_haversine_london_paris(spark):
    d = spark.range(1).select(haversine_km(F.lit(51.5074), F.lit(-0.1278), F.lit(48.8566), F.lit(2.3522))).first()[0]
    assert abs(d - 343.5561) < 1e-3


def test_proximity_decay(spark):
    vals = [0.0, 20.0, float("nan"), -1.0, float("inf"), None]
    rows = spark.createDataFrame([(v,) for v in vals], "v double").select(
        proximity_decay(F.col("v"), 20.0).alias("p")).collect()
    got = [r.p for r in rows]
    assert got[0] == 1.0 and abs(got[1] - math.exp(-1)) < 1e-12 and got[2:] == [0.0, 0.0, 0.0, 0.0]
    with pytest.raises(ValueError):
        proximity_decay(F.col("v"), 0.0)
