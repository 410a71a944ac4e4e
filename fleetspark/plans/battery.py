"""Battery analytics and fallback-accuracy jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.numeric import nan_to_null, round_half_even
from fleetspark.operators import battery as BT
from fleetspark.operators import evaluation as EV
from fleetspark.operators.heuristics import SERVICE_PRESET, heuristic_readiness, heuristic_rul, heuristic_soh
from fleetspark.plans._io import cleaned, raw

# Histogram bins per target: 40 for the battery targets, 60 for readiness.
HISTOGRAM_BINS = {"State_of_Health": 40, "Remaining_Useful_Life_Cycles": 40, "EV_Readiness_Score": 60}
TARGETS = ("State_of_Health", "Remaining_Useful_Life_Cycles", "EV_Readiness_Score")


def latest_battery_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return BT.latest_battery_cycle(raw(spark, data_dir, "battery"))


def battery_cycle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return BT.battery_cycle_history(cleaned(spark, data_dir, "battery"))


def capacity_fade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return BT.capacity_fade_trend(raw(spark, data_dir, "battery"))


def battery_weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return BT.battery_weather_enrichment(cleaned(spark, data_dir, "battery"), cleaned(spark, data_dir, "weather"))


def battery_heuristic(spark: SparkSession, data_dir: str) -> DataFrame:
    return BT.battery_heuristic(raw(spark, data_dir, "battery"))


def weakest_batteries(spark: SparkSession, data_dir: str) -> DataFrame:
    return BT.weakest_batteries(BT.latest_battery_cycle(raw(spark, data_dir, "battery")))


def heuristic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(target, row_id, cycle, actual, predicted) of the fallback formulas
    (service preset) against the stored values, for the three model targets."""
    b = raw(spark, data_dir, "battery")
    c, t = F.col("Cycle_Number"), nan_to_null(F.col("Temperature_C"))
    cycle = c.cast("bigint").alias("cycle")
    soh = b.select(
        F.lit("State_of_Health").alias("target"), F.col("Battery_ID").alias("row_id"), cycle,
        F.col("State_of_Health").cast("double").alias("actual"),
        round_half_even(heuristic_soh(c, t, SERVICE_PRESET), 4).alias("predicted"))
    rul = b.select(
        F.lit("Remaining_Useful_Life_Cycles").alias("target"), F.col("Battery_ID").alias("row_id"), cycle,
        F.col("Remaining_Useful_Life_Cycles").cast("double").alias("actual"),
        heuristic_rul(c, SERVICE_PRESET).cast("double").alias("predicted"))
    fleet = raw(spark, data_dir, "fleet_readiness")
    ready = fleet.select(
        F.lit("EV_Readiness_Score").alias("target"), F.col("Vehicle_ID").alias("row_id"),
        F.lit(None).cast("bigint").alias("cycle"), F.col("EV_Readiness_Score").cast("double").alias("actual"),
        round_half_even(heuristic_readiness(F.col("Vehicle_Age_Years"), F.col("Fuel_Consumption"),
                                            F.col("Health_Score")), 4).alias("predicted"))
    return soh.unionByName(rul).unionByName(ready)


def heuristic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.regression_metrics(heuristic_pairs(spark, data_dir), ("target",))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.residual_histogram(heuristic_pairs(spark, data_dir), HISTOGRAM_BINS)


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.worst_predictions(heuristic_pairs(spark, data_dir), TARGETS)
