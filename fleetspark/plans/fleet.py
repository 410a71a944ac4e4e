"""Fleet readiness jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import fleet as FL
from fleetspark.operators.heuristics import heuristic_readiness, readiness_category, rounded
from fleetspark.plans._io import raw
from fleetspark.sources.storage import upsert_table


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.fleet_summary(raw(spark, data_dir, "fleet_readiness"))


def top_ev_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.top_ev_candidates(raw(spark, data_dir, "fleet_readiness"))


def vehicle_transition_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle plan, upserted into the ``transition_plan`` table by vehicle id.
    Returns the vehicles of this input; the table also keeps those of earlier ones."""
    plan = FL.vehicle_transition_plan(raw(spark, data_dir, "fleet_readiness")).checkpoint()
    upsert_table(plan, spark, "vehicle_id", "transition_plan")
    return plan


def readiness_scores(df: DataFrame) -> DataFrame:
    value = heuristic_readiness(F.col("Vehicle_Age_Years"), F.col("Fuel_Consumption"), F.col("Health_Score"))
    return df.select("Vehicle_ID", rounded(value, 4).alias("readiness_heuristic"),
                     readiness_category(value).alias("readiness_category"))


def readiness_heuristic(spark: SparkSession, data_dir: str) -> DataFrame:
    return readiness_scores(raw(spark, data_dir, "fleet_readiness"))
