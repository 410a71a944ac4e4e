"""Carbon accounting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import carbon as CB
from fleetspark.plans._io import raw


def carbon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return CB.carbon_metrics(raw(spark, data_dir, "carbon"))


def carbon_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return CB.carbon_waterfall(CB.carbon_metrics(raw(spark, data_dir, "carbon")))


def vehicle_carbon_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    return CB.vehicle_carbon_scenario(raw(spark, data_dir, "carbon_requests"), raw(spark, data_dir, "carbon"))


def monthly_trip_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return CB.monthly_trip_emissions(raw(spark, data_dir, "fleet_routes"), raw(spark, data_dir, "carbon"))
