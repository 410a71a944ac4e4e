"""Charging access jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import charging_demand as D
from fleetspark.operators import geo as G
from fleetspark.plans._io import raw
from fleetspark.sources.storage import write_table


def city_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.city_centroids(raw(spark, data_dir, "charging_stations"))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.nearest_station(raw(spark, data_dir, "charging_stations"))


def scored_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.charging_proximity(raw(spark, data_dir, "fleet_routes"), raw(spark, data_dir, "charging_stations"))


def charging_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every route and write the ``scored_routes`` table."""
    return write_table(scored_routes(spark, data_dir), spark, "scored_routes")


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.coverage_summary(scored_routes(spark, data_dir))


def poor_charging_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.poor_charging_routes(scored_routes(spark, data_dir))


def city_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.city_coverage_audit(raw(spark, data_dir, "fleet_routes"), raw(spark, data_dir, "charging_stations"))


def vehicle_charging_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.vehicle_charging_access(raw(spark, data_dir, "fleet_readiness"), scored_routes(spark, data_dir))


def station_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.station_utilisation(raw(spark, data_dir, "charging_sessions"), raw(spark, data_dir, "charging_stations"))


def route_energy_need(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.route_energy_need(raw(spark, data_dir, "fleet_routes"), raw(spark, data_dir, "charging_stations"))
