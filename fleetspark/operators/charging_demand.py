"""Demand on charging stations: recorded sessions, and energy that routes would need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.numeric import nan_to_null, to_double
from fleetspark.functions.text import strip_whitespace
from fleetspark.operators.cleaning import dedupe_rows
from fleetspark.operators.geo import nearest_station
from fleetspark.operators.joins import fits_broadcast

#: Energy use of an electric replacement in kWh per km, by a word in the vehicle type; others use the last value.
KWH_PER_KM = {"truck": 0.50, "van": 0.30}
OTHER_KWH_PER_KM = 0.15


def station_utilisation(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Sessions, energy and mean duration of every station, and one row with null id
    for sessions at no known station. Sessions are summed per station id before they
    meet the stations, so a busy station is no larger than a quiet one."""
    energy, hours = nan_to_null(F.col("Energy_Consumed_kWh")), nan_to_null(F.col("Charging_Duration_hrs"))
    used = dedupe_rows(sessions).groupBy(F.col("Charging_Station_ID").alias("station_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(energy).alias("kwh"), F.sum(hours).alias("hours"), F.count(hours).alias("timed"))
    known = stations.select(F.col("Station_ID").alias("station_id")).where("station_id is not null").distinct()
    elsewhere = used.join(known, "station_id", "left_anti").agg(*(F.sum(c).alias(c) for c in ("n", "kwh", "hours", "timed")))
    rows = known.join(used, "station_id", "left").unionByName(elsewhere.withColumn("station_id", F.lit(None).cast("string")))
    return rows.select("station_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("sessions"), F.coalesce("kwh", F.lit(0.0)).alias("energy_kwh"),
                       F.when(F.col("timed") > 0, F.col("hours") / F.col("timed")).alias("mean_duration_hrs"))


def route_energy_need(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Each route row with the energy an electric vehicle would need for it, and the
    hours that the station nearest to its origin city takes to supply that."""
    power = to_double(F.col("Power_kW"), stations.schema["Power_kW"].dataType)
    powers = stations.where(power > 0).groupBy(F.col("Station_ID").alias("Nearest_Station_ID")).agg(F.max(power).alias("station_power_kw"))
    cities = nearest_station(stations).select(F.col("City").alias("__city"), "Nearest_Station_ID", "Nearest_Station_Distance_km")
    cities = cities.join(powers, "Nearest_Station_ID", "left").checkpoint()
    use = F.lit(OTHER_KWH_PER_KM)
    for word, rate in reversed(KWH_PER_KM.items()):
        use = F.when(F.lower("Vehicle_Type").contains(word), rate).otherwise(use)
    energy = F.when(nan_to_null(F.col("Distance_km")) >= 0, F.col("Distance_km") * use)
    joined = routes.join(F.broadcast(cities) if fits_broadcast(cities) else cities, strip_whitespace(F.col("Start_Location")) == F.col("__city"), "left")
    return joined.select("Route_ID", "Vehicle_ID", "Vehicle_Type", "Start_Location", "Distance_km", energy.alias("energy_kwh"), "Nearest_Station_ID",
                         "Nearest_Station_Distance_km", "station_power_kw", (energy / F.col("station_power_kw")).alias("charge_hours"))
