"""Charging access of routes: station-city centroids, the nearest station to
each centroid, and the Charging Proximity Index (CPI) of every route.

The nearest-station search is exact without comparing every centroid with
every station. The nearest station of a centroid's own city bounds its
nearest distance u; since a great-circle distance is at least R * |dphi|, a
closer station lies within u / R radians of latitude. Stations are keyed by
latitude band, each centroid is exploded over the bands it can reach, and
the distances are computed on that equi-join only.
"""

from __future__ import annotations



from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.bands import left_closed_category
from fleetspark.functions.geo import EARTH_RADIUS_KM, haversine_km, proximity_decay
from fleetspark.functions.numeric import nan_to_null, round_half_even
from fleetspark.functions.text import strip_whitespace
from fleetspark.operators.joins import fits_broadcast

SCORED = "haversine_centroid_approx"
UNSCORED = "no_coverage"
NO_COVERAGE = "No Coverage (city not in station dataset)"
# CPI coverage bands, from the highest threshold down, and the label below them.
COVERAGE_BANDS = ((0.8, "Excellent (>=0.8)"), (0.6, "Good (0.6-0.8)"), (0.4, "Moderate (0.4-0.6)"),
                  (0.2, "Sparse (0.2-0.4)"))
BELOW_COVERAGE = "Poor (<0.2)"
BAND_DEGREES = 0.25


def kept_stations(stations: DataFrame, city="City", lat="Latitude", lon="Longitude", sid="Station_ID") -> DataFrame:
    """Stations with a city and in-range coordinates (null and NaN excluded)."""
    la, lo = nan_to_null(F.col(lat).cast("double")), nan_to_null(F.col(lon).cast("double"))
    ok = F.col(city).isNotNull() & la.between(-90, 90) & lo.between(-180, 180)
    return stations.where(ok).select(F.col(sid).alias("Station_ID"), F.col(city).alias("City"),
                                     la.alias("s_lat"), lo.alias("s_lon"))


def city_centroids(stations: DataFrame) -> DataFrame:
    """Mean position and station count of every city with a kept station."""
    return kept_stations(stations).groupBy("City").agg(
        F.count(F.lit(1)).alias("station_count"), F.avg("s_lat").alias("Centroid_Lat"),
        F.avg("s_lon").alias("Centroid_Lon"))


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def nearest_station(stations: DataFrame, band_degrees: float = BAND_DEGREES) -> DataFrame:
    """Per station city: centroid, distance to the nearest kept station of any
    city, its id (ties: smallest id) and whether it lies in the same city."""
    kept = kept_stations(stations)
    cents = city_centroids(stations).select("City", "Centroid_Lat", "Centroid_Lon")
    dist = haversine_km(F.col("Centroid_Lat"), F.col("Centroid_Lon"), F.col("s_lat"), F.col("s_lon"))
    # Upper bound: the nearest station of the centroid's own city.
    bound = cents.join(kept, "City").groupBy("City", "Centroid_Lat", "Centroid_Lon").agg(
        F.min(dist).alias("__u"))
    reach = F.degrees(F.col("__u") / F.lit(EARTH_RADIUS_KM)) * F.lit(1 + 1e-9) + F.lit(1e-9)
    w = F.lit(float(band_degrees))
    probes = bound.select(
        "City", "Centroid_Lat", "Centroid_Lon",
        F.explode(F.sequence(F.floor((F.col("Centroid_Lat") - reach) / w).cast("bigint"),
                             F.floor((F.col("Centroid_Lat") + reach) / w).cast("bigint"))).alias("__band"))
    banded = kept.select(F.col("City").alias("s_city"), "Station_ID", "s_lat", "s_lon",
                         F.floor(F.col("s_lat") / w).cast("bigint").alias("__band"))
    pairs = probes.join(_maybe_broadcast(banded), "__band")
    best = pairs.groupBy("City", "Centroid_Lat", "Centroid_Lon").agg(
        F.min(F.struct(dist.alias("d"), F.col("Station_ID").alias("sid"), F.col("s_city").alias("scity")))
        .alias("b"))
    return best.select(
        "City", "Centroid_Lat", "Centroid_Lon",
        F.col("b.d").alias("Nearest_Station_Distance_km"), F.col("b.sid").alias("Nearest_Station_ID"),
        (F.col("b.scity") == F.col("City")).alias("nearest_in_same_city"))


def coverage_category(cpi, method) -> F.Column:
    thresholds = [t for t, _ in COVERAGE_BANDS]
    labels = [lab for _, lab in COVERAGE_BANDS]
    scored = left_closed_category(cpi, thresholds, labels, BELOW_COVERAGE)
    return F.when(method == F.lit(UNSCORED), F.lit(NO_COVERAGE)).otherwise(scored)


def charging_proximity(routes: DataFrame, stations: DataFrame, location: str = "Start_Location",
                       half_life_km: float = 20.0) -> DataFrame:
    """Every route row once with its origin's centroid, nearest-station
    distance, CPI = exp(-d / half_life) and coverage band. The per-city table
    (one row per station city) is broadcast after a size check, so routes are
    never shuffled and a depot city with many routes causes no skew."""
    if location not in routes.columns:
        raise ValueError(f"routes have no column {location!r}")
    # One row per station city, computed once: checkpointing it keeps a stream
    # from re-running the search in every micro-batch and makes the size check cheap.
    per_city = nearest_station(stations).select(
        F.col("City").alias("__city"), "Centroid_Lat", "Centroid_Lon", "Nearest_Station_Distance_km"
    ).checkpoint(eager=True)
    keyed = routes.withColumn("__origin", F.coalesce(strip_whitespace(F.col(location)), F.lit("")))
    joined = keyed.join(_maybe_broadcast(per_city), keyed["__origin"] == per_city["__city"], "left")
    matched = F.col("__city").isNotNull()
    method = F.when(matched, F.lit(SCORED)).otherwise(F.lit(UNSCORED))
    cpi = F.when(matched, proximity_decay(F.col("Nearest_Station_Distance_km"), half_life_km)).otherwise(F.lit(0.0))
    return joined.select(
        *routes.columns, "Centroid_Lat", "Centroid_Lon", method.alias("CPI_Method"),
        "Nearest_Station_Distance_km", cpi.alias("Charging_Proximity_Index"),
        coverage_category(cpi, method).alias("CPI_Coverage_Category"))


def coverage_summary(cpi: DataFrame) -> DataFrame:
    scored = F.col("CPI_Method") == F.lit(SCORED)
    agg = cpi.agg(
        F.count(F.lit(1)).alias("total_routes"),
        F.count_if(scored).alias("scored_routes"),
        F.avg("Charging_Proximity_Index").alias("mean_cpi"),
        F.avg(F.when(scored, F.col("Nearest_Station_Distance_km"))).alias("mean_distance_km"),
        F.max(F.when(scored, F.col("Nearest_Station_Distance_km"))).alias("max_distance_km"),
    )
    return agg.select(
        "total_routes", "scored_routes", (F.col("total_routes") - F.col("scored_routes")).alias("uncovered_routes"),
        F.when(F.col("total_routes") > 0,
               round_half_even(F.col("scored_routes") * F.lit(100.0) / F.col("total_routes"), 2)).alias("matched_pct"),
        "mean_cpi", "mean_distance_km", "max_distance_km")


def poor_charging_routes(cpi: DataFrame, k: int = 5) -> DataFrame:
    """Routes with CPI exactly 0: their count on every row and the first k by
    route id, vehicle id, date (nulls last)."""
    poor = cpi.where(F.col("Charging_Proximity_Index") == 0.0)
    order = [F.col(c).asc_nulls_last() for c in ("Route_ID", "Vehicle_ID", "Date", "Start_Location",
                                                   "End_Location")]
    count = poor.agg(F.count(F.lit(1))).scalar()
    top = poor.orderBy(*order).limit(k)
    from pyspark.sql import Window

    # Ranks the k rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "Route_ID", "Vehicle_ID", "Start_Location", "End_Location", "Charging_Proximity_Index",
        "CPI_Coverage_Category", count.alias("poor_count"))


def city_coverage_audit(routes: DataFrame, stations: DataFrame, location: str = "Start_Location") -> DataFrame:
    """Per trimmed origin ('' for null or empty): routes, share of all routes
    and whether a kept station has exactly that city."""
    counts = routes.groupBy(F.coalesce(strip_whitespace(F.col(location)), F.lit("")).alias("origin")).agg(
        F.count(F.lit(1)).alias("route_count"))
    total = routes.agg(F.count(F.lit(1))).scalar()
    cities = kept_stations(stations).select(F.col("City").alias("origin")).distinct().withColumn("__has", F.lit(True))
    out = counts.join(_maybe_broadcast(cities), "origin", "left")
    return out.select(
        "origin", "route_count",
        round_half_even(F.col("route_count") * F.lit(100.0) / total, 2).alias("route_share_pct"),
        F.coalesce(F.col("__has"), F.lit(False)).alias("has_stations"))


def vehicle_charging_access(fleet: DataFrame, cpi: DataFrame) -> DataFrame:
    """Per fleet vehicle: its highest stored score and its routes' count,
    covered count, mean CPI and least distance. Both sides are aggregated to
    one row per vehicle before the join, so hot vehicles are combined map-side."""
    vehicles = fleet.groupBy("Vehicle_ID").agg(F.max(nan_to_null(F.col("EV_Readiness_Score"))).alias("EV_Readiness_Score"))
    per_vehicle = cpi.groupBy("Vehicle_ID").agg(
        F.count(F.lit(1)).alias("route_count"),
        F.count_if(F.col("Charging_Proximity_Index") > 0).alias("covered_routes"),
        F.avg("Charging_Proximity_Index").alias("mean_cpi"),
        F.min("Nearest_Station_Distance_km").alias("min_distance_km"))
    out = vehicles.join(per_vehicle, "Vehicle_ID", "left")
    return out.select("Vehicle_ID", "EV_Readiness_Score",
                      F.coalesce(F.col("route_count"), F.lit(0)).cast("bigint").alias("route_count"),
                      F.coalesce(F.col("covered_routes"), F.lit(0)).cast("bigint").alias("covered_routes"),
                      "mean_cpi", "min_distance_km")


