"""Charging access: centroids, nearest station (pruned search equals brute
force) and the proximity index. Station rows are made up for the tests."""

import math
import random

from pyspark.sql import functions as F

from fleetspark.functions.geo import haversine_km
from fleetspark.operators import geo as G

STATION_SCHEMA = "Station_ID string, City string, Latitude double, Longitude double"


def made_up_stations(n=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        city = f"C{rnd.randrange(40)}"
        lat = rnd.uniform(-89.9, 89.9) if i % 17 else 89.95  # a few far north
        lon = rnd.uniform(-180, 180) if i % 11 else 179.99  # some at the antimeridian
        rows.append((f"ST-{i:06d}", city, lat, lon))
    rows += [("ST-900001", "Bad", 999.0, 10.0), ("ST-900002", "Bad", float("nan"), 10.0),
             ("ST-900003", None, 10.0, 10.0), ("ST-900004", "C1 ", 10.0, -200.5)]
    return rows


def brute_force(rows):
    kept = [r for r in rows if r[1] is not None and r[2] == r[2] and r[3] == r[3]
            and -90 <= r[2] <= 90 and -180 <= r[3] <= 180]
    cities = {}
    for sid, city, lat, lon in kept:
        cities.setdefault(city, []).append((lat, lon))
    return kept, {c: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for c, v in cities.items()}


def test_nearest_station_equals_brute_force(spark):
    rows = made_up_stations()
    df = spark.createDataFrame(rows, STATION_SCHEMA)
    got = {r.City: r for r in G.nearest_station(df, band_degrees=0.25).collect()}
    kept, cents = brute_force(rows)
    st = spark.createDataFrame(kept, STATION_SCHEMA)
    ce = G.city_centroids(df).select("City", F.col("Centroid_Lat").alias("clat"), F.col("Centroid_Lon").alias("clon"))
    assert {r.City for r in ce.collect()} == set(cents)
    # Every (centroid, station) pair, computed with the same expression: the reference answer.
    pairs = ce.crossJoin(st.select(F.col("Station_ID"), F.col("City").alias("sc"), "Latitude", "Longitude"))
    best = pairs.select("City", haversine_km(F.col("clat"), F.col("clon"), F.col("Latitude"), F.col("Longitude"))
                        .alias("d"), "Station_ID").groupBy("City").agg(F.min(F.struct("d", "Station_ID")).alias("b"))
    want = {r.City: r.b for r in best.collect()}
    assert set(got) == set(want)
    for city, b in want.items():
        assert got[city].Nearest_Station_Distance_km == b.d
        assert got[city].Nearest_Station_ID == b.Station_ID


def test_city_centroids_exclude_bad_rows(spark):
    rows = made_up_stations(20)
    got = {r.City: r for r in G.city_centroids(spark.createDataFrame(rows, STATION_SCHEMA)).collect()}
    _, cents = brute_force(rows)
    assert set(got) == set(cents) and "Bad" not in got
    for c, (la, lo) in cents.items():
        assert math.isclose(got[c].Centroid_Lat, la, abs_tol=1e-9) and math.isclose(got[c].Centroid_Lon, lo, abs_tol=1e-9)


def test_charging_proximity_keeps_every_route(spark):
    stations = spark.createDataFrame([("ST-1", "Alpha", 10.0, 10.0), ("ST-2", "Alpha", 10.0, 10.02),
                                      ("ST-3", "Beta", 999.0, 0.0)], STATION_SCHEMA)
    routes = spark.createDataFrame([(1, " Alpha "), (1, " Alpha "), (2, "Beta"), (3, None), (4, "alpha")],
                                   "Vehicle_ID long, Start_Location string")
    out = G.charging_proximity(routes, stations).orderBy("Vehicle_ID").collect()
    assert len(out) == 5
    assert [r.CPI_Method for r in out] == ["haversine_centroid_approx"] * 2 + ["no_coverage"] * 3
    d = out[0].Nearest_Station_Distance_km
    assert math.isclose(d, 1.0947, rel_tol=1e-3)
    assert math.isclose(out[0].Charging_Proximity_Index, math.exp(-d / 20))
    assert out[0].CPI_Coverage_Category == "Excellent (>=0.8)"
    assert all(r.Charging_Proximity_Index == 0.0 for r in out[2:])
    assert out[2].CPI_Coverage_Category == "No Coverage (city not in station dataset)"


def test_no_stations_gives_zero(spark):
    stations = spark.createDataFrame([], STATION_SCHEMA)
    routes = spark.createDataFrame([(1, "Alpha")], "Vehicle_ID long, Start_Location string")
    assert G.charging_proximity(routes, stations).first().Charging_Proximity_Index == 0.0


def test_coverage_summary_and_poor_routes(spark):
    cpi = spark.createDataFrame([
        ("R2", 1, "2024-01-01", "A", "B", "haversine_centroid_approx", 2.0, math.exp(-0.1), "Excellent (>=0.8)"),
        ("R1", 2, None, "X", "B", "no_coverage", None, 0.0, "No Coverage (city not in station dataset)"),
        ("R1", 1, "2024-01-02", "X", "B", "no_coverage", None, 0.0, "No Coverage (city not in station dataset)"),
    ], "Route_ID string, Vehicle_ID long, Date string, Start_Location string, End_Location string, "
       "CPI_Method string, Nearest_Station_Distance_km double, Charging_Proximity_Index double, "
       "CPI_Coverage_Category string")
    s = G.coverage_summary(cpi).first()
    assert (s.total_routes, s.scored_routes, s.uncovered_routes, s.matched_pct) == (3, 1, 2, 33.33)
    assert s.mean_distance_km == 2.0 and s.max_distance_km == 2.0
    poor = G.poor_charging_routes(cpi).collect()
    assert [(r.rank, r.Route_ID, r.Vehicle_ID, r.poor_count) for r in poor] == [(1, "R1", 1, 2), (2, "R1", 2, 2)]
