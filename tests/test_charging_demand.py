"""Station use, energy for routes and monthly emissions on hand-worked rows."""

import datetime as dt

import pytest
from fleetspark.operators.charging_demand import route_energy_need, station_utilisation

NAN = float("nan")


def test_station_utilisation(spark):
    sessions = spark.createDataFrame(
        [("u1", "A", 10.0, 1.0), ("u1", "A", 10.0, 1.0), ("u2", "A", NAN, 2.0), ("u3", "a", 5.0, None), ("u4", None, 1.0, 4.0)],
        "User_ID string, Charging_Station_ID string, Energy_Consumed_kWh double, Charging_Duration_hrs double")
    stations = spark.createDataFrame([("A",), ("A",), ("B",)], "Station_ID string")
    rows = {r.station_id: tuple(r)[1:] for r in station_utilisation(sessions, stations).collect()}
    assert rows == {"A": (2, 10.0, 1.5), "B": (0, 0.0, None), None: (2, 6.0, 4.0)}
    empty = {r.station_id: tuple(r)[1:] for r in station_utilisation(sessions.limit(0), stations).collect()}
    assert empty[None] == (0, 0.0, None) and len(empty) == 3


def test_route_energy_need(spark):
    stations = spark.createDataFrame(
        [("S1", "Town", 10.0, 10.0, "50"), ("S1", "Town", 10.0, 10.0, "150kW"), ("S2", "Far", 50.0, 50.0, "n/a")],
        "Station_ID string, City string, Latitude double, Longitude double, Power_kW string")
    routes = spark.createDataFrame(
        [("r1", 1, "Van", " Town ", 100.0), ("r2", 1, "Heavy Truck", "Far", 10.0), ("r3", 2, None, "Nowhere", 20.0), ("r4", 2, "van", "Town", -1.0)],
        "Route_ID string, Vehicle_ID bigint, Vehicle_Type string, Start_Location string, Distance_km double")
    rows = {r.Route_ID: (r.energy_kwh, r.Nearest_Station_ID, r.station_power_kw, r.charge_hours) for r in route_energy_need(routes, stations).collect()}
    assert rows == {"r1": (30.0, "S1", 50.0, pytest.approx(0.6)), "r2": (5.0, "S2", None, None), "r3": (3.0, None, None, None), "r4": (None, "S1", 50.0, None)}
