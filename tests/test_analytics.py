"""Fleet, carbon and battery analytics on small hand-built rows. The rows are made up for
the tests, dirty values included on purpose."""

import math

from fleetspark.operators import battery as BT

FLEET = "Vehicle_ID long, Vehicle_Type string, EV_Readiness_Score double, Note string"


BATTERY = ("Battery_ID long, Cycle_Number long, State_of_Health double, Capacity_Ah double, Voltage_V double, "
           "Temperature_C double, Health_Zone string")


def test_latest_cycle_tie_breaks(spark):
    rows = [(1, 5, 0.9, 1.0, 3.0, 20.0, "a"), (1, 9, 0.8, 1.0, 3.0, 20.0, "b"), (1, 9, 0.7, 1.0, 3.0, 20.0, "c"),
            (1, 9, 0.7, 1.0, 3.0, 20.0, "c"), (2, None, 0.1, 1.0, 3.0, 20.0, "x"), (3, 4, None, 1.0, 3.0, 20.0, "n"),
            (3, 4, 0.95, 1.0, 3.0, 20.0, "m")]
    out = {r.Battery_ID: r for r in BT.latest_battery_cycle(spark.createDataFrame(rows, BATTERY)).collect()}
    assert set(out) == {1, 3}
    assert out[1].Health_Zone == "c" and out[3].Health_Zone == "m"
    weak = BT.weakest_batteries(BT.latest_battery_cycle(spark.createDataFrame(rows, BATTERY))).collect()
    assert [(r.rank, r.Battery_ID) for r in weak] == [(1, 1), (2, 3)]


def test_battery_heuristic_worked_examples(spark):
    df = spark.createDataFrame([(1, 10, 25.0), (1, 300, 40.0), (1, None, 40.0), (1, 100, None)],
                               "Battery_ID long, Cycle_Number long, Temperature_C double")
    out = BT.battery_heuristic(df).collect()
    assert (out[0].soh_service, out[0].rul_service, out[0].health_zone) == (0.988, 140, "Healthy")
    assert (out[1].soh_service, out[1].rul_service, out[1].health_zone) == (0.625, 0, "Critical Failure Danger")
    assert (out[1].soh_library, out[1].rul_library) == (0.0, 0)
    assert out[2].soh_service is None and out[2].rul_service is None and out[2].health_zone is None
    assert out[3].soh_service == 0.88


def test_capacity_fade_trend(spark):
    rows = [(1, c, 2.0 - 0.01 * c) for c in range(1, 8)] + [(2, 5, 1.0)] * 6 + [(3, 1, 1.0)] * 5
    df = spark.createDataFrame(rows, "Battery_ID long, Cycle_Number long, Capacity_Ah double")
    out = {r.Battery_ID: r for r in BT.capacity_fade_trend(df).collect()}
    assert set(out) == {1, 2}
    assert math.isclose(out[1].slope, -0.01) and math.isclose(out[1].fitted_last, 1.93)
    assert out[2].slope is None and out[2].n_points == 6
