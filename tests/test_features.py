"""Feature derivation on small hand-built rows. The rows are made up for
the tests, dirty values included on purpose."""

import math

from fleetspark.operators import features as FE


def test_fleet_bands_and_tertiles(spark):
    rows = [(1.0, 100.0, 5.0, 39.0, 0.2), (20.0, 200.0, 12.0, 95.0, 0.7), (4.0, 200.0, 6.0, 101.5, None),
            (None, 300.0, None, None, 0.5)]
    df = spark.createDataFrame(rows, "Vehicle_Age_Years double, Maintenance_Cost double, Fuel_Consumption double, "
                                     "Load_Utilization_Pct double, EV_Readiness_Score double")
    out = FE.engineer_fleet_readiness(df).collect()
    assert [r.Vehicle_Age_Category for r in out] == ["New (0-3 yrs)", "Old (15+ yrs)", "Mid-Life (4-8 yrs)", "Unknown"]
    # tertiles of 100, 200, 200, 300 are 200 and 200: ties go to the lower band
    assert [r.Maintenance_Cost_Band for r in out] == ["Low", "Low", "Low", "High"]
    assert [r.Fuel_Efficiency_Category for r in out][:3] == ["High Efficiency", "Low Efficiency", "High Efficiency"]
    assert [r.Load_Utilization_Category for r in out] == ["Under-loaded", "Over-loaded", "Unknown", "Unknown"]
    assert [r.Readiness_Label for r in out] == ["Low Readiness", "High Readiness", "Unknown", "Medium Readiness"]


def test_sessions_worked_example(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-01-01 08:00:00' AS Session_Start_Time, "
                   "TIMESTAMP_NTZ'2024-01-01 10:00:00' AS Session_End_Time, 30.0D AS Energy_Consumed_kWh, "
                   "27.0D AS Charge_Added_kWh, 6.0D AS Charging_Cost_USD, 20.0D AS SOC_Start_Pct, "
                   "80.0D AS SOC_End_Pct, 'DC Fast Charger' AS Charger_Type")
    r = FE.engineer_charging_sessions(df).first()
    assert (r.Session_Duration_Computed_hrs, r.Cost_Per_kWh_Computed, r.SOC_Delta_Computed) == (2.0, 0.2, 60.0)
    assert r.Charging_Efficiency_Computed_Pct == 90.0 and r.Fast_Charging_Flag is True


def test_zero_energy_gives_nulls(spark):
    df = spark.createDataFrame([(0.0, 5.0, 3.0, None)], "Energy_Consumed_kWh double, Charge_Added_kWh double, "
                                                      "Charging_Cost_USD double, Charger_Type string")
    r = FE.engineer_charging_sessions(df).first()
    assert r.Charging_Efficiency_Computed_Pct is None and r.Cost_Per_kWh_Computed is None
    assert r.Fast_Charging_Flag is False


def test_carbon_features(spark):
    rows = [(100.0, 40.0, 0.5, 10.0), (50.0, 60.0, 1.0, 60.0), (300.0, 0.0, 0.0, None), (None, 10.0, None, 20.0)]
    df = spark.createDataFrame(rows, "Annual_CO2_Emissions_kg double, EV_Scenario_CO2_kg double, "
                                     "EV_Readiness_Score double, Net_Zero_Progress_Pct double")
    out = FE.engineer_carbon(df).collect()
    assert [r.Carbon_Saving_Potential_kg for r in out] == [60.0, 0.0, 300.0, None]
    assert [r.Net_Zero_Progress_Category for r in out] == ["Behind Target", "Leading", "Unknown", "Behind Target"]
    # p75 of 50, 100, 300 is 200
    assert [r.High_Emitter_Flag for r in out] == [False, False, True, False]
    assert [r.EV_Priority_Score for r in out] == [30.0, 0.0, 0.0, None]


def test_constant_score_priority_is_zero(spark):
    df = spark.createDataFrame([(100.0, 40.0, 0.5), (50.0, 60.0, 0.5)],
                               "Annual_CO2_Emissions_kg double, EV_Scenario_CO2_kg double, EV_Readiness_Score double")
    assert [r.EV_Priority_Score for r in FE.engineer_carbon(df).collect()] == [0.0, 0.0]


def test_battery_bands_keep_existing_zone(spark):
    df = spark.createDataFrame([(0.0, 0.95, -0.002, 5.0, 30.0, "Warm"), (141.0, 0.7, -0.0121, 1.0, None, None)],
                               "Cycle_Number double, State_of_Health double, Degradation_Rate double, "
                               "Capacity_Fade_Pct double, Temperature_C double, Temperature_Zone string")
    out = FE.engineer_battery(df).collect()
    assert [r.Battery_Age_Indicator for r in out] == ["Early Cycles", "End of Life"]
    assert [r.SOH_Category for r in out] == ["Excellent (>90%)", "Poor (<70%)"]
    assert [r.Degradation_Severity for r in out] == ["Minimal", "Critical"]
    assert [r.Temperature_Zone for r in out] == ["Warm", None]


def test_weather_severity(spark):
    df = spark.createDataFrame([(-10.0, 0.0, 0.0, 0.0), (40.0, 100.0, 50.0, 10.0), (20.0, 50.0, 25.0, None)],
                               "Temperature_C double, Humidity_Pct double, Wind_Speed_kmh double, "
                               "Precipitation_mm double")
    out = FE.engineer_weather(df).collect()
    assert [r.Temperature_Category for r in out] == ["Freezing (<0C)", "Hot (>35C)", "Mild (10-25C)"]
    assert out[1].Climate_Severity_Index == 1.0 and out[1].Extreme_Weather_Flag is True
    assert math.isclose(out[0].Climate_Severity_Index, round(0.35 * 0 / 30 + 0, 4))
    assert out[2].Climate_Severity_Index is None and out[2].Extreme_Weather_Flag is False


def test_cycle_normalized(spark):
    df = spark.createDataFrame([(1, 50.0, None), (1, 100.0, 0.3), (2, 0.0, float("nan")), (2, None, None)],
                               "Battery_ID long, Cycle_Number double, Cycle_Normalized double")
    got = {(r.Battery_ID, r.Cycle_Number): r.Cycle_Normalized for r in FE.cycle_normalized(df).collect()}
    assert got[(1, 50.0)] == 0.5 and got[(1, 100.0)] == 0.3
    assert got[(2, 0.0)] is None and got[(2, None)] is None
