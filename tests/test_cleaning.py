"""Cleaning operators and recipes on small hand-built rows. The rows are made up for
the tests, dirty values included on purpose."""

from pyspark.sql import functions as F

from fleetspark.operators import cleaning as C


def test_dedupe_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "k int, v string")
    assert C.dedupe_rows(df).count() == 2


def test_median_fill(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (4.0,)], "v double")
    assert [r.v for r in C.impute_numeric(df, ["v"]).collect()] == [1.0, 2.0, 2.0, 4.0]


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (5.0,), (6.0,), (None,)], "v double")
    assert C.impute_numeric(df, ["v"]).collect()[-1].v == 3.5


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert [r.v for r in C.impute_numeric(df, ["v"]).collect()] == [None, None]
    assert [r.v for r in C.impute_numeric(df, ["v"], "zero").collect()] == [0.0, 0.0]


def test_outlier_flag(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (1000.0,), (None,)], "v double")
    flags = [r.v_outlier for r in C.flag_outliers(df, ["v"]).collect()]
    assert flags == [False, False, False, False, True, False]


def test_bad_coordinates(spark):
    df = spark.createDataFrame([(37.77, -122.41), (200.0, 50.0), (None, 10.0)], "Latitude double, Longitude double")
    assert [r.invalid_coordinates for r in C.flag_bad_coordinates(df).collect()] == [False, True, False]


def test_battery_recipe_on_dirty_rows(spark):
    rows = [
        (1, 1, 3.7, 25.0, 1.8, 1.2, 100, 0, "  healthy ", "warm", 0.5, 0.03, -0.002, float("nan")),
        (1, 1, 3.7, 25.0, 1.8, 1.2, 100, 0, "  healthy ", "warm", 0.5, 0.03, -0.002, float("nan")),
        (1, 2, None, 26.0, 1.7, 0.9, 99, 0, "END OF LIFE", None, 0.6, 0.03, -0.002, None),
        (2, 3, 3.6, float("nan"), 1.6, -0.2, 98, 1, "degrading", "Hot", 0.7, 0.04, -0.003, 0.5),
    ]
    schema = ("Battery_ID long, Cycle_Number long, Voltage_V double, Temperature_C double, Capacity_Ah double, "
              "State_of_Health double, Remaining_Useful_Life_Cycles long, Is_End_of_Life long, Health_Zone string, "
              "Temperature_Zone string, Capacity_Fade_Pct double, Voltage_Sag_V double, Degradation_Rate double, "
              "Cycle_Normalized double")
    out = C.clean_table(spark.createDataFrame(rows, schema), C.RECIPES["battery"]).orderBy("Cycle_Number").collect()
    assert len(out) == 3
    assert [r.State_of_Health for r in out] == [1.0, 0.9, 0.0]
    assert abs(out[1].Voltage_V - 3.65) < 1e-12  # median of 3.7 and 3.6
    assert out[2].Temperature_C == 25.5
    assert [r.Health_Zone for r in out] == ["Healthy", "End Of Life", "Degrading"]
    assert out[1].Temperature_Zone is None
    assert dict(spark.createDataFrame(rows, schema).transform(
        lambda d: C.clean_table(d, C.RECIPES["battery"])).dtypes)["Cycle_Number"] == "double"


def test_stations_recipe_imputes_two_columns_only(spark):
    rows = [("ST-1", "a", " city ", "s", "level 2", 2, 10.0, 20.0, "150kW", None, "x", "y", "z"),
            ("ST-2", "b", "city", "s", "DC fast charger", None, 999.0, 20.0, "50", 80.0, "x", "y", "z"),
            ("ST-3", "c", "CITY", "s", None, 4, None, 20.0, "70", 60.0, "x", "y", "z")]
    schema = ("Station_ID string, Station_Name string, City string, State string, Charger_Type string, "
              "Total_Chargers long, Latitude double, Longitude double, Power_kW string, Availability_Pct double, "
              "Operator_Name string, Opening_Hours string, Access_Notes string")
    out = C.clean_table(spark.createDataFrame(rows, schema), C.RECIPES["charging_stations"]).orderBy("Station_ID")
    got = out.collect()
    assert [r.Power_kW for r in got] == [60.0, 50.0, 70.0]
    assert [r.Availability_Pct for r in got] == [70.0, 80.0, 60.0]
    assert [r.Total_Chargers for r in got] == [2.0, None, 4.0]
    assert [r.invalid_coordinates for r in got] == [False, True, False]
    assert [r.City for r in got] == ["City", "City", "City"]
    assert "Power_kW_outlier" not in out.columns


def test_unknown_columns_pass_through(spark):
    df = spark.createDataFrame([(1.0, "keep me"), (None, "x")], "Distance_km double, Extra string")
    out = C.clean_table(df, C.RECIPES["fleet_routes"])
    assert out.columns == ["Distance_km", "Extra", "Distance_km_outlier"]
    assert sorted(r.Extra for r in out.collect()) == ["keep me", "x"]
    assert F is not None
