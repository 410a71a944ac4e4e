"""Validation findings, profiles and request checks on small rows. The rows are made up for
the tests, dirty values included on purpose."""
from fleetspark.operators import validation as V
from fleetspark.sources.catalog import CONTRACTS


def test_battery_findings(spark):
    rows = [(1, 1, 3.7, 25.0, 30.0, 1.0, 100, 0, "Healthy", "Warm", 0.1, 0.01, -0.002),
            (1, 1, 3.7, 25.0, 30.0, 1.0, 100, 0, "Healthy", "Warm", 0.1, 0.01, -0.002),
            (2, None, 3.7, 25.0, 1.0, 1.5, 100, 0, "End Of Life", "warm", 0.1, 0.01, -0.002)]
    schema = ("Battery_ID long, Cycle_Number long, Voltage_V double, Temperature_C double, Capacity_Ah double, "
              "State_of_Health double, Remaining_Useful_Life_Cycles long, Is_End_of_Life long, Health_Zone string, "
              "Temperature_Zone string, Capacity_Fade_Pct double, Voltage_Sag_V double, Degradation_Rate double")
    found = {(r.check, r.column_name): (r.severity, r.n)
             for r in V.validate_dataset("battery", spark.createDataFrame(rows, schema), CONTRACTS["battery"]).collect()}
    assert found == {("duplicate_rows", ""): ("warning", 1), ("nulls", "Cycle_Number"): ("warning", 1),
                     ("out_of_range", "Capacity_Ah"): ("warning", 2), ("out_of_range", "State_of_Health"): ("warning", 1),
                     ("bad_category", "Health_Zone"): ("warning", 1), ("bad_category", "Temperature_Zone"): ("warning", 1)}
    dropped = spark.createDataFrame(rows, schema).drop("State_of_Health")
    errors = V.validate_dataset("battery", dropped, CONTRACTS["battery"]).where("severity = 'error'").collect()
    assert [(r.check, r.column_name) for r in errors] == [("missing_column", "State_of_Health")]
    summary = V.summarize_findings(V.validate_dataset("battery", dropped, CONTRACTS["battery"]), ["battery", "x"])
    s = {r.dataset: r for r in summary.collect()}
    assert s["battery"].passed is False and s["battery"].errors == 1 and s["x"].passed is True


def test_duplicate_ids_count_null_once(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), ("a",), ("b",)], "Station_ID string")
    found = {r.check: r.n for r in V.validate_dataset("charging_stations", df, CONTRACTS["charging_stations"]).collect()}
    assert found["duplicate_id"] == 2
