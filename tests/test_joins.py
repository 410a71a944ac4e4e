"""Join rules: suffixes, key handling, null keys, and the skew-safe left join. The rows are made up for
the tests, dirty values included on purpose."""

from fleetspark.operators import joins as J


def test_suffix_rules(spark):
    left = spark.createDataFrame([(1, "a", 10.0), (None, "n", 1.0)], "Vehicle_ID long, Vehicle_Type string, x double")
    right = spark.createDataFrame([(1, "b", 5.0), (None, "m", 2.0)], "Vehicle_ID long, Vehicle_Type string, y double")
    out = J.suffixed_join(left, right, "Vehicle_ID", "Vehicle_ID", "inner", ("_fleet", "_carbon"))
    assert out.columns == ["Vehicle_ID", "Vehicle_Type_fleet", "x", "Vehicle_Type_carbon", "y"]
    assert [tuple(r) for r in out.collect()] == [(1, "a", 10.0, "b", 5.0)]


def test_different_keys_both_stay(spark):
    left = spark.createDataFrame([("Alpha", 1), ("Beta", 2), (None, 3)], "Start_Location string, r int")
    right = spark.createDataFrame([("Alpha", "s1"), ("Alpha", "s2")], "City string, s string")
    out = J.suffixed_join(left, right, "Start_Location", "City", "left", ("_route", "_station"))
    assert out.columns == ["Start_Location", "r", "City", "s"]
    assert sorted((r.r, r.s or "") for r in out.collect()) == [(1, "s1"), (1, "s2"), (2, ""), (3, "")]


def test_skew_safe_left_join_equals_left_join(spark):
    left = spark.createDataFrame([(1, "v", 0.1), (1, "v", 0.1), (2, "t", 0.2), (3, "t", 0.3), (None, "n", 0.0)],
                                 "Vehicle_ID long, Vehicle_Type string, s double")
    right = spark.createDataFrame([(1, "van", "R1")] * 50 + [(2, "truck", "R2"), (4, "x", "R4"), (None, "y", "R0")],
                                  "Vehicle_ID long, Vehicle_Type string, Route_ID string")
    got = J.left_join_skew_safe(left, right, "Vehicle_ID", ("_fleet", "_route"))
    want = J.suffixed_join(left, right, "Vehicle_ID", "Vehicle_ID", "left", ("_fleet", "_route"))
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.count() == 2 * 50 + 1 + 1 + 1


def test_resolve_asset_ids(spark):
    lookups = spark.createDataFrame([(1, "vehicle", "VH-0042"), (2, "vehicle", "42.0"), (3, "battery", " BAT-7 "),
                                     (4, "battery", None), (5, "vehicle", "VH-"), (6, "battery", "VH-7")],
                                    "lookup_id long, asset_kind string, asset_ref string")
    vehicles = spark.createDataFrame([(42,), (42,), (7,)], "Vehicle_ID long")
    batteries = spark.createDataFrame([(7,)], "Battery_ID long")
    out = {r.lookup_id: (r.matched_id, r.matched) for r in J.resolve_asset_ids(lookups, vehicles, batteries).collect()}
    assert out == {1: (42, True), 2: (None, False), 3: (7, True), 4: (None, False), 5: (None, False),
                   6: (None, False)}
