"""Catalog loading: Parquet and CSV, declared types, failures reported."""

import os

import pytest

from fleetspark.sources.catalog import CATALOG_KEYS, load_catalog, load_dataset


def test_csv_round_trip(spark, sf_small, tmp_path):
    src = load_dataset(spark, sf_small, "charging_stations")
    folder = str(tmp_path / "csv")
    src.write.option("header", True).option("escape", '"').csv(os.path.join(folder, "charging_stations.csv"))
    back = load_dataset(spark, folder, "charging_stations", fmt="csv")
    types = dict(back.dtypes)
    assert types["Total_Chargers"] == "bigint" and types["Latitude"] == "double"
    assert types["Power_kW"] == "string"  # holds text such as '150kW', kept for cleaning
    assert back.count() == src.count()


def test_missing_values_and_types_of_csv(spark, tmp_path):
    (tmp_path / "weather.csv").write_text("City,Date,Temperature_C,Humidity_Pct,Station,Gauge\nOslo,2024-01-01,NA,40,7,1.5\nN/A,2024-01-02,-3.5,dry,8,null\n")
    df = load_dataset(spark, str(tmp_path), "weather")
    assert dict(df.dtypes) == {"City": "string", "Date": "string", "Temperature_C": "double", "Humidity_Pct": "string", "Station": "bigint", "Gauge": "double"}
    assert [tuple(r) for r in df.orderBy("Date").collect()] == [("Oslo", "2024-01-01", None, "40", 7, 1.5), (None, "2024-01-02", -3.5, "dry", 8, None)]


def test_parquet_keeps_its_stored_types(spark, tmp_path):
    rows = [("Oslo", "1.5", "40"), ("Rome", None, "dry")]
    spark.createDataFrame(rows, "City string, Temperature_C string, Humidity_Pct string").write.parquet(str(tmp_path / "weather.parquet"))
    assert set(dict(load_dataset(spark, str(tmp_path), "weather").dtypes).values()) == {"string"}


def test_import_types_every_column_and_counts_what_is_unreadable(spark, tmp_path):
    from fleetspark.plans.imports import import_catalog
    from fleetspark.sources.storage import read_output

    (tmp_path / "charging_stations.csv").write_text(
        'Station_ID,City,Power_kW,Total_Chargers,Access_Notes\n'
        'ST-1," Oslo ",150kW,4,"two\nlines, and ""quotes"""\nST-1," Oslo ",150kW,4,"two\nlines, and ""quotes"""\n'
        'ST-2,n/a," 7.5 ",,\nST-3,"","1,200",2,x\n')
    (tmp_path / "weather.csv").mkdir()  # no data in it: must not stop the others
    found = {r.column_name: (r.rows, r.null_count, r.unreadable, r.distinct_count) for r in import_catalog(spark, str(tmp_path)).collect()}
    assert found == {"Station_ID": (4, 0, 0, 3), "City": (4, 2, 0, 1), "Power_kW": (4, 3, 3, 1), "Total_Chargers": (4, 1, 0, 2), "Access_Notes": (4, 1, 0, 2)}
    typed = read_output(spark, "imported", "charging_stations")
    assert dict(typed.dtypes) == {"Station_ID": "string", "City": "string", "Power_kW": "double", "Total_Chargers": "bigint", "Access_Notes": "string"}
    assert sorted(r.Access_Notes or "" for r in typed.collect()) == ["", 'two\nlines, and "quotes"', 'two\nlines, and "quotes"', "x"]


def test_missing_and_unknown_tables(spark, sf_small, tmp_path):
    with pytest.raises(KeyError):
        load_dataset(spark, sf_small, "no_such_table")
    with pytest.raises(FileNotFoundError):
        load_dataset(spark, str(tmp_path), "battery")
    tables, failures = load_catalog(spark, str(tmp_path))
    assert tables == {} and set(failures) == set(CATALOG_KEYS)


def test_catalog_registers_views(spark, sf_small):
    tables, failures = load_catalog(spark, sf_small)
    assert not failures and set(tables) == set(CATALOG_KEYS)
    assert spark.sql("SELECT count(*) AS n FROM weather").first().n == tables["weather"].count()


def test_versions_and_upsert(spark):
    from fleetspark.sources.storage import read_output, upsert_table, write_table

    first = spark.createDataFrame([(1, "a"), (2, "b")], "vehicle_id long, v string")
    write_table(first, spark, "test_tables", "plan")
    again = spark.createDataFrame([(2, "B"), (3, "c")], "vehicle_id long, v string")
    out = upsert_table(again, spark, "vehicle_id", "test_tables", "plan")
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (2, "B"), (3, "c")]
    rerun = upsert_table(again, spark, "vehicle_id", "test_tables", "plan")
    assert sorted(map(tuple, rerun.collect())) == [(1, "a"), (2, "B"), (3, "c")]
    assert sorted(map(tuple, read_output(spark, "test_tables", "plan").collect())) == [(1, "a"), (2, "B"), (3, "c")]


def test_file_checks_and_checkpoint_folder(spark, sf_small):
    from fleetspark.sources.storage import ensure_checkpoint_dir, is_file

    assert is_file(spark, os.path.join(sf_small, "battery.parquet"))
    assert not is_file(spark, sf_small)
    before = spark.sparkContext.getCheckpointDir()
    ensure_checkpoint_dir(spark)  # already set: left as it is
    assert spark.sparkContext.getCheckpointDir() == before
