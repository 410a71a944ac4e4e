"""The eight catalog tables: their data contracts and how they are read.

A contract lists required columns, declared-numeric columns (type-checked,
coerced and imputed by cleaning), inclusive value ranges, allowed category
values and the id column. Column names are the users' data contract, so
operators use them as given and pass unknown columns through.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetspark.functions.numeric import to_double
from fleetspark.sources.storage import path_exists

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableContract:
    key: str
    required: tuple[str, ...]
    numeric: tuple[str, ...]
    ranges: tuple[tuple[str, float, float], ...] = ()
    allowed: tuple[tuple[str, tuple[str, ...]], ...] = ()
    id_column: str | None = None
    timestamps: tuple[str, ...] = ()
    long_columns: tuple[str, ...] = field(default=())

    def range_of(self, column: str):
        for c, lo, hi in self.ranges:
            if c == column:
                return lo, hi
        return None


CONTRACTS: dict[str, TableContract] = {
    "battery": TableContract(
        key="battery",
        required=(
            "Battery_ID", "Cycle_Number", "Voltage_V", "Temperature_C", "Capacity_Ah",
            "State_of_Health", "Remaining_Useful_Life_Cycles", "Is_End_of_Life", "Health_Zone",
            "Temperature_Zone", "Capacity_Fade_Pct", "Voltage_Sag_V", "Degradation_Rate",
        ),
        numeric=(
            "Cycle_Number", "Remaining_Useful_Life_Cycles", "Voltage_V", "Temperature_C",
            "Capacity_Ah", "State_of_Health", "Capacity_Fade_Pct", "Voltage_Sag_V", "Degradation_Rate",
        ),
        ranges=(
            ("Voltage_V", 0, 10), ("Temperature_C", -50, 100), ("Capacity_Ah", 0, 20),
            ("State_of_Health", 0, 1),
        ),
        allowed=(
            ("Health_Zone", ("Healthy", "Degrading", "Critical", "End of Life")),
            ("Temperature_Zone", ("Cold", "Moderate", "Warm", "Hot")),
        ),
        long_columns=("Cycle_Number", "Remaining_Useful_Life_Cycles", "Is_End_of_Life"),
    ),
    "carbon": TableContract(
        key="carbon",
        required=(
            "Vehicle_ID", "Vehicle_Make_Model", "Vehicle_Type", "Route_Type", "Vehicle_Age_Years",
            "Fuel_Consumption_L100km", "Annual_CO2_Emissions_kg", "EV_Readiness_Score",
            "Total_Usage_Hours", "Annual_Maintenance_Cost_USD", "Vehicle_Health_Score",
            "EV_Scenario_CO2_kg", "Annual_CO2_Saving_kg", "Net_Zero_Progress_Pct",
        ),
        numeric=(
            "Vehicle_Age_Years", "Fuel_Consumption_L100km", "Annual_CO2_Emissions_kg",
            "EV_Readiness_Score", "Total_Usage_Hours", "Annual_Maintenance_Cost_USD",
            "Vehicle_Health_Score", "EV_Scenario_CO2_kg", "Annual_CO2_Saving_kg", "Net_Zero_Progress_Pct",
        ),
        ranges=(
            ("EV_Readiness_Score", 0, 1), ("Vehicle_Health_Score", 0, 100),
            ("Net_Zero_Progress_Pct", 0, 100),
        ),
        allowed=(
            ("Vehicle_Type", ("Refrigerated Truck", "Light Truck", "Medium Truck", "Heavy Truck", "Van")),
        ),
        id_column="Vehicle_ID",
        long_columns=("Vehicle_Age_Years",),
    ),
    "charging_sessions": TableContract(
        key="charging_sessions",
        required=(
            "User_ID", "Vehicle_Model", "Charging_Station_ID", "Charger_Type", "Session_Start_Time",
            "Session_End_Time", "Battery_Capacity_kWh", "Energy_Consumed_kWh", "Charging_Duration_hrs",
            "Charging_Rate_kW", "Charging_Cost_USD", "SOC_Start_Pct", "SOC_End_Pct", "Temperature_C",
        ),
        numeric=(
            "Battery_Capacity_kWh", "Energy_Consumed_kWh", "Charging_Duration_hrs", "Charging_Rate_kW",
            "Charging_Cost_USD", "SOC_Start_Pct", "SOC_End_Pct", "Temperature_C",
        ),
        ranges=(("Charging_Rate_kW", 0, 500), ("SOC_Start_Pct", 0, 100), ("SOC_End_Pct", 0, 100)),
        allowed=(("Charger_Type", ("Level 1", "Level 2", "DC Fast Charger")),),
        id_column="User_ID",
        timestamps=("Session_Start_Time", "Session_End_Time"),
    ),
    "charging_stations": TableContract(
        key="charging_stations",
        required=(
            "Station_ID", "Station_Name", "City", "State", "Charger_Type", "Total_Chargers",
            "Latitude", "Longitude", "Power_kW", "Availability_Pct",
        ),
        numeric=("Total_Chargers", "Latitude", "Longitude", "Power_kW", "Availability_Pct"),
        ranges=(
            ("Latitude", -90, 90), ("Longitude", -180, 180), ("Power_kW", 0, 1000),
            ("Availability_Pct", 0, 100),
        ),
        id_column="Station_ID",
        long_columns=("Total_Chargers",),
    ),
    "fleet_readiness": TableContract(
        key="fleet_readiness",
        required=(
            "Vehicle_ID", "Make_and_Model", "Vehicle_Type", "Year_of_Manufacture", "Vehicle_Age_Years",
            "Usage_Hours", "Load_Capacity", "Actual_Load", "Fuel_Consumption", "Health_Score",
            "EV_Readiness_Score",
        ),
        numeric=(
            "Vehicle_Age_Years", "Usage_Hours", "Load_Capacity", "Actual_Load", "Fuel_Consumption",
            "Health_Score", "EV_Readiness_Score",
        ),
        ranges=(("Health_Score", 0, 100), ("EV_Readiness_Score", 0, 1)),
        id_column="Vehicle_ID",
        long_columns=(
            "Year_of_Manufacture", "Vehicle_Age_Years", "Days_Since_Last_Maintenance",
            "Failure_History", "Anomalies_Detected", "Diagnostic_Trouble_Code_Count",
        ),
    ),
    "fleet_routes": TableContract(
        key="fleet_routes",
        required=(
            "Vehicle_ID", "Vehicle_Type", "Route_ID", "Date", "Distance_km", "Average_Speed_kmh",
            "Travel_Time_hrs", "Payload_kg", "Idle_Time_min", "Estimated_Fuel_L",
        ),
        numeric=(
            "Distance_km", "Average_Speed_kmh", "Travel_Time_hrs", "Payload_kg", "Idle_Time_min",
            "Estimated_Fuel_L",
        ),
        ranges=(("Distance_km", 0, 20000), ("Average_Speed_kmh", 0, 250)),
        timestamps=("Date",),
        long_columns=("Number_of_Stops",),
    ),
    "carbon_reference": TableContract(
        key="carbon_reference",
        required=(
            "Manufacturer", "Vehicle_Model", "Vehicle_Class", "Fuel_Type", "Engine_Size_L",
            "CO2_Emissions_g_per_km", "Estimated_Annual_CO2_kg",
        ),
        numeric=("Engine_Size_L", "CO2_Emissions_g_per_km", "Estimated_Annual_CO2_kg"),
        ranges=(("CO2_Emissions_g_per_km", 0, 1500),),
    ),
    "weather": TableContract(
        key="weather",
        required=(
            "Date", "Season", "City", "Weather_Condition", "Year", "Month", "Temperature_C",
            "Humidity_Pct", "Precipitation_mm", "Wind_Speed_kmh",
        ),
        numeric=("Year", "Month", "Temperature_C", "Humidity_Pct", "Precipitation_mm", "Wind_Speed_kmh"),
        ranges=(("Temperature_C", -60, 60), ("Humidity_Pct", 0, 100), ("Wind_Speed_kmh", 0, 400)),
        timestamps=("Date",),
        long_columns=("Year", "Month"),
    ),
}

CATALOG_KEYS: tuple[str, ...] = tuple(CONTRACTS)
# Request and reading tables that scoring jobs take as input (no cleaning contract).
INPUT_KEYS: tuple[str, ...] = ("battery_readings", "vehicle_requests", "asset_lookups", "carbon_requests")

#: Formats that tables are looked for in, in this order.
FORMATS = ("parquet", "csv")
#: What CSV files write for a missing value (those that pandas reads as missing).
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def table_path(data_dir: str, key: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{key}.{fmt}")


def find_table(spark: SparkSession, data_dir: str, key: str, fmt: str | None = None) -> tuple[str, str]:
    """Path and format of a table: Parquet, else CSV, unless one is asked for. The
    path may be on any file system that Spark reads."""
    for candidate in (fmt,) if fmt else FORMATS:
        path = table_path(data_dir, key, candidate)
        if path_exists(spark, path):
            return path, candidate
    raise FileNotFoundError(table_path(data_dir, key, fmt or FORMATS[0]))


def _apply_declared_types(df: DataFrame, contract: TableContract | None) -> DataFrame:
    """Give a CSV file's columns their declared numeric type when every value converts;
    otherwise the text is kept for cleaning to coerce. The search for a value that
    doesn't convert ends at the first one."""
    casts = {}
    for c in dict.fromkeys(contract.numeric + contract.long_columns) if contract else ():
        if c in df.columns and isinstance(df.schema[c].dataType, StringType):
            value = to_double(F.col(c), StringType())
            if df.where(F.col(c).isNotNull() & value.isNull()).isEmpty():
                casts[c] = value.cast("bigint" if c in contract.long_columns else "double")
    return df.withColumns(casts) if casts else df


def _infer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Whole numbers become bigint and other numbers double, in columns of text that
    hold nothing else. One aggregate pass, over one value a row: the same tests written
    out for every column make code too long for the JVM to compile."""
    if not columns:
        return df
    cells = df.select(F.inline(F.array(*(F.struct(F.lit(i).alias("at"), F.col(f"`{c}`").alias("text")) for i, c in enumerate(columns)))))
    text = F.col("text")
    # Each failing cast throws and catches an exception in the JVM, so words never get there.
    whole = F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text.try_cast("bigint"))
    found = {columns[r["at"]]: r for r in cells.where(text.isNotNull()).groupBy("at").agg(
        F.count_if(to_double(text, StringType()).isNull()).alias("words"),
        F.count_if(whole.isNull()).alias("fractions")).collect()}
    return df.withColumns({c: F.col(c).cast("double" if r["fractions"] else "bigint") for c, r in found.items() if not r["words"]})


def read_csv(spark: SparkSession, path: str, contract: TableContract | None) -> DataFrame:
    """A CSV file with a header. Declared columns stay text, others are typed by their values."""
    df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    df = df.select(*[F.when(~F.col(f"`{c}`").isin(*NULL_TOKENS), F.col(f"`{c}`")).alias(c) for c in df.columns])
    declared = contract.numeric + contract.long_columns + contract.timestamps if contract else ()
    return _infer_types(df, [c for c in df.columns if c not in declared])


def load_dataset(spark: SparkSession, data_dir: str, key: str, fmt: str | None = None) -> DataFrame:
    """Read one catalog table by key, from Parquet with its stored types, or else from
    CSV with a header. In CSV files the usual tokens for missing values are null, and
    types follow from the values. Unknown key: KeyError; no file: FileNotFoundError."""
    if key not in CONTRACTS and key not in INPUT_KEYS:
        raise KeyError(f"unknown catalog key {key!r}; known: {', '.join(CATALOG_KEYS + INPUT_KEYS)}")
    path, fmt = find_table(spark, data_dir, key, fmt)
    contract = CONTRACTS.get(key)
    if fmt == "csv":
        return _apply_declared_types(read_csv(spark, path, contract), contract)
    return spark.read.format(fmt).load(path)


def load_catalog(spark: SparkSession, data_dir: str, keys=CATALOG_KEYS, fmt: str | None = None,
                 register: bool = True):
    """Read every catalog table; tables that fail are left out and reported.
    Returns (tables by key, {key: error text}). Each loaded table is registered
    as a temporary view under its key."""
    tables: dict[str, DataFrame] = {}
    failures: dict[str, str] = {}
    for key in keys:
        if key not in CONTRACTS:
            raise KeyError(f"unknown catalog key {key!r}")
        try:
            df = load_dataset(spark, data_dir, key, fmt)
            df.schema  # resolves the file listing now, so a bad file fails here
        except Exception as exc:  # one bad table must not stop the others
            failures[key] = f"{type(exc).__name__}: {exc}"
            log.warning("table %s failed to load: %s", key, exc)
            continue
        if register:
            df.createOrReplaceTempView(key)
        tables[key] = df
    return tables, failures
