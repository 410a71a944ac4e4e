"""Derived feature columns for five cleaned tables.

Each ``engineer_*`` function adds its columns and keeps every row and column.
A feature whose input column is absent is skipped. Bands are right-closed
(lo, hi]; a null or a value outside every band is 'Unknown'. Whole-table
statistics (tertiles, percentiles, extrema) are fitted in one aggregate per
table and applied as a scalar subquery, so no window spans the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.bands import BandSpec, right_closed_band
from fleetspark.functions.numeric import round_half_even
from fleetspark.operators import stats as S

# Band edges and labels of the fleet, battery, carbon and weather features.
FLEET_BANDS = (
    BandSpec("Vehicle_Age_Years", "Vehicle_Age_Category", (-1, 3, 8, 14, 200),
             ("New (0-3 yrs)", "Mid-Life (4-8 yrs)", "Aging (9-14 yrs)", "Old (15+ yrs)")),
    BandSpec("Fuel_Consumption", "Fuel_Efficiency_Category", (-1, 6, 10, 15, 1000),
             ("High Efficiency", "Moderate Efficiency", "Low Efficiency", "Very Low Efficiency")),
    BandSpec("Load_Utilization_Pct", "Load_Utilization_Category", (-1, 40, 70, 90, 101),
             ("Under-loaded", "Optimal", "Near-capacity", "Over-loaded")),
    BandSpec("EV_Readiness_Score", "Readiness_Label", (-0.01, 0.33, 0.66, 1.01),
             ("Low Readiness", "Medium Readiness", "High Readiness")),
)
BATTERY_BANDS = (
    BandSpec("Cycle_Number", "Battery_Age_Indicator", (-1, 30, 80, 140, 10000),
             ("Early Cycles", "Mid Cycles", "Late Cycles", "End of Life")),
    BandSpec("State_of_Health", "SOH_Category", (-0.01, 0.70, 0.80, 0.90, 1.01),
             ("Poor (<70%)", "Fair (70-80%)", "Good (80-90%)", "Excellent (>90%)")),
    BandSpec("Degradation_Rate", "Degradation_Severity", (-0.001, 0.003, 0.007, 0.012, 1.0),
             ("Minimal", "Moderate", "Significant", "Critical"), absolute=True),
)
BATTERY_TEMPERATURE_ZONE = BandSpec(
    "Temperature_C", "Temperature_Zone", (-100, 10, 25, 35, 100), ("Cold", "Moderate", "Warm", "Hot"))
NET_ZERO_BAND = BandSpec("Net_Zero_Progress_Pct", "Net_Zero_Progress_Category", (-0.1, 20, 50, 100.1),
                         ("Behind Target", "On Track", "Leading"))
WEATHER_TEMPERATURE_BAND = BandSpec(
    "Temperature_C", "Temperature_Category", (-100, 0, 10, 25, 35, 100),
    ("Freezing (<0C)", "Cold (0-10C)", "Mild (10-25C)", "Warm (25-35C)", "Hot (>35C)"))
# Weights of the climate severity index.
CLIMATE_WEIGHTS = (("abs_temp", 0.35), ("Humidity_Pct", 0.20), ("Wind_Speed_kmh", 0.25), ("Precipitation_mm", 0.20))


def _has(df: DataFrame, *cols: str) -> bool:
    return all(c in df.columns for c in cols)


def apply_bands(df: DataFrame, bands) -> DataFrame:
    cols = {}
    for b in bands:
        if not _has(df, b.source):
            continue
        src = F.abs(F.col(b.source)) if b.absolute else F.col(b.source)
        cols[b.target] = right_closed_band(src, b.edges, b.labels, b.default)
    return df.withColumns(cols) if cols else df


def engineer_fleet_readiness(df: DataFrame, method: str | None = None) -> DataFrame:
    """Age, maintenance cost tertile, fuel efficiency, load and readiness bands."""
    out = apply_bands(df, FLEET_BANDS[:1])
    if _has(out, "Maintenance_Cost"):
        t = S.as_scalar(S.quantiles(out, ["Maintenance_Cost"], [1 / 3, 2 / 3], method)).getField("Maintenance_Cost")
        cost = F.col("Maintenance_Cost")
        # Ties fall in the lower band; a null cost is 'Unknown'.
        out = out.withColumn(
            "Maintenance_Cost_Band",
            F.when(cost.isNull() | F.isnan(cost), F.lit("Unknown"))
            .when(cost <= t[0], F.lit("Low"))
            .when(cost <= t[1], F.lit("Medium"))
            .otherwise(F.lit("High")),
        )
    return apply_bands(out, FLEET_BANDS[1:])


def engineer_battery(df: DataFrame) -> DataFrame:
    """Capacity loss, cycle-age, SOH and degradation bands; a temperature zone
    only when the table has none."""
    out = df
    if _has(out, "Capacity_Fade_Pct"):
        out = out.withColumn("Capacity_Loss_Pct", F.col("Capacity_Fade_Pct"))
    out = apply_bands(out, BATTERY_BANDS)
    if "Temperature_Zone" not in out.columns:
        out = apply_bands(out, (BATTERY_TEMPERATURE_ZONE,))
    return out


def engineer_charging_sessions(df: DataFrame) -> DataFrame:
    """Duration, efficiency, fast-charging flag, cost per kWh, SOC change."""
    cols = {}
    if _has(df, "Session_Start_Time", "Session_End_Time"):
        micros = F.timestamp_diff("MICROSECOND", F.col("Session_Start_Time"), F.col("Session_End_Time"))
        cols["Session_Duration_Computed_hrs"] = round_half_even(micros / F.lit(3.6e9), 4)
    if _has(df, "Charge_Added_kWh", "Energy_Consumed_kWh"):
        e = F.col("Energy_Consumed_kWh")
        cols["Charging_Efficiency_Computed_Pct"] = F.when(
            e > 0, round_half_even(F.col("Charge_Added_kWh") / e * F.lit(100.0), 2))
    if _has(df, "Charger_Type"):
        cols["Fast_Charging_Flag"] = F.coalesce(F.upper(F.col("Charger_Type")).contains("DC"), F.lit(False))
    if _has(df, "Charging_Cost_USD", "Energy_Consumed_kWh"):
        e = F.col("Energy_Consumed_kWh")
        cols["Cost_Per_kWh_Computed"] = F.when(e > 0, round_half_even(F.col("Charging_Cost_USD") / e, 4))
    if _has(df, "SOC_Start_Pct", "SOC_End_Pct"):
        cols["SOC_Delta_Computed"] = round_half_even(F.col("SOC_End_Pct") - F.col("SOC_Start_Pct"), 2)
    return df.withColumns(cols) if cols else df


def engineer_carbon(df: DataFrame, method: str | None = None) -> DataFrame:
    """Saving potential, net-zero band, high-emitter flag, EV priority score."""
    out = df
    if _has(out, "Annual_CO2_Emissions_kg", "EV_Scenario_CO2_kg"):
        d = F.col("Annual_CO2_Emissions_kg") - F.col("EV_Scenario_CO2_kg")
        out = out.withColumn("Carbon_Saving_Potential_kg", F.when(d < 0, F.lit(0.0)).otherwise(d))
    out = apply_bands(out, (NET_ZERO_BAND,))
    cols = {}
    if _has(out, "Annual_CO2_Emissions_kg"):
        p75 = S.as_scalar(S.quantiles(out, ["Annual_CO2_Emissions_kg"], [0.75], method)) \
            .getField("Annual_CO2_Emissions_kg")[0]
        cols["High_Emitter_Flag"] = F.coalesce(F.col("Annual_CO2_Emissions_kg") > p75, F.lit(False))
    if _has(out, "EV_Readiness_Score", "Carbon_Saving_Potential_kg"):
        s = S.as_scalar(S.extrema(out, {"score": F.col("EV_Readiness_Score")}))
        lo, hi = s.getField("score_min"), s.getField("score_max")
        score = (F.col("EV_Readiness_Score") - lo) / (hi - lo) * F.col("Carbon_Saving_Potential_kg")
        cols["EV_Priority_Score"] = F.when(hi > lo, round_half_even(score, 4)).otherwise(F.lit(0.0))
    if not cols:
        return out
    return out.withColumns(cols)


def engineer_weather(df: DataFrame) -> DataFrame:
    """Temperature band, climate severity index, extreme-weather flag."""
    out = apply_bands(df, (WEATHER_TEMPERATURE_BAND,))
    parts = {"abs_temp": F.abs(F.col("Temperature_C")) if _has(out, "Temperature_C") else None}
    for c in ("Humidity_Pct", "Wind_Speed_kmh", "Precipitation_mm"):
        parts[c] = F.col(c) if _has(out, c) else None
    if any(v is None for v in parts.values()):
        return out
    s = S.as_scalar(S.extrema(out, parts))
    index = None
    for name, w in CLIMATE_WEIGHTS:
        lo, hi = s.getField(f"{name}_min"), s.getField(f"{name}_max")
        term = F.lit(w) * (parts[name] - lo) / (hi - lo + F.lit(1e-9))
        index = term if index is None else index + term
    csi = round_half_even(index, 4)
    return out.withColumns({
        "Climate_Severity_Index": csi,
        "Extreme_Weather_Flag": F.coalesce(csi > 0.7, F.lit(False)),
    })


ENGINEERS = {
    "fleet_readiness": engineer_fleet_readiness,
    "battery": engineer_battery,
    "charging_sessions": engineer_charging_sessions,
    "carbon": engineer_carbon,
    "weather": engineer_weather,
}


def engineer_catalog(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Derive features for the five tables that have them; others pass through."""
    return {k: (ENGINEERS[k](df) if k in ENGINEERS else df) for k, df in tables.items()}


def cycle_normalized(df: DataFrame, battery: str = "Battery_ID", cycle: str = "Cycle_Number",
                     target: str = "Cycle_Normalized") -> DataFrame:
    """Fill missing ``Cycle_Normalized`` with cycle / the battery's largest
    cycle. The per-battery maximum is a partial aggregate joined back on the
    battery id (no window, so one battery's rows never have to sit in one
    task; adaptive execution splits a hot battery's join partition)."""
    maxes = df.groupBy(battery).agg(F.max(cycle).alias("__max_cycle"))
    joined = df.join(maxes, on=df[battery].eqNullSafe(maxes[battery]), how="left").drop(maxes[battery])
    filled = F.when(F.col("__max_cycle") != 0, F.col(cycle) / F.col("__max_cycle"))
    # NaN is a missing value here, as null is.
    existing = F.when(~F.isnan(F.col(target)), F.col(target)) if target in df.columns else F.lit(None).cast("double")
    return joined.withColumn(target, F.coalesce(existing, filled)).select(
        *df.columns, *([] if target in df.columns else [target]))
