"""Battery analytics: latest cycle, cycle history, capacity fade, ambient
climate, fallback health scores and the weakest batteries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.numeric import nan_to_null, round_half_even
from fleetspark.operators.heuristics import (
    LIBRARY_PRESET,
    SERVICE_PRESET,
    health_zone,
    heuristic_rul,
    heuristic_soh,
)
from fleetspark.operators.ranking import dense_step


def latest_battery_cycle(df: DataFrame, bid: str = "Battery_ID", cycle: str = "Cycle_Number") -> DataFrame:
    """Per battery, its row at the highest cycle; among rows at that cycle the
    lower SOH, then capacity, then voltage wins (nulls last), then the other
    columns, so the choice is total. A grouped ``min`` over a sort-key struct
    aggregates partially before the shuffle (no window over a hot battery)."""
    def low_first(c):
        v = nan_to_null(F.col(c)) if c in df.columns else F.lit(None).cast("double")
        return [v.isNull(), v]

    key = [-F.col(cycle)]
    for c in ("State_of_Health", "Capacity_Ah", "Voltage_V"):
        key += low_first(c)
    packed = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key)], F.struct(*df.columns).alias("row"))
    best = (df.where(F.col(bid).isNotNull() & F.col(cycle).isNotNull())
            .groupBy(bid).agg(F.min(packed).alias("b")))
    return best.select("b.row.*")


def battery_cycle_history(df: DataFrame, bid: str = "Battery_ID", cycle: str = "Cycle_Number") -> DataFrame:
    """Capacity and temperature by cycle with the 1-based step of each row in
    its battery (ordered by cycle, capacity, temperature, nulls last)."""
    base = df.where(F.col(bid).isNotNull()).select(bid, cycle, "Capacity_Ah", "Temperature_C")
    return dense_step(base, bid, [F.col(cycle).asc_nulls_last(), F.col("Capacity_Ah").asc_nulls_last(),
                                  F.col("Temperature_C").asc_nulls_last()], "step")


def capacity_fade_trend(df: DataFrame, bid: str = "Battery_ID", x: str = "Cycle_Number",
                        y: str = "Capacity_Ah", min_points: int = 5) -> DataFrame:
    """Least-squares line of capacity on cycle per battery with more than
    ``min_points`` readings, and its value at the battery's largest cycle."""
    xv, yv = nan_to_null(F.col(x).cast("double")), nan_to_null(F.col(y).cast("double"))
    fit = (df.where(xv.isNotNull() & yv.isNotNull())
           .groupBy(bid).agg(F.count(F.lit(1)).alias("n_points"), F.regr_slope(yv, xv).alias("slope"),
                             F.regr_intercept(yv, xv).alias("intercept"), F.max(xv).alias("__xmax")))
    return fit.where(F.col("n_points") > min_points).select(
        bid, "n_points", "slope", "intercept",
        (F.col("intercept") + F.col("slope") * F.col("__xmax")).alias("fitted_last"))


# Weather columns averaged per whole degree and their names on battery rows.
AMBIENT_COLUMNS = (("Humidity_Pct", "Ambient_Humidity_Pct"), ("Wind_Speed_kmh", "Ambient_Wind_Speed_kmh"),
                   ("Precipitation_mm", "Ambient_Precipitation_mm"))


def battery_weather_enrichment(battery: DataFrame, weather: DataFrame) -> DataFrame:
    """Attach weather means over rows whose floor(temperature) equals the
    battery row's. Temperatures of cleaned weather are clipped to [-60, 60],
    so the per-degree table has at most 121 rows and is broadcast."""
    per_degree = weather.where(F.col("Temperature_C").isNotNull()).groupBy(
        F.floor(F.col("Temperature_C")).alias("__deg")).agg(
        *[F.avg(nan_to_null(F.col(src))).alias(dst) for src, dst in AMBIENT_COLUMNS])
    keyed = battery.withColumn("__deg", F.floor(nan_to_null(F.col("Temperature_C"))))
    return keyed.join(F.broadcast(per_degree), "__deg", "left").select(
        *battery.columns, *[dst for _, dst in AMBIENT_COLUMNS])


def battery_heuristic(df: DataFrame) -> DataFrame:
    """Fallback SOH and RUL of every row in both presets, with a health zone."""
    c, t = F.col("Cycle_Number"), nan_to_null(F.col("Temperature_C"))
    soh = heuristic_soh(c, t, SERVICE_PRESET)
    return df.select(
        "Battery_ID", "Cycle_Number", "Temperature_C",
        round_half_even(soh, 4).alias("soh_service"),
        heuristic_rul(c, SERVICE_PRESET).alias("rul_service"),
        round_half_even(heuristic_soh(c, t, LIBRARY_PRESET), 4).alias("soh_library"),
        heuristic_rul(c, LIBRARY_PRESET).alias("rul_library"),
        health_zone(soh).alias("health_zone"),
    )


def weakest_batteries(latest: DataFrame, k: int = 3) -> DataFrame:
    """The k lowest SOH values at the latest cycle, ties by smaller id."""
    soh = nan_to_null(F.col("State_of_Health"))
    order = [F.col("State_of_Health").asc(), F.col("Battery_ID").asc()]
    top = latest.where(soh.isNotNull()).orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "Battery_ID", "Cycle_Number", "State_of_Health", "Health_Zone")
