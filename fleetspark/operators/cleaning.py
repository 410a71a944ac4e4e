"""Cleaning operators and the fixed per-table cleaning recipes.

Recipe order matters and is fixed: drop exact duplicates, parse dates, coerce
numbers, impute medians, clip, normalise text, flag outliers. So duplicates
are judged on raw values, medians come from deduplicated but unclipped values
and outlier fences from imputed, clipped values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from fleetspark.functions.dates import parse_timestamp_text
from fleetspark.functions.numeric import clip, nan_to_null, to_double
from fleetspark.functions.text import title_case
from fleetspark.operators import stats as S
from fleetspark.sources.catalog import CONTRACTS


def _present(df: DataFrame, columns) -> list[str]:
    have = set(df.columns)
    return [c for c in columns if c in have]


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (nulls and NaN compare equal), keeping one.
    Partial aggregation collapses copies before the shuffle."""
    return df.dropDuplicates()


def coerce_numeric(df: DataFrame, columns) -> DataFrame:
    """Declared-numeric columns become double; text that is not a plain number
    and NaN become null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = _present(df, columns)
    return df.withColumns({c: to_double(F.col(c), types[c]) for c in cols}) if cols else df


def parse_timestamps(df: DataFrame, columns) -> DataFrame:
    cols = _present(df, columns)
    return df.withColumns({c: parse_timestamp_text(F.col(c)) for c in cols}) if cols else df


def impute_numeric(df: DataFrame, columns, strategy: str = "median", method: str | None = None) -> DataFrame:
    """Fill nulls (and NaN) with the column's mean, 0, or interpolated median
    (any other strategy). A column with no values stays null unless 'zero'."""
    cols = _present(df, columns)
    if not cols:
        return df
    if strategy == "zero":
        return df.withColumns({c: F.coalesce(nan_to_null(F.col(c)), F.lit(0.0)) for c in cols})
    if strategy == "mean":
        fitted = df.agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(c) for c in cols])
        s = S.as_scalar(fitted)
        return df.withColumns({c: F.coalesce(nan_to_null(F.col(c)), s.getField(c)) for c in cols})
    fitted = S.quantiles(df.select([nan_to_null(F.col(c).cast("double")).alias(c) for c in cols]),
                         cols, [0.5], method)
    s = S.as_scalar(fitted)
    return df.withColumns({c: F.coalesce(nan_to_null(F.col(c)), s.getField(c)[0]) for c in cols})


def impute_categorical(df: DataFrame, columns, fill_value: str = "Unknown") -> DataFrame:
    cols = _present(df, columns)
    return df.fillna(fill_value, subset=cols) if cols else df


def normalize_text(df: DataFrame, columns) -> DataFrame:
    cols = _present(df, columns)
    return df.withColumns({c: title_case(F.col(c)) for c in cols}) if cols else df


def clip_ranges(df: DataFrame, ranges) -> DataFrame:
    """Cap each (column, lo, hi) to [lo, hi]; null stays null."""
    cols = {c: clip(F.col(c), lo, hi) for c, lo, hi in ranges if c in df.columns}
    return df.withColumns(cols) if cols else df


def outlier_fences(df: DataFrame, columns, multiplier: float = 1.5, method: str | None = None) -> DataFrame:
    """One row: for each column a struct of q1, q3, lo and hi fences."""
    q = S.quantiles(df, columns, [0.25, 0.75], method)
    m = F.lit(float(multiplier))
    return q.select([
        F.struct(
            F.col(c)[0].alias("q1"), F.col(c)[1].alias("q3"),
            (F.col(c)[0] - m * (F.col(c)[1] - F.col(c)[0])).alias("lo"),
            (F.col(c)[1] + m * (F.col(c)[1] - F.col(c)[0])).alias("hi"),
        ).alias(c)
        for c in columns
    ])


def flag_outliers(df: DataFrame, columns, multiplier: float = 1.5, method: str | None = None) -> DataFrame:
    """Add ``<col>_outlier``: strictly outside [Q1 - m IQR, Q3 + m IQR] with
    interpolated quartiles; null is false. No rows are removed."""
    cols = _present(df, columns)
    if not cols:
        return df
    fences = S.as_scalar(outlier_fences(df, cols, multiplier, method))
    return df.withColumns({
        f"{c}_outlier": F.coalesce(
            (F.col(c) < fences.getField(c).getField("lo")) | (F.col(c) > fences.getField(c).getField("hi")),
            F.lit(False),
        )
        for c in cols
    })


def flag_bad_coordinates(df: DataFrame, lat: str = "Latitude", lon: str = "Longitude",
                         flag: str = "invalid_coordinates") -> DataFrame:
    """abs(lat) > 90 or abs(lon) > 180; null is not invalid."""
    if lat not in df.columns or lon not in df.columns:
        return df
    bad = (F.abs(F.col(lat)) > 90) | (F.abs(F.col(lon)) > 180)
    return df.withColumn(flag, F.coalesce(bad, F.lit(False)))


@dataclass(frozen=True)
class CleaningRecipe:
    key: str
    numeric: tuple[str, ...]
    impute: tuple[str, ...]
    timestamps: tuple[str, ...] = ()
    clip: tuple[tuple[str, float, float], ...] = ()
    titles: tuple[str, ...] = ()
    outliers: tuple[str, ...] = ()
    coordinates: tuple[str, str] | None = None


def _recipe(key, **kw) -> CleaningRecipe:
    c = CONTRACTS[key]
    kw.setdefault("impute", c.numeric)
    return CleaningRecipe(key=key, numeric=c.numeric, timestamps=c.timestamps, **kw)


RECIPES: dict[str, CleaningRecipe] = {
    "battery": _recipe(
        "battery", clip=(("State_of_Health", 0, 1),),
        titles=("Health_Zone", "Temperature_Zone"),
        outliers=("Voltage_V", "Temperature_C", "Capacity_Ah"),
    ),
    "carbon": _recipe(
        "carbon",
        clip=(("EV_Readiness_Score", 0, 1), ("Net_Zero_Progress_Pct", 0, 100), ("Vehicle_Health_Score", 0, 100)),
        titles=("Vehicle_Type", "Route_Type"),
        outliers=("Annual_CO2_Emissions_kg", "Annual_CO2_Saving_kg"),
    ),
    "charging_sessions": _recipe(
        "charging_sessions", clip=(("SOC_Start_Pct", 0, 100), ("SOC_End_Pct", 0, 100)),
        titles=("Charger_Type", "User_Type"),
        outliers=("Charging_Rate_kW", "Energy_Consumed_kWh"),
    ),
    "charging_stations": _recipe(
        "charging_stations", impute=("Power_kW", "Availability_Pct"),
        titles=("Charger_Type", "City", "State"), coordinates=("Latitude", "Longitude"),
    ),
    "fleet_readiness": _recipe(
        "fleet_readiness", clip=(("EV_Readiness_Score", 0, 1), ("Health_Score", 0, 100)),
        titles=("Vehicle_Type", "Route_Info", "Road_Conditions"),
        outliers=("Fuel_Consumption", "Usage_Hours"),
    ),
    "fleet_routes": _recipe(
        "fleet_routes", titles=("Vehicle_Type", "Road_Type", "Traffic_Level"),
        outliers=("Distance_km", "Average_Speed_kmh"),
    ),
    "carbon_reference": _recipe(
        "carbon_reference", titles=("Fuel_Type", "Vehicle_Class", "Manufacturer"),
    ),
    "weather": _recipe(
        "weather", clip=(("Humidity_Pct", 0, 100), ("Temperature_C", -60, 60)),
        titles=("Season", "Weather_Condition", "City", "Country"),
        outliers=("Wind_Speed_kmh", "Precipitation_mm"),
    ),
}


def prepare_numeric(df: DataFrame, recipe: CleaningRecipe) -> DataFrame:
    """Steps 1-3 of a recipe: deduplicate, parse dates, coerce numbers."""
    out = dedupe_rows(df)
    out = parse_timestamps(out, recipe.timestamps)
    return coerce_numeric(out, recipe.numeric)


def finish_cleaning(prepared: DataFrame, recipe: CleaningRecipe, method: str | None = None) -> DataFrame:
    """Steps 4-7 of a recipe on the output of ``prepare_numeric``."""
    out = impute_numeric(prepared, recipe.impute, "median", method)
    out = clip_ranges(out, recipe.clip)
    out = normalize_text(out, recipe.titles)
    if recipe.coordinates:
        out = flag_bad_coordinates(out, *recipe.coordinates)
    return flag_outliers(out, recipe.outliers, 1.5, method)


def clean_table(df: DataFrame, recipe: CleaningRecipe, method: str | None = None) -> DataFrame:
    """Run a table's recipe (lazily). Steps whose columns are absent are
    skipped. The deduplicated rows feed three scans (medians, fences and the
    output); callers that run it once should prefer ``clean_materialized``."""
    return finish_cleaning(prepare_numeric(df, recipe), recipe, method)


class clean_materialized:
    """Context manager: the deduplicated, coerced rows are persisted once so
    the median pass, the fence pass and the output do not each repeat the
    deduplication shuffle; they are released on exit.

        with clean_materialized(raw, recipe) as cleaned:
            cleaned.write.parquet(path)
    """

    def __init__(self, df: DataFrame, recipe: CleaningRecipe, method: str | None = None):
        self._prepared = prepare_numeric(df, recipe).persist(StorageLevel.MEMORY_AND_DISK)
        self.cleaned = finish_cleaning(self._prepared, recipe, method)

    def __enter__(self) -> DataFrame:
        return self.cleaned

    def __exit__(self, *exc) -> None:
        self._prepared.unpersist()


def clean_catalog(tables: dict[str, DataFrame], method: str | None = None):
    """Clean every table that has a recipe; others are dropped. Returns
    (cleaned tables, {key: error}) - a failing recipe does not stop the rest."""
    cleaned, failures = {}, {}
    for key, df in tables.items():
        if key not in RECIPES:
            continue
        try:
            cleaned[key] = clean_table(df, RECIPES[key], method)
        except Exception as exc:  # report and continue with the other tables
            failures[key] = f"{type(exc).__name__}: {exc}"
    return cleaned, failures


__all__ = [
    "RECIPES",
    "CleaningRecipe",
    "clean_catalog",
    "clean_materialized",
    "clean_table",
    "finish_cleaning",
    "clip_ranges",
    "coerce_numeric",
    "dedupe_rows",
    "flag_bad_coordinates",
    "flag_outliers",
    "impute_categorical",
    "impute_numeric",
    "normalize_text",
    "outlier_fences",
    "parse_timestamps",
    "prepare_numeric",
]
