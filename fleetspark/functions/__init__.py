"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from fleetspark.functions.bands import BandSpec, right_closed_band, left_closed_category
from fleetspark.functions.dates import parse_timestamp_text
from fleetspark.functions.geo import EARTH_RADIUS_KM, haversine_km, proximity_decay
from fleetspark.functions.numeric import (
    clip,
    nan_to_null,
    round_half_even,
    to_double,
)
from fleetspark.functions.text import strip_whitespace, title_case

__all__ = [
    "BandSpec",
    "EARTH_RADIUS_KM",
    "clip",
    "haversine_km",
    "left_closed_category",
    "nan_to_null",
    "parse_timestamp_text",
    "proximity_decay",
    "right_closed_band",
    "round_half_even",
    "strip_whitespace",
    "title_case",
    "to_double",
]
