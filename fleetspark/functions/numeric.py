"""Numeric expressions: coercion, NaN handling, clipping and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from fleetspark.functions.text import strip_whitespace

# Plain decimal numbers with an optional exponent; anything else ('150kW',
# '1,200', '$12.50', 'n/a', '1d') is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; other values pass unchanged."""
    return F.when(~F.isnan(col), col)


def to_double(col: Column, source_type: DataType) -> Column:
    """Convert a column of the given stored type to double. Text is trimmed
    and must be a plain number, otherwise null; NaN becomes null."""
    if isinstance(source_type, StringType):
        text = strip_whitespace(col)
        return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))  # the pattern lets no NaN through
    return nan_to_null(col.cast("double") if isinstance(source_type, NumericType) else col.try_cast("double"))


def clip(col: Column, lo: float | None, hi: float | None) -> Column:
    """Cap to [lo, hi]; null stays null (``least``/``greatest`` would turn a
    null into a bound)."""
    out = col
    if lo is not None:
        out = F.when(out < F.lit(float(lo)), F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(float(hi)), F.lit(float(hi))).otherwise(out)
    return out


def round_half_even(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even, the way NumPy rounds
    (scale, ``rint``, unscale). Adding 0.0 turns -0.0 into 0.0."""
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
