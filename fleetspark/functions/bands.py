"""Binning of numbers into labelled bands."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BandSpec:
    """Right-closed bands (edges[i], edges[i+1]] named by ``labels``."""

    source: str
    target: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]
    default: str = "Unknown"
    absolute: bool = False

    def __post_init__(self):
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError(f"{self.target}: need one more edge than labels")


def right_closed_band(col: Column, edges, labels, default: str = "Unknown") -> Column:
    """Label of the band (lo, hi] holding the value; null or a value outside
    every band gives ``default``. ``Bucketizer`` is left-closed, hence this."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(float(lo))) & (col <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def left_closed_category(col: Column, thresholds, labels, below: str, null_label=None) -> Column:
    """First label whose threshold the value reaches (value >= threshold),
    scanning thresholds from the highest; ``below`` otherwise. Null gives
    ``null_label`` (null unless set)."""
    expr = F.when(col.isNull(), F.lit(null_label))
    for t, label in zip(thresholds, labels):
        expr = expr.when(col >= F.lit(float(t)), F.lit(label))
    return expr.otherwise(F.lit(below))
