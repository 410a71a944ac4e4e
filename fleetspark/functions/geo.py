"""Great-circle distance and the charging proximity decay."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km:
    a = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2),
    d = 2 R atan2(sqrt(a), sqrt(max(1 - a, 0)))."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.greatest(F.lit(1.0) - a, F.lit(0.0))))


def proximity_decay(distance_km: Column, half_life_km: float = 20.0) -> Column:
    """exp(-d / h); a null, NaN, infinite or negative distance gives 0.
    (h is the e-folding distance despite its name.)"""
    if not half_life_km > 0:
        raise ValueError("half_life_km must be positive")
    valid = (
        distance_km.isNotNull()
        & ~F.isnan(distance_km)
        & (distance_km >= 0)
        & (distance_km < F.lit(float("inf")))
    )
    return F.when(valid, F.exp(-distance_km / F.lit(float(half_life_km)))).otherwise(F.lit(0.0))
