"""Great-circle distance between two points given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for every distance the jobs report.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km; NULL when any coordinate is NULL.

    a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2), capped at 1 so
    that rounding never pushes asin out of its domain, d = 2 R asin(sqrt(a)).
    The cap is a ``when`` rather than ``least`` because ``least`` skips NULLs
    and would turn a missing coordinate into the antipodal distance.
    """
    p1 = F.radians(lat1.cast("double"))
    p2 = F.radians(lat2.cast("double"))
    dphi = p2 - p1
    dlmb = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def km_to_mm(km: Column) -> Column:
    """Distance in whole millimetres, as a long.

    Sums of millimetres are exact and independent of summation order, so a
    per-user total does not change with partitioning.
    """
    return F.round(km * 1_000_000.0).cast("long")
