"""Column builders: every function here returns a JVM-side Spark Column."""

from wayfarer.functions.geo import EARTH_RADIUS_KM, haversine_km, km_to_mm
from wayfarer.functions.numeric import (
    TIE_SCALE,
    exact_mean,
    fail_if_empty_range,
    minmax,
    minmax_keep_zero,
    round_mean_half_away,
    tie_key,
)

__all__ = [
    "EARTH_RADIUS_KM", "haversine_km", "km_to_mm", "TIE_SCALE", "exact_mean",
    "fail_if_empty_range", "minmax", "minmax_keep_zero", "round_mean_half_away",
    "tie_key",
]
