"""Reusable DataFrame -> DataFrame operators built from Spark built-ins."""

from wayfarer.operators.bounds import column_bounds
from wayfarer.operators.joins import join_bookings, skew_safe_left_join, split_hot_lookup_join
from wayfarer.operators.masking import approx_iqr_fences, fence_row, iqr_fences, iqr_mask
from wayfarer.operators.ordstats import exact_quantiles, ordered_positions, rank_desc
from wayfarer.operators.small import materialize_small

__all__ = [
    "column_bounds", "join_bookings", "skew_safe_left_join", "split_hot_lookup_join",
    "approx_iqr_fences", "fence_row", "iqr_fences", "iqr_mask", "exact_quantiles",
    "ordered_positions", "rank_desc", "materialize_small",
]
