"""Parameters of one segmentation run."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Reward perks in tie-break order, each with the score and rank column behind it.
PERKS = (
    ("free_checkedbag", "avg_luggage_per_user", "free_checkedbag_rank"),
    ("free_meal", "long_crowdy_index", "free_meal_rank"),
    ("free_hotel_night_with_flight", "scaled_max_distance", "free_hotel_night_rank"),
    ("free_cancellation", "free_cancel_index", "free_cancel_rank"),
    ("exclusive_discounts", "bargain_hunter_index", "exclusive_discount_rank"),
)
PERK_LABELS = tuple(p[0] for p in PERKS)
SCORE_COLUMNS = tuple(p[1] for p in PERKS)
RANK_COLUMNS = tuple(p[2] for p in PERKS)


@dataclass(frozen=True)
class SegmentConfig:
    """What defines the active cohort and how outliers and ties are treated.

    ``cutoff``: sessions starting at or after this instant count.
    ``until``: if set, only sessions starting before this instant count (an
    as-of run, e.g. a month-end snapshot).
    ``more_than``: a user is active with more than this many joined rows.
    ``fence_factor``: k in the fences Q1 - k*IQR and Q3 + k*IQR.
    ``nulls_first``: NULL scores rank ahead of every number.
    ``empty_range``: what scaling by the cohort's extremes does when they are
    equal: ``"fail"`` stops the run (the default: a silent NULL would put every
    user first in the cancellation ranking), ``"zero"`` scales every value to 0.
    Runs of several groups may ``"skip"`` such a group; it then has no scores
    and is listed in ``Segmentation.failed_groups``.
    """

    cutoff: str = "2023-01-04 00:00:00"
    until: str | None = None
    more_than: int = 7
    fence_factor: float = 1.5
    nulls_first: bool = True
    empty_range: str = "fail"

    def with_(self, **changes) -> "SegmentConfig":
        return replace(self, **changes)


DEFAULT = SegmentConfig()
