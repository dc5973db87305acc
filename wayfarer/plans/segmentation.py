"""Outlier masking, perk scores, ranks and the perk assignment.

masked features -> five affinity scores -> a global descending rank per score
-> each user gets the perk with the smallest rank, ties broken by perk order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.config import DEFAULT, PERK_LABELS, PERKS, RANK_COLUMNS, SCORE_COLUMNS, SegmentConfig
from wayfarer.functions.numeric import (
    fail_if_empty_range,
    minmax_keep_zero,
    round_mean_half_away,
    tie_key,
)
from wayfarer.operators.masking import approx_iqr_fences, iqr_fences, iqr_mask
from wayfarer.operators.ordstats import rank_desc
from wayfarer.operators.ordstats import MAX_GROUPS
from wayfarer.operators.small import materialize_small, with_constants
from wayfarer.plans.features import cohort_features
from wayfarer.session import stage
from wayfarer.sources.tables import Tables

# The eleven features masked by interquartile fences, with their masked names.
MASKED = {
    "num_of_trips": "num_of_trips_per_user",
    "max_distance": "max_distance_per_user",
    "ads_per_km": "ads_per_km_user",
    "avg_luggage_pieces": "avg_luggage_per_user",
    "avg_clicks": "avg_clicks_per_user",
    "total_prediscount_spent_hotel": "total_hotels_spent",
    "avg_hotel_discount": "avg_discount_hotel",
    "total_prediscount_spent_flight": "total_flights_spent",
    "avg_flight_discount": "avg_discount_flight",
    "avg_rooms_booked": "avg_rooms_booked_per_user",
    "avg_nights": "avg_nights_per_user",
}
PASSED = ["total_booked_flights", "total_booked_hotels", "discount_flight_proportion",
          "discount_hotel_proportion", "mean_session_time", "cancellation_proportion"]
MASKED_COLUMNS = ["user_id", *PASSED, *MASKED.values()]


class Segmentation:
    """One segmentation run over a set of tables, with its intermediate results.

    Intermediate tables that several steps read (the cohort features and the
    scores) are staged once, so the expensive join and aggregation run once.
    """

    def __init__(self, tables: Tables, cfg: SegmentConfig = DEFAULT, staged: bool = True,
                 approx_quartiles: bool = False, features: DataFrame | None = None,
                 group_cols: tuple[str, ...] = ()):
        """``features`` and ``group_cols`` run many segmentations at once: the
        feature rows carry the group columns (e.g. a snapshot month), and every
        statistic (fences, extremes, ranks) is computed per group."""
        self.tables = tables
        self.cfg = cfg
        self.group_cols = tuple(group_cols)
        if features is None:
            features = cohort_features(tables, cfg)
        self.features = stage(features) if staged else features
        self.cohort_size = self._largest_cohort() if staged else None
        self.failed_groups = []
        self._staged = staged
        self._approx = approx_quartiles
        self._fences = None
        self._masked = None
        self._extremes = None
        self._scores = None

    def _largest_cohort(self) -> int:
        """Users of the run, or of its largest group."""
        if not self.group_cols:
            return self.features.count()
        sizes = self.features.groupBy(*self.group_cols).agg(F.count(F.lit(1)).alias("users"))
        return sizes.agg(F.max("users")).first()[0] or 0

    @property
    def fences(self) -> DataFrame:
        if self._fences is None:
            cols = self.features.select(*self.group_cols, *MASKED)
            if self._approx:
                self._fences = approx_iqr_fences(cols, list(MASKED), self.cfg.fence_factor)
            else:
                self._fences = iqr_fences(cols, list(MASKED), self.cfg.fence_factor,
                                          rows=self.cohort_size, group_cols=self.group_cols)
        return self._fences

    @property
    def masked_full(self) -> DataFrame:
        """Masked features plus the rounded mean flight discount, kept only if unmasked."""
        if self._masked is None:
            base = self.features.withColumn(
                "_fd_r4", round_mean_half_away(F.col("fd_cents"), F.col("fd_n"), 4))
            masked = iqr_mask(base, list(MASKED), MASKED, fences=self.fences,
                              group_cols=self.group_cols)
            self._masked = masked.withColumn(
                "avg_discount_flight_r4",
                F.when(F.col("avg_discount_flight").isNotNull(), F.col("_fd_r4"))).drop("_fd_r4")
        return self._masked

    @property
    def masked(self) -> DataFrame:
        return self.masked_full.select(*self.group_cols, *MASKED_COLUMNS)

    @property
    def extremes(self) -> DataFrame:
        """The ranges that the cohort's masked features are scaled by."""
        if self._extremes is None:
            self._extremes = cohort_extremes(self.masked_full, self.group_cols)
        return self._extremes

    @property
    def scores(self) -> DataFrame:
        if self._scores is None:
            extremes = self.extremes
            if self.cfg.empty_range == "skip":
                empty = _has_empty_range()
                self.failed_groups += [tuple(r) for r in extremes.where(empty)
                                       .select(*self.group_cols).collect()]
                extremes = extremes.where(~empty)
            scored = perk_score_columns(self.masked_full, self.group_cols, self.cfg.empty_range,
                                        extremes)
            ranked = rank_scores(scored, self.cfg.nulls_first, rows_per_perk=self.cohort_size,
                                 group_cols=self.group_cols)
            self._scores = stage(ranked) if self._staged else ranked
        return self._scores

    @property
    def perk_scores(self) -> DataFrame:
        return self.scores.select(*self.group_cols, "user_id", *SCORE_COLUMNS, *RANK_COLUMNS)

    @property
    def segments(self) -> DataFrame:
        return assign_best_rank(self.scores).select(*self.group_cols, "user_id",
                                                    "segment_perk_assigned")


_SCALED_BY_COHORT = ("max_distance_per_user", "num_of_trips_per_user", "ads_per_km_user")


def _scaled(x: Column, column: str, empty_range: str = "fail") -> Column:
    lo, hi = F.col(f"{column}__lo"), F.col(f"{column}__hi")
    if empty_range == "zero":
        degenerate = F.when(x.isNotNull(), F.lit(0.0))
    elif empty_range in ("fail", "skip"):
        degenerate = fail_if_empty_range(lo, hi, column)
    else:
        raise ValueError(f"unknown empty_range policy {empty_range!r}")
    return F.when(hi == lo, degenerate).otherwise(minmax_keep_zero(x, lo, hi))


def cohort_extremes(masked: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """The range of each cohort-scaled feature, one row per group, as a local table."""
    return materialize_small(
        masked.groupBy(*group_cols).agg(*[F.min(c).alias(f"{c}__lo") for c in _SCALED_BY_COHORT],
                                        *[F.max(c).alias(f"{c}__hi") for c in _SCALED_BY_COHORT]),
        MAX_GROUPS, "cohort extremes")


def _has_empty_range() -> Column:
    """True for extremes among which a feature has a single value to scale by."""
    same = [F.coalesce(F.col(f"{c}__lo") == F.col(f"{c}__hi"), F.lit(False))
            for c in _SCALED_BY_COHORT]
    return same[0] | same[1] | same[2]


def perk_score_columns(masked: DataFrame, group_cols: tuple[str, ...] = (),
                       empty_range: str = "fail", extremes: DataFrame | None = None) -> DataFrame:
    """The five perk scores (plus the scaled helpers) from masked features.

    Distance, trips and dollars-per-km are scaled by the extremes of their
    masked values (before NULLs are replaced by 0), with 0 kept as 0.  Groups
    without a row in given ``extremes`` are left out.
    """
    g = list(group_cols)
    if extremes is None:
        extremes = cohort_extremes(masked, group_cols)
    d = (masked.join(F.broadcast(extremes), g) if g
         else with_constants(masked, extremes, what="cohort extremes"))
    c = F.col
    scaled_trips = _scaled(c("num_of_trips_per_user"), "num_of_trips_per_user", empty_range)
    ads_scaled = _scaled(c("ads_per_km_user"), "ads_per_km_user", empty_range)
    r4 = c("avg_discount_flight_r4").cast("double")
    return d.select(
        *g, "user_id",
        F.coalesce(c("avg_luggage_per_user"), F.lit(0.0)).alias("avg_luggage_per_user"),
        (F.coalesce(c("avg_rooms_booked_per_user"), F.lit(0.0))
         + F.coalesce(c("avg_nights_per_user"), F.lit(0.0))).alias("long_crowdy_index"),
        _scaled(F.coalesce(c("max_distance_per_user"), F.lit(0.0)), "max_distance_per_user",
                empty_range)
        .alias("scaled_max_distance"),
        scaled_trips.alias("scaled_num_trips"),
        (scaled_trips + c("cancellation_proportion")).alias("free_cancel_index"),
        ads_scaled.alias("ads_scaled"),
        F.coalesce(r4 + c("discount_flight_proportion") + F.coalesce(ads_scaled, F.lit(0.0)),
                   F.lit(0.0)).alias("bargain_hunter_index"),
    )


def rank_scores(scored: DataFrame, nulls_first: bool = True,
                rows_per_perk: int | None = None, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add the five global descending ranks, ties judged to 9 decimals.

    The scores are unpivoted into (user_id, perk, score) so that one
    distributed rank computes all five rankings; the pivot back to one row
    per user carries the other columns along, so no join is needed.
    """
    g = list(group_cols)
    others = [c for c in scored.columns if c != "user_id" and c not in g]
    first = PERKS[0][0]
    long = scored.select(
        *g, "user_id", *others,
        F.explode(F.array(*[
            F.struct(F.lit(label).alias("perk"), F.col(score).alias("score"))
            for label, score, _ in PERKS])).alias("_p"))
    # one of the five rows carries the other columns through the shuffles
    long = long.select(*g, "user_id", "_p.perk", tie_key(F.col("_p.score")).alias("_key"),
                       F.when(F.col("_p.perk") == first, F.struct(*others)).alias("_row"))
    ranked = rank_desc(long, [*g, "perk"], "_key", "perk_rank", spread_cols=["user_id"],
                       nulls_first=nulls_first, rows_per_group=rows_per_perk)
    wide = ranked.groupBy(*g, "user_id").agg(
        F.max("_row").alias("_row"),
        *[F.max(F.when(F.col("perk") == label, F.col("perk_rank"))).alias(rank)
          for label, _, rank in PERKS])
    return wide.select(*g, "user_id", *[F.col(f"_row.{c}").alias(c) for c in others],
                       *RANK_COLUMNS)


def affinity_long(scores: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per user and perk with its score and rank (plus any group ``keys``)."""
    return scores.select(
        *keys, "user_id",
        F.explode(F.array(*[
            F.struct(F.lit(label).alias("perk"), F.col(score).alias("score"),
                     F.col(rank).alias("perk_rank"))
            for label, score, rank in PERKS])).alias("_p")
    ).select(*keys, "user_id", "_p.perk", "_p.score", "_p.perk_rank")


def assign_best_rank(scores: DataFrame) -> DataFrame:
    """Add best_rank and the perk holding it; earlier perks win ties."""
    best = F.least(*[F.col(r) for r in RANK_COLUMNS])
    label = None
    for perk, _, rank in PERKS[:-1]:
        cond = F.col(rank) == F.col("best_rank")
        label = F.when(cond, F.lit(perk)) if label is None else label.when(cond, F.lit(perk))
    label = label.otherwise(F.lit(PERK_LABELS[-1]))
    return scores.withColumn("best_rank", best).withColumn("segment_perk_assigned", label)


def segment_users(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """The perk assigned to every active user, ordered by user_id."""
    return Segmentation(tables, cfg).segments.orderBy(F.col("user_id").asc_nulls_last())
