"""Reports over one segmentation run: sizes, profiles, ranks, fences, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.config import DEFAULT, PERK_LABELS, RANK_COLUMNS, SCORE_COLUMNS, SegmentConfig
from wayfarer.operators.joins import skew_safe_left_join
from wayfarer.operators.masking import fence_row
from wayfarer.operators.small import local_table, materialize_small, with_constants
from wayfarer.plans.features import (
    FEATURES,
    feature_columns,
    joined_rows,
    per_user_sums,
    scaling_bounds,
    since_cutoff,
    ts,
)
from wayfarer.plans.segmentation import MASKED, Segmentation, affinity_long, assign_best_rank
from wayfarer.sources.tables import Tables


def segment_detail(seg: Segmentation) -> DataFrame:
    """Five scores, five ranks, best rank and the assigned perk per active user."""
    return assign_best_rank(seg.scores).select(
        "user_id", *SCORE_COLUMNS, *RANK_COLUMNS, "best_rank", "segment_perk_assigned")


def affinity_ranks(seg: Segmentation) -> DataFrame:
    """One row per active user and perk: the graded membership behind the labels."""
    return affinity_long(seg.scores)


def segment_sizes(seg: Segmentation) -> DataFrame:
    """Users per assigned perk and their share of the cohort."""
    counts = seg.segments.groupBy("segment_perk_assigned").agg(F.count(F.lit(1)).alias("users"))
    counts = materialize_small(counts, len(PERK_LABELS), "segment sizes")
    total = counts.agg(F.sum("users").alias("_total"))
    return with_constants(counts, total, what="cohort size").select(
        "segment_perk_assigned", "users",
        (F.col("users").cast("double") / F.col("_total").cast("double")).alias("share"))


def segment_profile(seg: Segmentation) -> DataFrame:
    """Size and mean affinity scores of each perk segment."""
    d = assign_best_rank(seg.scores)
    return d.groupBy("segment_perk_assigned").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("avg_luggage_per_user").alias("mean_luggage"),
        F.avg("long_crowdy_index").alias("mean_crowdy"),
        F.avg("scaled_max_distance").alias("mean_distance"),
        F.avg("free_cancel_index").alias("mean_cancel"),
        F.avg("bargain_hunter_index").alias("mean_bargain"))


def segment_feature_profile(seg: Segmentation) -> DataFrame:
    """Members and the mean of each of the seventeen behaviour features per perk.

    The features are the unmasked ones of ``user_features``, so the table
    tells what the members of a segment actually do (trips, bags, spend,
    discounts) rather than how they score.  The labels and the features are
    joined on user_id, NULL-safe so the NULL user group keeps its label; both
    sides have one row per user, and the group-wise means are partial
    aggregates over five groups.
    """
    labels = seg.segments.select(F.col("user_id").alias("_uid"), "segment_perk_assigned")
    members = seg.features.select("user_id", *FEATURES).join(
        labels, F.col("user_id").eqNullSafe(F.col("_uid")))
    return members.groupBy("segment_perk_assigned").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.avg(c).alias(f"mean_{c}") for c in FEATURES]).orderBy("segment_perk_assigned")


def feature_quartiles(seg: Segmentation) -> DataFrame:
    """Exact quartiles and fences of the eleven masked features over the cohort."""
    return seg.fences.orderBy("_ord").select(
        "feature", "non_null", "q1", "q3", "lower_fence", "upper_fence")


def outlier_counts(seg: Segmentation) -> DataFrame:
    """Per masked feature: values before masking, values masked, below and above."""
    columns = list(MASKED)
    row = fence_row(seg.fences, columns)
    d = with_constants(seg.features.select(*columns), row, what="fences")
    aggs = []
    for c in columns:
        below = F.col(c) < F.col(f"{c}__lower")
        above = F.col(c) > F.col(f"{c}__upper")
        aggs += [F.count(c).alias(f"{c}__n"),
                 F.sum(F.when(below, 1).otherwise(0)).cast("long").alias(f"{c}__below"),
                 F.sum(F.when(above, 1).otherwise(0)).cast("long").alias(f"{c}__above")]
    counts = d.agg(*aggs)
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_ord"), F.lit(c).alias("feature"),
                 F.col(f"{c}__n").alias("non_null"), F.col(f"{c}__below").alias("below"),
                 F.col(f"{c}__above").alias("above"))
        for i, c in enumerate(columns)])).alias("r")).select("r.*")
    return long.orderBy("_ord").select(
        "feature", F.col("non_null").cast("long").alias("non_null"),
        (F.col("below") + F.col("above")).alias("masked"), "below", "above")


def rank_tie_blocks(seg: Segmentation) -> DataFrame:
    """Rank values shared by two or more users, per perk, with their common score."""
    a = affinity_long(seg.scores)
    return (a.groupBy("perk", "perk_rank")
            .agg(F.count(F.lit(1)).alias("users"), F.min("score").alias("score"))
            .where(F.col("users") >= 2))


def top_users_per_perk(seg: Segmentation, k: int = 100) -> DataFrame:
    """Users ranked in the top ``k`` of each perk; tied blocks stay whole."""
    a = affinity_long(seg.scores)
    return a.where(F.col("perk_rank") <= k).select("perk", "user_id", "perk_rank", "score")


def perk_score_summary(seg: Segmentation) -> DataFrame:
    """Range, mean, zeros and NULLs of each perk score over the cohort."""
    a = affinity_long(seg.scores)
    return a.groupBy("perk").agg(
        F.count(F.lit(1)).alias("users"),
        F.min("score").alias("lo"), F.max("score").alias("hi"), F.avg("score").alias("mean"),
        F.sum(F.when(F.col("score") == 0, 1).otherwise(0)).cast("long").alias("zeros"),
        F.sum(F.when(F.col("score").isNull(), 1).otherwise(0)).cast("long").alias("nulls"))


def normalized_country(col: F.Column) -> F.Column:
    """Home country with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def segment_by_country(seg: Segmentation, users: DataFrame) -> DataFrame:
    """Segment members per normalised home country."""
    s = seg.segments
    joined = skew_safe_left_join(s, users, "user_id", ["home_country"],
                                 spread_cols=["segment_perk_assigned"])
    return (joined.withColumn("country", normalized_country(F.col("home_country")))
            .groupBy("country", "segment_perk_assigned")
            .agg(F.count(F.lit(1)).alias("users")))


def campaign_audience(seg: Segmentation, users: DataFrame) -> DataFrame:
    """One row per segmented user with the perk and contact-free profile fields."""
    cols = ["home_country", "home_airport", "gender", "sign_up_date"]
    joined = skew_safe_left_join(seg.segments, users, "user_id", cols,
                                 spread_cols=["segment_perk_assigned"])
    return joined.select("user_id", "segment_perk_assigned", *cols)


def windowed_segments(tables: Tables, windows: list[tuple[str, str, str | None]],
                      cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Segmentations of several cohort windows, computed together.

    ``windows`` lists (name, start, end or None); a window's cohort counts the
    joined rows starting in [start, end).  Each joined row is repeated for the
    windows that hold it, features are summed per (window, user), and fences,
    extremes and ranks are computed per window.  Whole-table scaling bounds are
    shared, as in separate runs.
    """
    earliest = min(w[1] for w in windows)
    rows = joined_rows(tables, cfg.with_(cutoff=earliest, until=None))
    start = F.col("session_start")
    holds = [F.when((start >= ts(begin)) & (start < ts(end) if end else F.lit(True)), F.lit(name))
             for name, begin, end in windows]
    tagged = rows.withColumn("window", F.explode(F.array_compact(F.array(*holds))))
    sums = per_user_sums(tagged, keys=("window", "user_id"))
    features = feature_columns(sums, scaling_bounds(tables), keys=("window", "user_id"))
    features = features.where(F.col("n_rows") > cfg.more_than)
    return Segmentation(tables, cfg, features=features, group_cols=("window",)).segments


def segment_changes_between_cutoffs(tables: Tables, before: str = "2023-01-04 00:00:00",
                                    after: str = "2023-03-01 00:00:00",
                                    cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Users whose perk differs between two cohort cutoffs (NULL = not in that cohort).

    Both runs are computed in one pass; the labels are then paired per user
    with a grouped aggregation (no join), so a user id present in both runs
    meets its other label in the same group.
    """
    until = cfg.until
    both = windowed_segments(tables, [("before", before, until), ("after", after, until)], cfg)
    paired = both.groupBy("user_id").agg(
        F.max(F.when(F.col("window") == "before", F.col("segment_perk_assigned"))).alias("label_before"),
        F.max(F.when(F.col("window") == "after", F.col("segment_perk_assigned"))).alias("label_after"))
    return paired.where(~F.col("label_before").eqNullSafe(F.col("label_after")))


def segment_backtest(tables: Tables, cut: str = "2023-06-01 00:00:00",
                     cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """How the members of each perk segment behave after they were assigned to it.

    Segments rest on the sessions before ``cut`` alone.  Each member who returns
    gives one value per measure from the later joined rows, so busy members
    weigh no more than others.
    """
    start = F.col("session_start")
    members = Segmentation(tables.with_sessions(tables.sessions.where(start < ts(cut))), cfg).segments
    later = per_user_sums(joined_rows(
        tables.with_sessions(tables.sessions.where(start >= ts(cut))), cfg.with_(cutoff=cut)))
    ratio = lambda total, n: F.avg(F.try_divide(F.col(total).cast("double"), F.col(n)))
    follow_up = members.withColumnRenamed("user_id", "_member").join(
        later, F.col("_member").eqNullSafe(F.col("user_id")), "left")
    return follow_up.groupBy("segment_perk_assigned").agg(
        F.count(F.lit(1)).alias("users"), F.count("n_rows").alias("returned_users"),
        ratio("bags_sum", "bags_n").alias("mean_bags"),
        ratio("rooms_sum", "rooms_n").alias("mean_rooms"),
        ratio("nights_sum", "nights_n").alias("mean_nights"),
        F.avg(F.col("dist_max_mm").cast("double") / 1_000_000.0).alias("mean_max_km"),
        F.avg("trips").alias("mean_trips"),
        ratio("cancellations", "n_rows").alias("mean_cancel_share"),
        ratio("flight_discounts", "n_rows").alias("mean_discount_share"))


def segment_run_report(tables: Tables, cfg: SegmentConfig = DEFAULT,
                       seg: Segmentation | None = None) -> DataFrame:
    """Row counts at each stage of one run, from raw sessions to assigned users."""
    seg = seg or Segmentation(tables, cfg)
    spark = tables.sessions.sparkSession
    stages = [
        ("sessions_read", tables.sessions.count()),
        ("sessions_since_cutoff", since_cutoff(tables.sessions, cfg).count()),
        ("joined_rows", joined_rows(tables, cfg).count()),
        ("active_users", seg.features.count()),
        ("assigned_users", seg.segments.count()),
    ]
    return local_table(spark, [(i, s, int(n)) for i, (s, n) in enumerate(stages)],
                       "_ord int, stage string, rows long").orderBy("_ord").select(
        "stage", "rows")
