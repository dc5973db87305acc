"""Approximate variants for very large inputs, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.masking import approx_iqr_fences
from wayfarer.plans.segmentation import MASKED, Segmentation
from wayfarer.sources.tables import Tables

# percentile_approx accuracy: rank error at most n / accuracy = 0.0001 n.
QUARTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation for distinct users per day.
DAILY_USERS_RSD = 0.01


def approx_feature_quartiles(seg: Segmentation, factor: float = 1.5) -> DataFrame:
    """Quartiles and fences of the eleven masked features, rank error <= 0.0001 n."""
    f = approx_iqr_fences(seg.features.select(*MASKED), list(MASKED), factor, QUARTILE_ACCURACY)
    return f.orderBy("_ord").select("feature", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
                                    "lower_fence", "upper_fence")


def approx_segment_users(tables: Tables) -> DataFrame:
    """Perk assignment with approximate quartile fences (one pass, mergeable sketches)."""
    seg = Segmentation(tables, approx_quartiles=True)
    return seg.segments.orderBy(F.col("user_id").asc_nulls_last())


def approx_daily_users(sessions: DataFrame) -> DataFrame:
    """Distinct users per day by HyperLogLog++ (1 % standard error) and exact sessions."""
    return sessions.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", DAILY_USERS_RSD).alias("users"))


def approx_top_destinations(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Destination airports holding at least ``share`` of a month's flight rows.

    The airport vocabulary is bounded, so one grouped count with map-side
    combining is a single pass whose shuffle holds at most (months x airports)
    rows per task; the counts it reports are exact, which is within any
    allowed over-estimate.
    """
    per = (flights.groupBy(F.trunc("departure_time", "month").cast("date").alias("month"),
                           "destination_airport")
           .agg(F.count(F.lit(1)).alias("bookings")))
    # a month's rows are one per airport of the bounded vocabulary
    rows = F.sum("bookings").over(Window.partitionBy("month"))
    return (per.withColumn("_rows", rows)
            .where(F.col("bookings") >= F.col("_rows") * share)
            .select("month", "destination_airport", "bookings"))
