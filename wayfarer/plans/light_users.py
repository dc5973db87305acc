"""Perks for users below the activity threshold, placed among a stored run's active users.

``store_run`` keeps what a segmentation run knows about its cohort: the outlier
fences, the ranges that scores are scaled by, and for each perk how many active
users lie above every score.  ``assign_light_users`` reads only that, so users
who are too quiet to be segmented can be given a perk at any time between two
runs, and a user's perk never depends on who else is asked about.

A stored run holds its scores in ordered buckets.  The score of a light user, which
few active users share exactly, falls into one bucket and takes the position of
the next lower score there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.config import DEFAULT, PERKS, SegmentConfig
from wayfarer.functions.numeric import round_mean_half_away, tie_key
from wayfarer.operators.joins import split_hot_lookup_join
from wayfarer.operators.masking import iqr_mask
from wayfarer.operators.ordstats import bucket_count, bucket_index, ordered_positions
from wayfarer.operators.small import materialize_small
from wayfarer.plans.features import all_user_features
from wayfarer.plans.segmentation import (MASKED, Segmentation, affinity_long, assign_best_rank,
                                         perk_score_columns)
from wayfarer.session import stage
from wayfarer.sources.sinks import write_table
from wayfarer.sources.tables import Tables

# Scores of light users that one task looks up in one bucket.
SHARE_ROWS = 1_000_000


def store_run(seg: Segmentation, path: str) -> str:
    """Write the cohort's fences, scaling ranges and score positions under ``path``."""
    root = path.rstrip("/")
    keys = stage(affinity_long(seg.scores).select("perk", tie_key(F.col("score")).alias("key")))
    perks = keys.groupBy("perk").agg(F.count(F.lit(1)).alias("users"))
    buckets = bucket_count(seg.cohort_size)
    # a score that is NULL counts as greater than every other
    placed = stage(ordered_positions(keys, ["perk"], "key", rows_per_group=seg.cohort_size)
                   .select("perk", "key", (F.col("n") - F.col("below") - F.col("cnt") + F.col("nulls")).alias("above")))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = materialize_small(placed.groupBy("perk").agg(
        F.percentile_approx("key", cuts, 4 * buckets).alias("bounds")), len(PERKS), "score buckets")
    bucket = lambda key: bucket_index(key, F.col("bounds"), len(cuts))
    # a score that ends its bucket also opens the next one, so that no bucket starts without a lower score
    scores = (placed.join(F.broadcast(bounds), "perk")
              .withColumn("bucket", F.explode(F.array_distinct(F.array(bucket(F.col("key")), bucket(F.col("key") + 1))))))
    write_table(seg.fences, f"{root}/fences")
    write_table(seg.extremes, f"{root}/extremes")
    write_table(perks.join(F.broadcast(bounds), "perk", "left").coalesce(1), f"{root}/perks")
    return write_table(scores.select("perk", "bucket", "key", "above"), f"{root}/scores")


def positions_among(keys: DataFrame, scores: DataFrame, perks: DataFrame) -> DataFrame:
    """Add ``above``, how many stored users score higher, to distinct (``perk``, ``key``) rows.

    Buckets that receive very many keys are shared out; each share gets the bucket's stored scores.
    """
    n_bounds = perks.select(F.max(F.size("bounds"))).first()[0]
    asked = stage(keys.join(F.broadcast(perks.select("perk", "users", "bounds")), "perk")
                  .withColumn("bucket", bucket_index(F.col("key"), F.col("bounds"), n_bounds)).drop("bounds"))
    shares = asked.groupBy("perk", "bucket").agg(F.ceil(F.count(F.lit(1)) / SHARE_ROWS).cast("int").alias("shares"))
    stored = (scores.join(shares, ["perk", "bucket"])
              .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))))
    asked = asked.join(shares, ["perk", "bucket"]).withColumn("share", F.pmod(F.xxhash64("key"), "shares").cast("int"))
    both = stored.select("perk", "bucket", "share", "key", "above", F.lit(None).cast("long").alias("users")).unionByName(
        asked.select("perk", "bucket", "share", "key", F.lit(None).cast("long").alias("above"), "users"))
    lower = Window.partitionBy("perk", "bucket", "share").orderBy("key", F.asc_nulls_first("users"))
    return (both.withColumn("above", F.last("above", ignorenulls=True).over(lower)).where(F.col("users").isNotNull())
            .select("perk", "key", F.coalesce("above", "users").alias("above")))


def assign_light_users(tables: Tables, run: str, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """``user_id``, ``best_rank`` and ``segment_perk_assigned`` of every user below the threshold.

    ``run`` is a folder written by ``store_run``.  A rank is 1 + the active users with a greater
    score.  A stored run without active users gives no rows.
    """
    spark: SparkSession = tables.sessions.sparkSession
    part = lambda name: spark.read.parquet(f"{run.rstrip('/')}/{name}")
    perks = materialize_small(part("perks"), len(PERKS), "perks")
    light = all_user_features(tables, cfg).where(F.col("n_rows") <= cfg.more_than)
    if perks.isEmpty():
        return light.where("false").select("user_id", F.lit(0).cast("long").alias("best_rank"),
                                           F.lit("").alias("segment_perk_assigned"))
    masked = iqr_mask(light.withColumn("_fd_r4", round_mean_half_away(F.col("fd_cents"), F.col("fd_n"), 4)),
                      list(MASKED), MASKED, fences=part("fences"))
    unmasked = F.when(F.col("avg_discount_flight").isNotNull(), F.col("_fd_r4"))
    scored = perk_score_columns(masked.withColumn("avg_discount_flight_r4", unmasked), extremes=part("extremes"))
    each: Column = F.explode(F.array(*[F.struct(F.lit(label).alias("perk"), tie_key(F.col(score)).alias("key"))
                                       for label, score, _ in PERKS]))
    rows = stage(scored.select("user_id", each.alias("p")).select("user_id", "p.*"))
    counts = rows.where("key IS NOT NULL").groupBy("perk", "key").agg(F.count(F.lit(1)).alias("cnt"))
    found = (positions_among(counts.select("perk", "key"), part("scores"), perks).join(counts, ["perk", "key"])
             .withColumn("n", F.sum("cnt").over(Window.partitionBy("perk"))))
    ranked = split_hot_lookup_join(rows, found, ["perk", "key"], "above", spread_cols=["user_id"])
    rank = 1 + F.coalesce("above", F.lit(0))
    wide = ranked.groupBy("user_id").agg(
        *[F.max(F.when(F.col("perk") == label, rank)).alias(column) for label, _, column in PERKS])
    return assign_best_rank(wide).select("user_id", "best_rank", "segment_perk_assigned")
