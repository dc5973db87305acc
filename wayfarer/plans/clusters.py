"""Natural groups of active users by their five perk scores, beside their reward segment.

Where a cluster mixes several segments, or a segment is spread over clusters,
the perk rules do not follow how users really differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.small import with_constants
from wayfarer.session import stage

SCORES = ["avg_luggage_per_user", "long_crowdy_index", "scaled_max_distance", "free_cancel_index",
          "bargain_hunter_index"]
SEEDS = (1, 2, 3)


def score_points(scores: DataFrame) -> DataFrame:
    """Each score scaled to 0..1 over the cohort; a NULL counts as the largest score.

    A score that is constant or NULL for everyone becomes 0.
    """
    ends = scores.agg(*[F.min(c).alias(f"{c}_lo") for c in SCORES],
                      *[F.max(c).alias(f"{c}_hi") for c in SCORES])
    both = with_constants(scores.select("user_id", *SCORES), ends, what="score extremes")

    def scaled(c: str) -> Column:
        lo, hi = F.col(f"{c}_lo"), F.col(f"{c}_hi")
        return F.when(hi > lo, (F.coalesce(c, hi) - lo) / (hi - lo)).otherwise(0.0).alias(c)

    return both.select("user_id", *[scaled(c) for c in SCORES])


def behaviour_clusters(scores: DataFrame, segments: DataFrame, clusters: int = 5) -> DataFrame:
    """Every user's cluster, the distance to its centre and the user's perk segment.

    K-means is started from several seeds; the grouping with the smallest
    squared distances is kept.
    """
    width = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # a fixed row order makes each seed start from the same users in every run
    points = stage(VectorAssembler(inputCols=SCORES, outputCol="features").transform(
        score_points(scores)).repartition(width, "user_id").sortWithinPartitions("user_id"))
    if points.isEmpty():
        return segments.limit(0).select("user_id", F.lit(0).alias("cluster"),
                                        F.lit(0.0).alias("distance"), "segment_perk_assigned")
    models = [KMeans(k=clusters, seed=seed, maxIter=300, tol=0.0, predictionCol="cluster").fit(points)
              for seed in SEEDS]
    best = min(models, key=lambda model: model.summary.trainingCost)
    placed = best.transform(points).drop("features")
    centres = placed.groupBy("cluster").agg(*[F.avg(c).alias(f"{c}_mid") for c in SCORES])
    square = reduce(lambda a, b: a + b, [F.pow(F.col(c) - F.col(f"{c}_mid"), 2) for c in SCORES])
    # one row per cluster is broadcast
    near = placed.join(F.broadcast(centres), "cluster").select(
        F.col("user_id").alias("_user"), "cluster", F.sqrt(square).alias("distance"))
    return segments.join(near, F.col("user_id").eqNullSafe(F.col("_user"))).select(
        "user_id", "cluster", "distance", "segment_perk_assigned")
