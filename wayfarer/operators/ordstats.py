"""Distributed exact order statistics: global ranks and exact quantiles.

``Window.orderBy`` without a partition and ``percentile`` both pull every
value of a group into one task.  For a cohort of hundreds of millions of
users that task is the whole job, and it fails outright when one score value
(say, everybody without a flight scoring 0) holds a third of the rows.

The operators here never do that:

1. Rows are first reduced to distinct ``(group, value, cnt)`` with partial
   aggregation, so a value shared by a third of the rows becomes one row.
2. The distinct values are cut into ordered buckets by approximate quantiles
   of the distinct values (a mergeable sketch; the boundaries are a bounded
   array per group).  The bucket of a value follows from the value alone.
3. Bucket totals give each bucket the number of values before it; a window
   partitioned by (group, bucket) adds the running count inside the bucket.

Only one row per group (its boundaries and sizes) is read by the driver.

The result gives, for every distinct value, how many values are strictly
smaller (``below``) and how many there are in all (``n``): enough for exact
ranks and exact interpolated quantiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.joins import split_hot_lookup_join
from wayfarer.operators.small import materialize_small
from wayfarer.session import stage

DEFAULT_BUCKETS = 256
DEFAULT_ACCURACY = 10_000
# Groups ranked or summarised together (perks or features, times snapshot
# months at most): the bound on every per-group statistics table collected.
MAX_GROUPS = 4096
# Buckets are added to large groups so that one bucket holds about this many rows (its window sorts at most that many distinct values), up to
# MAX_BUCKETS per group: more buckets also mean more parallel window tasks.
TARGET_BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 8192


def bucket_count(rows_per_group: int | None, buckets: int = DEFAULT_BUCKETS) -> int:
    """Buckets per group for ``rows_per_group`` rows (at least ``buckets``)."""
    if rows_per_group is None:
        return buckets
    wanted = -(-rows_per_group // TARGET_BUCKET_ROWS)
    return max(buckets, min(MAX_BUCKETS, wanted))


def bucket_index(value: Column, bounds: Column, n_bounds: int) -> Column:
    """Number of entries of the sorted array ``bounds`` strictly below ``value``.

    A binary search written as a fold over the step sizes 2^k, ..., 2, 1,
    so each value costs log2(n_bounds) comparisons.
    """
    levels = max(1, n_bounds.bit_length())
    steps = F.array(*[F.lit(1 << s) for s in range(levels - 1, -1, -1)])

    def step(pos: Column, size: Column) -> Column:
        cand = pos + size
        return F.when((cand <= n_bounds) & (F.element_at(bounds, cand) < value), cand).otherwise(pos)

    return F.aggregate(steps, F.lit(0), step)


def _positions(df: DataFrame, group_cols: list[str], value_col: str, buckets: int, accuracy: int,
               max_groups: int, rows_per_group: int | None) -> tuple[DataFrame, DataFrame]:
    """``ordered_positions``, and a local table of each group's ``n`` and ``nulls``."""
    g = list(group_cols)
    distinct = stage(df.groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("cnt")))
    buckets = bucket_count(rows_per_group, buckets)
    # the sketch's rank error (1/accuracy of the values) stays well below a bucket's width
    accuracy = max(accuracy, 4 * buckets)
    pcts = [i / buckets for i in range(1, buckets)] or [0.5]
    has_value = F.col(value_col).isNotNull()
    count = lambda rows: F.sum(F.when(rows, F.col("cnt")).otherwise(0))
    groups = materialize_small(
        distinct.groupBy(*g).agg(F.percentile_approx(value_col, pcts, accuracy).alias("_bounds"),
                                 count(has_value).alias("n"), count(~has_value).alias("nulls")),
        max_groups, "bucket boundaries")
    bucketed = (distinct.where(has_value).join(F.broadcast(groups), g)
                .withColumn("_bucket", bucket_index(F.col(value_col), F.col("_bounds"), len(pcts)))
                .drop("_bounds"))
    earlier = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy(*g, "_bucket").agg(F.sum("cnt").alias("_bcnt"))
               .select(*g, "_bucket", F.coalesce(F.sum("_bcnt").over(earlier), F.lit(0)).alias("_boff")))
    inside = (Window.partitionBy(*g, "_bucket").orderBy(value_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    # the window below needs the rows of a bucket together, which the join has already brought about
    placed = bucketed.join(offsets, g + ["_bucket"]).select(
        *g, value_col, "cnt",
        (F.col("_boff") + F.coalesce(F.sum("cnt").over(inside), F.lit(0))).cast("long").alias("below"), "n", "nulls")
    return placed, groups.select(*g, "n", "nulls")


def ordered_positions(df: DataFrame, group_cols: list[str], value_col: str,
                      buckets: int = DEFAULT_BUCKETS,
                      accuracy: int = DEFAULT_ACCURACY,
                      max_groups: int = MAX_GROUPS,
                      rows_per_group: int | None = None) -> DataFrame:
    """Distinct non-NULL values per group with their exact position.

    Returns ``group_cols + [value_col, "cnt", "below", "n", "nulls"]``: ``cnt`` rows
    carry the value, ``below`` rows of the group carry a strictly smaller
    value, ``n`` and ``nulls`` are the group's rows with and without a value.  When
    ``rows_per_group`` is known, the number of buckets grows with it (``bucket_count``).
    """
    return _positions(df, group_cols, value_col, buckets, accuracy, max_groups, rows_per_group)[0]


def rank_desc(df: DataFrame, group_cols: list[str], key_col: str, out_col: str,
              spread_cols: list[str], nulls_first: bool = True,
              buckets: int = DEFAULT_BUCKETS, rows_per_group: int | None = None) -> DataFrame:
    """Add ``out_col`` = SQL ``RANK() OVER (PARTITION BY group ORDER BY key DESC)``.

    ``key_col`` should be an exact key (an integer tie key) so that equal
    scores tie regardless of floating-point noise.  NULL keys rank before
    every value when ``nulls_first`` (the PostgreSQL default for DESC), else
    after.  ``spread_cols`` identify a row (e.g. user_id) and are hashed to
    spread rows of very common keys over many tasks.
    """
    g = list(group_cols)
    pos, sizes = _positions(df.select(*g, key_col), g, key_col, buckets, DEFAULT_ACCURACY, MAX_GROUPS,
                            rows_per_group)
    above = F.col("n") - F.col("below") - F.col("cnt")
    rank = 1 + above + (F.col("nulls") if nulls_first else 0)
    ranked = pos.select(*g, key_col, "cnt", "n", rank.cast("long").alias(out_col))
    out = split_hot_lookup_join(df, ranked, g + [key_col], out_col, spread_cols=spread_cols)
    null_rank = F.lit(1).cast("long")
    if not nulls_first:
        out = out.join(F.broadcast(sizes.select(*g, F.col("n").alias("_nonnull"))), g)
        null_rank = F.col("_nonnull") + 1
    return out.withColumn(out_col, F.when(F.col(key_col).isNull(), null_rank).otherwise(F.col(out_col))) \
        .drop("_nonnull")


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: dict[str, float], groups: DataFrame | None = None,
                    buckets: int = DEFAULT_BUCKETS, rows_per_group: int | None = None) -> DataFrame:
    """Continuous quantiles (linear interpolation at p*(m-1)), exact, per group.

    Returns one row per group with ``non_null`` and one double column per
    entry of ``probs`` (name -> probability).  Only the two order statistics
    around each target position are read out of the distributed positions;
    nothing but a handful of rows per group meets in one task.  Groups listed
    in ``groups`` but without any non-NULL value get NULL quantiles.
    """
    g = list(group_cols)
    pos = ordered_positions(df.select(*g, value_col), g, value_col, buckets=buckets,
                            rows_per_group=rows_per_group)
    value, columns = F.col(value_col).cast("double"), []
    for name, p in probs.items():
        target = (F.col("n") - 1).cast("double") * F.lit(float(p))
        at = lambda i: F.max(F.when((F.col("below") <= i) & (i < F.col("below") + F.col("cnt")), value))
        low, share = at(F.floor(target)), F.max(target - F.floor(target))
        columns.append((low + (at(F.ceil(target)) - low) * share).alias(name))
    wide = pos.groupBy(*g).agg(F.max("n").alias("non_null"), *columns)
    if groups is not None:
        wide = (groups.select(*g).join(wide, g, "left")
                .withColumn("non_null", F.coalesce(F.col("non_null"), F.lit(0).cast("long"))))
    return wide
