"""Interquartile-range outlier masking, cell by cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.ordstats import exact_quantiles
from wayfarer.operators.small import local_table, materialize_small, small_rows, with_constants

# Separate fence sets computed together (e.g. one per snapshot month).
MAX_FENCE_GROUPS = 1200


def iqr_fences(df: DataFrame, columns: list[str], factor: float = 1.5,
               rows: int | None = None, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per column: non_null, q1, q3 and the fences q1 - k*IQR, q3 + k*IQR.

    Quartiles are exact continuous quartiles over the non-NULL values, computed
    in a distributed way (see ``ordstats``).  A column without values gets
    NULL quartiles and fences.  ``rows``, if known, is the row count of ``df``.
    """
    spark = df.sparkSession
    g = list(group_cols)
    long = (df.select(*g, *[F.col(c).cast("double").alias(c) for c in columns])
            .unpivot(g, columns, "feature", "value"))
    names = local_table(spark, [(c, i) for i, c in enumerate(columns)], "feature string, _ord int")
    groups = names
    if g:
        every_feature = F.explode(F.array(*[F.lit(c) for c in columns]))
        groups = (materialize_small(df.select(*g).distinct(), MAX_FENCE_GROUPS, "fence groups")
                  .select(*g, every_feature.alias("feature")))
    q = exact_quantiles(long, g + ["feature"], "value", {"q1": 0.25, "q3": 0.75}, groups=groups,
                        rows_per_group=rows)
    iqr = F.col("q3") - F.col("q1")
    return materialize_small(q.join(F.broadcast(names), "feature")
            .select(*g, "feature", "_ord", F.col("non_null").cast("long").alias("non_null"), "q1", "q3",
                    (F.col("q1") - F.lit(factor) * iqr).alias("lower_fence"),
                    (F.col("q3") + F.lit(factor) * iqr).alias("upper_fence")),
        len(columns) * MAX_FENCE_GROUPS, "quartile fences")


def approx_iqr_fences(df: DataFrame, columns: list[str], factor: float = 1.5,
                      accuracy: int = 10_000) -> DataFrame:
    """Like ``iqr_fences`` but with approximate quartiles in one pass.

    ``percentile_approx`` returns a value of the column whose rank is within
    n/``accuracy`` of the exact quartile's rank; its sketches merge across
    partitions, so no task sees more than its own rows.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"),
                 F.percentile_approx(x, [0.25, 0.75], accuracy).alias(f"{c}__q")]
    row = df.agg(*aggs)
    long = row.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_ord"), F.lit(c).alias("feature"),
                 F.col(f"{c}__n").alias("non_null"),
                 F.col(f"{c}__q")[0].alias("q1"), F.col(f"{c}__q")[1].alias("q3"))
        for i, c in enumerate(columns)])).alias("r")).select("r.*")
    iqr = F.col("q3") - F.col("q1")
    return materialize_small(long.select(
        "feature", "_ord", F.col("non_null").cast("long").alias("non_null"), "q1", "q3",
        (F.col("q1") - F.lit(factor) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(factor) * iqr).alias("upper_fence")), len(columns), "approximate fences")


def fence_row(fences: DataFrame, columns: list[str], group_cols: tuple[str, ...] = ()) -> DataFrame:
    """The fence table (a handful of rows per group) as one local row per group.

    The fence table is already materialised and bounded, so its rows are
    read once and laid out as ``<c>__lower`` and ``<c>__upper`` columns.
    """
    spark = fences.sparkSession
    g = list(group_cols)
    by_group: dict = {}
    for r in small_rows(fences, len(columns) * MAX_FENCE_GROUPS, "fences"):
        by_group.setdefault(tuple(r[c] for c in g), {})[r["feature"]] = r
    if not by_group and not g:
        by_group[()] = {}
    fields = [f"{c} {fences.schema[c].dataType.simpleString()}" for c in g]
    for c in columns:
        fields += [f"{c}__lower double", f"{c}__upper double"]
    out = []
    for key, feats in by_group.items():
        values = list(key)
        for c in columns:
            r = feats.get(c)
            values += [None if r is None else r["lower_fence"], None if r is None else r["upper_fence"]]
        out.append(tuple(values))
    return local_table(spark, out, ", ".join(fields))


def iqr_mask(df: DataFrame, columns: list[str], renames: dict[str, str] | None = None,
             factor: float = 1.5, fences: DataFrame | None = None,
             group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Replace values outside the inclusive fences by NULL; keep every row.

    ``renames`` gives the output name of each masked column.  The one-row
    fence table is broadcast to every partition of ``df``.
    """
    renames = renames or {}
    if fences is None:
        fences = iqr_fences(df, columns, factor, group_cols=group_cols)
    row = fence_row(fences, columns, group_cols)
    if group_cols:
        joined = df.join(F.broadcast(row), list(group_cols), "left")
    else:
        joined = with_constants(df, row, what="fences")
    out = []
    for c in df.columns:
        if c in columns:
            keep = (F.col(c) >= F.col(f"{c}__lower")) & (F.col(c) <= F.col(f"{c}__upper"))
            out.append(F.when(keep, F.col(c)).alias(renames.get(c, c)))
        else:
            out.append(F.col(c))
    return joined.select(*out)
