"""Whole-table minimum and maximum of several columns, as one small row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_bounds(df: DataFrame, columns: list[str], prefix: str = "") -> DataFrame:
    """One row with ``<prefix><c>_lo``, ``<prefix><c>_hi`` and ``<prefix><c>_nonnull`` per column.

    A single aggregate with partial aggregation on every partition: each
    task emits one row, so the final merge handles as many rows as there are
    input partitions, whatever the table size.  The row is meant to be
    attached to large tables as constants (``small.with_constants``).
    """
    aggs = []
    for c in columns:
        aggs += [
            F.min(c).alias(f"{prefix}{c}_lo"),
            F.max(c).alias(f"{prefix}{c}_hi"),
            F.count(c).alias(f"{prefix}{c}_nonnull"),
        ]
    return df.agg(*aggs)
