"""Distinct rows and copies of rows, compared on all columns, in tasks of bounded memory.

Nearly every row of a raw table is different.  A plain ``distinct`` first
collects the different rows of each input file split in one task, which
shrinks nothing and needs memory for the whole split.  Here equal rows are
brought together first, in as many partitions as the number of rows asks for,
so that a task holds about ``TASK_ROWS`` rows however large the table is.

A row with very many copies would send them all to one task.  Such rows are few:
a sketch of bounded size finds them, and they alone are collected split by split.
The sketch only decides where a row is compared, never what is returned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.joins import HOT_SHARE

TASK_ROWS = 500_000
# Row hashes the sketch tracks; its counts are off by less than 1/4,000 of the rows.
TRACKED = 10_000


def _by_row(df: DataFrame, group: Callable[[DataFrame], DataFrame], source: DataFrame | None,
            task_rows: int) -> DataFrame:
    row_hash = F.xxhash64(*df.columns)
    seen = (df if source is None else source).agg(
        F.count(F.lit(1)).alias("rows"),
        F.call_function("approx_top_k", row_hash, F.lit(HOT_SHARE), F.lit(TRACKED)).alias("top")).first()
    many = max(task_rows, seen["rows"] // HOT_SHARE)
    common = [t["item"] for t in seen["top"] or [] if t["count"] > many]
    rest = df.where(~row_hash.isin(common)) if common else df
    grouped = group(rest.repartition(seen["rows"] // task_rows + 1, *df.columns))
    return grouped.unionByName(group(df.where(row_hash.isin(common)))) if common else grouped


def distinct_rows(df: DataFrame, source: DataFrame | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """Each distinct row of ``df`` once, NULL equal to NULL.

    ``source`` names the table that ``df`` was selected from, with the same
    columns, where counting rows is cheaper than in ``df``.
    """
    return _by_row(df, DataFrame.distinct, source, task_rows)


def row_copies(df: DataFrame, count: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Each distinct row of ``df`` once, with its number of copies in column ``count``."""
    return _by_row(df, lambda part: part.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count)),
                   None, task_rows)
