"""Materialise small statistics tables whose size has a proven bound.

Bucket boundaries, bucket totals, quartile fences and scaling extremes are a
few rows whatever the data size.  Computing them once and turning them into
a local relation keeps later plans small (a reused statistics subplan would
otherwise be copied into every branch that reads it) and lets Spark
broadcast them safely.  The bound is checked: a summary that turns out larger
than promised fails loudly instead of flooding the driver.
"""

from __future__ import annotations

import datetime as dt
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType


# Rows of the local tables made here, so that they are never read back.
_HELD: WeakKeyDictionary[DataFrame, list[Row]] = WeakKeyDictionary()


class SummaryTooLarge(RuntimeError):
    """A statistics table exceeded the row bound its operator promised."""


def local_table(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """A few rows held by the driver as a local relation with an exact schema.

    The rows travel as one Arrow table, so the plan reads them from a local
    table scan: no Spark job and no Python worker is needed to read them back.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    names = schema.fieldNames()
    zoned = [f.name for f in schema.fields if isinstance(f.dataType, TimestampType)]
    records = []
    for r in rows:
        rec = r.asDict(recursive=True) if hasattr(r, "asDict") else dict(zip(names, r))
        for c in zoned:
            if isinstance(rec[c], dt.datetime) and rec[c].tzinfo is None:
                # collected instants are naive local times
                rec[c] = rec[c].astimezone(dt.timezone.utc)
        records.append(rec)
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema=to_arrow_schema(schema)), schema=schema)
    if not zoned:
        _HELD[df] = [Row(**r) for r in records]
    return df


def small_rows(df: DataFrame, max_rows: int, what: str) -> list[Row]:
    """The rows of ``df``, at most ``max_rows``; a local table's rows are not read again."""
    rows = _HELD.get(df)
    if rows is None:
        rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise SummaryTooLarge(f"{what}: more than {max_rows} rows")
    return rows


def materialize_small(df: DataFrame, max_rows: int, what: str) -> DataFrame:
    """Compute ``df`` (at most ``max_rows`` rows) and return it as a local relation."""
    return local_table(df.sparkSession, small_rows(df, max_rows, what), df.schema)


def with_constants(df: DataFrame, *rows: DataFrame, what: str = "constants") -> DataFrame:
    """Add the columns of one-row tables (whole-table extremes, fences) to ``df``.

    Each table is computed once and must hold exactly one row; its values
    become typed literals of the plan.  Catalyst folds them into the
    expressions that use them, so attaching a statistic needs no join and
    every partition of ``df`` is processed on its own.
    """
    consts = []
    for row_df in rows:
        got = small_rows(row_df, 1, what)
        if not got:
            raise SummaryTooLarge(f"{what}: expected one row, got none")
        consts += [F.lit(got[0][f.name]).cast(f.dataType).alias(f.name)
                   for f in row_df.schema.fields]
    return df.select("*", *consts)


def merged_row(*aggs: DataFrame, what: str = "statistics") -> DataFrame:
    """One local row holding the columns of several one-row aggregates.

    The aggregates (say, extremes of different tables) run as the branches of
    a single union, so one Spark job computes all of them; the rows are then
    laid side by side.  Column names must not repeat across the aggregates.
    """
    tagged = [a.select(F.lit(i).alias("_part"), "*") for i, a in enumerate(aggs)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t, allowMissingColumns=True)
    rows = {r["_part"]: r for r in small_rows(union, len(aggs), what)}
    if len(rows) != len(aggs):
        raise SummaryTooLarge(f"{what}: expected one row per aggregate")
    fields = [f for a in aggs for f in a.schema.fields]
    values = tuple(rows[i][f.name] for i, a in enumerate(aggs) for f in a.schema.fields)
    return local_table(aggs[0].sparkSession, [values], StructType(fields))
