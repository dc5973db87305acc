"""Joins of the segmentation jobs, written to survive skewed keys.

Three kinds of skew occur in booking data:

* Most sessions book nothing, so their ``trip_id`` is NULL.  A shuffle join
  sends every NULL key to the same task.  ``join_bookings`` therefore joins
  only the keyed sessions and adds the unkeyed ones back with NULL booking
  columns; they never enter the shuffle.
* One shared account can hold a tenth or more of all sessions.
  ``skew_safe_left_join`` counts key frequencies first (partial aggregation),
  reads back the few very common keys and their dimension rows behind a row
  check, and broadcasts them, so no task receives the shared account's rows
  through a shuffle.
* A score value (say 0) can be held by a third of all users.  Joining ranks
  back by value would put those rows in one task; ``split_hot_lookup_join``
  broadcasts the few very common keys (their number is bounded by
  construction) and shuffles only the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.small import local_table, materialize_small, small_rows

HOT_SHARE = 1024
SPREAD = 256
# Dimension rows that the hot keys may have together, per hot key allowed.
HOT_ROWS_PER_KEY = 16


def matching_salts(*salts: int) -> Column:
    """The salt values a lookup row answers, as a generated column.

    Written as a plain literal, the salt would be folded into the join
    condition by the optimizer and dropped from the shuffle keys; the spread
    rows of a hot key would then all land in one task again.
    """
    return F.explode(F.array(*[F.lit(v) for v in salts]))


def split_hot_lookup_join(big: DataFrame, lookup: DataFrame, keys: list[str],
                          value_cols: str | list[str], spread_cols: list[str],
                          count_col: str = "cnt", total_col: str = "n",
                          hot_share: int = HOT_SHARE, spread: int = SPREAD) -> DataFrame:
    """Left-join ``value_cols`` of ``lookup`` (unique on ``keys``) onto ``big``.

    ``lookup`` carries, per key, how many rows of ``big`` hold it
    (``count_col``) out of how many in the key's group (``total_col``).  Keys
    held by more than 1/``hot_share`` of their group are hot: there are at
    most ``hot_share`` of them per group, so they are broadcast.  The other
    keys are joined with a shuffle; rows already matched, and rows with a NULL
    key, get a salt that spreads them over ``spread`` shuffle keys and matches
    nothing.  Keys never equal NULL, as in SQL.
    """
    values = [value_cols] if isinstance(value_cols, str) else list(value_cols)
    hot_flag = F.col(count_col) * hot_share > F.col(total_col)
    hot = lookup.where(hot_flag).select(
        *keys, F.lit(True).alias("_hot_hit"), *[F.col(v).alias(f"_hot_{v}") for v in values])
    cold = (lookup.where(~hot_flag)
            .select(*keys, *[F.col(v).alias(f"_cold_{v}") for v in values],
                    matching_salts(0).alias("_salt")))
    step = big.join(F.broadcast(hot), keys, "left")
    no_key = F.lit(False)
    for k in keys:
        no_key = no_key | F.col(k).isNull()
    salt = F.when(F.col("_hot_hit").isNull() & ~no_key, F.lit(0)).otherwise(
        F.lit(1) + F.pmod(F.xxhash64(*spread_cols), F.lit(spread)).cast("int"))
    out = step.withColumn("_salt", salt).join(cold, keys + ["_salt"], "left")
    for v in values:
        out = out.withColumn(v, F.when(F.col("_hot_hit"), F.col(f"_hot_{v}"))
                             .otherwise(F.col(f"_cold_{v}")))
    return out.drop("_hot_hit", "_salt", *[f"_hot_{v}" for v in values],
                    *[f"_cold_{v}" for v in values])


def skew_safe_left_join(big: DataFrame, dim: DataFrame, key: str, columns: list[str],
                        spread_cols: list[str] | None = None,
                        hot_share: int = HOT_SHARE, spread: int = SPREAD) -> DataFrame:
    """Left-join ``columns`` of a dimension onto ``big`` by ``key``.

    The keys of ``big`` are counted once (partial aggregation, so only distinct
    keys are shuffled).  A key holding more than 1/``hot_share`` of the keyed
    rows, such as a shared account, is hot: there are at most ``hot_share`` of
    them, and they and their dimension rows are read back behind a row check and
    broadcast.  Every other row meets the dimension in one join on (key, salt),
    which Spark broadcasts when the dimension is small in bytes: rows of a hot
    key, and rows with a NULL key, carry a salt that spreads them over
    ``spread`` tasks and matches nothing, so no task receives a hot key's rows.
    A key that the dimension repeats multiplies rows, as in any left join.
    """
    spread_cols = spread_cols or [c for c in big.columns if c != key][:1] or [key]
    counts = big.select(key).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_cnt"))
    total = counts.agg(F.sum("_cnt").alias("_cnt")).select(F.lit(None).cast(big.schema[key].dataType).alias(key), "_cnt")
    common = small_rows(counts.orderBy(F.desc("_cnt")).limit(hot_share).unionByName(total), hot_share + 1, "hot keys")
    rows = sum(r["_cnt"] or 0 for r in common if r[key] is None)
    hot_keys = [r[key] for r in common if r[key] is not None and r["_cnt"] * hot_share > rows]
    hot_rows = local_table(big.sparkSession, [], dim.select(key, *columns).schema)
    if hot_keys:
        hot_rows = materialize_small(dim.select(key, *columns).where(F.col(key).isin(hot_keys)),
                                     hot_share * HOT_ROWS_PER_KEY, "dimension rows of hot keys")
    hot = hot_rows.select(key, F.lit(True).alias("_hot_hit"),
                          *[F.col(c).alias(f"_hot_{c}") for c in columns])
    cold = dim.select(key, *[F.col(c).alias(f"_cold_{c}") for c in columns],
                      matching_salts(0).alias("_salt"))
    step = big.join(F.broadcast(hot), key, "left")
    salt = F.when(F.col("_hot_hit").isNull() & F.col(key).isNotNull(), F.lit(0)).otherwise(
        F.lit(1) + F.pmod(F.xxhash64(*spread_cols), F.lit(spread)).cast("int"))
    out = step.withColumn("_salt", salt).join(cold, [key, "_salt"], "left")
    for c in columns:
        out = out.withColumn(c, F.when(F.col("_hot_hit"), F.col(f"_hot_{c}"))
                             .otherwise(F.col(f"_cold_{c}")))
    return out.drop("_hot_hit", "_salt", *[f"_hot_{c}" for c in columns],
                    *[f"_cold_{c}" for c in columns])


def join_bookings(sessions: DataFrame, hotels: DataFrame, flights: DataFrame) -> DataFrame:
    """Sessions left-joined to every hotel row, then every flight row, of their trip.

    Repeated booking rows multiply session rows, as a SQL left join does.  A
    session without a trip keeps one row with NULL booking columns, and is not
    shuffled at all.  ``hotels`` and ``flights`` should be projected to the
    columns needed (plus ``trip_id``); their column names must not clash.
    """
    keyed = sessions.where(F.col("trip_id").isNotNull())
    unkeyed = sessions.where(F.col("trip_id").isNull())
    h = hotels.where(F.col("trip_id").isNotNull())
    f = flights.where(F.col("trip_id").isNotNull())
    joined = keyed.join(h, "trip_id", "left").join(f, "trip_id", "left")
    extra = [c for c in joined.columns if c not in sessions.columns]
    filler = [F.lit(None).cast(joined.schema[c].dataType).alias(c) for c in extra]
    return joined.select(*sessions.columns, *extra).unionByName(unkeyed.select("*", *filler))
