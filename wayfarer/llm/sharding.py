"""Shuffle a corpus of any size into shards, in two passes.

The first pass scatters rows by a seeded hash into buckets small enough for one
task's memory.  The second gives the rows of each bucket a random order, with
Spark's Fisher-Yates ``shuffle`` of the bucket's row numbers.  Buckets laid end
to end are one random order of the whole corpus, which is cut into shards whose
row counts differ by at most one.  Only built-in functions are used, and rows
with their texts are moved once.

A corpus whose rows already have an order that matters, such as a curriculum,
can name the stretch of it that each row belongs to.  Rows are then shuffled
within their stretch only, and stretches follow each other over the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20
LEAST_BUCKETS = 64


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, doc_id: str = "doc_id",
                        text: str = "text", into: str = "place",
                        bucket_bytes: int = BUCKET_BYTES, stretch: Column | None = None) -> DataFrame:
    """Add ``into``: a struct of ``shard`` (from 0) and ``slot``, the row's place in it.

    Slots of a shard run from 0 without gaps.  Null and empty texts are rows
    like all others; so are repeated rows.  ``stretch`` is an integer that rises
    along an order to keep; rows without one come first.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    part = F.lit(-1) if stretch is None else F.coalesce(stretch.cast("int"), F.lit(-1))
    sizes = docs.select(part.alias("part"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("size")) \
        .groupBy("part").agg(F.sum("size").alias("size"))
    parts, most = sizes.agg(F.count(F.lit(1)), F.max("size")).first()
    buckets = max(-(-LEAST_BUCKETS // max(parts, 1)), -(-(most or 0) // bucket_bytes))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       key.alias("key"), part.alias("part")) \
        .withColumn("bucket", F.col("part") * F.lit(buckets).cast("long") + F.pmod("key", F.lit(buckets)))
    counts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    up_to = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.withColumn("offset", F.sum("rows").over(up_to) - F.col("rows")) \
        .withColumn("total", F.sum("rows").over(Window.partitionBy()))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # sorted buckets: a task that runs again draws the same orders again
    orders = (offsets.repartition(width, "bucket").sortWithinPartitions("bucket")
              .select(F.col("bucket").alias("of"), "offset", "total",
                      F.shuffle(F.sequence(F.lit(0), F.col("rows").cast("int") - 1), seed).alias("order")))
    number = F.row_number().over(Window.partitionBy("bucket").orderBy("key"))
    at = F.col("offset") + F.element_at("order", F.col("number"))
    placed = (rows.withColumn("number", number).join(orders, F.col("bucket") == F.col("of"))
              .select("row", at.alias("at"), "total")
              .withColumn("shard", F.expr(f"int(at * {shards} div total)"))
              .withColumn("slot", F.expr(f"at - (shard * total + {shards - 1}) div {shards}")))
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != into],
                         F.struct("shard", "slot").alias(into))


def write_shards(placed: DataFrame, path: str, place: str = "place") -> None:
    """Write one folder per shard, rows in slot order inside each file."""
    (placed.select("*", F.col(f"{place}.shard").alias("shard"), F.col(f"{place}.slot").alias("slot"))
     .drop(place).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
