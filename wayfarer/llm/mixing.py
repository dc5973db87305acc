"""Mix document sources to target weights over the course of a training run.

Each source has a weight schedule that runs linearly from a start to an end
value.  Its mean decides how many words the run takes from the source; its
shape decides when: the schedule's integral up to time t is the source's demand
up to t, and inverting that integral gives every document its position.

Everything is built-in DataFrame functions.  Documents of a source are ordered
by a seeded hash and cut into ``SLICES`` hash ranges; running totals are taken
inside a slice and shifted by the totals of earlier slices, so that a source
holding a third of all rows is spread over thousands of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096
LEAST_STRETCHES = 64
# (start, end) weights; sources in code-point order take them in turn.
SCHEDULES = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]], share: float,
                   epochs: int) -> DataFrame:
    """Target words per source: ``share`` of all words by weight, none above ``epochs`` passes.

    ``sizes`` has one row per source with ``source`` and ``source_size``.  What a
    capped source can't take goes to the others by weight: sources fill up to
    one common level of words per weight.
    """
    place = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
                   F.lit(len(schedules))) + 1
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), place)
    weighed = (sizes.withColumn("weight", pick([(a + b) / 2 for a, b in schedules]))
               .withColumn("slope", pick([(b - a) / (a + b) for a, b in schedules]))
               .withColumn("most", F.col("source_size") * F.lit(float(epochs)))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    every = Window.partitionBy()
    later = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    # the level if this source and all that fill up later stay below their caps
    level = (F.sum(F.col("source_size")).over(every) * F.lit(share)
             - (F.sum("most").over(every) - F.sum("most").over(later))) / F.sum("weight").over(later)
    return (weighed.withColumn("level", level)
            .withColumn("level", F.min_by("level", F.when(F.col("level") <= F.col("full_at"),
                                                         F.col("full_at"))).over(every))
            .withColumn("target", F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")))
            .select("source", "source_size", "target", "slope"))


def plan_mixture(docs: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
                 share: float = 1.5, epochs: int = 2, seed: int = 0, source: str = "source",
                 text: str = "text", doc_id: str = "doc_id", into: str = "mix") -> DataFrame:
    """Add ``into``: how often and where in training each document appears.

    A struct of ``size`` (words; null text has 0), ``source_size``, ``target``
    (words wanted from its source), and ``positions`` (0 to 1, one for each
    appearance, at most ``epochs``).  Whole documents are taken until the
    source's target is met to within half a document.  A null source is a
    source of its own.  The same rows and seed give the same plan.
    """
    kept = [c for c in docs.columns if c != into]
    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    # working columns carry a prefix that the documents' own columns don't have
    sized = docs.select(
        *[F.col(f"`{c}`") for c in kept], F.col(source).alias("_mix_source"), key.alias("_mix_key"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("_mix_size"))
    sized = sized.withColumn("_mix_slice", F.pmod("_mix_key", F.lit(SLICES)))
    slices = sized.groupBy(F.col("_mix_source").alias("source"), F.col("_mix_slice").alias("slice")) \
        .agg(F.sum("_mix_size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             schedules, share, epochs)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    plan = (slices.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
            .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("slice").alias("_mix_part"), F.struct("source", "before", "source_size", "target", "slope")
                    .alias("_mix_plan")))
    running = Window.partitionBy("_mix_source", "_mix_slice").orderBy("_mix_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    size, of = F.col("_mix_size"), F.col("_mix_plan")
    placed = sized.join(plan, F.col("_mix_source").eqNullSafe(of["source"])
                        & (F.col("_mix_slice") == F.col("_mix_part"))) \
        .withColumn("_mix_middle", of["before"] + F.sum(size).over(running) - size / 2)
    starts = F.array(*[F.col("_mix_middle") + of["source_size"] * F.lit(float(e)) for e in range(epochs)])
    taken = F.filter(starts, lambda at: (at < of["target"]) & (size > 0))
    flat = 1 - of["slope"]
    when = lambda u: 2 * u / (flat + F.sqrt(flat * flat + 4 * of["slope"] * u))
    return placed.select(*[F.col(f"`{c}`") for c in kept], F.struct(
        size.alias("size"), of["source_size"].alias("source_size"), of["target"].alias("target"),
        F.transform(taken, lambda at: when(at / of["target"])).alias("positions")).alias(into))


def curriculum(docs: DataFrame, stretches: int | None = None, **options) -> DataFrame:
    """The training run: every appearance of every document taken, in order of position.

    Takes the options of ``plan_mixture`` and keeps the columns of ``docs``.  The
    result has one partition, and so one file when written, for each of
    ``stretches`` parts of the run that follow each other (default: the session's
    shuffle partitions, at least ``LEAST_STRETCHES``).
    """
    width = stretches or max(LEAST_STRETCHES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    planned = plan_mixture(docs, into="_mix", **options)
    return (planned.withColumn("_position", F.explode("_mix.positions")).drop("_mix")
            .repartitionByRange(width, "_position").sortWithinPartitions("_position").drop("_position"))


def written_stretch() -> Column:
    """Which stretch of a written ``curriculum`` a row was read from; null for rows not read from files."""
    return F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast("int")
