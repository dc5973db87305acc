"""Prepare a training corpus: filter, remove copies and leaks, mix sources, shard.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept and returns a DataFrame, which ``run`` writes to the shared
checkpoint folder and reads again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.llm.decontamination import drop_contaminated
from wayfarer.llm.mixing import curriculum, written_stretch
from wayfarer.llm.near_duplicates import drop_near_duplicates
from wayfarer.llm.quality import learn_quality, score_quality
from wayfarer.llm.sharding import shuffle_into_shards
from wayfarer.llm.staging import staged

SHARDS = 16


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_quality(docs, learn_quality(docs, labels), into="_quality")
    return scored.where("_quality >= 0.5").drop("_quality")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the folder's benchmark texts."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training run's documents in order, each as often as its source's weight asks."""
    return curriculum(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in shards, with ``shard`` and ``slot``.

    Shards follow the order of the training run; rows are shuffled within each
    stretch of it, so sources keep their changing weights.
    """
    placed = shuffle_into_shards(docs, SHARDS, into="_place", stretch=written_stretch())
    return placed.select(*docs.columns, "_place.*")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table; returns the sharded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
