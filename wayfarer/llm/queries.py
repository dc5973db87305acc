"""The operators with their production settings, over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.decontamination import find_passages
from wayfarer.llm.divergence import source_divergence
from wayfarer.llm.html_text import extract_main_text
from wayfarer.llm.language_id import identify_language
from wayfarer.llm.mixing import plan_mixture
from wayfarer.llm.near_duplicates import near_duplicate_groups
from wayfarer.llm.neighbours import nearest
from wayfarer.llm.phrases import collocations
from wayfarer.llm.quality import learn_quality, score_quality
from wayfarer.llm.sharding import shuffle_into_shards
from wayfarer.llm.toxicity import learn_toxicity, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds`` (a null id: fold 0)."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds)), F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    return identify_language(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order over 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(_table(spark, folder, "documents"), 16).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("place.shard").alias("shard"), F.col("place.slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside a benchmark passage, and the items found."""
    found = find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("passages.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit",
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.col("passages.n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document, over four-word shingles."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), shingle=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted training mix takes from every document.

    Documents come in the order in which training first meets them, those left out last.
    """
    mix = plan_mixture(_table(spark, folder, "documents"))
    first = F.get("mix.positions", F.lit(0))
    return mix.orderBy(first.asc_nulls_last(), "doc_id").select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.size("mix.positions")).alias("taken"), "mix.positions")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; fold 1 of 3 is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold("doc_id", 3) == 1
    scored = score_quality(docs, learn_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         F.when(F.col("quality_score") >= 0.5, 1).otherwise(0).alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return source_divergence(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of 5 is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold("doc_id", 5) == 0
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
                         F.when(F.col("toxicity.score") >= 0.5, 1).otherwise(0).alias("predicted"))
