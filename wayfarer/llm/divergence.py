"""Audit how the sources of a corpus differ in their words.

Sources are compared by the smoothed probabilities that they give to the terms of
their language.  A probability depends only on how often a source uses the
term, its count level.  So for every block of terms there is a 0/1 matrix with
a column per (source, level), and the product of its transpose with itself
tells for any two sources how many terms have each pair of levels: all joint
tables at once.  Pricing each pair of levels once gives the divergence of every
pair of sources.  Counts stay far below 2^24, so single-precision products are
exact, and all prices are whole numbers.

A null text, language or source counts as the empty string; repeated rows count
each time.  Sources without any term take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.staging import staged
from wayfarer.llm.vocabulary import count_rows, number_words
from wayfarer.llm.words import slices

LEAST_DOCS = 3
TOP_TERMS = 200
# Probabilities are whole numbers of this share of one.
UNIT = 1_000_000_000
BLOCKS = 2048
SLICE_BYTES = 8 << 20
# Terms (rows) and sources (groups of columns) of one matrix product.
ROWS, SOURCES = 128, 16
_LETTERS = np.isin(np.arange(256), np.r_[65:91, 97:123, 128:256])


def _counted(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term, and documents with it, per source of one batch."""
    lang, source = langs.dictionary_encode(), sources.dictionary_encode()
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    for words in slices(texts, _LETTERS, SLICE_BYTES):
        term, known = number_words(words)
        text = words.text_of_word()
        once = count_rows(text=text, term=term)
        rows = pa.table({"group": group[words.row + once["text"]], "term": once["term"], "n": once["n"]}).group_by(
            ["group", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
        of = rows["group"].to_numpy()
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(of // len(source.dictionary))),
             source.dictionary.take(pa.array(of % len(source.dictionary))),
             known.take(rows["term"].combine_chunks()),
             rows["n_sum"].combine_chunks(), rows["n_count"].combine_chunks()],
            ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Counts of the terms that ``least_docs`` documents of a language have, per source.

    ``docs`` has the columns lang, source and text without nulls.  Returns
    ``lang``, ``block`` (a hash range of terms), ``term``, ``source``, ``n``, ``all`` (the term's
    count in the language) and ``first`` (true in one row per term).
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _counted(*batch.columns)

    found = (docs.select("lang", "source", "text")
             .mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
             .withColumn("block", F.pmod(F.xxhash64("term"), F.lit(BLOCKS)).cast("int")))
    # one exchange: all steps below keep to terms of one block
    merged = (found.repartition("lang", "block").groupBy("lang", "block", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("lang", "block", "term")
    return (merged.withColumn("in", F.sum("docs").over(term)).withColumn("all", F.sum("n").over(term))
            .withColumn("first", F.col("source") == F.min("source").over(term))
            .where(F.col("in") >= least_docs)
            .select("lang", "block", "term", "source", "n", "all", "first"))


def probability(count: Column, size: Column) -> Column:
    """1 + floor(UNIT (count + 1) / size), exactly."""
    exact = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", exact(F.lit(UNIT)) * exact(count + 1), exact(size)) + 1


def _levels(counts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """0/1 columns of every (source, count level), their probabilities, and each source's first column."""
    columns, prices, first = [], [], [0]
    for own, size in zip(counts.T, sizes):
        level, at = np.unique(own, return_inverse=True)
        columns.append(at[:, None] == np.arange(len(level)))
        prices += [1 + UNIT * (int(c) + 1) // int(size) for c in level]
        first.append(first[-1] + len(level))
    return np.concatenate(columns, axis=1).astype(np.float32), np.array(prices, np.int64), np.array(first)


def block_divergence(term: np.ndarray, source: np.ndarray, n: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What the terms of one block add to the divergence of each source (row) from each other one.

    Entries (term, source, n) are the counts above 0; ``sizes`` has the divisor of each source.
    """
    total = np.zeros((len(sizes), len(sizes)), np.int64)
    order = np.argsort(term, kind="stable")
    term, source, n = term[order], source[order], n[order]
    for low in range(0, int(term[-1]) + 1 if len(term) else 0, ROWS):
        a, b = np.searchsorted(term, [low, low + ROWS])
        counts = np.zeros((min(ROWS, int(term[-1]) + 1 - low), len(sizes)), np.int64)
        counts[term[a:b] - low, source[a:b]] = n[a:b]
        strips = [(s, *_levels(counts[:, s:s + SOURCES], sizes[s:s + SOURCES]))
                  for s in range(0, len(sizes), SOURCES)]
        for row, x, p, rows in strips:
            for column, y, q, columns in strips:
                joint = (x.T @ y).astype(np.int64)
                gap = p[:, None] - q[None, :]
                worth = joint * (gap * gap // q[None, :])
                worth = np.add.reduceat(np.add.reduceat(worth, rows[:-1], axis=0), columns[:-1], axis=1)
                total[row:row + len(worth), column:column + worth.shape[1]] += worth
    return total


def _pair_values(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: the divergence of each source from each other one."""
    blocks = kept.groupBy("lang", "block").agg(F.collect_list(F.struct("term", "source", "n")).alias("entries"))
    every = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "size"))).alias("of"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, entries, of in zip(*batch.columns):
                entries, of = entries.values, of.values
                value = block_divergence(
                    entries.field("term").dictionary_encode().indices.to_numpy(),
                    pc.index_in(entries.field("source"), of.field("source")).to_numpy(),
                    entries.field("n").to_numpy(), of.field("size").to_numpy())
                source, item = np.nonzero(~np.eye(len(value), dtype=bool))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(source), pa.string()), of.field("source").take(pa.array(source)),
                     of.field("source").take(pa.array(item)), pa.array(value[source, item])],
                    ["lang", "source", "item", "value"])

    return (blocks.join(every, "lang").select("lang", "entries", "of")
            .mapInArrow(compare, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source is from the others of its language, and by which terms.

    With p and q the smoothed probabilities of a term, in billionths, a term adds
    floor((p - q)^2 / q).  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1 within source and part; larger values first, then code-point order):

    * part ``pair``: ``item`` is every other source of the language, and ``value``
      the sum over all terms with that source's probabilities as q;
    * part ``term``: ``item`` is one of the ``top_terms`` terms that the source uses more than its
      language does, whose probability is q.

    Terms are runs of letters, only A-Z lower-cased; those in fewer than
    ``least_docs`` documents of the language are left out.
    """
    whole = lambda c: F.coalesce(F.col(c), F.lit("")).alias
    docs = docs.select(whole(lang)("lang"), whole(source)("source"), whole(text)("text"))
    kept = staged(term_counts(docs, least_docs), "terms")
    langs = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("all"))
    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = staged(docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
                     .join(langs, "lang", "left")
                     .select("lang", "source", (F.coalesce("n", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("size"),
                             (F.col("all") + F.col("terms")).alias("lang_size")),
                     "sources")

    others = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang") \
        .where("source != item")
    pairs = others.join(_pair_values(kept, sources), ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    p, q = F.col("p"), F.col("q")
    terms = (kept.join(sources, ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     probability(F.col("n"), F.col("size")).alias("p"),
                     probability(F.col("all"), F.col("lang_size")).alias("q"))
             .where(p > q).select("lang", "source", "part", "item", F.expr("(p - q) * (p - q) div q").alias("value")))

    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).unionByName(
        terms.withColumn("rank", order).where(F.col("rank") <= top_terms))
