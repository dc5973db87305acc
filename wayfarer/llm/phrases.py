"""Find word collocations with stripes: one next-word counter for each prefix.

Every task turns its texts into stripes.  The stripe of a prefix maps each word
that follows it to a count.  Stripes of all tasks are merged entry by entry,
which gives the counts of all frequent phrases at once: the entries are the
prefixes' extensions, shorter phrases price longer ones, and the largest entry
around a phrase tells whether a longer phrase says the same.

Phrases are counted by length, shortest first.  A phrase can only be frequent if
all shorter phrases in it are, so others are left out before they are shuffled.  A
table of fixed size, marked by the hashes of the frequent phrases, tells which:
it may let a rare phrase through but never leaves out a frequent one.  A stripe
is cut into parts by the next word, so a very common prefix fills many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.staging import staged
from wayfarer.llm.vocabulary import count_rows, number_words
from wayfarer.llm.words import runs, slices

LEAST = 10
LONGEST = 3
# A phrase is dropped if a longer one has at least this percentage of its occurrences.
SUBSUMED_PERCENT = 50
TOP = 2000
NO_LANGUAGE = "und"

SLOT_BITS = 24
SLICE_BYTES = 2 << 20
# Parts of the stripe of the empty prefix, which holds all words, and of any other stripe.
WORD_PARTS, PARTS = 1024, 16
# Groups of a language's phrases whose best ones are picked first.
TOP_GROUPS = 64
# Marks that end a piece of text; phrases never run across them.
_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_WORD = ~_ENDS & ~np.isin(np.arange(256), list(b" \t"))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _marked(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)


def frequent_slots(phrases: DataFrame, length: int) -> np.ndarray:
    """A bit for each slot of phrase hashes: does it hold one of the ``phrases`` of ``length`` words?"""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch.column(0), _WORD):
                slot = np.unique(_slots(runs(words.hashes(), length)[::length]))
                yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32())], ["slot"])

    found = phrases.select("phrase").mapInArrow(mark, "slot int").distinct().toArrow()
    often = np.zeros(1 << SLOT_BITS, dtype=bool)
    often[found["slot"].to_numpy()] = True
    return np.packbits(often)


def _stripes(langs: pa.Array, texts: pa.Array, length: int, often: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Stripes of the phrases of ``length`` words in one batch of texts.

    The stripe of the empty prefix also has an entry without a word: all words of the language.
    """
    coded = langs.dictionary_encode()
    lang_of_text = coded.indices.to_numpy()
    for words in slices(texts, _WORD, SLICE_BYTES):
        n = len(words.starts) - length + 1
        if n <= 0:
            continue
        number, known = number_words(words)
        text, hashes = words.text_of_word(), words.hashes()
        piece = np.cumsum(_ENDS[words.data])[words.starts]
        # pieces are numbered in page order, so a phrase lies in one if its ends do
        whole = (text[:n] == text[length - 1:]) & (piece[:n] == piece[length - 1:])
        if often is not None:
            known_part = _marked(often, _slots(runs(hashes, length - 1)))
            whole &= known_part[:-1] & known_part[1:]
        at = np.flatnonzero(whole)
        part_of_word = np.zeros(len(known), np.int64)
        part_of_word[number] = hashes % np.uint64(PARTS if length > 1 else WORD_PARTS)
        columns = {f"w{i}": number[at + i] for i in range(length)}
        rows = count_rows(lang=lang_of_text[words.row + text[at]], **columns)
        if length == 1:
            every = count_rows(lang=lang_of_text[words.row + text])
            rows = {"lang": np.r_[rows["lang"], every["lang"]], "w0": np.r_[rows["w0"], np.full(len(every["n"]), -1)],
                    "n": np.r_[rows["n"], every["n"]]}
        follower = rows[f"w{length - 1}"]
        keys = [rows["lang"], *(rows[f"w{i}"] for i in range(length - 1)), np.where(follower < 0, 0, part_of_word[follower])]
        order = np.lexsort(keys[::-1])
        keys = [k[order] for k in keys]
        starts = np.flatnonzero(reduce(np.logical_or, [np.r_[True, k[1:] != k[:-1]][:len(order)] for k in keys]))
        bounds = pa.array(np.r_[starts, len(order)], pa.int32())
        prefix = [known.take(pa.array(k[starts])) for k in keys[1:-1]]
        yield pa.RecordBatch.from_arrays(
            [coded.dictionary.take(pa.array(keys[0][starts])),
             pc.binary_join_element_wise(*prefix, " ") if prefix else pa.array([""] * len(starts)),
             pa.array(keys[-1][starts], pa.int32()),
             pa.ListArray.from_arrays(bounds, known.take(pa.array(follower[order], mask=follower[order] < 0))),
             pa.ListArray.from_arrays(bounds, pa.array(rows["n"][order]))],
            ["lang", "prefix", "part", "next", "n"])


def phrase_counts(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST,
                  longest: int = LONGEST) -> DataFrame:
    """``lang``, ``length``, ``phrase`` and its count ``f``, for all phrases that occur ``least`` times or more.

    Words are joined by a space.  The row with a null phrase counts all words of the language.
    """
    texts = docs.select(F.coalesce(lang, F.lit(NO_LANGUAGE)), F.col(text))
    levels, often = [], None
    for length in range(1, longest + 1):
        shared = docs.sparkSession.sparkContext.broadcast(often)

        def stripes(batches: Iterator[pa.RecordBatch], length=length, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _stripes(batch.column(0), batch.column(1), length, shared.value)

        striped = texts.mapInArrow(stripes, "lang string, prefix string, part int, next array<string>, n array<bigint>")
        # one exchange: entries stay with their prefix while stripes are merged
        merged = (striped.repartition("lang", "prefix", "part")
                  .select("lang", "prefix", "part", F.inline(F.arrays_zip("next", "n")))
                  .groupBy("lang", "prefix", "part", "next").agg(F.sum("n").alias("f")).where(F.col("f") >= least))
        phrase = F.concat("prefix", F.lit(" "), "next") if length > 1 else F.col("next")
        levels.append(staged(merged.select("lang", F.lit(length).alias("length"), phrase.alias("phrase"), "f"), "phrases"))
        if length < longest:
            often = frequent_slots(levels[-1].where("phrase IS NOT NULL"), length)
    return reduce(DataFrame.unionByName, levels)


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST,
                 longest: int = LONGEST, subsumed_percent: int = SUBSUMED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words per language whose words belong together.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of its two parts, ``n`` (all words of the language) and
    ``score``, floor(1,000,000 a^2 / (l r)).  A longer phrase is cut where it
    scores lowest, at the first such place.  Phrases inside a longer one with
    ``subsumed_percent`` of their count are left out.  Ties go to the larger
    count, then to the first phrase in code-point order.

    Only A-Z are lower-cased.  A null language is ``und``; null and empty texts
    have no words; repeated rows count each time.  Other columns are not used.
    """
    counts = phrase_counts(docs, lang, text, least, longest)
    found = counts.where("length > 1").withColumn("words", F.split("phrase", " "))
    part = lambda name, f: counts.select(F.col("lang"), F.col("phrase").alias(name), F.col("f").alias(f))
    run = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    cuts = found.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.transform(
        F.sequence(F.lit(1), F.col("length") - 1), lambda k: F.struct(
            k.alias("k"), run(F.lit(1), k).alias("head"), run(k + 1, F.col("length") - k).alias("tail")))).alias("cut"))
    exact = lambda name: F.col(name).cast("decimal(16,0)")
    priced = (cuts.select("lang", "phrase", "a", "cut.*")
              .join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
              .withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")))
              .withColumn("under", exact("l") * exact("r"))
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut")))

    # a still longer phrase has no larger count than the one around this phrase
    within = found.where("length > 2").select("lang", "f", F.explode(F.array(
        run(F.lit(1), F.col("length") - 1), run(F.lit(2), F.col("length") - 1))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = priced.join(within, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * subsumed_percent, F.lit(True)))
    # the best of each group first, so that no task sorts all phrases of a language
    kept = kept.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(TOP_GROUPS)))
    order = (F.desc("cut.score"), F.desc("a"), "phrase")
    within_group = F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))
    kept = kept.withColumn("place", within_group).where(F.col("place") <= top)
    best = Window.partitionBy("lang").orderBy(*order)
    words = counts.where("phrase IS NULL").select("lang", F.col("f").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(words, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
