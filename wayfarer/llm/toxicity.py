"""Toxicity scores from a learned lexicon, misspelled terms and how terms are used.

1. The lexicon is learned from labelled texts: term by term, the word or stem that
   marks the most toxic texts not yet marked, as long as few clean texts have it.
   Its trust is the share of toxic texts among those that have it.
2. Words of a text are matched with the lexicon's trie through Levenshtein
   automata, so misspelled terms count too.  Words that clean labelled texts use,
   such as ``closer`` beside ``loser``, are never taken for a misspelling.
3. The window around each mention tells quotation from abuse: a term inside
   quotation marks, or near a word that reports speech, counts for less.
4. The weights of all mentions, and the length of the text, give a probability by a
   logistic curve fitted to the labels.

At most ``TRAINING_ROWS`` labelled texts are used to learn; all texts are scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.lexicon import Lexicon
from wayfarer.llm.staging import staged
from wayfarer.llm.vocabulary import count_rows, number_words
from wayfarer.llm.words import ALPHANUMERIC, Words, slices, utf8

TRAINING_ROWS = 20_000
# Words and stems tried for the lexicon, and the new toxic texts that each must mark (least, and share).
CANDIDATES = 2000
LEAST_TEXTS, LEAST_SHARE = 3, 0.002
# How much more common a term must be in toxic texts than in clean ones.
TIMES = 3
STEM_LETTERS = range(4, 9)
# Share of a mention's evidence that counts: per misspelled letter, in quotation marks, near a reporting word.
MISSPELLED, QUOTED, REPORTED = 0.85, 0.3, 0.5
WINDOW = 6
# Evidence beyond which further mentions add nothing.
MOST = 12.0
SLICE_BYTES = 2 << 20
# Words that speak about a term instead of using it.
REPORTING = frozenset("called insult insults phrase quote quoted said says slur slurs term terms word words wrote "
                      "begriff sagte wort dijo palabra término dit mot terme".split())


_FOUND = pa.struct([("n_words", pa.int64()), ("mentions", pa.list_(pa.struct([
    ("term", pa.string()), ("start", pa.int32()), ("length", pa.int32()), ("weight", pa.float64())])))])


@dataclass
class ToxicityModel:
    """A lexicon and the logistic curve that turns a text's evidence into a probability."""

    lexicon: Lexicon
    curve: list[float]


def with_plain_quotes(texts: pa.Array) -> pa.Array:
    """Typographic quotation marks as ``"``, padded with spaces to their length in bytes."""
    data, at = utf8(texts)
    data = data[at[0]:at[-1]].copy()
    double = np.flatnonzero((data[:-1] == 0xC2) & np.isin(data[1:], (0xAB, 0xBB)))
    triple = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80) & np.isin(data[2:], (0x9C, 0x9D, 0x9E)))
    for mark, width in ((double, 2), (triple, 3)):
        for i in range(width):
            data[mark + i] = 0x20 if i else 0x22
    return pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at - at[0]), pa.py_buffer(data)])


def _quoted(words: Words, at: np.ndarray) -> np.ndarray:
    """For words ``at``: does a quotation that is open in their line close after them?"""
    marks, lines = np.flatnonzero(words.data == 0x22), np.flatnonzero(words.data == 0x0A)
    text = np.searchsorted(words.offsets, words.starts[at], "right")
    begin = np.maximum(np.r_[0, lines][np.searchsorted(lines, words.starts[at])], words.offsets[text - 1])
    end = np.minimum(np.r_[lines, len(words.data)][np.searchsorted(lines, words.starts[at])], words.offsets[text])
    before, here, after = (np.searchsorted(marks, x) for x in (begin, words.starts[at], end))
    return ((here - before) % 2 == 1) & (after > here)


def _near(words: Words, at: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """For words ``at``: is one of the ``marked`` words of their text within the window?"""
    total = np.r_[0, np.cumsum(marked)]
    text = words.text_of_word()[at]
    low = np.maximum(at - WINDOW, words.first[text])
    high = np.minimum(at + WINDOW + 1, words.first[text + 1])
    return total[high] > total[low]


def find_mentions(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    """The number of words and the mentions of each text, as ``add_mentions`` describes them."""
    parts, (data, offsets) = [], utf8(texts)
    for words in slices(with_plain_quotes(texts), ALPHANUMERIC, SLICE_BYTES):
        number, known = number_words(words)
        hits = lexicon.find(known)
        at = np.flatnonzero(np.isin(number, list(hits)))
        text = np.searchsorted(words.first, at, "right") - 1
        terms = [hits[i][0] for i in number[at]]
        trust = np.array([lexicon.trust[t] for t in terms])
        use = np.array([MISSPELLED ** hits[i][1] for i in number[at]])
        start = length = np.zeros(0, np.int64)
        if len(at):
            reporting = np.flatnonzero(np.isin(known.to_numpy(zero_copy_only=False), list(REPORTING)))
            use *= np.where(_quoted(words, at), QUOTED, 1) * np.where(
                _near(words, at, np.isin(number, reporting)), REPORTED, 1)
            first = offsets[words.row]
            chars = np.r_[0, np.cumsum((data[first:first + len(words.data)] & 0xC0) != 0x80)]
            start, length = chars[words.starts[at]], chars[words.ends[at]] - chars[words.starts[at]]
            start = start - chars[words.offsets[text]]
        mentions = pa.StructArray.from_arrays(
            [pa.array(terms, pa.string()), pa.array(start, pa.int32()), pa.array(length, pa.int32()),
             pa.array(1 - (1 - trust) ** use, pa.float64())], names=["term", "start", "length", "weight"])
        parts.append(pa.StructArray.from_arrays(
            [pa.array(np.diff(words.first)), pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(words.texts + 1)), pa.int32()), mentions)],
            names=["n_words", "mentions"]))
    return pa.concat_arrays(parts) if parts else pa.array([], _FOUND)


def _labelled(docs: DataFrame, labels: DataFrame, label: str, doc_id: str, text: str) -> DataFrame:
    """``id``, ``label`` and ``text`` of the labelled documents with the smallest id hashes."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
              .groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64(F.col("id").cast("string")), "id").limit(TRAINING_ROWS))
    return (docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("label").alias("label"), F.min("text").alias("text")))


def _entries(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Distinct words and stems (with ``*``) of each text: text numbers and entries, slice by slice."""
    for words in slices(texts, ALPHANUMERIC, SLICE_BYTES):
        number, known = number_words(words)
        found = count_rows(text=words.text_of_word(), word=number)
        length = pc.utf8_length(known).to_numpy()[found["word"]]
        yield words.row + found["text"], known.take(pa.array(found["word"]))
        for size in STEM_LETTERS:
            stems = pc.binary_join_element_wise(pc.utf8_slice_codeunits(known, 0, size), "*", "").dictionary_encode()
            long = length >= size
            once = count_rows(text=found["text"][long], stem=stems.indices.to_numpy()[found["word"][long]])
            yield words.row + once["text"], stems.dictionary.take(pa.array(once["stem"]))


def _entry_counts(examples: DataFrame) -> DataFrame:
    """``entry``, and how many ``toxic`` and ``clean`` texts have that word or stem."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(0).to_numpy()
            for text, entry in _entries(batch.column(1)):
                counted = pa.table({"entry": entry, "toxic": label[text], "clean": 1 - label[text]}).group_by(
                    "entry", use_threads=False).aggregate([("toxic", "sum"), ("clean", "sum")])
                yield from counted.rename_columns(["entry", "toxic", "clean"]).to_batches()

    return (examples.select("label", "text").mapInArrow(count, "entry string, toxic bigint, clean bigint")
            .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _texts_with(examples: DataFrame, entries: list[str]) -> dict[str, set]:
    """The toxic texts that have each of a few entries."""
    wanted = pa.array(entries, pa.string())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, entry in _entries(batch.column(1)):
                at = np.flatnonzero(pc.is_in(entry, wanted).to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays(
                    [entry.take(pa.array(at)), batch.column(0).take(pa.array(text[at]))], ["entry", "id"])

    found: dict[str, set] = {entry: set() for entry in entries}
    for row in examples.where("label = 1").select(F.col("id").cast("string"), "text") \
            .mapInArrow(find, "entry string, id string").collect():
        found[row["entry"]].add(row["id"])
    return found


def cover_toxic_texts(texts_with: dict[str, set], cost: dict[str, float], least: float) -> list[str]:
    """Entries that together mark the toxic texts, each worth ``least`` more than its ``cost``.

    An entry is worth the number of texts that it marks first, and half of those that it
    marks second; so the many words that copies of one text share add at most two entries.
    Of equals, whole words come before stems and longer entries before shorter ones.
    """
    chosen: list[str] = []
    texts_with, once, twice = dict(texts_with), set(), set()
    while texts_with:
        worth, _, _, entry = max(((len(texts - once) + len(texts - twice)) / 2 - cost[e], not e.endswith("*"), len(e), e)
                                 for e, texts in texts_with.items())
        if worth < least:
            break
        chosen.append(entry)
        texts = texts_with.pop(entry)
        twice |= texts & once
        once |= texts
    return chosen


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    counts = staged(_entry_counts(examples), "toxic-words")
    texts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    toxic, clean = texts.get(1, 0), texts.get(0, 0)
    # clean texts weigh so much that an entry must be TIMES as common in toxic ones
    cost = TIMES * toxic / max(1, clean)
    worth = F.col("toxic") - F.lit(cost) * F.col("clean")
    least = max(LEAST_TEXTS, toxic * LEAST_SHARE)
    tried = {r["entry"]: r for r in counts.where(worth >= least).orderBy(F.desc(worth), "entry")
             .limit(CANDIDATES).collect()}
    terms = cover_toxic_texts(_texts_with(examples, sorted(tried)),
                              {e: cost * r["clean"] for e, r in tried.items()}, least)
    trust = {t: tried[t]["toxic"] / (tried[t]["toxic"] + tried[t]["clean"] + 1) for t in terms}
    lexicon = Lexicon(trust)

    def look_alikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [i for i, (_, edits) in lexicon.find(batch.column(0)).items() if edits]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64()))], ["word"])

    alike = counts.where("clean > 0 AND entry NOT LIKE '%*'").select("entry").mapInArrow(look_alikes, "word string")
    return Lexicon(trust, [r["word"] for r in alike.collect()])


def fit_curve(evidence: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve (bias first), by Newton's method with a small penalty."""
    x = np.c_[np.ones(len(evidence)), evidence]
    at, penalty = np.zeros(x.shape[1]), np.r_[1e-3, np.full(x.shape[1] - 1, 0.1)]
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -35, 35)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        at = at - np.linalg.solve(bend, x.T @ (p - label) + penalty * at)
    return at


def add_mentions(docs: DataFrame, lexicon: Lexicon, text: str = "text", into: str = "mentions") -> DataFrame:
    """Add ``into``: a struct of ``n_words`` and the ``mentions`` of lexicon terms in each text.

    A mention has the term, its first character (from 0) and length, and its weight: how surely
    (0 to 1) it makes a text toxic, by the term's trust and the way it is used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("struct<n_words:bigint,mentions:array<struct<term:string,start:int,length:int,weight:double>>>")
    def find(column: pa.Array) -> pa.Array:
        return find_mentions(column, shared.value)

    return docs.withColumn(into, find(F.col(text)))


def _evidence(found: str) -> list[Column]:
    """What a text's mentions say together, the more the surer each is, and the text's length."""
    doubt = F.aggregate(f"{found}.mentions", F.lit(0.0), lambda total, m: total - F.log1p(-m["weight"]))
    return [F.least(doubt, F.lit(MOST)), F.log1p(f"{found}.n_words")]


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id",
                   text: str = "text") -> ToxicityModel:
    """Learn the lexicon and the curve from labelled documents.

    Null labels are passed over, a null text counts as empty, and repeated ids are used once.
    Without labelled documents there are no terms and every score is 0.
    """
    examples = staged(_labelled(docs, labels, label, doc_id, text), "toxic-labelled")
    lexicon = _learn_lexicon(examples)
    seen = add_mentions(examples, lexicon).select(*_evidence("mentions"), "label").toPandas().to_numpy(float)
    return ToxicityModel(lexicon, fit_curve(seen[:, :-1], seen[:, -1]).tolist() if len(seen) else [-1e3, 0, 0])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Add ``into``: ``score``, the probability (0 to 1) that a text is toxic, ``n_words`` and ``mentions``.

    Null and empty texts have no mention and the score that goes with it.
    """
    found = add_mentions(docs, model.lexicon, text, into)
    total = F.lit(model.curve[0])
    for weight, value in zip(model.curve[1:], _evidence(into)):
        total = total + F.lit(float(weight)) * value
    return found.withColumn(into, F.struct((1 / (1 + F.exp(-total))).alias("score"), f"{into}.n_words", f"{into}.mentions"))
