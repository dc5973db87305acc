"""Language identification by cross-parsing.

A suffix automaton of sample text per language answers "how far does this text
go on matching something seen before?".  A document is cut greedily into the
longest phrases that each automaton knows; the language that needs the fewest
phrases, each weighed by the bits it takes to point into that language's
sample, is the best description of the text.

Training reads at most ``EXCERPTS`` texts per language, spread by a hash of the id.
A long text gives ``PLACES`` excerpts from hashed places all over it, so a notice that
opens many texts doesn't pass for their language.  Prediction reads every text whole, in
pieces of ``PIECE`` bytes side by side; a phrase that runs past a piece counts in both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.words import utf8

EXCERPTS = 64
PLACES, PLACE_CHARS = 4, 128
# Bytes of sample text over all languages; with many languages each gets its share.
SAMPLE_BYTES = 1 << 20
PIECE = 256
SLICE_BYTES = 1 << 20
UNDETERMINED = "und"
_BREAK = np.int32(1 << 30)
_GAP, _UNKNOWN, _PAD = 0, 1, 2


def _excerpt(text: Column, seed: Column) -> Column:
    """A short text whole, else parts of it from hashed places."""
    room = F.length(text) - PLACE_CHARS
    places = [F.substring(text, (F.pmod(F.xxhash64(seed, F.lit(i)), F.greatest(room, F.lit(0)) + 1) + 1).cast("int"),
                          F.lit(PLACE_CHARS)) for i in range(PLACES)]
    return F.when(room <= (PLACES - 1) * PLACE_CHARS, text).otherwise(F.concat_ws("\n", *places))


def sample_texts(docs: DataFrame, lang: str, text: str, doc_id: str) -> dict[str, list[str]]:
    """Excerpts of labelled documents per language: one per hash bucket of the id."""
    seed = F.xxhash64(F.col(doc_id).cast("string"))
    rows = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).alias("lang"), F.pmod(seed, F.lit(EXCERPTS)).alias("bucket"),
        seed.alias("seed"), F.col(text).alias("text"))
    picked = rows.groupBy("lang", "bucket").agg(F.min("seed").alias("seed"))
    excerpts = (rows.join(F.broadcast(picked), ["lang", "bucket", "seed"])
                .groupBy("lang", "bucket")
                .agg(F.min(F.lower(_excerpt(F.col("text"), F.col("seed")))).alias("text")))
    found: dict[str, list[str]] = {}
    for row in excerpts.orderBy("lang", "bucket").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return found


def suffix_automaton(symbols: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``symbols``."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for s in symbols.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and s not in step[at]:
            step[at][s] = new
            at = link[at]
        if at >= 0:
            to = step[at][s]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(step)
                step.append(dict(step[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = twin
                while at >= 0 and step[at].get(s) == to:
                    step[at][s] = twin
                    at = link[at]
        last = new
    return step


class CrossParser:
    """The automata of all languages as one transition table for lock-step parsing."""

    def __init__(self, samples: dict[str, list[str]]):
        self.langs = sorted(samples)
        share = SAMPLE_BYTES // max(1, len(self.langs))
        joined = [np.frombuffer(self._fitting(samples[k], share), np.uint8) for k in self.langs]
        self.symbol = np.full(256, _UNKNOWN, dtype=np.int32)
        self.symbol[:128] = _GAP
        letters = np.r_[np.arange(97, 123), np.arange(128, 256)]
        seen = np.unique(np.concatenate([letters[:26], *joined])) if joined else letters[:26]
        known = np.intersect1d(letters, seen)
        self.symbol[known] = np.arange(len(known)) + 3
        self.symbol[65:91] = self.symbol[97:123]
        width = self.width = len(known) + 3
        tables, self.roots, offset = [], [], 0
        for text in joined:
            automaton = suffix_automaton(self.symbol[text])
            table = np.full((len(automaton), width), -1, dtype=np.int32)
            for state, moves in enumerate(automaton):
                table[state, list(moves)] = [offset + to * width for to in moves.values()]
            # a symbol that no longer matches ends the phrase and begins the next one
            restart = np.where(table[0] >= 0, table[0], offset) | _BREAK
            table = np.where(table >= 0, table, restart)
            table[:, _PAD] = offset + np.arange(len(automaton)) * width
            tables.append(table.ravel())
            self.roots.append(offset)
            offset += table.size
        self.table = np.concatenate(tables) if tables else np.zeros(0, np.int32)
        self.bits = np.array([np.log2(len(t) + 2) for t in joined])

    @staticmethod
    def _fitting(texts: list[str], size: int) -> bytes:
        """As many whole excerpts as fit, one at least."""
        coded = [t.encode() + b"\n" for t in texts]
        ends = np.cumsum([len(t) for t in coded])
        return b"".join(coded[:max(1, int(np.searchsorted(ends, size, "right")))])

    def costs(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language (column) needs to describe each text (row)."""
        data, offsets = utf8(texts)
        out = np.zeros((len(offsets) - 1, len(self.langs)))
        row = 0
        while row < len(out):
            stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
            stop = min(max(stop, row + 1), len(out))
            out[row:stop] = self._parse(data, offsets[row:stop + 1])
            row = stop
        return out * self.bits

    def _parse(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pieces = np.maximum(1, -(-np.diff(offsets) // PIECE))
        first = np.r_[0, np.cumsum(pieces)]
        padded = np.full(first[-1] * PIECE, _PAD, dtype=np.int32)
        for at, a, b in zip(first * PIECE, offsets[:-1], offsets[1:]):
            padded[at:at + b - a] = self.symbol[data[a:b]]
        columns = np.ascontiguousarray(padded.reshape(-1, PIECE).T)
        state = np.repeat(np.array(self.roots, np.int32)[:, None], first[-1], axis=1)
        phrases = np.ones(state.shape, dtype=np.int32)
        for symbols in columns:
            state += symbols
            np.take(self.table, state, out=state, mode="clip")
            phrases += state >> 30
            state &= _BREAK - 1
        return np.add.reduceat(phrases, first[:-1], axis=1).T


def identify_language(docs: DataFrame, labelled: DataFrame, lang: str = "lang",
                      text: str = "text", doc_id: str = "doc_id",
                      into: str = "language") -> DataFrame:
    """Add ``into``: a struct of the predicted ``lang`` and its ``score``.

    ``labelled`` holds texts with their language (null labels are ignored).
    ``score`` is the share of the best language when each language is given
    likelihood 2^-bits; ties go to the language first in code-point order.  A text
    that is null or has no letter is ``und`` with score 0, as is every text when
    there is no labelled row.
    """
    parser = CrossParser(sample_texts(labelled, lang, text, doc_id))
    if not parser.langs:
        return docs.withColumn(into, F.struct(F.lit(UNDETERMINED).alias("lang"),
                                              F.lit(0.0).alias("score")))
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        known = shared.value
        bits = known.costs(column)
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(known.langs).take(pa.array(best)), pa.array(score)], names=["lang", "score"])

    guess = predict(F.lower(text))
    readable: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(into, F.struct(
        F.when(readable, guess["lang"]).otherwise(UNDETERMINED).alias("lang"),
        F.when(readable, guess["score"]).otherwise(0.0).alias("score")))
