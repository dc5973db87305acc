"""Find and remove benchmark passages in training text.

Every run of ``window`` benchmark words, lower-cased and stripped of
punctuation, goes into one hash table that is sent to all executors.  One pass
over the documents looks up each of their word runs there, confirms a hit with
a second, independent hash of the same words, and reports the words, the
character spans and the benchmark items hit.  Nothing is shuffled.  A benchmark
too large for one table is scanned for in parts, one pass each, and the hits of
a text are put together afterwards.

Null and empty texts have no words and no hits.  Benchmark rows without text or
without an item id are passed over; repeated items count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.staging import staged
from wayfarer.llm.words import ALPHANUMERIC, Words, runs, slices, whole_runs

WINDOW = 10
# Bytes of benchmark text whose word runs one executor holds (about 40 times as many bytes).
MAX_BENCHMARK_BYTES = 16 << 20
_RESULT = ("struct<n_words:bigint,n_hit:bigint,items:array<bigint>,"
           "spans:array<struct<start:int,length:int>>>")

_ARROW_RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))])


@dataclass
class PassageIndex:
    """Sorted hashes of all benchmark word runs of one length, and the items that hold each."""

    length: int
    keys: np.ndarray
    proofs: np.ndarray
    first: np.ndarray
    items: np.ndarray
    sieve: np.ndarray

    def find(self, keys: np.ndarray, proofs) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``keys`` that are benchmark runs, and which run each is."""
        at = np.flatnonzero(self.sieve[keys >> np.uint64(44)])
        slot = np.searchsorted(self.keys, keys[at])
        slot[slot == len(self.keys)] = 0
        hit = self.keys[slot] == keys[at]
        at, slot = at[hit], slot[hit]
        if len(at):
            true = self.proofs[slot] == proofs()[at]
            at, slot = at[true], slot[true]
        return at, slot


def index_passages(items: list[tuple[int, str]], window: int) -> list[PassageIndex]:
    """Hash tables of the benchmark's word runs: one for ``window``, one per shorter item length."""
    found: dict[int, list[np.ndarray]] = {}
    ids = np.array([i for i, _ in items], dtype=np.int64)
    for words in slices(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC):
        one, two = words.hashes(1), words.hashes(2)
        count = np.diff(words.first)
        for length in np.unique(np.minimum(count[count > 0], window)):
            text = words.text_of_word()[:len(one) - length + 1]
            inside = whole_runs(words, length)
            inside &= (count[text] == length) if length < window else True
            found.setdefault(int(length), []).append(
                (runs(one, length)[inside], runs(two, length)[inside],
                 ids[words.row + text[inside]]))
    tables = []
    for length, parts in sorted(found.items()):
        keys, proofs, holders = (np.concatenate(column) for column in zip(*parts))
        order = np.lexsort((holders, keys))
        keys, proofs, holders = keys[order], proofs[order], holders[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sieve = np.zeros(1 << 20, dtype=bool)
        sieve[keys >> np.uint64(44)] = True
        tables.append(PassageIndex(length, keys[starts], proofs[starts],
                                   np.r_[starts, len(keys)], holders, sieve))
    return tables


def _spans(words: Words, text: np.ndarray, hit: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring hit words: their text, first character (from 0) and length."""
    first = np.flatnonzero(hit & ~np.r_[False, hit[:-1] & (text[1:] == text[:-1])])
    last = np.flatnonzero(hit & ~np.r_[hit[1:] & (text[1:] == text[:-1]), False])
    chars = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)] if len(first) else np.zeros(1, int)
    begin, end = chars[words.starts[first]], chars[words.ends[last]]
    return text[first], begin - chars[words.offsets[text[first]]], end - begin


def _lists(row: np.ndarray, rows: int, values: pa.Array) -> pa.Array:
    """Values in order of their row, as one list per row."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)


def _report(words: Words, text: np.ndarray, edge: np.ndarray, who: np.ndarray) -> pa.Array:
    """The result of some texts, from where hits begin and end and their (text, item) rows."""
    hit = np.cumsum(edge)[:-1] > 0
    total = np.r_[0, np.cumsum(hit)]
    who = np.unique(who, axis=0)
    row, begin, length = _spans(words, text, hit)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.first)),
         pa.array(total[words.first[1:]] - total[words.first[:-1]]),
         _lists(who[:, 0], words.texts, pa.array(who[:, 1])),
         _lists(row, words.texts, pa.StructArray.from_arrays(
             [pa.array(begin, pa.int32()), pa.array(length, pa.int32())],
             names=["start", "length"]))],
        names=["n_words", "n_hit", "items", "spans"])


def scan(texts: pa.Array, tables: list[PassageIndex]) -> pa.Array:
    """Words, hit words, items and spans of every text of a column."""
    parts = []
    for words in slices(texts, ALPHANUMERIC):
        one, text = words.hashes(1), words.text_of_word()
        edge = np.zeros(len(one) + 1, dtype=np.int64)
        who = [np.zeros((0, 2), dtype=np.int64)]
        for table in tables:
            at, slot = table.find(
                runs(one, table.length),
                lambda length=table.length: runs(words.hashes(2), length))
            inside = text[at] == text[at + table.length - 1]
            at, slot = at[inside], slot[inside]
            np.add.at(edge, at, 1)
            np.add.at(edge, at + table.length, -1)
            pairs = np.unique(np.stack([text[at], slot], axis=1), axis=0)
            sizes = table.first[pairs[:, 1] + 1] - table.first[pairs[:, 1]]
            skip = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            who.append(np.stack([np.repeat(pairs[:, 0], sizes),
                                 table.items[np.repeat(table.first[pairs[:, 1]], sizes) + skip]],
                                axis=1))
        parts.append(_report(words, text, edge, np.concatenate(who)))
    return pa.concat_arrays(parts) if parts else pa.array([], _ARROW_RESULT)


def _by_row(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All values of a list column and the row of each."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()


def put_together(texts: pa.Array, items: pa.Array, spans: pa.Array) -> pa.Array:
    """The result of every text, given the items and spans that separate scans found in it."""
    item_row, item = _by_row(items)
    span_row, span = _by_row(spans)
    item, start, size = (x.to_numpy(zero_copy_only=False).astype(np.int64)
                         for x in (item, span.field("start"), span.field("length")))
    parts = []
    for words in slices(texts, ALPHANUMERIC):
        edge = np.zeros(len(words.starts) + 1, dtype=np.int64)
        low, high = np.searchsorted(span_row, [words.row, words.row + words.texts])
        if low < high:
            chars = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
            begin = chars[words.offsets[span_row[low:high] - words.row]] + start[low:high]
            at = chars[words.starts]
            np.add.at(edge, np.searchsorted(at, begin), 1)
            np.add.at(edge, np.searchsorted(at, begin + size[low:high]), -1)
        low, high = np.searchsorted(item_row, [words.row, words.row + words.texts])
        who = np.stack([item_row[low:high] - words.row, item[low:high]], axis=1)
        parts.append(_report(words, words.text_of_word(), edge, who))
    return pa.concat_arrays(parts) if parts else pa.array([], _ARROW_RESULT)


def _benchmark_parts(given: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's rows in parts of at most ``MAX_BENCHMARK_BYTES``, or of one longer text."""
    part, size = [], 0
    for item, words in given.toLocalIterator():
        more = len(words.encode())
        if part and size + more > MAX_BENCHMARK_BYTES:
            yield part
            part, size = [], 0
        part.append((item, words))
        size += more
    yield part


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  into: str = "passages") -> DataFrame:
    """Add a column ``into`` with the benchmark passages inside each document.

    It holds ``n_words``, ``n_hit`` (words inside a passage), ``items`` (ids of
    the benchmark rows found) and ``spans`` (start from 0 and length, in
    characters).  A benchmark text shorter than ``window`` words is one passage.
    A benchmark above ``MAX_BENCHMARK_BYTES`` takes one pass over the documents
    for each part of that size.
    """
    given = benchmark.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("long"), F.col(item_text))
    parts = _benchmark_parts(given)
    part, more = next(parts), next(parts, None)

    def passages(part: list[tuple[int, str]]):
        tables = docs.sparkSession.sparkContext.broadcast(index_passages(part, window))

        @F.arrow_udf(_RESULT)
        def find(column: pa.Array) -> pa.Array:
            return scan(column, tables.value)

        return find, tables

    if more is None:
        return docs.withColumn(into, passages(part)[0](F.col(text)))

    hits = None
    for part in chain([part, more], parts):
        find, tables = passages(part)
        found = staged(docs.select(F.sha2(text, 256).alias("_passage_text"),
                                   find(F.col(text)).alias("hit"))
                       .where("hit.n_hit > 0").select("_passage_text", "hit.items", "hit.spans")
                       .dropDuplicates(["_passage_text"]), "passages")
        tables.destroy()
        hits = found if hits is None else hits.unionByName(found)
    hits = hits.groupBy("_passage_text").agg(
        F.flatten(F.collect_list("items")).alias("_passage_items"),
        F.flatten(F.collect_list("spans")).alias("_passage_spans"))

    @F.arrow_udf(_RESULT)
    def together(column: pa.Array, items: pa.Array, spans: pa.Array) -> pa.Array:
        return put_together(column, items, spans)

    return (docs.withColumn("_passage_text", F.sha2(text, 256)).join(hits, "_passage_text", "left")
            .withColumn(into, together(F.col(text), "_passage_items", "_passage_spans"))
            .drop("_passage_text", "_passage_items", "_passage_spans"))


def cut_passages(docs: DataFrame, text: str = "text", found: str = "passages") -> DataFrame:
    """Remove the passages that ``find_passages`` reported from the text itself."""
    spans = F.col(f"{found}.spans")
    begin = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["start"] + s["length"]))
    end = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    kept = F.zip_with(begin, end, lambda b, e: F.substring(F.col(text), b + 1, e - b))
    return docs.withColumn(text, F.when(F.size(spans) > 0, F.array_join(kept, ""))
                           .otherwise(F.col(text)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged."""
    found = "_benchmark_passages"
    return find_passages(docs, benchmark, window, into=found).where(
        F.col(f"{found}.n_hit") == 0).drop(found)
