"""Groups of documents that share nearly all their word shingles.

1. Every text becomes a set of hashed word shingles and a SetSketch: for each
   of ``REGISTERS`` hash functions, the smallest value over the set, seen as an
   exponential variable and rounded to a power of ``BASE``.  Registers of a
   union are the larger registers of its parts, so sketches can be merged.
2. Texts with equal sets become one class.  Classes that agree on a whole band
   of registers may be near copies.  Inside a band's bucket each class is first
   compared with the most central one (the one that meets most others over all
   bands, such as the original of many edited copies).  Where this leaves a band
   with several components, every pair between components that can reach the
   threshold is found through the rarest shingles of the texts.  Members of one
   component are not compared again, so large groups of copies stay cheap; many
   texts just below the threshold cost more.
3. For each candidate pair the similarity that makes the two sketches most
   likely is worked out, and pairs far below the threshold are dropped.
4. The others are confirmed on the full shingle sets of their texts.
5. Confirmed links are joined up into components.

A pair at a similarity of 0.8 agrees on no band with probability 7e-6.  Texts
without words (null and empty ones too) are linked with nothing.  Repeated rows
and repeated ids are ordinary members of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.staging import staged
from wayfarer.llm.words import SPACED, mix, runs, slices, whole_runs

SHINGLE = 5
PERCENT = 80
BANDS, BAND_ROWS = 30, 5
REGISTERS = BANDS * BAND_ROWS
# Register scale: value k stands for an exponential minimum near BASE ** -k (rate RATE).
BASE, RATE, TOP = 1.001, 20.0, 65534
# Standard deviations by which a likelihood estimate may miss before a pair is dropped.
MARGIN = 6.0
# Shingles are counted by so many first bits of their hash.
SLOT_BITS = 20
# Rows of one shingle that a single join key takes.
SHARE = 1000

_rng = np.random.default_rng(20240)
_FLIP = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_SPIN = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)


def shingle_sets(words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingle hashes of each text, one after another, and where each text begins.

    Repeats stay in.  A text of fewer words than ``length`` has one shingle, all its words.
    """
    hashes, count = words.hashes(), np.diff(words.first)
    size = np.where(count >= length, count - length + 1, np.minimum(count, 1))
    begin = np.r_[0, np.cumsum(size)]
    out = np.empty(begin[-1], dtype=np.uint64)
    out[np.repeat(count >= length, size)] = runs(hashes, length)[whole_runs(words, length)]
    for short in range(1, length):
        at = np.flatnonzero(count == short)
        if len(at):
            out[begin[at]] = runs(hashes, short)[words.first[at]]
    for a, b in zip(begin[:-1], begin[1:]):
        out[a:b].sort()
    return out, begin


def _distinct(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Marks the first of equal neighbours within each text."""
    new = np.r_[True, shingles[1:] != shingles[:-1]] if len(shingles) else np.zeros(0, bool)
    new[begin[:-1][np.diff(begin) > 0]] = True
    return new


def registers_of(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """SetSketch registers (texts x REGISTERS) of texts that all have shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.empty((REGISTERS, len(begin)), dtype=np.uint32)
    for i in range(REGISTERS):
        np.minimum.reduceat((short ^ _FLIP[i]) * _SPIN[i], begin, out=low[i])
    least = -np.log1p(-(low.T + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(least) / np.log(BASE)), 0, TOP + 1).astype(np.uint16)


def _sketch(texts: pa.Array, length: int) -> pa.Array:
    parts = []
    for words in slices(texts, SPACED):
        shingles, begin = shingle_sets(words, length)
        full = np.diff(begin) > 0
        starts = begin[:-1][full]
        count, node = np.zeros(words.texts, np.int64), np.zeros(words.texts, np.uint64)
        table = np.zeros((0, REGISTERS), np.uint16)
        if len(starts):
            new = _distinct(shingles, begin)
            count[full] = np.add.reduceat(new.astype(np.int64), starts)
            node[full] = mix(np.add.reduceat(np.where(new, mix(shingles), np.uint64(0)), starts)
                             + count[full].astype(np.uint64))
            table = registers_of(shingles, starts)
        band = np.arange(BANDS, dtype=np.uint64) * np.ones((len(table), 1), np.uint64)
        for j in range(BAND_ROWS):
            band = mix(band * np.uint64(0x10001) + table[:, j::BAND_ROWS])
        rows = np.r_[0, np.cumsum(full)]
        parts.append(pa.StructArray.from_arrays([
            pa.array(count), pa.array(node.view(np.int64), mask=~full),
            pa.Array.from_buffers(pa.binary(), words.texts, [None, pa.py_buffer(
                (rows * 2 * REGISTERS).astype(np.int32)), pa.py_buffer(table.tobytes())]),
            pa.ListArray.from_arrays(pa.array(rows * BANDS, pa.int32()),
                                     pa.array(band.view(np.int64).ravel()))],
            names=["n_shingles", "node", "registers", "bands"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
        [("n_shingles", pa.int64()), ("node", pa.int64()), ("registers", pa.binary()),
         ("bands", pa.list_(pa.int64()))]))


def sketches(docs: DataFrame, doc_id: str, text: str, length: int) -> DataFrame:
    """Per row: id, a hash of the text, set size, class of equal sets, registers and bands."""

    @F.arrow_udf("struct<n_shingles:bigint,node:bigint,registers:binary,bands:array<bigint>>")
    def sketch(column: pa.Array) -> pa.Array:
        return _sketch(column, length)

    return docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       sketch(F.col(text)).alias("s")).select("doc_id", "text_hash", "s.*")


def likely_similarity(one: np.ndarray, two: np.ndarray, n_one: np.ndarray,
                      n_two: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which two rows of registers are most likely.

    The set sizes are known, so only the numbers of larger, smaller and equal
    registers matter.  Similarities are tried in steps of 1/200.
    """
    more, less = (one > two).sum(1)[:, None], (one < two).sum(1)[:, None]
    same = one.shape[1] - more - less
    u = (n_one / (n_one + n_two))[:, None]
    v = 1 - u
    most = np.minimum(u / v, v / u)
    j = np.linspace(0, 1, 201)[None, :] * most
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    p, q = chance(u - v * j), chance(v - u * j)
    score = more * np.log(p) + less * np.log(q) + same * np.log(np.clip(1 - p - q, 1e-12, 1))
    return np.take_along_axis(j, score.argmax(1)[:, None], 1)[:, 0]


def share_enough(one: pa.Array, two: pa.Array, length: int, percent: int) -> np.ndarray:
    """For each pair of texts: do they share ``percent`` of all their distinct shingles?"""

    def sets(texts: pa.Array) -> list[np.ndarray]:
        out = []
        for words in slices(texts, SPACED):
            shingles, begin = shingle_sets(words, length)
            new = _distinct(shingles, begin)
            out += [shingles[a:b][new[a:b]] for a, b in zip(begin[:-1], begin[1:])]
        return out

    enough = np.zeros(len(one), dtype=bool)
    for row in range(0, len(one), 64):
        for i, (a, b) in enumerate(zip(sets(one.slice(row, 64)), sets(two.slice(row, 64)))):
            common = len(np.intersect1d(a, b, assume_unique=True))
            enough[row + i] = 100 * common >= percent * (len(a) + len(b) - common) > 0
    return enough


def _crowded_bands(marks: DataFrame) -> DataFrame:
    """(band, node) rows of the bands that several classes agree on.

    ``next`` and ``second`` are the class's two following bands, ``size`` the
    rows of the band.
    """
    after = lambda i, k: F.element_at("bands", F.pmod(i + k, F.lit(BANDS)) + 1)
    rows = marks.where("n_shingles > 0").select("node", "bands", F.posexplode("bands")).select(
        "node", F.col("col").alias("band"), after(F.col("pos"), 1).alias("next"),
        after(F.col("pos"), 2).alias("second"))
    crowded = rows.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                       F.count(F.lit(1)).alias("size")) \
        .where("low < high").drop("low", "high")
    return rows.join(crowded, "band").distinct()


def _with_centre(members: DataFrame) -> DataFrame:
    """Add ``met``, how many rows a class meets over all bands, and each band's ``centre``."""
    # the last bits of the class settle ties, so that a repeated run chooses alike
    met = members.groupBy("node").agg(F.sum("size").alias("met")).withColumn(
        "met", F.col("met") * (1 << 20) + F.col("node").bitwiseAND((1 << 20) - 1))
    return members.join(met, "node").withColumn(
        "centre", F.max_by("node", "met").over(Window.partitionBy("band")))


def _class_examples(docs: DataFrame, marks: DataFrame, members: DataFrame, doc_id: str,
                    text: str) -> DataFrame:
    """One row per class in ``members``: set size, registers and one text of the class."""
    chosen = (marks.join(members.select("node").distinct(), "node", "left_semi")
              .select("node", "doc_id", "text_hash", "n_shingles", "registers")
              .dropDuplicates(["node"]))
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"),
                        F.col(text).alias("words"))
    return (texts.join(chosen, F.col("id").eqNullSafe(F.col("doc_id"))
                       & (F.col("hash") == F.col("text_hash")))
            .select("node", "n_shingles", "registers", "words").dropDuplicates(["node"]))


def _confirmed(pairs: DataFrame, classes: DataFrame, length: int, percent: int) -> DataFrame:
    """The (a, b) pairs of classes whose full shingle sets reach the threshold.

    Pairs whose set sizes or sketches rule it out are dropped before texts are read.
    """
    share = percent / 100
    lowest = share - MARGIN * (share * (1 - share) / REGISTERS) ** 0.5

    @F.arrow_udf("boolean")
    def likely(one: pa.Array, two: pa.Array, n_one: pa.Array, n_two: pa.Array) -> pa.Array:
        if not len(one):
            return pa.array([], pa.bool_())
        table = lambda x: np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS)
        size = lambda x: x.to_numpy(zero_copy_only=False).astype(float)
        return pa.array(likely_similarity(table(one), table(two), size(n_one), size(n_two))
                        >= lowest)

    @F.arrow_udf("boolean")
    def linked(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array(share_enough(one, two, length, percent))

    def side(name: str, *columns: str) -> DataFrame:
        return classes.select(F.col("node").alias(name),
                              *[F.col(c).alias(f"{c}_{name}") for c in columns])

    sizes = ("n_shingles_a", "n_shingles_b")
    close = (pairs.join(side("b", "n_shingles", "registers"), "b")
             .join(side("a", "n_shingles", "registers"), "a")
             .where(F.least(*sizes) * 100 >= F.greatest(*sizes) * percent)
             .where(likely("registers_a", "registers_b", *sizes)).select("a", "b"))
    return staged(close.join(side("a", "words"), "a").join(side("b", "words"), "b")
                  .where(linked("words_a", "words_b")).select("a", "b"), "links")


def _open_classes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(node, root) of the classes in bands that still hold several components."""
    placed = members.select("band", "node").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")) \
        .where("low < high").select("band")
    return placed.join(mixed, "band", "left_semi").select("node", "root").distinct()


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _shingle_counts(texts: DataFrame, length: int) -> np.ndarray:
    """About how many of the texts hold each shingle, by the first bits of its hash."""

    def count(batches):
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for words in slices(batch.column(0), SPACED):
                shingles, begin = shingle_sets(words, length)
                total += np.bincount(_slots(shingles[_distinct(shingles, begin)]),
                                     minlength=len(total))
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "n"])

    found = texts.select("words").mapInArrow(count, "slot bigint, n bigint") \
        .groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << SLOT_BITS, np.int64)
    total[found["slot"].to_numpy()] = found["n"].to_numpy()
    return total


def rarest_shingles(texts: pa.Array, counts: np.ndarray, length: int, percent: int) -> pa.Array:
    """The rarest shingles of each text, rarest first.

    There are so many that two texts sharing ``percent`` of their shingles have
    one of these in common.
    """
    first, parts = [0], [np.zeros(0, np.uint64)]
    for words in slices(texts, SPACED):
        shingles, begin = shingle_sets(words, length)
        new = _distinct(shingles, begin)
        for a, b in zip(begin[:-1], begin[1:]):
            own = shingles[a:b][new[a:b]]
            most = len(own) + 1 - -(-len(own) * percent // 100) if len(own) else 0
            parts.append(own[np.lexsort((own, counts[_slots(own)]))[:most]])
            first.append(first[-1] + len(parts[-1]))
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()),
                                    pa.array(np.concatenate(parts).view(np.int64)))


def _between_components(members: DataFrame, roots: DataFrame, classes: DataFrame, length: int,
                        percent: int) -> DataFrame:
    """All pairs of classes in different components that may reach the threshold.

    In one order of all shingles, rarest first, the first shingle that two texts
    share bounds how many they can share at all.  So only pairs that meet in a
    rare shingle, early enough in both texts, are returned, and none is missed.
    """
    texts = staged(classes.join(_open_classes(members, roots), "node")
                   .select("node", "root", F.col("n_shingles").alias("n"), "words"), "open")
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, length))

    @F.arrow_udf("array<bigint>")
    def rarest(column: pa.Array) -> pa.Array:
        return rarest_shingles(column, counts.value, length, percent)

    # two texts share at least ceil(least * n) shingles, n of them in the smaller text, so one
    # that they share lies this early in it
    least = F.expr(f"(n * {2 * percent} + {99 + percent}) div {100 + percent}")
    rows = staged(texts.select("node", "root", "n", F.posexplode(rarest("words")).alias(
        "place", "shingle")).withColumn("early", F.col("place") <= F.col("n") - least), "rarest")
    # members of a shingle's largest component meet only the others, never each other
    largest = (rows.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("rows"),
                                                   F.bool_or("early").alias("early"))
               .groupBy("shingle").agg(F.max_by("root", F.struct("rows", "root")).alias("largest"),
                                       F.sum("rows").alias("rows"), F.bool_or("early").alias("early"),
                                       F.count(F.lit(1)).alias("roots"))
               .where("roots > 1 AND early").select("shingle", "largest", F.ceil(F.col("rows") / SHARE).alias("shares")))
    rows = rows.join(largest, "shingle").withColumn("major", F.col("root") == F.col("largest"))

    def meetings(small: str, large: str, spread: str) -> DataFrame:
        """Smaller texts beside larger ones; the side ``spread`` goes to one share, the other to all."""
        one = F.pmod(F.xxhash64("node"), "shares")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))
        x = rows.where("early").where(small).withColumn("share", one if spread == "small" else every)
        y = rows.where(large).withColumn("share", one if spread == "large" else every)
        return x.alias("x").join(y.alias("y"), ["shingle", "share"]).where(
            f"""x.root != y.root AND (x.n < y.n OR (x.n = y.n AND x.node < y.node))
            AND x.n * 100 >= y.n * {percent}
            AND least(x.n - x.place, y.n - y.place) * {100 + percent} >= (x.n + y.n) * {percent}""") \
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))

    return meetings("NOT major", "true", "large").unionByName(
        meetings("major", "NOT major", "small")).distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The group of near copies that each document belongs to.

    One row per row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64 of the
    text), ``n_shingles`` (distinct shingles), ``component_id`` (the smallest
    id in the group, its own where it has no copy) and ``group_key`` (tells
    groups apart even where ids repeat; null for texts without words).  Two
    texts are linked when they share at least ``percent`` of the distinct
    ``shingle``-word runs that either has; a group is everything reachable by
    links.  ``doc_id`` must be an integer column.
    """
    marks = staged(sketches(docs, doc_id, text, shingle), "sketches")
    members = staged(_with_centre(staged(_crowded_bands(marks), "bands")), "centres")
    classes = staged(_class_examples(docs, marks, members, doc_id, text), "classes")
    first = _confirmed(members.where("node != centre").select(
        F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct(), classes, shingle, percent)
    roots = connected_components(first)
    second = _confirmed(_between_components(members, roots, classes, shingle, percent), classes,
                        shingle, percent)
    if not second.isEmpty():
        roots = connected_components(first.unionByName(second))
    own = marks.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    linked = own.join(roots, "node")
    lowest = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    shared = (own.join(roots, "node", "left").where("copies > 1 OR root IS NOT NULL")
              .join(lowest, "root", "left")
              .select("node", "root", F.coalesce("component_id", "least").alias("component_id")))
    return marks.join(shared, "node", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("root", "node").alias("group_key"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Columns stay as they are.  Texts without words belong to no group and all stay;
    of rows that repeat an id and its text, one stays.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle, percent)
    keepers = (groups.where("group_key IS NOT NULL AND doc_id <=> component_id")
               .groupBy("group_key").agg(F.min("doc_id").alias("doc_id"),
                                         F.min("text_hash").alias("_hash"))
               .select(F.isnull("doc_id").alias("_no_id"),
                       F.coalesce("doc_id", F.lit(0)).cast("long").alias("_id"), "_hash",
                       F.lit(True).alias("_keeper")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    keyed = docs.select(row, F.isnull(doc_id).alias("_no_id"),
                        F.coalesce(doc_id, F.lit(0)).cast("long").alias("_id"),
                        F.xxhash64(text).alias("_hash"),
                        (~F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
                        .alias("_wordless"))
    keys = ["_no_id", "_id", "_hash"]
    once = F.row_number().over(Window.partitionBy(*keys).orderBy("_wordless"))
    return (keyed.join(keepers, keys, "left").where("_keeper OR _wordless")
            .withColumn("_copy", once).where("_wordless OR _copy = 1").select("_row.*"))
