"""Exact nearest neighbours by inner product, in blocks of int8 matrix products.

Queries are taken ``QUERY_BLOCK`` at a time and sent to all executors; every
task multiplies its candidates with them in tiles.  Both sides are rounded to
int8 first.  The length of what rounding took away bounds the error of each
product, so only pairs that could still enter a query's best ``k`` are worked
out again in double precision.  Tasks keep the best ``k`` per query and those
are merged; the vectors themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.staging import staged

QUERY_BLOCK = 65_536
TILE_QUERIES, TILE_ROWS = 1024, 4096
FOUND = "query_id long, vec_id long, score double"


def usable(vector: str) -> Column:
    """True for vectors that have components, all finite and not all zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


class Rounded:
    """Vectors rounded to int8 steps of their own scale, and what that took away."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        # int8 values; held as floats because products of floats are much faster, and exact here
        exact = np.float32 if vectors.shape[1] <= 1024 else np.float64
        self.steps = np.rint(vectors / self.scale[:, None]).astype(np.int8).astype(exact)
        near = self.steps * self.scale[:, None]
        self.lost = np.linalg.norm(vectors - near, axis=1)
        self.near = np.linalg.norm(near, axis=1)
        self.norm = np.linalg.norm(vectors, axis=1)

    def part(self, a: int, b: int) -> "Rounded":
        cut = object.__new__(Rounded)
        cut.__dict__ = {k: v[a:b] for k, v in self.__dict__.items()}
        return cut


def product_bounds(one: Rounded, two: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Rough inner products of all pairs and how far each may be off."""
    rough = (one.steps @ two.steps.T) * one.scale[:, None] * two.scale
    off = np.outer(one.norm, two.lost) + np.outer(one.lost, two.near)
    return rough, off + 1e-6 * np.outer(one.norm, two.norm)


class Best:
    """The ``k`` best candidates per query so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.rounded = Rounded(vectors)
        self.query, self.vec = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.score = np.zeros(0)
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        rounded, found = Rounded(vectors), []
        for a in range(0, len(self.ids), TILE_QUERIES):
            b = min(a + TILE_QUERIES, len(self.ids))
            rough, off = product_bounds(self.rounded.part(a, b), rounded)
            other = self.ids[a:b, None] != ids
            least = self.least[a:b]
            if len(ids) > self.k and np.isneginf(least).any():
                sure = np.where(other, rough - off, -np.inf)
                least = np.maximum(least, np.partition(sure, -self.k, axis=1)[:, -self.k])
            q, c = np.nonzero((rough + off >= least[:, None]) & other)
            for i in range(0, len(q), 1 << 16):
                x, y = q[i:i + (1 << 16)] + a, c[i:i + (1 << 16)]
                found.append((x, ids[y], np.einsum("ij,ij->i", self.vectors[x], vectors[y])))
        if found:
            self._merge(*(np.concatenate(column) for column in zip(*found)))

    def _merge(self, query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> None:
        query, vec = np.r_[self.query, query], np.r_[self.vec, vec]
        score = np.r_[self.score, score]
        order = np.lexsort((vec, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.k]
        last = order[place == self.k - 1]
        self.least[query[place == self.k - 1]] = score[last]
        self.query, self.vec, self.score = query[place < self.k], vec[kept], score[kept]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
            vector: str = "embedding", query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both frames have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id and a query never
    finds its own id.  Vectors that are null, zero, or hold a null or non-finite
    component take no part, and only vectors of equal length are compared.
    Of queries with the same id, the smallest vector is used; a candidate row
    that is there twice can be found twice.
    """
    spark = vectors.sparkSession
    pick = lambda df: df.where(usable(vector)).where(F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"))
    asked = pick(queries).groupBy("id").agg(F.min("vector").alias("vector")) \
        .withColumn("width", F.size("vector"))
    results = [spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")]
    for width, count in asked.groupBy("width").count().orderBy("width").collect():
        blocks = -(-count // query_block)
        for block in range(blocks):
            mine = asked.where((F.col("width") == width)
                               & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
            rows = mine.select("id", "vector").toArrow().combine_chunks()
            shared = spark.sparkContext.broadcast(
                (rows["id"].to_numpy(), _matrix(pa.concat_arrays(rows["vector"].chunks))))

            def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                best = Best(*shared.value, k)
                for batch in batches:
                    for a in range(0, len(batch), TILE_ROWS):
                        part = batch.slice(a, TILE_ROWS)
                        best.add(part["id"].to_numpy(), _matrix(part["vector"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(best.ids[best.query]), pa.array(best.vec), pa.array(best.score)],
                    names=["query_id", "vec_id", "score"])

            found = pick(vectors).where(F.size("vector") == width).mapInArrow(search, FOUND)
            order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            results.append(staged(ranked.select("query_id", "rank", "vec_id", "score"), "nearest"))
            shared.unpersist()
    return reduce(DataFrame.unionByName, results)
