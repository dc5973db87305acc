"""Count the tokens of documents in flat token files that have no index.

A token file is nothing but token ids, two or four bytes each, with an
end-of-document id after every document.  Files are cut into blocks; each task
finds the separators of its blocks with one vectorised comparison, and a prefix
scan over the blocks of a file tells where a document that began in an earlier
block started.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def count_tokens(spark: SparkSession, path: str, separator: int, token_bytes: int = 2,
                 block_bytes: int = BLOCK_BYTES, pattern: str = "part-*") -> DataFrame:
    """One row per document of the little-endian token files under ``path``.

    Returns ``path``, ``document`` (its place in the file, from 0), ``start`` (the
    place of its first token) and ``n_tokens`` without the separator.  Two
    separators in a row enclose an empty document; tokens after the last separator
    are a document of their own.  Empty files have no rows.  The store must be
    one that both Spark and pyarrow can read.
    """
    block_bytes -= block_bytes % token_bytes
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
             .where("length > 0").select("path", "length"))
    blocks = files.select("path", "length", F.explode(F.sequence(
        F.lit(0), F.expr(f"(length - 1) div {block_bytes}"))).alias("block"))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = pafs.FileSystem.from_uri(row["path"])
                at = row["block"] * block_bytes
                with store.open_input_file(name) as file:
                    tokens = np.frombuffer(file.read_at(
                        min(block_bytes, row["length"] - at), at), f"<u{token_bytes}")
                ends = np.flatnonzero(tokens == separator)
                if at + block_bytes >= row["length"] and tokens[-1] != separator:
                    ends = np.r_[ends, len(tokens)]
                yield pa.RecordBatch.from_pylist([{
                    "path": row["path"], "block": row["block"],
                    "ends": ends + at // token_bytes}], pa.schema([
                        ("path", pa.string()), ("block", pa.int64()),
                        ("ends", pa.list_(pa.int64()))]))

    found = blocks.repartition(width, "path", "block").mapInArrow(
        scan, "path string, block long, ends array<long>")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    stitched = (found.withColumn("begun", F.coalesce(F.max(F.array_max("ends")).over(earlier) + 1,
                                                     F.lit(0)))
                .withColumn("before", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0))))
    starts = F.concat(F.array("begun"), F.transform("ends", lambda e: e + 1))
    return (stitched.select("path", "before", F.posexplode(F.arrays_zip(
                F.slice(starts, 1, F.size("ends")).alias("start"), F.col("ends").alias("end"))))
            .select("path", (F.col("before") + F.col("pos")).alias("document"), "col.start",
                    (F.col("col.end") - F.col("col.start")).alias("n_tokens")))


def write_token_files(docs: DataFrame, path: str, ranks_file: str, separator: int,
                      text: str = "text") -> None:
    """Write the tokens of every text as flat two-byte token files.

    ``ranks_file`` is a byte-pair vocabulary in tiktoken's rank format with ids
    below 65,536.  Spark's text writer puts the separator's two bytes after each
    row.  Null texts have no tokens.
    """
    with open(ranks_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    encoders: list = []

    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        if not encoders:
            import base64

            import tiktoken

            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
            encoders.append(tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                              special_tokens={}))
        return pa.array([np.array(encoders[0].encode_ordinary(t.as_py() or ""), "<u2").tobytes()
                         for t in column], pa.binary())

    mark = int(separator).to_bytes(2, "little").decode("latin-1")
    (docs.select(encode(F.col(text)).cast("string").alias("tokens")).write
     .option("lineSep", mark).option("encoding", "ISO-8859-1").text(path))
