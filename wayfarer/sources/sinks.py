"""Writers for the tables the jobs produce.

Every job writes with ``mode("overwrite")`` into the folder it is given, so a
rerun replaces an earlier run instead of appending to it.  Parquet output is
committed by Spark's output committer: a job stopped half-way leaves no
``_SUCCESS`` marker and its rerun overwrites the partial files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                dynamic_partitions: bool = False) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    With ``dynamic_partitions`` only the partitions present in ``df`` are
    replaced, so rewriting one month leaves the other months untouched.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path
