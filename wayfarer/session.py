"""Spark session helpers shared by the jobs, the tests and the command line."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


# Session settings the jobs rely on; a value the cluster already names wins.
RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # streaming state on local disk and in the checkpoint, not in the executors' heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
STATIC_SETTINGS = {
    "spark.ui.enabled": "false",
    # checkpoint files of staged tables are removed once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def launched_by_spark_submit() -> bool:
    """True when spark-submit (or a Spark shell) started this Python process."""
    return "PYSPARK_GATEWAY_PORT" in os.environ


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "wayfarer", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    ``master`` None keeps the master spark-submit names, or runs locally on
    all cores when Python was started on its own.  Adaptive execution is on
    so that shuffle partitions are coalesced and skewed join partitions are
    split at run time; timestamps are pinned to UTC so that calendar days never
    shift; the web UI stays off.  A setting the cluster already names
    (``spark-submit --conf``, ``spark-defaults.conf``) is kept: the values
    here are defaults, so a shuffle width sized for the cluster's data is never
    replaced by ``shuffle_partitions``.  ``extra`` always applies.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    elif not launched_by_spark_submit():
        builder = builder.master("local[*]")
    for key, value in STATIC_SETTINGS.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    given = spark.sparkContext.getConf()
    defaults = dict(RUNTIME_DEFAULTS, **{"spark.sql.shuffle.partitions": str(shuffle_partitions)})
    for key, value in defaults.items():
        if key not in (extra or {}) and not given.contains(key):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None if unset."""
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if directory:
        return directory
    return spark.conf.get("spark.checkpoint.dir", None) or None


def stage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result that several later steps read.

    With a shared checkpoint folder configured, the rows are written there
    and the lineage is cut, so a lost executor never forces a recomputation of
    the whole upstream plan.  Without one (a laptop or a test) the rows are
    kept in memory and on local disk, and lineage recomputes lost blocks.
    """
    spark = df.sparkSession
    if checkpoint_root(spark):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's output.

    On a cluster the folder must be the shared ``spark.checkpoint.dir``; only a
    local-mode session without one falls back to a new temporary folder.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; pass an explicit output path instead")
        root = tempfile.mkdtemp(prefix="wayfarer-")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
