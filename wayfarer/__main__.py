"""Command line: ``python -m wayfarer <job> <input folder> <output folder>``.

Jobs:
  segment          segments, run report and campaign audience of the input tables
  ingest           clean and quarantine tables for sessions, hotels, flights, users
  snapshots        month-end perk snapshots (months already written are skipped)
  history          perk validity history from the snapshots folder (input = snapshots)
  returns          who comes back: predictions, and their error beside a constant's
  merge            merge the input's sessions into the stored sessions (each input folder once)
  stream-ingest    clean and quarantine the sessions that are new since the last run
  stream-activity  bring each user's sessions and bookings up to date with new sessions
  stream-perks     the perk to show in each new session (input also holds ``snapshots``)

Streams take what has arrived and end; start them again for later sessions.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from wayfarer.plans import history, ingest, merge, returning, runs
from wayfarer.session import build_session
from wayfarer.sources.tables import load_tables, read_table
from wayfarer.streaming import perks, sessions


def _merge(spark: SparkSession, src: str, out: str) -> int:
    batch = read_table(spark, src, "sessions")
    return merge.apply_batch(spark, out, batch, batch_id=src.rstrip("/"), initial=batch.limit(0))


def _arriving(spark: SparkSession, src: str) -> DataFrame:
    # the pattern finds the table both as one file and as a folder of part files
    return sessions.session_stream(spark, f"{src}/session[s].parquet")


JOBS = {
    "segment": runs.run_segmentation,
    "ingest": ingest.run_ingest,
    "snapshots": lambda spark, src, out: history.write_monthly_snapshots(load_tables(spark, src), out),
    "history": lambda spark, src, out: history.update_history(spark, out, src),
    "returns": lambda spark, src, out: returning.write_predictions(load_tables(spark, src), out),
    "merge": _merge,
    "stream-ingest": lambda spark, src, out: sessions.run_ingest(
        _arriving(spark, src), read_table(spark, src, "users"), out, f"{out}/_checkpoint"),
    "stream-activity": lambda spark, src, out: sessions.run_user_activity(
        _arriving(spark, src), out, f"{out}/_checkpoint"),
    "stream-perks": lambda spark, src, out: perks.run_session_perks(
        _arriving(spark, src), f"{src}/snapshots", out, f"{out}/_checkpoint"),
}


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__)
        return 2
    # spark-submit names the cluster's master and shuffle width; a plain
    # ``python -m`` run is local with 200 shuffle partitions
    print(JOBS[argv[0]](build_session(shuffle_partitions=200), *argv[1:]))
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
