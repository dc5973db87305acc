"""End-to-end runs that write their results as tables.

``run_segmentation`` writes, under one output folder:

* ``segments``  - (user_id, segment_perk_assigned), replacing an earlier run;
* ``segment_run_report`` - the stage row counts of this run, next to it;
* ``campaign_audience`` - the marketing extract, one folder per perk;
* ``cohort`` - the run's fences, ranges and score positions, by which users below the
  activity threshold get a perk later (``light_users.assign_light_users``).

Each table is an overwrite committed by Spark's output committer, and every
input to it is deterministic, so a rerun after a stop writes the same tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wayfarer.config import DEFAULT, SegmentConfig
from wayfarer.plans import reports
from wayfarer.plans.light_users import store_run
from wayfarer.plans.segmentation import Segmentation
from wayfarer.sources.sinks import write_table
from wayfarer.sources.tables import load_tables


def run_segmentation(spark: SparkSession, folder: str, out: str,
                     cfg: SegmentConfig = DEFAULT) -> dict[str, str]:
    """Segment the users of the tables in ``folder`` and write the results under ``out``."""
    tables = load_tables(spark, folder)
    seg = Segmentation(tables, cfg)
    root = out.rstrip("/")
    written = {"segments": write_table(seg.segments, f"{root}/segments")}
    written["segment_run_report"] = write_table(
        reports.segment_run_report(tables, cfg, seg=seg).coalesce(1), f"{root}/segment_run_report")
    written["campaign_audience"] = write_table(
        reports.campaign_audience(seg, tables.users), f"{root}/campaign_audience",
        partition_by=["segment_perk_assigned"])
    store_run(seg, f"{root}/cohort")
    written["cohort"] = f"{root}/cohort"
    return written
