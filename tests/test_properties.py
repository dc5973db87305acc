"""Laws of the segmentation: order and partitioning independence, plan shape."""

import os

from pyspark.sql import functions as F

from wayfarer.plans.segmentation import Segmentation
from wayfarer.sources.tables import Tables, load_tables


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_labels_do_not_depend_on_row_order_or_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = load_tables(spark, folder)
    base = sorted((tuple(r) for r in Segmentation(t).segments.collect()), key=_key)
    shuffled = Tables(
        sessions=t.sessions.repartition(7, F.rand(5)).sortWithinPartitions(F.rand(9)),
        hotels=t.hotels.repartition(3), flights=t.flights.repartition(5), users=t.users.repartition(2))
    again = sorted((tuple(r) for r in Segmentation(shuffled).segments.collect()), key=_key)
    assert base == again
    sizes = {}
    for _, label in base:
        sizes[label] = sizes.get(label, 0) + 1
    assert sum(sizes.values()) == len(base) == len({u for u, _ in base})


def test_distributed_plan_has_no_python_and_no_single_partition(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    from wayfarer.plans.segmentation import perk_score_columns, rank_scores
    seg = Segmentation(load_tables(spark, folder))
    seg.cohort_size = None  # force the distributed rank and quartile path
    ranked = rank_scores(perk_score_columns(seg.masked_full), rows_per_perk=None)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "BroadcastHashJoin" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "SinglePartition", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_feature_and_label_plans_attach_statistics_without_joins(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    from wayfarer.plans.features import user_features
    seg = Segmentation(load_tables(spark, folder))
    for df in (user_features(seg.tables), seg.masked, seg.segments):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "SinglePartition"):
            assert bad not in plan, bad
