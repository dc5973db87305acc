"""Connected components of a large undirected graph, by star contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.staging import staged


def _lowest(node: str, other: str) -> Column:
    """The smallest of a node and everything it is linked to."""
    return F.least(node, F.min(other).over(Window.partitionBy(node)))


def _contract(edges: DataFrame) -> DataFrame:
    """Link every node closer to the smallest node around it; components stay the same."""
    both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"),
                                                                      F.col("a").alias("b")))))
    down = both.withColumn("low", _lowest("a", "b")).where("b > a").select("b", "low") \
        .where("b != low")
    near = down.withColumn("root", _lowest("b", "low"))
    links = F.array(F.struct(F.col("b").alias("a"), F.col("root").alias("b")),
                    F.struct(F.col("low").alias("a"), F.col("root").alias("b")))
    return near.select(F.inline(links)).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the (a, b) edges to ``root``, the smallest node it can reach.

    Every round replaces the edges by links to smaller nodes (a few rounds even
    for long chains) and writes them to the shared checkpoint folder.  Only a
    row count and a checksum reach the driver.  Nodes without an edge to
    another node are not in the result.
    """
    state = None
    edges = edges.where("a != b")
    while True:
        edges = staged(_contract(edges), "components")
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
