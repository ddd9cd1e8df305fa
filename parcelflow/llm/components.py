"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges`` (``a``, ``b``); the smallest node names it.

    Each round gives every node the smallest label among its neighbours and then that label's own
    label, so long chains shorten by half or more.  It ends when no label changes.  Labels are written
    to shared storage after each round; only the number of changes comes back.  Repeated edges and
    loops do no harm, edges with a null end are left out.
    """
    # Both directions come from one evaluation: a second one may give other edges of the same component.
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = cut_lineage(edges.where("a is not null and b is not null").select(ways.alias("way")).select("way.*").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a")
                .agg(F.min("component").alias("near")))
        joined = (labels.join(near, labels.node == near.a)
                  .select("node", F.col("component").alias("was"), F.least("component", "near").alias("now")))
        jump = joined.select(F.col("node").alias("at"), F.col("now").alias("further"))
        step = cut_lineage(joined.join(jump, joined.now == jump.at)
                           .select("node", "was", F.least("now", "further").alias("component")))
        labels = step.select("node", "component")
        if step.where("component <> was").isEmpty():
            return labels
