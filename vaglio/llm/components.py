"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaglio.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable from each id in ``links`` (columns a and b).

    Every round takes the smallest label among a node's neighbours and then the label of that
    label, so a round at least doubles how far labels travel. The labels are stored between
    rounds. An empty table gives an empty one.
    """
    both = saved(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter("a <> b").distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = saved(labels.join(near, "id").select("id", F.least("component", "near").alias("component"), F.col("component").alias("before")), "labels")
        further = lower.select(F.col("id").alias("component"), F.col("component").alias("further"))
        found = saved(lower.join(further, "component").select("id", F.least("component", "further").alias("component"), "before"), "labels")
        if found.filter("component <> before").isEmpty():
            return found.select("id", "component")
        labels = found.select("id", "component")
