"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitestats.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all linked nodes.

    ``links`` has the columns ``a`` and ``b``.  Every step gives a node the
    smallest label among its neighbours and then that label's own label, so the
    way to the smallest node about halves each time.  Labels are written out
    after each step, and steps end when none changes.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lowered = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        following = stored(lowered.join(jump, "via").select(
            "node", "old", F.least("via", "beyond").alias("component")), "labels")
        labels = following.select("node", "component")
        if following.where("component <> old").isEmpty():
            return labels
