"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialstore.session import WorkTables

FAN_OUT = 16


def spread_tree(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect ``members`` as a tree in which no node has more than FAN_OUT children."""
    at = np.arange(1, len(members))
    return members[(at - 1) // FAN_OUT], members[at]


def components(links: DataFrame, work: WorkTables) -> DataFrame:
    """Each linked node with its component's smallest node: (node, component).

    ``links`` holds node pairs (a, b), repeats allowed.  Every step takes the
    smallest label among a node and its neighbours, and then that label's own
    label, so that labels travel twice as far with each step.  Both joins read
    written tables, which lets Spark split a label that many nodes share.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).filter("a != b").distinct()
    edges = work.save(both)
    labels = work.save(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")))
    while True:
        heard = edges.join(labels, edges["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        own = labels.select("node", "component", F.col("component").alias("was"))
        near = own.unionByName(heard, allowMissingColumns=True).groupBy("node")
        near = work.save(near.agg(F.min("component").alias("component"), F.max("was").alias("was")))
        far = near.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        labels = work.save(near.join(far, "component").select("node", F.col("_next").alias("component"), "was"))
        if labels.filter("component != was").isEmpty():
            return labels.select("node", "component")
