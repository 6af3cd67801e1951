"""Connected components of graphs, within a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give nodes joined by the edges a-b the smallest label among them."""
    while True:
        least = np.minimum(labels[a], labels[b])
        if (labels[a] == least).all() and (labels[b] == least).all():
            return labels
        merged = labels.copy()
        for ends in (a, b):
            np.minimum.at(merged, labels[ends], least)
        while (merged[merged] != merged).any():
            merged = merged[merged]
        labels = merged[labels]


def connected_components(edges: DataFrame) -> DataFrame:
    """`node, component` for every node of the edges `a, b` (longs, not null).
    A component is named after its smallest node.

    Each round merges every node into one neighbour, chosen by hash so that
    even a long chain shrinks by a constant factor, and goes on with the edges
    between the merged nodes. No node's neighbours are ever gathered.
    """
    both = edges.where("a != b").select("a", "b")
    both = saved(both.union(both.select("b", "a")).distinct(), "edges")
    rank = lambda name: F.struct(F.xxhash64(name).alias("hash"), F.col(name).alias("id"))
    rounds = []
    while not both.isEmpty():
        nearest = both.groupBy("a").agg(F.min(rank("b")).alias("best"))
        target = saved(nearest.select(F.col("a").alias("node"), F.least("best", rank("a"))["id"].alias("target")), "targets")
        rounds.append(target)
        left, right = (target.toDF(name, f"{name}_target") for name in ("a", "b"))
        merged = both.join(left, "a").join(right, "b").select(F.col("a_target").alias("a"), F.col("b_target").alias("b"))
        both = saved(merged.where("a != b").distinct(), "edges")
    if not rounds:
        return edges.sparkSession.createDataFrame([], "node long, component long")
    found = rounds.pop()
    while rounds:
        found = found.toDF("target", "last")
        found = rounds.pop().join(found, "target", "left").select("node", F.coalesce("last", "target").alias("target"))
    names = found.groupBy("target").agg(F.min("node").alias("component"))
    return saved(found.join(names, "target").select("node", "component"), "components")
