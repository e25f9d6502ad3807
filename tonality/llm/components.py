"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.common import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node: ``node``, ``component``.

    ``edges`` has the columns ``a`` and ``b`` in any direction; loops are ignored. Turns are taken
    between linking every node's larger neighbours to its smallest one and linking its smaller
    neighbours to that one, until each component is a star around its smallest node. The number
    of turns grows with the logarithm of the longest path, and no node's neighbours are gathered.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                           F.least("a", "b").alias("b")).distinct()
    edges = settle(ordered)
    print_of = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = None
    while before != (before := tuple(edges.agg(*print_of).first())):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                            F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"),
                                                              F.col("m").alias("b"))
        edges = settle(small.union(least).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def local_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``count`` nodes' components, for a graph held in memory."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new
