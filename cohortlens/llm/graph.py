"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long).

    The component is the smallest node reachable. Alternates two steps until
    nothing changes: hang every larger neighbour of a node on the node's
    smallest neighbour, then hang the smaller neighbours there too. The number
    of links never grows and the number of rounds grows with the logarithm of
    a component's size, however long its chains are. Links with a null end and
    links of a node to itself are ignored; no links give no rows.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(edges.join(lowest, "a")
                            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                            .select("e.*").where("a > b").distinct())
        state = edges.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            roots = edges.groupBy("a").agg(F.min("b").alias("component"))
            return roots.union(edges.select("b", "b").distinct()).toDF("node", "component")
        before = state


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component label (its smallest member) of 0..n-1 under links a[i]-b[i].

    Used inside a task so that it reports a spanning forest of the links it
    found, at most one per item, instead of every pair of a group.
    """
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        new = new[label]
        if np.array_equal(new, label):
            return label
        label = new
