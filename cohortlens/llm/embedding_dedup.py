"""Near-duplicate vectors through a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.graph import components, forest
from cohortlens.llm.pivots import choose_pivots, clean_vectors, nearest, stack, unit
from cohortlens.session import materialize

#: Pivots that describe a vector, those two vectors must share, vectors for each pivot, most
#: pivots, and vectors on either side of one comparison.
NEAR, SHARED, PER_PIVOT, MOST_PIVOTS, BLOCK = 8, 2, 64, 8192, 2000
#: Pivots have a lower cosine than this to each other.
APART = 0.7


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, ...).

    Two vectors link if their cosine, in double precision, is ``cosine`` or
    more. n_links counts the other rows linked directly, component_id is the
    smallest vec_id reachable by links, and kept marks the row that has it. Vectors that
    ``clean_vectors`` leaves out link with nothing. Each row is a vector of its own, repeated ones too.
    Extra columns are ignored.

    Equal vectors are merged first. Each distinct one is posted in the lists of
    its nearest pivots. Vectors in a list that share ``SHARED`` pivots are
    verified; a pair counts in the list of its first shared pivot only. Long
    lists are compared in blocks. Tasks report counts and at most one link per vector, never the pairs.
    """
    same = [F.xxhash64("vector").alias("a"), F.hash("vector").alias("b")]
    clean = clean_vectors(vectors)
    distinct = materialize(clean.groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("vec_id").alias("copies"),
                                                    F.first("vector").alias("vector")))
    count = distinct.count()
    pivots = choose_pivots(distinct.select(F.col("node").alias("vec_id"), "vector"),
                           min(MOST_PIVOTS, max(64, count // PER_PIVOT)), APART)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(near=list(nearest(stack(batch["vector"]), pivots, NEAR).astype("i4")))

    described = distinct.select("node", "copies", "vector").mapInPandas(
        describe, "node long, copies long, vector array<double>, near array<int>")
    posts = described.select("*", F.explode("near").alias("pivot"))
    lists = posts.groupBy("pivot").agg(F.ceil(F.count("node") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    tiles = (posts.join(lists, "pivot").select("node", "copies", "vector", "near", "pivot", own.alias("own"), F.explode(pairs).alias("t"))
             .select("*", "t.i", "t.j").drop("t"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")  # so that a component's first member is its smallest
        nodes, copies, near = group["node"].to_numpy(), group["copies"].to_numpy(), stack(group["near"])
        units, pivot = unit(stack(group["vector"])), group["pivot"].iloc[0]
        left, right = (np.flatnonzero((group["own"] == group[side].iloc[0]).to_numpy()) for side in "ij")
        # Shared pivots before this one weigh so much that the pair is seen to belong to another list.
        shared = np.zeros((len(left), len(right)), np.uint8)
        for a in near[left].T:
            weight = np.where(a < pivot, 2 * NEAR, 1).astype(np.uint8)[:, None]
            for b in near[right].T:
                shared += (a[:, None] == b[None, :]) * weight
        cosines = units[left] @ units[right].T
        linked = (shared >= min(SHARED, near.shape[1])) & (shared < 2 * NEAR) & (cosines >= cosine - 1e-9)
        x, y = np.nonzero(linked & (cosines < cosine + 1e-9))
        for at in range(0, len(x), 200_000):
            p, q = x[at:at + 200_000], y[at:at + 200_000]
            linked[p, q] = np.einsum("ij,ij->i", units[left[p]], units[right[q]]) >= cosine
        links = np.zeros(len(nodes), np.int64)
        if group["i"].iloc[0] == group["j"].iloc[0]:
            np.fill_diagonal(linked, False)
        else:
            links[right] = copies[left] @ linked
        links[left] += linked @ copies[right]
        # One link of each vector joins most of a group; of the others, those between its parts are enough.
        x = np.flatnonzero(linked.any(axis=1))
        a, b = left[x], right[linked[x].argmax(axis=1)]
        part = forest(len(nodes), a, b)
        x, y = np.nonzero(linked & (part[left][:, None] != part[right][None, :]))
        root = nodes[forest(len(nodes), np.concatenate([a, left[x]]), np.concatenate([b, right[y]]))]
        some = links > 0
        return pd.DataFrame({"node": nodes[some], "links": links[some], "root": root[some]})

    found = materialize(tiles.groupBy("pivot", "i", "j").applyInPandas(compare, "node long, links long, root long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (distinct.select("a", "b", "node", "copies").join(links, "node", "left").join(classes, "node", "left")
             .select("a", "b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    return (rows.select("vec_id", *same).join(known, ["a", "b"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
