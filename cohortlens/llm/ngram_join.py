"""Near-duplicate documents by Jaccard similarity of their word n-grams."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.graph import components, forest
from cohortlens.llm.words import mix, signed, window_hashes, word_hashes
from cohortlens.session import materialize

#: Orders in which sets are sorted, and how many leading grams name a subtree.
#: Two sets with a similarity of 0.8 share no subtree with a probability below 1e-7.
ORDERS, DEPTH = 48, 5
#: Sets with fewer grams than SMALL are also placed by SHORT leading grams.
SMALL, SHORT = 40, 2
#: Grams on either side of one comparison task.
TILE = 500_000

_FACTORS = mix(np.arange(1, ORDERS + 1, dtype=np.uint64)) | np.uint64(1)


def gram_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of ``text``, A-Z lower-cased.

    A text with fewer words counts as one gram; without words the set is empty.
    """
    words = word_hashes(text, fold_case=True)
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def subtrees(grams: np.ndarray) -> np.ndarray:
    """The tree nodes that a set passes: its first grams in each of the orders."""
    keys = []
    for depth, low, high in ((DEPTH, SMALL * 4 // 5, None), (SHORT, 1, SMALL)):
        if len(grams) < low or high and len(grams) >= high:
            continue
        depth = min(depth, len(grams))
        first = None
        for at in range(0, len(grams), 1 << 15):  # bounded memory for very long texts
            part = grams[None, at:at + (1 << 15)] * _FACTORS[:, None]
            part = part if first is None else np.concatenate((first, part), axis=1)
            first = np.partition(part, depth - 1, axis=1)[:, :depth] if part.shape[1] > depth else part
        first.sort(axis=1)
        weights = mix(np.arange(depth, dtype=np.uint64) + np.uint64(depth * 100))
        keys.append(mix((first * weights).sum(axis=1) + _FACTORS))
    return np.concatenate(keys)


def tree_join(sets: list[np.ndarray], queries: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All (set, query) positions whose Jaccard similarity reaches ``percent``.

    The sets form a prefix tree, most frequent grams first. It is walked once for many
    queries: what a path has in common with each query is counted once for all sets below it. A
    query leaves a subtree as soon as the path holds too many grams that it lacks.
    """
    grams, counts = np.unique(np.concatenate(sets + queries), return_counts=True)
    order = np.empty(len(grams), np.int64)
    order[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    paths = [np.sort(order[np.searchsorted(grams, s)]) for s in sets]
    wanted = [order[np.searchsorted(grams, q)] for q in queries]
    turn = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
    shared = [0]
    for a, b in zip(turn, turn[1:]):
        n = min(len(paths[a]), len(paths[b]))
        differ = np.flatnonzero(paths[a][:n] != paths[b][:n])
        shared.append(int(differ[0]) if len(differ) else n)
    shared.append(0)

    found_sets, found_queries = [], []
    step = max(1, (1 << 26) // len(grams))
    for low in range(0, len(wanted), step):
        some = wanted[low:low + step]
        size = np.array([len(q) for q in some])
        lacks = np.ones((len(grams), len(some)), np.uint8)
        for column, q in enumerate(some):
            lacks[q, column] = 0
        most = size * (100 - percent) // percent  # more missing grams rule a link out
        stack = [(0, np.arange(len(some)), np.zeros(len(some), np.int64))]
        for at, i in enumerate(turn):
            path = paths[i]
            while stack[-1][0] > shared[at]:
                stack.pop()
            depth, alive, missing = stack[-1]
            while depth < len(path) and len(alive):
                end = min(len(path), depth + 64)
                if depth < shared[at + 1] < end:
                    end = shared[at + 1]
                rows = lacks[path[depth:end]]
                missing = missing + (rows if len(alive) == len(some) else rows[:, alive]).sum(axis=0, dtype=np.int64)
                keep = missing <= most[alive]
                alive, missing, depth = alive[keep], missing[keep], end
                if depth <= shared[at + 1]:
                    stack.append((depth, alive, missing))
            common = len(path) - missing
            linked = alive[100 * common >= percent * (len(path) + size[alive] - common)]
            found_sets.append(np.full(len(linked), i))
            found_queries.append(linked + low)
    return np.concatenate(found_sets), np.concatenate(found_queries)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, ...).

    Two documents link when their sets of ``width``-word grams have a Jaccard
    similarity of ``percent`` or more. component_id is the smallest doc_id
    reachable by links. Null, empty and blank texts have no grams and link with nothing. Rows with one
    doc_id count as one document. A row without doc_id takes the component of its exact copies, if any. Extra
    columns are ignored.

    Equal sets are joined first. Of each distinct set only the subtree keys travel
    then, and sets that share one form a neighbourhood. The texts of
    neighbourhoods are compared in tasks of bounded size, as prefix trees; each
    task reports at most one link per document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [gram_set(t, width) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "keys": [signed(subtrees(s)) if len(s) else np.zeros(0, np.int64) for s in sets]})

    described = materialize(docs.mapInPandas(describe, "doc_id long, n_shingles long, digest binary, keys array<long>"))
    filled = described.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("digest").agg(F.min("doc_id").alias("node"))
    placed = filled.join(first, [filled.digest == first.digest, F.col("doc_id") == F.col("node")], "left_semi")
    posts = placed.select("doc_id", F.explode("keys").alias("key"))
    heads = posts.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    near = posts.join(heads, "key").where("doc_id > head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    groups = components(near)

    sized = (placed.groupBy("doc_id").agg(F.sum("n_shingles").alias("n")).join(groups, F.col("doc_id") == F.col("node"))
             .select("node", "component", "n"))
    tiles = sized.groupBy("component").agg(F.sum("n").alias("grams"))
    members = materialize(sized.join(tiles, "component").select("node", "component", "n", "grams"))
    # Small neighbourhoods share a task: trees keep them apart at little cost.
    small = members.where(F.col("grams") <= TILE).agg(F.sum("n")).first()[0] or 0
    members = members.select(
        "node", F.greatest(F.ceil(F.col("grams") / TILE), F.lit(1)).cast("int").alias("tiles"),
        F.when(F.col("grams") > TILE, F.col("component"))
        .otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(small // TILE + 1))).alias("component"))
    own = F.pmod(F.xxhash64("node"), F.col("tiles"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    spread = (docs.join(members, F.col("doc_id") == F.col("node"))
              .select("node", "text", "component", own.alias("own"), F.explode(pairs).alias("tile"))
              .select("node", "text", "component", "own", "tile.i", "tile.j"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        nodes, sets = group["node"].to_numpy(), [gram_set(t, width) for t in group["text"]]
        left, right = (np.flatnonzero((group["own"] == group[side].iloc[0]).to_numpy()) for side in "ij")
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = tree_join([sets[k] for k in left], [sets[k] for k in right], percent)
        root = forest(len(nodes), left[a], right[b])
        linked = root != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

    links = spread.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")
    classes = components(links)
    return (described.join(first, "digest", "left").join(classes, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")))
