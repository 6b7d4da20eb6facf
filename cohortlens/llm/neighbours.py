"""Approximate nearest neighbours through a permutation index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.pivots import choose_pivots, clean_vectors, nearest, stack
from cohortlens.session import materialize

#: Pivots, and how many of them, nearest first, describe a vector.
PIVOTS, NEAR = 128, 32
#: Largest footrule distance that is reranked, as a share of the largest possible one.
REACH = 0.82
#: Items and queries of one task.
ITEMS, QUERIES = 4096, 2048


def posting_lists(orders: np.ndarray, pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every pivot the rows of ``orders`` that name it, and at which place.

    A row of ``orders`` holds an item's nearest pivots, nearest first.
    """
    by_pivot = np.argsort(orders, axis=None, kind="stable")
    ends = np.cumsum(np.bincount(orders.ravel(), minlength=pivots))[:-1]
    rows, places = np.divmod(by_pivot, orders.shape[1])
    return list(zip(np.split(rows, ends), np.split(places.astype(np.int16), ends), strict=True))


def shared_credit(order: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]], items: int) -> np.ndarray:
    """How far each item's footrule distance to a query lies below the largest, halved.

    ``order`` holds the query's nearest pivots. An item gains near - max(place, place) for each
    pivot that both name, so only the lists of these pivots are read.
    """
    credit = np.zeros(items, np.int16)
    for place, pivot in enumerate(order):
        rows, places = lists[pivot]
        credit[rows] += len(order) - np.maximum(places, np.int16(place))
    return credit


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, reach: float = REACH) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query.

    ``vectors`` (vec_id, embedding, ...) are all indexed; those where the SQL condition ``is_query`` holds
    are also queries. Nearness is the inner product of the original vectors in double precision, ties go to
    the smaller vec_id, and rows with the query's own vec_id are no candidates. Vectors that ``clean_vectors``
    leaves out take no part. Extra columns are ignored.

    Every vector is described by the order of its nearest pivots. Items are posted in inverted
    lists, one per pivot, for each block of the table. A query walks the lists of its own pivots in every
    block. Only the items whose footrule distance then lies within ``reach`` are ranked by their inner
    product. A query for which this finds fewer than ``k`` rows is compared with all of them instead.
    """
    clean = clean_vectors(vectors)
    pivots = choose_pivots(clean, PIVOTS)
    near = min(NEAR, len(pivots))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(pivots=list(nearest(stack(batch["vector"]), pivots, near).astype(np.int16)))

    index = materialize(clean.mapInPandas(describe, "vec_id long, vector array<double>, pivots array<short>"))

    def search(queries: DataFrame, least: float) -> DataFrame:
        item_blocks, query_blocks = index.count() // ITEMS + 1, queries.count() // QUERIES + 1
        block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        sides = (index.select("*", F.lit(False).alias("asks"), block(item_blocks).alias("i"), every(query_blocks).alias("q"))
                 .union(queries.select("*", F.lit(True), every(item_blocks), block(query_blocks))))

        def rank(group: pd.DataFrame) -> pd.DataFrame:
            asks = group["asks"].to_numpy(bool)
            ids, vectors, orders = group["vec_id"].to_numpy(), stack(group["vector"]), stack(group["pivots"])
            posted, out = ids[~asks], []
            items, lists = vectors[~asks], posting_lists(orders[~asks], len(pivots))
            for query_id, vector, order in zip(ids[asks], vectors[asks], orders[asks], strict=True):
                near_by = np.flatnonzero((shared_credit(order, lists, len(posted)) >= least) & (posted != query_id))
                # Row by row, so that equal vectors get equal scores.
                scores = np.einsum("ij,j->i", items[near_by], vector)
                if len(scores) > k:
                    best = scores >= np.partition(scores, -k)[-k]
                    near_by, scores = near_by[best], scores[best]
                first = np.lexsort((posted[near_by], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": posted[near_by[first]], "score": scores[first]}))
            return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

        found = sides.groupBy("i", "q").applyInPandas(rank, "query_id long, vec_id long, score double")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    queries = index.where(is_query)
    found = materialize(search(queries, (1 - reach) * near * (near + 1) / 2))
    full = found.where(F.col("rank") == k).select("query_id")
    short = materialize(queries.join(full, F.col("vec_id") == F.col("query_id"), "left_anti"))
    if not short.isEmpty():
        found = found.join(full, "query_id", "left_semi").unionByName(search(short, -np.inf))
    return found.select("query_id", "rank", "vec_id", "score")
