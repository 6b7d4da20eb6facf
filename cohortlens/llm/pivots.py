"""Vectors described by the order in which they see a fixed set of pivots."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id long, vector array<double>) of the usable rows.

    Left out are vectors that are null, empty or zero, hold null or non-finite components, or
    have another length than most.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(
        """vec_id is not null and exists(vector, x -> x <> 0)
           and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))""")
    usual = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size("vector") == (usual["n"] if usual else 0))


def choose_pivots(vectors: DataFrame, count: int, apart: float | None = None) -> np.ndarray:
    """``count`` unit vectors (fewer in a smaller table), picked by a hash of vec_id.

    With ``apart``, those whose cosine to an earlier one is ``apart`` or more are then left out. A dense
    group has one pivot that way. With many, its members would tell them apart by noise alone.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).select("vector").collect()
    if not rows:
        return np.zeros((0, 1))
    found = unit(np.array([r["vector"] for r in rows], np.float64))
    if apart is None:
        return found
    kept = found[:0]
    for at in range(0, len(found), 512):
        part = found[at:at + 512]
        part = part[(part @ kept.T < apart).all(axis=1)]
        far, stay = part @ part.T < apart, np.ones(len(part), bool)
        for i in range(len(part)):
            if stay[i]:
                stay[i + 1:] &= far[i, i + 1:]
        kept = np.vstack([kept, part[stay]])
    return kept


def stack(column: pd.Series) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return np.vstack(column.to_numpy()) if len(column) else np.zeros((0, 1))


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow on the way."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def nearest(matrix: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Each row's ``count`` nearest pivots by angle, nearest first."""
    closeness = -(unit(matrix) @ pivots.T)
    count = min(count, len(pivots))
    part = np.argpartition(closeness, count - 1, axis=1)[:, :count]
    return np.take_along_axis(part, np.argsort(np.take_along_axis(closeness, part, 1), axis=1, kind="stable"), 1)
