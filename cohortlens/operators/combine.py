"""Combining cleaned studies: union with zero fill, dense vectors, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.ordering import number_sorted
from cohortlens.session import materialize
from cohortlens.sizing import broadcast_if_small


def matrix_columns(z: DataFrame, scores: DataFrame, indicators: DataFrame) -> DataFrame:
    """Long (study_id, sample_id, column, value) rows of every matrix column.

    Standardised features, pathway scores (named ``<pathway>_pathway_score``)
    and study indicators.
    """
    score_name = F.concat(F.col("pathway"), F.lit("_pathway_score"))
    return (z.select("study_id", "sample_id", F.col("feature").alias("column"), "value")
            .unionByName(scores.select("study_id", "sample_id", score_name.alias("column"),
                                       F.col("score").alias("value")))
            .unionByName(indicators.select("study_id", "sample_id", F.col("indicator").alias("column"),
                                           "value")))


def feature_index(columns: DataFrame) -> DataFrame:
    """The order of the matrix columns: distinct names by code point. Columns: feature, idx (from 0)."""
    return materialize(number_sorted(columns.select(F.col("column").alias("feature")).distinct(), "feature"))


def pivot_matrix(columns: DataFrame, labels: DataFrame, index: DataFrame) -> DataFrame:
    """One dense vector per sample in the order of ``index``; absent columns are 0.

    The sample's present columns are gathered in the stored order and the gaps
    between them filled with zeros, so no wide pivot (and no grid of samples
    by all columns) is ever materialised.
    Columns: study_id, sample_id, label, values.
    """
    n = index.count()
    indexed = columns.join(broadcast_if_small(index), columns["column"] == index["feature"])
    per_sample = indexed.groupBy("study_id", "sample_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", "value"))).alias("__e"))
    # Zeros up to each present column, then its value; the work is linear in the width.
    def upto(e, i):
        before = F.coalesce(F.get("__e", i - 1).idx, F.lit(-1))
        return F.concat(F.array_repeat(F.lit(0.0), e.idx - before - 1), F.array(F.coalesce(e.value, F.lit(0.0))))
    vec = F.concat(F.flatten(F.transform("__e", upto)),
                   F.array_repeat(F.lit(0.0), F.lit(n - 1) - F.element_at("__e", -1).idx))
    out = per_sample.join(labels.select("study_id", "sample_id", "label"), ["study_id", "sample_id"])
    return out.select("study_id", "sample_id", F.col("label").cast("int").alias("label"),
                      vec.alias("values"))


def union_zero_fill(matrix: DataFrame, index: DataFrame) -> DataFrame:
    """The dense matrix in long form: one row per sample and column."""
    exploded = matrix.select("study_id", "sample_id", F.posexplode("values").alias("idx", "value"))
    return exploded.join(broadcast_if_small(index), "idx").select("study_id", "sample_id", F.col("feature").alias("column"), "value")


def dataset_summary(matrix: DataFrame) -> DataFrame:
    """One row: samples, vector length, studies and each class."""
    return matrix.agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.coalesce(F.max(F.size("values")), F.lit(0)).cast("long").alias("n_features"),
        F.count_distinct("study_id").alias("n_studies"),
        F.count_if(F.col("label") == 1).alias("n_cases"),
        F.count_if(F.col("label") == 0).alias("n_controls"),
    )
