"""Writers for prepared outputs and reports.

Outputs are parquet folders written in overwrite mode, so re-running a
preparation on the same input replaces its output with identical rows. The
matrix is partitioned by study, which lets a later fold or cohort read prune
to the studies it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_matrix(spark, out_dir: str) -> DataFrame:
    """Reload a written matrix with its original column order and types."""
    schema = "sample_id string, label int, values array<double>, study_id string"
    df = (spark.read.schema(schema).option("basePath", os.path.join(out_dir, "matrix"))
          .parquet(os.path.join(out_dir, "matrix")))
    return df.select("study_id", "sample_id", "label", "values")


def read_feature_index(spark, out_dir: str) -> list[str]:
    rows = spark.read.parquet(os.path.join(out_dir, "feature_index")).orderBy("idx").collect()
    return [r["feature"] for r in rows]


def write_prepared(matrix: DataFrame, index: DataFrame, rejects: DataFrame, summary: DataFrame,
                   out_dir: str) -> DataFrame:
    """Write a prepared matrix and its companions; return the written matrix."""
    spark = matrix.sparkSession
    write_table(matrix.select("sample_id", "label", "values", "study_id"),
                os.path.join(out_dir, "matrix"), ["study_id"])
    write_table(index, os.path.join(out_dir, "feature_index"))
    write_table(rejects, os.path.join(out_dir, "rejects"))
    write_table(summary, os.path.join(out_dir, "dataset_summary"))
    return read_matrix(spark, out_dir)


def write_report(df: DataFrame, out_dir: str, name: str, fmt: str = "parquet") -> str:
    """Write one report table (parquet, csv or json) and return its path."""
    path = os.path.join(out_dir, name)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
    return path

