"""Access to the input tables of a data folder.

Every table is one parquet dataset named ``<folder>/<table>.parquet``. Reads
are lazy, so column pruning and filters reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROJECT_TABLES = (
    "cohorts", "feature_aliases", "raw_files", "export_lines",
    "run_records", "search_responses", "model_scores",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
