"""The cohort registry and the raw-file manifest.

The registry drives ingestion: it says which studies exist, their data type
and species, and which raw folder holds their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import file_name, parent_dir
from cohortlens.sizing import broadcast_if_small

REGISTRY_COLUMNS = (
    "study_id", "data_type", "species", "matrix", "raw_dir", "processed_prefix", "notes",
)
DATA_SUFFIXES = (".csv", ".tsv", ".txt", ".xlsx", ".json")


def registry_scan(cohorts: DataFrame) -> DataFrame:
    """Validate the registry schema and return it with all-string columns."""
    if set(cohorts.columns) != set(REGISTRY_COLUMNS):
        raise ValueError(
            f"registry must have exactly the columns {list(REGISTRY_COLUMNS)}, got {cohorts.columns}")
    return cohorts.select(*[F.col(c).cast("string").alias(c) for c in REGISTRY_COLUMNS])


def select_cohorts(cohorts: DataFrame) -> DataFrame:
    """Human metabolomics studies, compared exactly (case and spaces matter)."""
    return (registry_scan(cohorts)
            .filter((F.col("species") == "human") & (F.col("data_type") == "metabolomics"))
            .select("study_id", "matrix", "raw_dir"))


def study_files(cohorts: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Files lying directly in a registered study's raw folder.

    Columns: study_id, file_id, path, name, size_bytes, modified_at.
    The join is an equi-join of the file's parent folder to ``raw_dir``.
    """
    reg = broadcast_if_small(
        registry_scan(cohorts).filter(F.col("raw_dir").isNotNull()).select("study_id", "raw_dir"))
    files = raw_files.select(
        "file_id", "path", "size_bytes", "modified_at",
        parent_dir(F.col("path")).alias("dir"), file_name(F.col("path")).alias("name"))
    return (files.join(reg, files["dir"] == reg["raw_dir"])
            .select("study_id", "file_id", "path", "name", "size_bytes", "modified_at"))


def raw_inventory(cohorts: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Per registered cohort: whether its raw folder holds data files.

    status is 'no_dir' (no folder set), 'missing' (no file at all; absent and
    empty folders look the same), 'no_data' (files, but none with a data
    suffix) or 'ok'; first_files lists up to five data-file names.
    """
    reg = registry_scan(cohorts).select("study_id", "raw_dir")
    files = study_files(cohorts, raw_files)
    lower = F.lower(F.col("name"))
    is_data = F.lit(False)
    for suffix in DATA_SUFFIXES:
        is_data = is_data | lower.endswith(suffix)
    files = files.withColumn("is_data", is_data)
    counts = files.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("is_data")).alias("n_data"))
    # The five first names per study: a grouped limit keeps at most five rows
    # per study and partition before the shuffle.
    w = Window.partitionBy("study_id").orderBy("name")
    first = (files.filter("is_data").withColumn("rn", F.row_number().over(w))
             .filter(F.col("rn") <= 5)
             .groupBy("study_id")
             .agg(F.array_sort(F.collect_list("name")).alias("first_files")))
    out = reg.join(counts, "study_id", "left").join(first, "study_id", "left")
    status = (F.when(F.col("raw_dir").isNull(), F.lit("no_dir"))
              .when(F.coalesce(F.col("n_files"), F.lit(0)) == 0, F.lit("missing"))
              .when(F.col("n_data") == 0, F.lit("no_data"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    return out.select(
        "study_id",
        status.alias("status"),
        F.when(ok, F.col("n_data")).otherwise(F.lit(0)).cast("long").alias("n_data_files"),
        F.when(ok, F.col("first_files")).otherwise(F.array().cast("array<string>")).alias("first_files"),
    )
