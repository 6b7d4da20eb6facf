"""The prepared matrix as CSV tables for other tools, and back.

Three tables are written under a folder: features, labels and studies. Each row
begins with study_id and sample_id, which together identify a sample. A table is a
folder of part files. The first in name order holds the header line alone, so that
``cat features/part-*`` gives one CSV file.

Names and ids are always quoted, with inner quotes doubled, and numbers never are. So
commas, quotes, outer white space, empty ids and names that differ only in case come back as
they were. Numbers have as many digits as give the same double again.

Lines are put together as text. The number of columns may be in the millions without a
plan that grows with it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["study_id", "sample_id"]
_QUOTED = '"((?:[^"]++|"")*+)"'


def _quote(text: Column) -> Column:
    broken = F.raise_error(F.concat(F.lit("a name or id with a line feed can't be exported: "), text))
    return F.when(F.contains(text, F.lit("\n")), broken).otherwise(
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')))


def _unquote(text: Column) -> Column:
    return F.replace(text, F.lit('""'), F.lit('"'))


def _write(header: DataFrame, rows: DataFrame, fields: Column, path: str) -> None:
    """``header`` has one row, the names after the keys; ``fields`` are a row's fields after the keys."""
    named = header.select(F.concat_ws(",", F.lit(",".join(KEYS)), "names").alias("value")).coalesce(1)
    lines = rows.select(F.concat_ws(",", *[_quote(F.col(k)) for k in KEYS], fields).alias("value"))
    named.union(lines).write.mode("overwrite").option("lineSep", "\n").text(path)


def export_matrix(matrix: DataFrame, index: DataFrame, out_dir: str) -> None:
    """Write a prepared matrix (study_id, sample_id, label, values) whose columns ``index`` names.

    Tables of an earlier export in ``out_dir`` are replaced.
    """
    one = lambda name: matrix.sparkSession.createDataFrame([(name,)], "names string")
    order = F.array_sort(F.collect_list(F.struct("idx", _quote(F.col("feature")).alias("name"))))
    names = index.agg(order.alias("order")).select(F.when(F.size("order") > 0, F.array_join("order.name", ",")).alias("names"))
    numbers = F.when(F.size("values") > 0, F.array_join(F.transform("values", lambda v: v.cast("string")), ",", ""))
    _write(names, matrix, numbers, os.path.join(out_dir, "features"))
    _write(one("label"), matrix, F.col("label").cast("string"), os.path.join(out_dir, "labels"))
    _write(one("study"), matrix, _quote(F.col("study_id")), os.path.join(out_dir, "studies"))


def _read(spark: SparkSession, out_dir: str, table: str) -> tuple[DataFrame, DataFrame]:
    """The header line, and the rows as (study_id, sample_id, rest)."""
    lines = spark.read.option("lineSep", "\n").text(os.path.join(out_dir, table))
    is_header = F.startswith("value", F.lit(KEYS[0]))
    row = f"^{_QUOTED},{_QUOTED},?"
    keys = [_unquote(F.regexp_extract("value", row, i + 1)).alias(k) for i, k in enumerate(KEYS)]
    rest = F.substring("value", F.length(F.regexp_extract("value", row, 0)) + 1, F.length("value"))
    return lines.where(is_header), lines.where(~is_header).select(*keys, rest.alias("rest"))


def exported_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """The names in the header of the features table, in order. Columns: feature, idx."""
    header, _ = _read(spark, out_dir, "features")
    return header.select(F.posexplode(F.regexp_extract_all("value", F.lit(_QUOTED), F.lit(1))).alias("idx", "name")).select(
        _unquote(F.col("name")).alias("feature"), "idx")


def read_exported(spark: SparkSession, out_dir: str) -> DataFrame:
    """The exported samples, joined by key: study_id, sample_id, label, values.

    Fails when one of the three tables is missing.
    """
    features, labels, studies = (_read(spark, out_dir, table)[1] for table in ("features", "labels", "studies"))
    values = F.when(F.col("rest") == "", F.array().cast("array<double>")).otherwise(
        F.transform(F.split("rest", ",", -1), lambda v: F.when(v != "", v.cast("double"))))
    return (features.select(*KEYS, values.alias("values"))
            .join(labels.select(*KEYS, F.col("rest").cast("int").alias("label")), KEYS)
            .join(studies.select(*KEYS), KEYS).select(*KEYS, "label", "values"))
