"""The CSV tables of a matrix give it back exactly. Ids and names are made up, with all that CSV makes difficult."""

from __future__ import annotations

import csv
import glob
import shutil
import struct

import pytest

from cohortlens.sources.csv_export import export_matrix, exported_features, read_exported

NAMES = ["a,b", 'say "hi"', " outer ", "Glucose", "glucose", "study_id", "", "β-alanine", "tab\there", '"', "#x", "NA", "ends\r"]
VALUES = [0.1, 1 / 3, -0.0, 5e-324, 1.7976931348623157e308, 2.0 ** 53 + 2, 1e22, 123456789.123456789, float("inf"), 1e-5, 100.0, -7.25, 3.0]


def bits(rows):
    return sorted((r["study_id"], r["sample_id"], r["label"], [struct.pack("d", v) for v in r["values"]]) for r in rows)


@pytest.fixture
def exported(spark, tmp_path):
    rows = [("S,1", "", 1, VALUES), ('S"2', " x ", 0, VALUES[::-1]), ("study_id", "sample_id", 1, [0.0] * 13), ("S,1", "NA", 0, [v / 7 for v in VALUES]),
            ("s,1", '""', 0, VALUES)]
    matrix = spark.createDataFrame(rows, "study_id string, sample_id string, label int, values array<double>").repartition(3)
    index = spark.createDataFrame([(n, i) for i, n in enumerate(NAMES)], "feature string, idx int").repartition(4)
    out = str(tmp_path / "out")
    export_matrix(matrix, index, out)
    return matrix, index, out


def test_matrix_comes_back_to_the_last_bit(spark, exported):
    matrix, index, out = exported
    assert bits(read_exported(spark, out).collect()) == bits(matrix.collect())
    assert [r["feature"] for r in exported_features(spark, out).orderBy("idx").collect()] == NAMES
    export_matrix(matrix.limit(2), index, out)
    assert read_exported(spark, out).count() == 2


def test_other_csv_readers_see_the_same_table(exported):
    matrix, _, out = exported
    text = "".join(open(part, encoding="utf-8", newline="").read() for part in sorted(glob.glob(f"{out}/features/part-*")))
    header, *rows = csv.reader(text.split("\n")[:-1])
    assert header == ["study_id", "sample_id", *NAMES]
    want = {(r["study_id"], r["sample_id"]): r["values"] for r in matrix.collect()}
    assert {(a, b): [float(v) for v in values] for a, b, *values in rows} == want


def test_a_missing_table_is_an_error(spark, exported, tmp_path):
    _, _, out = exported
    partial = str(tmp_path / "partial")
    shutil.copytree(f"{out}/features", f"{partial}/features")
    shutil.copytree(f"{out}/studies", f"{partial}/studies")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_exported(spark, partial)


def test_a_matrix_without_rows_or_columns(spark, tmp_path):
    matrix = spark.createDataFrame([("S", "a", 1, [])], "study_id string, sample_id string, label int, values array<double>")
    none = spark.createDataFrame([], "feature string, idx int")
    export_matrix(matrix, none, str(tmp_path))
    assert [tuple(r) for r in read_exported(spark, str(tmp_path)).collect()] == [("S", "a", 1, [])]
    assert exported_features(spark, str(tmp_path)).count() == 0
    export_matrix(matrix.limit(0), none, str(tmp_path))
    assert read_exported(spark, str(tmp_path)).count() == 0
