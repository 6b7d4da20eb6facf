"""Golden cases for the column rules: decimal parsing, names and labels."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import labels, names, numbers


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_decimal(spark):
    cases = {
        "  7.25 ": 7.25, "-1": -1.0, "+3": 3.0, ".5": 0.5, "5.": None, "1e3": 1000.0, "2.5E-1": 0.25,
        "1d": None, "inf": None, "NaN": None, "1_000": None, "0x1p3": None, "12,5": None,
        "<LOD": None, "ND": None, "-": None, "": None, "nan": None, "null": None, "1e999": None,
        "007": 7.0, None: None,
    }
    got = one_column(spark, list(cases), numbers.parse_decimal)
    for (raw, want), value in zip(cases.items(), got):
        if want is None:
            assert value is None, raw
        else:
            assert math.isclose(value, want), raw


def test_normalize_name(spark):
    cases = {" L-Tryptophan ": "L_Tryptophan", "a (b)": "a__b", "???": "feature", "a  b": "a_b",
             "Γ-Glutamyl": "Glutamyl", "x_y": "x_y", "": "feature", "__a__": "a"}
    assert one_column(spark, list(cases), names.normalize_name) == list(cases.values())


def test_label_token(spark):
    cases = {"Non-Alzheimer control": 0, "Possible AD (mild)": 1, "Alzheimer’s Disease": 1,
             "Normal": None, " ad ": 1, "Probable AD": 1, "MCI": None, "possible ad": None,
             "Cognitively Normal": 0, "Controls": None, "HEALTHY CONTROL": 0, "": None}
    assert one_column(spark, list(cases), labels.label_token) == list(cases.values())


def test_label_substring(spark):
    cases = {"Non-Alzheimer control": 1, "Abnormal": 0, " AD ": 1, "cn": 0, "MCI": None, "": None,
             None: None, "possible ad": None, "Healthy volunteer": 0}
    assert one_column(spark, list(cases), labels.label_substring) == list(cases.values())


def test_label_keyword(spark):
    cases = {"Non-Alzheimer control": 1, "healthy control": 0, "Normal": 0, " AD ": None,
             None: None, "abnormal": 0}
    assert one_column(spark, list(cases), labels.label_keyword) == list(cases.values())


@pytest.mark.parametrize("status,label", [("AD", 1), ("CN", 0), ("MCI", None), ("", None)])
def test_label_exact(spark, status, label):
    assert one_column(spark, [status], labels.label_exact) == [label]
