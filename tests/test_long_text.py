"""Very long fields and string values, made up for these tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cohortlens.functions.text import split_fields
from cohortlens.sources.search import harvest_study_ids


def test_split_very_long_quoted_fields(spark):
    long = 'x,y""' * 200_000
    lines = [f'a,"{long}",b', f'"q""",{"z" * 1_000_000},""', 'a,"b\tc",d']
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(split_fields(F.col("line"), F.lit(","))).collect()
    assert [r[0] for r in got] == [["a", long.replace('""', '"'), "b"], ['q"', "z" * 1_000_000, ""], ["a", "b\tc", "d"]]


def test_harvest_from_very_long_values(spark):
    body = json.dumps({"abstract": 'say "x" \\ ' * 100_000, "study_id": "ST123456", "other": " ST654321 "})
    got = harvest_study_ids(spark.createDataFrame([(1, body)], "response_id long, body string"))
    assert {"ST123456", "ST654321"} <= {r["study_id"] for r in got.collect()}
