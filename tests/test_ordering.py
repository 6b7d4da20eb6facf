"""Block-wise row numbers equal a plain row_number over the whole group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators.ordering import block_row_numbers


def test_block_numbers_match_plain_numbers(spark):
    rng = random.Random(3)
    # Made-up line numbers: one large file, a few small ones, gaps in numbering.
    rows = [(1, n) for n in rng.sample(range(10_000), 3_000)]
    rows += [(f, n) for f in (2, 3, 4) for n in rng.sample(range(50), 7)]
    df = spark.createDataFrame(rows, "file_id long, line_no long").repartition(7)
    got = block_row_numbers(df, ["file_id"], [F.col("line_no")], F.floor(F.col("line_no") / 97), "rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("file_id").orderBy("line_no")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
