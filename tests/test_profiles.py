"""The intersect and paired profiles on named studies.

Over all registered studies these profiles stop, as they must, on no common
feature and on conflicting statuses. On studies that share a feature, or
whose strict labels agree, they produce a matrix.
"""

from __future__ import annotations

import itertools
import os
import tempfile

from pyspark.sql import functions as F

from cohortlens import jobs


def test_intersect_on_studies_sharing_a_feature(spark, small_dir):
    coverage = jobs.feature_coverage(spark, small_dir)
    best = coverage.orderBy(F.desc("n_studies"), "feature").first()
    studies = list(best["studies"])[:3]
    out = tempfile.mkdtemp(prefix="cohortlens-intersect-")
    matrix = jobs.prepare_intersect(spark, small_dir, os.path.join(out, "m"), studies=studies)
    assert matrix.select("study_id").distinct().count() == len(studies)
    names = jobs.read_feature_index_for(spark, os.path.join(out, "m"))
    assert best["feature"] in names
    widths = {r[0] for r in matrix.select(F.size("values")).distinct().collect()}
    assert widths == {len(names)}


def test_paired_on_studies_that_agree(spark, small_dir):
    strict = jobs.extract_sample_factors_strict(spark, small_dir).toPandas()
    chosen = jobs.select_source_files(spark, small_dir).filter(F.col("profile") == "paired").toPandas()
    candidates = sorted(set(strict["study_id"]) & set(chosen["study_id"]))
    for pair in itertools.combinations(candidates, 2):
        sub = strict[strict["study_id"].isin(pair)]
        if (sub.groupby("sample_id")["status"].nunique() > 1).any():
            continue
        out = tempfile.mkdtemp(prefix="cohortlens-paired-")
        try:
            matrix = jobs.prepare_paired(spark, small_dir, os.path.join(out, "m"), studies=list(pair))
        except ValueError:
            continue
        assert matrix.count() > 0
        assert set(matrix.select("label").distinct().toPandas()["label"]) <= {0, 1}
        return
    raise AssertionError("no pair of studies could be prepared")
