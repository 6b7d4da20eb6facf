"""Matrix assembly, study pairs and the per-matrix intersection on made-up rows."""

from __future__ import annotations

from cohortlens import jobs
from cohortlens.operators.cleaning import missingness_profile
from cohortlens.operators.combine import feature_index, pivot_matrix


def test_pivot_fills_gaps_with_zeros(spark):
    names = [f"f{i:05d}" for i in range(5000)]
    index = feature_index(spark.createDataFrame([(n,) for n in reversed(names)], "column string").repartition(7))
    cells = [("s", "a", names[0], 1.0), ("s", "a", names[7], 2.0), ("s", "b", names[-1], 3.0), ("s", "b", names[3], None)]
    got = pivot_matrix(spark.createDataFrame(cells, "study_id string, sample_id string, column string, value double"),
                       spark.createDataFrame([("s", "a", 1), ("s", "b", 0)], "study_id string, sample_id string, label int"), index)
    want = {"a": {0: 1.0, 7: 2.0}, "b": {4999: 3.0}}
    for r in got.collect():
        assert len(r["values"]) == 5000 and {i: v for i, v in enumerate(r["values"]) if v} == want[r["sample_id"]]


def test_common_features_per_sample_matrix(spark, small_dir):
    common = jobs.common_features(spark, small_dir)
    assert common.count() > 0 and common.count() == common.select("matrix", "feature").distinct().count()


def test_covariates_cover_the_prepared_samples(spark, small_dir):
    keys = ["study_id", "sample_id"]
    got, want = jobs.sample_covariates(spark, small_dir), jobs.long_measurements(spark, small_dir).select(*keys).distinct()
    assert sorted(map(tuple, got.select(*keys).collect())) == sorted(map(tuple, want.collect()))
    assert {r["sex"] for r in got.collect()} <= {"F", "M", None} and got.where("age_years is not null").count() > 0


# Made-up assay files of one study: file 0 has sample a twice, files 1 and 2 share sample s, and file 3 of another study has Urea twice.
ASSAYS = [
    ("A", "a\ta\tb", ["Glucose\t1\t3\t-0", "Urea\t5\tND"]),
    ("A", "s\tc", ["Glucose\t2\t7", "Lactate\t4\t "]),
    ("A", "s\td", ["Glucose\t6\t1e999", "\t1\t1"]),
    ("B", "s\te\t", ["Urea\t1\t2\t3", "Urea\t2\tND\t", "Lactate\t8\t9\t"]),
]
