"""Combined effects, feature sets and samples without a diagnosis."""

from __future__ import annotations

import math
import statistics

import pytest

from cohortlens import jobs
from cohortlens.operators.effects import combined_effects
from cohortlens.plans import modeling
from cohortlens.plans.expanded import ExpandedPrep
from cohortlens.sources.tables import Tables

# Made-up standardised values of cases and controls per study.
GROUPS = {"A": ([1.0, 2.0, 4.0], [0.0, 0.5]), "B": ([0.3, 0.1], [0.2, -0.4, -1.0]), "C": ([5.0], [1.0, 2.0]), "D": ([1.1] * 3, [0.1] * 3)}


def effects(spark, groups):
    rows = [(s, "x", label, v) for s, sides in groups.items() for label, side in zip((1, 0), sides, strict=True) for v in side]
    return combined_effects(spark.createDataFrame(rows, "study_id string, feature string, label int, value double")).collect()


def test_effects_weigh_studies_by_their_variance(spark):
    (got,) = effects(spark, GROUPS)
    parts = [(statistics.mean(a) - statistics.mean(b), statistics.variance(a) / len(a) + statistics.variance(b) / len(b))
             for s, (a, b) in GROUPS.items() if s in "AB"]
    weight = sum(1 / v for _, v in parts)
    effect = sum(d / v for d, v in parts) / weight
    assert (got["n_studies"], got["n_samples"]) == (2, 10)
    assert got["effect"] == pytest.approx(effect) and got["std_error"] == pytest.approx(weight ** -0.5)
    assert got["z"] == pytest.approx(effect * weight ** 0.5)
    assert got["heterogeneity"] == pytest.approx(sum((d - effect) ** 2 / v for d, v in parts))
    (swapped,) = effects(spark, {s: (b, a) for s, (a, b) in GROUPS.items()})
    assert swapped["effect"] == pytest.approx(-effect) and swapped["std_error"] == pytest.approx(got["std_error"])
    (one,) = effects(spark, {"A": GROUPS["A"]})
    assert one["heterogeneity"] is None and one["effect"] == pytest.approx(parts[0][0])
    assert effects(spark, {"C": GROUPS["C"], "D": GROUPS["D"]}) == []


def test_feature_sets(spark):
    names = ["SCFA_pathway_score", "TRP_pathway_score", "glucose", "study_A", "study_B"]
    index = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "feature string, idx int")
    got = {}
    for r in modeling.feature_sets(index).collect():
        got.setdefault(r["feature_set"], set()).add(r["feature"])
    assert got == {"all": set(names), "scores_only": set(names[:2]), "no_scores": set(names[2:]), "no_indicators": set(names[:3])}


def test_undiagnosed_samples_are_prepared_like_their_study(spark, small_dir):
    prep = ExpandedPrep(Tables(spark, small_dir))
    rows = prep.undiagnosed.collect()
    names = [r["feature"] for r in prep.feature_index.orderBy("idx").collect()]
    known = {(r["study_id"], r["sample_id"]) for r in prep.matrix.collect()}
    assert rows and not known & {(r["study_id"], r["sample_id"]) for r in rows}
    assert len({(r["study_id"], r["sample_id"]) for r in rows}) == len(rows)
    fitted = {(r["study_id"], r["feature"]): r for r in prep.fitted.collect()}
    raw = {(r["study_id"], r["sample_id"], r["feature"]): r["value"] for r in prep._values(jobs.exports.explode_cells(
        prep.sample_lines, ["study_id", "file_id", "row_no", "sample_id"])).collect()}
    for r in rows:
        values = dict(zip(names, r["values"], strict=True))
        assert values[f"study_{r['study_id']}"] == 1.0
        for (study, feature), f in fitted.items():
            if study == r["study_id"]:
                x = raw.get((study, r["sample_id"], feature))
                x = f["median"] if x is None or x <= -1 else x
                assert values[feature] == pytest.approx((math.log1p(x) - f["mean"]) / f["sd"] if f["sd"] else 0.0)
            elif (r["study_id"], feature) not in fitted:
                assert values[feature] == 0.0


def test_a_cleared_preparation_is_done_again(spark, small_dir, tmp_path):
    want = jobs.stratified_split(spark, small_dir).count()
    key = (spark.sparkContext.applicationId, small_dir)
    emptied = tmp_path / "emptied"
    (emptied / "matrix").mkdir(parents=True)
    (emptied / "feature_index").mkdir()
    for cleared in (tmp_path / "gone", emptied):
        jobs._PREPARED[key] = str(cleared)
        assert jobs.loso_folds(spark, small_dir).filter("fold_no = 0").count() == want > 0
