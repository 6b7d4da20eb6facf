"""Properties of splits, scaling, fitting, scoring and saving.

The matrices here are made up for the tests: a few studies with a planted
signal in the first feature.
"""

from __future__ import annotations

import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.operators import metrics, models
from cohortlens.operators.transformers import ArrayStandardScaler, RandomFourierFeatures
from cohortlens.plans import modeling


def planted_matrix(spark, n_per_study=30, studies=("S1", "S2", "S3"), width=5, seed=7):
    rng = random.Random(seed)
    rows = []
    for s in studies:
        for i in range(n_per_study):
            label = i % 2
            values = [label * 2.0 + rng.gauss(0, 0.5)] + [rng.gauss(0, 1) for _ in range(width - 1)]
            rows.append((s, f"{s}_{i}", label, values))
    return spark.createDataFrame(rows, "study_id string, sample_id string, label int, values array<double>")


@pytest.fixture
def nothing_prepared(spark, tmp_path):
    """A stored matrix without samples."""
    planted_matrix(spark).filter("false").write.parquet(f"{tmp_path}/matrix")
    spark.createDataFrame([], "feature string, idx int").write.parquet(f"{tmp_path}/feature_index")
    return str(tmp_path)


def test_no_fitted_fold_gives_no_predictions(spark, nothing_prepared):
    scored = jobs.logistic_regression(spark, nothing_prepared)
    assert scored.columns == ["held_out", "sample_id", "label", "score", "prediction"] and scored.isEmpty()
    assert modeling.loso_family(planted_matrix(spark, studies=("S1",)), models.LOGISTIC).isEmpty()


def test_no_samples_have_no_test_side(spark, nothing_prepared):
    scored = jobs.svm_classifier(spark, nothing_prepared)
    assert scored.columns == ["sample_id", "study_id", "label", "score", "prediction"] and scored.isEmpty()


def test_no_samples_have_no_feature_set(spark, nothing_prepared):
    assert jobs.feature_set_ablation(spark, nothing_prepared).isEmpty()


def test_no_samples_have_no_score(spark, nothing_prepared):
    scored = jobs.score_samples(spark, nothing_prepared)
    assert scored.columns == ["study_id", "sample_id", "label", "score", "prediction"] and scored.isEmpty()


def test_fit_without_samples_says_so(spark):
    with pytest.raises(ValueError, match="no sample to fit a model on"):
        models.fit(models.LOGISTIC, planted_matrix(spark).filter("false"))


def test_narrow_matrix_of_many_rows_is_fitted_on_several_cores(spark):
    m = spark.range(3 * models.FIT_PARTITION_ROWS).selectExpr(
        "'S' study_id", "string(id) sample_id", "int(id % 2) label", "array(double(id)) values").coalesce(1)
    rows = models.fit_input(m)
    assert rows.rdd.getNumPartitions() == min(3, spark.sparkContext.defaultParallelism)
    rows.unpersist()


def test_scaler_uses_population_sd_and_zero_for_constants(spark):
    rows = [(f"s{i}", [float(v), 3.0]) for i, v in enumerate([1, 2, 3, 10])]
    df = spark.createDataFrame(rows, "sample_id string, values array<double>")
    out = [r["scaled"] for r in ArrayStandardScaler("values", "scaled").fit(df).transform(df).collect()]
    first = [v[0] for v in out]
    mean = sum(first) / 4
    sd = math.sqrt(sum((x - mean) ** 2 for x in first) / 4)
    assert abs(mean) < 1e-9 and abs(sd - 1.0) < 1e-9
    assert all(v[1] == 0.0 for v in out)


@pytest.mark.parametrize("stage", [ArrayStandardScaler("values", "out"), RandomFourierFeatures("values", "out")])
def test_rows_of_another_width_are_an_error(spark, stage):
    fitted = stage.fit(spark.createDataFrame([([1.0, 2.0],), ([3.0, 5.0],)], "values array<double>"))
    for row in ([1.0, 2.0, 3.0], [1.0]):
        with pytest.raises(Exception, match="the model has 2"):
            fitted.transform(spark.createDataFrame([(row,)], "values array<double>")).collect()


@pytest.mark.parametrize("family", [models.LOGISTIC, models.SVM], ids=lambda f: f.name)
def test_planted_signal_is_found(spark, family):
    m = planted_matrix(spark)
    train, test = m.filter(F.col("study_id") != "S3"), m.filter(F.col("study_id") == "S3")
    scored = models.score(models.fit(family, train), test, ["study_id", "sample_id", "label"])
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = metrics.roc_auc(scored.withColumn("g", F.lit(1)), ["g"]).first()["auc"]
    assert auc > 0.9


def test_forest_importances_sum_to_one_and_reload_scores_equal(spark):
    m = planted_matrix(spark)
    fam = models.Family("forest", "forest", {"numTrees": 20, "maxDepth": 5, "minInstancesPerNode": 2})
    model = models.fit(fam, m)
    imp = model.stages[-1].featureImportances.toArray()
    assert abs(imp.sum() - 1.0) < 1e-9 and (imp >= 0).all() and imp.argmax() == 0
    names = [f"f{i}" for i in range(5)]
    path = os.path.join(tempfile.mkdtemp(prefix="cohortlens-model-"), "m")
    models.save_model(model, names, path, spark)
    loaded, loaded_names = models.load_model(path, spark)
    assert loaded_names == names
    before = {r["sample_id"]: r["score"] for r in models.score(model, m, ["sample_id"]).collect()}
    after = {r["sample_id"]: r["score"] for r in models.score(loaded, m, ["sample_id"]).collect()}
    assert before == after


def test_comparison_judges_every_held_out_sample_and_saves_the_best_model(spark, tmp_path):
    m = planted_matrix(spark)
    boosted = models.Family("boosted_hist", "boosted", {"maxIter": 3}, balanced=False)
    preds = modeling.compared_predictions(m, [models.LOGISTIC, boosted]).persist()
    rows = preds.collect()
    assert len({(r["model"], r["sample_id"]) for r in rows}) == len(rows) == 2 * 90
    assert all(r["held_out"] == r["study_id"] and 0 <= r["score"] <= 1 for r in rows)
    report = modeling.loso_model_comparison(m, [f"f{i}" for i in range(5)], preds, str(tmp_path)).collect()
    assert len(report) == 2 * 3
    for r in report:
        right = [p["label"] == p["prediction"] for p in rows if (p["model"], p["study_id"]) == (r["model"], r["study_id"])]
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == len(right) == 30
        assert r["accuracy"] == pytest.approx(sum(right) / 30)
    model, names = models.load_model(str(tmp_path / "best" / "model"), spark)
    assert len(names) == 5 and models.score(model, m).count() == 90


def test_forest_report_covers_every_held_out_study(spark, tmp_path):
    m = planted_matrix(spark, n_per_study=20)
    names = [f"f{i}" for i in range(5)]
    report = {(r["study_id"], r["model"]): r for r in modeling.loso_forest_report(m, names, str(tmp_path)).collect()}
    assert set(report) == {(s, f) for s in ("S1", "S2", "S3") for f in ("forest", "logistic")}
    assert all(r["n_samples"] == 20 and r["roc_auc"] > 0.9 for r in report.values())
    assert spark.read.parquet(f"{tmp_path}/feature_importance").orderBy(F.desc("importance")).first()["feature"] == "f0"
    assert spark.read.parquet(f"{tmp_path}/roc_points").count() > 6 and spark.read.json(f"{tmp_path}/fold_summary").count() == 2
    model, saved = models.load_model(f"{tmp_path}/forest", spark)
    assert saved == names and model.stages[-1].getNumTrees == 300


@pytest.mark.parametrize("preset", models.BOOSTED_PRESETS, ids=lambda p: p.name)
def test_boosted_presets_learn_an_interaction(spark, preset):
    """Class 1 where exactly one of two features is positive: no single split helps much. Ten rounds are enough here."""
    def corners(seed):
        pick = random.Random(seed)
        rows = [(i, [pick.gauss(0, 1) for _ in range(3)]) for i in range(400)]
        return spark.createDataFrame([(i, int((v[0] > 0) != (v[1] > 0)), v) for i, v in rows], "sample_id long, label int, values array<double>")
    short = models.Family(preset.name, preset.kind, preset.params | {"maxIter": 10}, preset.balanced)
    scored = models.score(models.fit(short, corners(1)), corners(2)).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert sum(r["prediction"] == r["label"] for r in scored) > 0.85 * len(scored)


def test_align_values_fills_absent_and_ignores_unseen(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0, 3.0])], "sample_id string, values array<double>")
    out = models.align_values(df, ["x", "y", "z"], ["z", "new", "x"]).first()["values"]
    assert out == [3.0, 0.0, 1.0]


def test_search_settings_are_distinct_grid_points():
    settings = models.search_settings()
    assert len(settings) == 5
    assert len({tuple(sorted(s.items())) for s in settings}) == 5
    for s in settings:
        assert s["numTrees"] in models.SEARCH_TREES and s["maxDepth"] in models.SEARCH_DEPTHS
        assert s["minInstancesPerNode"] in models.SEARCH_LEAVES


def test_fewer_fits_at_once_on_larger_matrices(spark):
    slots = models.FITS_PER_CORE * spark.sparkContext.defaultParallelism
    assert [models.fits_at_once(spark.range(9).repartition(n)) for n in (1, slots, 2 * slots)] == [slots, 1, 1]
