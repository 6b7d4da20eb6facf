"""Model runs on a prepared matrix: validation protocols, reports and refits.

Each run takes the written matrix (``study_id, sample_id, label, values``)
and its feature order, fits MLlib pipelines (see ``operators.models``),
evaluates the predictions with the exact metrics of ``operators.metrics``
and writes its reports and models under ``out_dir``.
"""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import metrics, models, splits
from cohortlens.operators.models import Family
from cohortlens.operators.transformers import ArrayStandardScaler
from cohortlens.sources.sinks import read_matrix, write_report

# Model name in reports -> family refit for it on all rows.
REFIT_FAMILIES = {f.name: f for f in (models.LOGISTIC, models.FOREST, *models.BOOSTED_PRESETS)}


def loso_folds(matrix: DataFrame) -> DataFrame:
    return splits.loso_folds(matrix)


def stratified_split(matrix: DataFrame, seed: int = models.SEED) -> DataFrame:
    return splits.stratified_split(matrix, seed)


def scale_train_test(matrix: DataFrame, split: DataFrame) -> DataFrame:
    """Standardise with train-side statistics applied to both sides."""
    joined = matrix.join(split.select("study_id", "sample_id", "side"), ["study_id", "sample_id"])
    scaler = ArrayStandardScaler("values", "scaled").fit(joined.filter(F.col("side") == "train"))
    return scaler.transform(joined).select("study_id", "sample_id", "side",
                                           F.col("scaled").alias("values"))


def loso_family(matrix: DataFrame, family: Family) -> DataFrame:
    """Out-of-fold predictions of one family: held_out, sample_id, label,
    score, prediction."""
    preds = models.loso_predictions(matrix, loso_folds(matrix), [family])
    return preds.select("held_out", "sample_id", "label", "score", "prediction")


def loso_boosted(matrix: DataFrame) -> DataFrame:
    preds = models.loso_predictions(matrix, loso_folds(matrix), list(models.BOOSTED_PRESETS))
    return preds.select("model", "held_out", "sample_id", "label", "score", "prediction")


def holdout_family(matrix: DataFrame, family: Family, seed: int = models.SEED) -> DataFrame:
    """Test-side predictions of one family on the seeded stratified split; none for a matrix without samples."""
    if matrix.isEmpty():
        return models.no_predictions(matrix.sparkSession, "sample_id string, study_id string, label int")
    preds, _ = models.holdout_predictions(matrix, stratified_split(matrix, seed), [family])
    return preds.select("sample_id", "study_id", "label", "score", "prediction")


def random_search(matrix: DataFrame, seed: int = models.SEED) -> DataFrame:
    """Every sampled forest setting with its mean inner-fold AUC on all rows;
    the chosen one flagged."""
    spark = matrix.sparkSession
    _, best, tried = models.tune_forest(matrix.select("study_id", "sample_id", "label", "values"), seed=seed)
    rows = [(t["numTrees"], t["maxDepth"], t["minInstancesPerNode"], t["mean_auc"],
             t["numTrees"] == best["numTrees"] and t["maxDepth"] == best["maxDepth"]
             and t["minInstancesPerNode"] == best["minInstancesPerNode"]) for t in tried]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, min_leaf_rows int, "
                                       "mean_auc double, is_best boolean")


def refit(matrix: DataFrame, feature_names: list[str], family: Family, out_dir: str) -> DataFrame:
    """Fit ``family`` on every row, save it with the feature order; one row
    naming the family, the training rows and features."""
    spark = matrix.sparkSession
    model = models.fit(family, matrix)
    models.save_model(model, feature_names, os.path.join(out_dir, "model"), spark)
    n_rows = matrix.count()
    return spark.createDataFrame([(family.name, n_rows, len(feature_names))],
                                 "model string, n_rows bigint, n_features bigint")


def refit_best(matrix: DataFrame, feature_names: list[str], best_name: str, out_dir: str) -> DataFrame:
    family = REFIT_FAMILIES.get(best_name)
    if family is None:
        raise ValueError(f"no model family named {best_name!r}")
    return refit(matrix, feature_names, family, out_dir)


def importance_table(model, feature_names: list[str], spark: SparkSession, top: int = 20) -> DataFrame:
    """Top ``top`` features of a fitted forest by impurity importance."""
    forest = model.stages[-1]
    imp = forest.featureImportances.toArray().tolist()
    rows = [(feature_names[i], float(v)) for i, v in enumerate(imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.orderBy(F.desc("importance"), "feature").limit(top)


def feature_importance(matrix: DataFrame, feature_names: list[str], out_dir: str,
                       family: Family = models.FOREST) -> DataFrame:
    """Refit a forest on all rows and report its top twenty features."""
    spark = matrix.sparkSession
    model = models.fit(family, matrix)
    models.save_model(model, feature_names, os.path.join(out_dir, "forest"), spark)
    path = write_report(importance_table(model, feature_names, spark), out_dir, "feature_importance")
    return spark.read.parquet(path)


def score_samples(matrix: DataFrame, feature_names: list[str], model_dir: str) -> DataFrame:
    """Score every sample with a saved model, aligned to its feature order. All columns but values are kept."""
    spark = matrix.sparkSession
    model, model_names = models.load_model(model_dir, spark)
    return models.score(model, models.align_values(matrix, feature_names, model_names))


def feature_sets(index: DataFrame) -> DataFrame:
    """Which matrix columns each feature set has: (feature_set, feature, idx).

    'all'; 'no_scores' and 'scores_only', without and with only the pathway
    scores; 'no_indicators', without the study indicators.
    """
    score, indicator = F.endswith("feature", F.lit("_pathway_score")), F.startswith("feature", F.lit("study_"))
    sets = F.array_compact(F.array(F.lit("all"), F.when(score, "scores_only").otherwise("no_scores"),
                                   F.when(~indicator, "no_indicators")))
    return index.select(F.explode(sets).alias("feature_set"), "feature", "idx")


def feature_set_ablation(out_dir: str, spark: SparkSession, family: Family = models.LOGISTIC) -> DataFrame:
    """Leave-one-study-out results of ``family`` on each feature set of a stored matrix.

    ``out_dir`` holds the output of a preparation; the sets are stored beside it.
    Columns: feature_set, study_id (held out), accuracy, roc_auc, n_features, n_samples.
    A matrix without samples has no feature set, and gives no rows.
    """
    matrix = read_matrix(spark, out_dir)
    sets = spark.read.parquet(write_report(feature_sets(spark.read.parquet(os.path.join(out_dir, "feature_index"))), out_dir, "feature_sets"))
    folds = loso_folds(matrix).persist()
    parts = []
    for (name,) in sorted(map(tuple, sets.select("feature_set").distinct().collect())):
        # One literal, however many positions it holds.
        places = np.sort(np.array([r["idx"] for r in sets.filter(F.col("feature_set") == name).select("idx").collect()], np.int32))
        chosen = matrix.withColumn("values", F.transform(F.lit(places), lambda p: F.get("values", p)))
        preds = models.loso_predictions(chosen, folds, [family])
        parts.append(metrics.evaluate(_fold_scores(preds), ["fold"]).select(
            F.lit(name).alias("feature_set"), F.col("fold").alias("study_id"), "accuracy", "roc_auc",
            F.lit(len(places)).cast("long").alias("n_features"), F.col("n").alias("n_samples")))
    none = spark.createDataFrame([], "feature_set string, study_id string, accuracy double, roc_auc double, n_features long, n_samples long")
    return reduce(DataFrame.unionByName, parts or [none])


def model_roundtrip(matrix: DataFrame, feature_names: list[str], family: Family, out_dir: str) -> DataFrame:
    """Scores of a fitted model before saving and after reloading."""
    spark = matrix.sparkSession
    model = models.fit(family, matrix)
    path = os.path.join(out_dir, "model")
    models.save_model(model, feature_names, path, spark)
    before = models.score(model, matrix, ["study_id", "sample_id"]).select(
        "study_id", "sample_id", F.col("score").alias("score_before"))
    after = score_samples(matrix, feature_names, path).select(
        "study_id", "sample_id", F.col("score").alias("score_after"))
    return before.join(after, ["study_id", "sample_id"], "full_outer")


def _fold_scores(preds: DataFrame) -> DataFrame:
    """Predictions in the layout of the metric operators (fold = held-out study)."""
    return preds.withColumn("fold", F.col("held_out"))


def compared_predictions(matrix: DataFrame, families=(models.LOGISTIC, models.FOREST, *models.BOOSTED_PRESETS),
                         parallelism: int | None = models.DEFAULT_PARALLELISM) -> DataFrame:
    """Out-of-fold predictions of ``families``; the settings of forests are searched in every fold."""
    def fit_one(fam, train):
        if fam.kind == "forest":
            return models.tune_forest(train, fam)[0]
        return models.fit(fam, train)

    preds = models.loso_predictions(matrix, loso_folds(matrix), list(families), fit_one, parallelism)
    return preds.select("model", "held_out", "study_id", "sample_id", "label", "score", "prediction")


def loso_model_comparison(matrix: DataFrame, feature_names: list[str], preds: DataFrame, out_dir: str) -> DataFrame:
    """Fold metrics of ``preds`` (see ``compared_predictions``), their summary, the best model and
    its refit on all rows."""
    spark = matrix.sparkSession
    fold_metrics = metrics.binary_metrics(_fold_scores(preds))
    path = write_report(fold_metrics, out_dir, "fold_metrics", "csv")
    fold_metrics = spark.read.schema(fold_metrics.schema).option("header", True).csv(path)
    summary = metrics.fold_summary_population(fold_metrics)
    write_report(summary, out_dir, "summary", "json")
    best = metrics.best_model_cv(summary)
    if best.isEmpty():
        raise ValueError("no fold can be fitted: every fold lacks a side or a class")
    write_report(best, out_dir, "best_model", "json")
    best_name = best.first()["model"]
    refit_best(matrix, feature_names, best_name, os.path.join(out_dir, "best"))
    return fold_metrics


def loso_forest_report(matrix: DataFrame, feature_names: list[str], out_dir: str,
                       parallelism: int | None = models.DEFAULT_PARALLELISM) -> DataFrame:
    """Balanced forest (300 trees) and balanced logistic (200 iterations)
    under LOSO, with sample-sd summary, ROC points, refit and importances."""
    spark = matrix.sparkSession
    forest = Family("forest", "forest", {"numTrees": 300, "maxDepth": 30, "minInstancesPerNode": 1})
    logistic = Family("logistic", "logistic", {"C": 1.0, "maxIter": 200}, scaled=True)
    preds = models.loso_predictions(matrix, loso_folds(matrix), [forest, logistic], None, parallelism)
    scores = _fold_scores(preds)
    ev = metrics.evaluate(scores, ["model", "fold"])
    report = ev.select(F.col("fold").alias("study_id"), "model", "accuracy", "roc_auc",
                       F.col("n").alias("n_samples"))
    write_report(metrics.fold_summary_sample(metrics.binary_metrics(scores)), out_dir, "fold_summary", "json")
    write_report(metrics.roc_points(scores, ["model", "fold"]), out_dir, "roc_points")
    feature_importance(matrix, feature_names, out_dir, forest)
    path = write_report(report, out_dir, "fold_report")
    return spark.read.parquet(path)


def holdout_baseline(matrix: DataFrame, feature_names: list[str], out_dir: str,
                     parallelism: int | None = models.DEFAULT_PARALLELISM) -> DataFrame:
    """Balanced forest of 500 trees and balanced logistic model on the 80/20
    split: classification reports, ROC points, importances and models."""
    spark = matrix.sparkSession
    forest = Family("forest", "forest", {"numTrees": 500, "maxDepth": 30, "minInstancesPerNode": 1})
    logistic = Family("logistic", "logistic", {"C": 1.0, "maxIter": 1000}, scaled=True)
    preds, fitted = models.holdout_predictions(matrix, stratified_split(matrix), [forest, logistic],
                                               parallelism)
    write_report(metrics.roc_points(preds, ["model"]), out_dir, "roc_points")
    write_report(importance_table(fitted["forest"], feature_names, spark), out_dir, "feature_importance")
    for name, model in fitted.items():
        models.save_model(model, feature_names, os.path.join(out_dir, "models", name), spark)
    path = write_report(metrics.classification_report(preds, ["model"]), out_dir, "classification_report")
    return spark.read.parquet(path)


def holdout_model_selection(matrix: DataFrame, feature_names: list[str], out_dir: str,
                            parallelism: int | None = models.DEFAULT_PARALLELISM) -> DataFrame:
    """Five families on one scaled split; the best by AUC (accuracy standing
    in) is flagged and saved."""
    spark = matrix.sparkSession
    families = list(models.HOLDOUT_FAMILIES)
    preds, fitted = models.holdout_predictions(matrix, stratified_split(matrix), families, parallelism)
    per_model = metrics.sensitivity_specificity(preds, ["model"])
    best = metrics.best_model_holdout(per_model, [f.name for f in families]).first()["model"]
    report = per_model.select("model", "accuracy", "roc_auc", (F.col("model") == F.lit(best)).alias("is_best"))
    path = write_report(report, out_dir, "metrics", "csv")
    models.save_model(fitted[best], feature_names, os.path.join(out_dir, "best"), spark)
    return spark.read.schema(report.schema).option("header", True).csv(path)
