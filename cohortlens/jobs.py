"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<table>.parquet``. Jobs that write
outputs (prepared matrices, reports, models) put them under the session's
shared folder (``spark.checkpoint.dir``) unless an output folder is given;
each run then gets a folder of its own, so results that are still in use stay
readable.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import names as name_rules
from cohortlens.operators import cleaning, combine, features, labels, metrics
from cohortlens.plans.expanded import ExpandedPrep
from cohortlens.session import materialize, work_path
from cohortlens.sources import csv_export, exports, files, metadata, registry, search, sinks
from cohortlens.sources.tables import Tables


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new output folder for one run of a job, so that no run replaces what another still reads."""
    return work_path(spark, "outputs", job, uuid.uuid4().hex)


# -- sources ------------------------------------------------------------------

def registry_scan(spark, data_dir):
    return registry.registry_scan(Tables(spark, data_dir).cohorts)


def select_cohorts(spark, data_dir):
    return registry.select_cohorts(Tables(spark, data_dir).cohorts)


def raw_inventory(spark, data_dir):
    t = Tables(spark, data_dir)
    return registry.raw_inventory(t.cohorts, t.raw_files)


def select_source_files(spark, data_dir):
    t = Tables(spark, data_dir)
    return files.select_source_files(t.cohorts, t.raw_files, t.export_lines)


def unwrap_exports(spark, data_dir):
    return exports.unwrap_exports(Tables(spark, data_dir).export_lines)


def sniff_format(spark, data_dir):
    return exports.sniff_format(Tables(spark, data_dir).export_lines)


def resolve_column_roles(spark, data_dir):
    return exports.resolve_column_roles(Tables(spark, data_dir).export_lines)


def read_sample_major(spark, data_dir):
    return exports.read_sample_major(Tables(spark, data_dir).export_lines)


def read_feature_major(spark, data_dir):
    return exports.read_feature_major(Tables(spark, data_dir).export_lines)


def synthesize_sample_ids(spark, data_dir):
    t = Tables(spark, data_dir)
    return exports.synthesize_sample_ids(t.export_lines, t.raw_files)


def extract_sample_factors_strict(spark, data_dir):
    t = Tables(spark, data_dir)
    return metadata.extract_sample_factors_strict(t.export_lines, t.raw_files)


def extract_sample_factors_flexible(spark, data_dir):
    t = Tables(spark, data_dir)
    return metadata.extract_sample_factors_flexible(t.export_lines, t.raw_files)


def harvest_study_ids(spark, data_dir):
    return search.harvest_study_ids(Tables(spark, data_dir).search_responses)


def run_manifest(spark, data_dir):
    return search.run_manifest(Tables(spark, data_dir).run_records)


# -- names and values ---------------------------------------------------------

def _feature_major_names(spark, data_dir) -> DataFrame:
    return exports.read_feature_major(Tables(spark, data_dir).export_lines).select(
        "file_id", "study_id", "metabolite_name", "refmet_name").distinct()


def coerce_numeric(spark, data_dir):
    t = Tables(spark, data_dir)
    cells = exports.read_sample_major(t.export_lines).select("raw").unionByName(
        exports.read_feature_major(t.export_lines).select("raw"))
    return features.coerce_numeric(cells)


def normalize_feature_names(spark, data_dir):
    names = exports.read_sample_major(Tables(spark, data_dir).export_lines).select(
        F.col("feature").alias("name")).distinct()
    return names.select("name", name_rules.normalize_name(F.col("name")).alias("name_out"))


def namespace_features(spark, data_dir):
    from cohortlens.functions.text import file_stem
    t = Tables(spark, data_dir)
    fm = _feature_major_names(spark, data_dir)
    stems = t.raw_files.select("file_id", file_stem(F.col("path")).alias("stem"))
    return fm.join(stems, "file_id").select(
        "file_id", "metabolite_name", "refmet_name",
        name_rules.namespaced_feature(F.col("study_id"), F.col("stem"), F.col("metabolite_name"),
                                      F.col("refmet_name")).alias("feature"))


def preferred_feature_name(spark, data_dir):
    fm = _feature_major_names(spark, data_dir)
    return fm.select("file_id", "metabolite_name", "refmet_name",
                     name_rules.preferred_name(F.col("metabolite_name"), F.col("refmet_name")).alias("feature"))


def harmonize_synonyms(spark, data_dir):
    t = Tables(spark, data_dir)
    sm = exports.read_sample_major(t.export_lines).select(F.col("feature").alias("name"))
    fm = _feature_major_names(spark, data_dir).select(
        name_rules.preferred_name(F.col("metabolite_name"), F.col("refmet_name")).alias("name"))
    return features.harmonize_synonyms(sm.unionByName(fm), t.feature_aliases)


def _labelled_sample_major(spark, data_dir, profile: str) -> DataFrame:
    """Cells as ``read_sample_major`` gives them, of the lines that the profile's label rule keeps."""
    from cohortlens.functions import labels as rules
    t = Tables(spark, data_dir)
    lines = exports.prepared_lines(t.export_lines)
    formats = exports.file_formats(lines)
    roles = exports.column_roles(formats).filter(F.col("id_pos").isNotNull() & F.col("diagnosis_pos").isNotNull())
    rule = {"expanded": rules.label_substring, "merged": rules.label_keyword}[profile]
    rows = exports.sample_major_lines(lines, roles, "expanded")
    rows = rows.withColumn("label", rule(F.col("diagnosis"))).filter(F.col("label").isNotNull())
    return exports.explode_cells(rows, ["file_id", "row_no"])


def detect_numeric_features(spark, data_dir):
    return features.detect_numeric_features(
        _labelled_sample_major(spark, data_dir, "expanded"), "expanded").unionByName(
        features.detect_numeric_features(_labelled_sample_major(spark, data_dir, "merged"), "merged"))


# -- labels ----------------------------------------------------------------

def label_exact(spark, data_dir):
    return labels.label_exact(extract_sample_factors_strict(spark, data_dir))


def label_token(spark, data_dir):
    return labels.label_token(extract_sample_factors_flexible(spark, data_dir))


def label_substring(spark, data_dir):
    return labels.label_substring(read_sample_major(spark, data_dir))


def label_keyword(spark, data_dir):
    t = Tables(spark, data_dir)
    lines = exports.prepared_lines(t.export_lines)
    formats = exports.file_formats(lines)
    roles = exports.column_roles(formats).filter(F.col("diagnosis_pos").isNotNull())
    rows = exports.sample_major_lines(lines, roles, "merged")
    return labels.label_keyword(rows)


def label_conflicts(spark, data_dir):
    return labels.label_conflicts(extract_sample_factors_strict(spark, data_dir))


# -- expanded preparation ---------------------------------------------------------

def _expanded(spark, data_dir, **kw) -> ExpandedPrep:
    return ExpandedPrep(Tables(spark, data_dir), **kw)


def prepare_expanded_rejects(spark, data_dir):
    """The cohorts and features that the expanded profile leaves out, with the reason."""
    return _expanded(spark, data_dir).left_out


def long_measurements(spark, data_dir):
    return _expanded(spark, data_dir).long_measurements


def missingness_profile(spark, data_dir):
    return _expanded(spark, data_dir).missingness


def filter_missing_features(spark, data_dir, threshold: float = 0.5):
    return _expanded(spark, data_dir, threshold=threshold).kept_features


def impute_median(spark, data_dir):
    return _expanded(spark, data_dir).imputed


def log_transform(spark, data_dir, out_dir: str | None = None):
    """ln(1 + x) of the imputed values; study features outside the log's
    domain are dropped and written as rejects."""
    from cohortlens.operators.quarantine import _row
    p = _expanded(spark, data_dir)
    rejects = _row(p.log_rejects.withColumn("file_id", F.lit(None).cast("long")), "expanded", "log",
                   "dropped_feature", F.col("feature"))
    out = out_dir or output_dir(spark, "log_transform", data_dir)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return p.logged


def zscore(spark, data_dir):
    return _expanded(spark, data_dir).z


def drop_empty_samples(spark, data_dir, threshold: float = 0.4):
    p = _expanded(spark, data_dir, threshold=threshold)
    return cleaning.drop_empty_samples(p.long_measurements, p.kept_features, ["study_id"],
                                       ["study_id", "sample_id"])


def pathway_scores(spark, data_dir):
    return _expanded(spark, data_dir).pathway_scores


def study_indicators(spark, data_dir):
    return _expanded(spark, data_dir).indicators


def union_zero_fill(spark, data_dir):
    return _expanded(spark, data_dir).union_zero_fill


def pivot_matrix(spark, data_dir, out_dir: str | None = None):
    p = _expanded(spark, data_dir)
    out = out_dir or output_dir(spark, "pivot_matrix", data_dir)
    sinks.write_table(p.feature_index, f"{out}/feature_index")
    return p.matrix


def dataset_summary(spark, data_dir):
    return combine.dataset_summary(_expanded(spark, data_dir).matrix)


def balanced_weights(spark, data_dir, held_out: str | None = None):
    from cohortlens.operators.splits import balanced_weights as weights
    return weights(_expanded(spark, data_dir).matrix, held_out)


def prepare_expanded(spark, data_dir, out_dir: str | None = None):
    out = out_dir or output_dir(spark, "prepare_expanded", data_dir)
    return _expanded(spark, data_dir).write(out)


# -- evaluation -------------------------------------------------------------

def _scores(spark, data_dir) -> DataFrame:
    return Tables(spark, data_dir).model_scores


def confusion_counts(spark, data_dir):
    return metrics.confusion_counts(_scores(spark, data_dir), ["model", "fold"]).drop("n")


def roc_auc(spark, data_dir):
    return metrics.roc_auc(_scores(spark, data_dir), ["model", "fold"])


def binary_metrics(spark, data_dir):
    return metrics.binary_metrics(_scores(spark, data_dir))


def sensitivity_specificity(spark, data_dir):
    return metrics.sensitivity_specificity(_scores(spark, data_dir))


def classification_report(spark, data_dir):
    return metrics.classification_report(_scores(spark, data_dir))


def roc_points(spark, data_dir):
    return metrics.roc_points(_scores(spark, data_dir))


def fold_summary_population(spark, data_dir):
    return metrics.fold_summary_population(binary_metrics(spark, data_dir))


def fold_summary_sample(spark, data_dir):
    return metrics.fold_summary_sample(binary_metrics(spark, data_dir))


def cohort_metrics(spark, data_dir):
    return metrics.cohort_metrics(_scores(spark, data_dir))


def subgroup_metrics(spark, data_dir):
    return metrics.subgroup_metrics(_scores(spark, data_dir))


def subgroup_audit(spark, data_dir, out_dir: str | None = None):
    audit = metrics.subgroup_audit(_scores(spark, data_dir))
    out = out_dir or output_dir(spark, "subgroup_audit", data_dir)
    audit.write.mode("overwrite").option("header", True).csv(f"{out}/subgroup_report")
    return spark.read.schema(audit.schema).option("header", True).csv(f"{out}/subgroup_report")


def best_model_cv(spark, data_dir):
    return metrics.best_model_cv(fold_summary_population(spark, data_dir))


def best_model_holdout(spark, data_dir, declared: list[str] | None = None):
    return metrics.best_model_holdout(sensitivity_specificity(spark, data_dir), declared)


def minmax_scores(spark, data_dir):
    return metrics.minmax_scores(_scores(spark, data_dir))


# -- intersect, paired and merged preparations ---------------------------------

def _intersect(spark, data_dir, studies=None):
    from cohortlens.plans.intersect import IntersectPrep
    return IntersectPrep(Tables(spark, data_dir), studies=studies)


def _merged(spark, data_dir):
    from cohortlens.plans.merged import MergedPrep
    return MergedPrep(Tables(spark, data_dir))


def _paired(spark, data_dir, studies=None):
    from cohortlens.plans.paired import PairedPrep
    return PairedPrep(Tables(spark, data_dir), studies=studies)


def merge_assays(spark, data_dir):
    return _intersect(spark, data_dir).merged_assays


def align_labels(spark, data_dir, out_dir: str | None = None):
    """Samples with a feature-major cell in their study and a token-rule label.

    Studies with cells but without such a sample are skipped and written to
    the rejects; the run fails when every study is.
    """
    from cohortlens.operators.quarantine import study_rejects
    t = Tables(spark, data_dir)
    cells = (exports.read_feature_major(t.export_lines).filter(F.col("study_id").isNotNull())
             .select("study_id", "sample_id").distinct())
    lab = labels.label_token(metadata.extract_sample_factors_flexible(t.export_lines, t.raw_files))
    aligned = materialize(cells.join(lab.select("study_id", "sample_id", "label"), ["study_id", "sample_id"]))
    skipped = cells.select("study_id").distinct().join(aligned, "study_id", "left_anti")
    sinks.write_report(study_rejects("intersect", skipped, "label", "no_labelled_rows"),
                       out_dir or output_dir(spark, "align_labels", data_dir), "rejects")
    if aligned.isEmpty():
        raise ValueError("no study has a sample with both measurements and a label")
    return aligned


def study_compatibility(spark, data_dir):
    """Common features and agreeing or conflicting samples of every two studies."""
    t = Tables(spark, data_dir)
    return labels.study_compatibility(_intersect(spark, data_dir).kept,
                                      metadata.extract_sample_factors_strict(t.export_lines, t.raw_files))


def sample_covariates(spark, data_dir):
    """Age and sex of every sample that the expanded profile prepares."""
    return _expanded(spark, data_dir).covariates


def feature_coverage(spark, data_dir):
    """In how many intersect studies each feature survives cleaning."""
    return _intersect(spark, data_dir).feature_coverage


def common_features(spark, data_dir, out_dir: str | None = None):
    """Features common to the studies of each sample matrix; a matrix without any is written to the rejects."""
    p = _intersect(spark, data_dir)
    sinks.write_report(p.bare_matrices, out_dir or output_dir(spark, "common_features", data_dir), "rejects")
    return p.common_features


def prepare_intersect(spark, data_dir, out_dir: str | None = None, studies: list[str] | None = None):
    """Intersect preparation of ``studies`` (default: every registered study)."""
    return _intersect(spark, data_dir, studies).write(out_dir or output_dir(spark, "prepare_intersect", data_dir))


def union_datasets(spark, data_dir):
    return _merged(spark, data_dir).union_datasets.select(
        "file_id", "row_no", "sample_id", "feature", "value", "label")


def dedupe_samples(spark, data_dir):
    return _merged(spark, data_dir).deduped.select(
        "sample_id", "feature", "value", "label", "file_id", "row_no")


def prepare_merged(spark, data_dir, out_dir: str | None = None):
    return _merged(spark, data_dir).write(out_dir or output_dir(spark, "prepare_merged", data_dir))


def read_feature_index_for(spark, out_dir: str) -> list[str]:
    """The stored feature order of a prepared output folder."""
    from cohortlens.sources.sinks import read_feature_index
    return read_feature_index(spark, out_dir)


def prepare_paired(spark, data_dir, out_dir: str | None = None, studies: list[str] | None = None):
    """Paired preparation of ``studies`` (default: every registered study)."""
    return _paired(spark, data_dir, studies).write(out_dir or output_dir(spark, "prepare_paired", data_dir))


def prepare_pairs(spark, data_dir, out_dir: str | None = None):
    """Paired preparation of every pair in ``paired_lines``, each on its own."""
    from cohortlens.plans import pairs
    return pairs.prepare_pairs(Tables(spark, data_dir).paired_lines, out_dir or output_dir(spark, "prepare_pairs", data_dir))


def quarantine_inputs(spark, data_dir, out_dir: str | None = None):
    """What each of the four profiles leaves out of its chosen files, written as a table.

    Fails when a profile with chosen files has no study left to prepare.
    """
    e, i = _expanded(spark, data_dir), _intersect(spark, data_dir)
    p, m = _paired(spark, data_dir), _merged(spark, data_dir)
    out = (e.left_out.filter("stage <> 'select'").unionByName(i.left_out).unionByName(p.rejects).unionByName(m.rejects))
    path = sinks.write_report(out, out_dir or output_dir(spark, "quarantine_inputs", data_dir), "rejects")
    for profile, chosen, prepared in (("expanded", e.chosen_files, e.z), ("intersect", i.chosen, i.measured),
                                      ("paired", p.chosen, p.measured), ("merged", m.chosen, m.measured)):
        if prepared.isEmpty() and not chosen.isEmpty():
            raise ValueError(f"no input remains for the profile {profile}")
    return spark.read.parquet(path)


# -- model runs on the expanded matrix -------------------------------------------

# Finished preparations of this process: (application, input folder) -> output folder.
_PREPARED: dict[tuple[str, str], str] = {}


def _prepared(spark, data_dir):
    """The expanded matrix and its feature order, see ``_prepared_dir``."""
    path = _prepared_dir(spark, data_dir)
    return sinks.read_matrix(spark, path), sinks.read_feature_index(spark, path)


def _is_stored(spark, path: str) -> bool:
    """Whether ``path`` holds a prepared matrix and its feature order."""
    try:
        sinks.read_matrix(spark, path)
        sinks.read_feature_index(spark, path)
        return True
    except AnalysisException:
        return False


def _prepared_dir(spark, data_dir) -> str:
    """Where the expanded matrix is stored, prepared once per session and input folder.

    ``data_dir`` may also be the output folder of an earlier ``prepare_expanded``.
    A preparation whose folder was cleared since is done again.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _PREPARED or not _is_stored(spark, _PREPARED[key]):
        if _is_stored(spark, data_dir):
            _PREPARED[key] = data_dir
        else:  # no stored matrix there: these are input tables
            out = output_dir(spark, "prepare_expanded", data_dir)
            prepare_expanded(spark, data_dir, out)
            _PREPARED[key] = out
    return _PREPARED[key]


def export_matrix(spark, data_dir, out_dir: str | None = None):
    """The prepared matrix as CSV tables of features, labels and study ids, read back by key."""
    prepared, out = _prepared_dir(spark, data_dir), out_dir or output_dir(spark, "export_matrix", data_dir)
    csv_export.export_matrix(sinks.read_matrix(spark, prepared), spark.read.parquet(f"{prepared}/feature_index"), out)
    return csv_export.read_exported(spark, out)


def biomarker_effects(spark, data_dir):
    """Each feature's case-control difference, combined over all cohorts."""
    from cohortlens.operators.effects import combined_effects
    p = _expanded(spark, data_dir)
    return combined_effects(p.z.join(p.samples, ["study_id", "sample_id"]))


def feature_set_ablation(spark, data_dir):
    """What pathway scores and study indicators add on unseen studies."""
    from cohortlens.plans import modeling
    return modeling.feature_set_ablation(_prepared_dir(spark, data_dir), spark)


def score_undiagnosed_samples(spark, data_dir, out_dir: str | None = None):
    """Scores of the samples that training leaves out, such as mild impairment, by the refit of the best family."""
    from cohortlens.operators import models
    from cohortlens.plans import modeling
    prep, out = _expanded(spark, data_dir), out_dir or output_dir(spark, "score_undiagnosed_samples", data_dir)
    matrix = prep.write(out)
    if matrix.isEmpty():  # no study is prepared, so none has samples to score
        return models.no_predictions(spark, "study_id string, sample_id string, diagnosis string")
    names = sinks.read_feature_index(spark, out)
    modeling.refit_best(matrix, names, best_model_cv(spark, data_dir).first()["model"], out)
    return modeling.score_samples(prep.undiagnosed, names, f"{out}/model")


def loso_folds(spark, data_dir):
    from cohortlens.plans import modeling
    return modeling.loso_folds(_prepared(spark, data_dir)[0])


def stratified_split(spark, data_dir):
    from cohortlens.plans import modeling
    return modeling.stratified_split(_prepared(spark, data_dir)[0])


def scale_train_test(spark, data_dir):
    from cohortlens.plans import modeling
    matrix = _prepared(spark, data_dir)[0]
    return modeling.scale_train_test(matrix, modeling.stratified_split(matrix))


def logistic_regression(spark, data_dir):
    from cohortlens.operators import models
    from cohortlens.plans import modeling
    return modeling.loso_family(_prepared(spark, data_dir)[0], models.LOGISTIC)


def random_forest(spark, data_dir):
    from cohortlens.operators import models
    from cohortlens.plans import modeling
    return modeling.loso_family(_prepared(spark, data_dir)[0], models.FOREST)


def gradient_boosting(spark, data_dir):
    from cohortlens.plans import modeling
    return modeling.loso_boosted(_prepared(spark, data_dir)[0])


def mlp_classifier(spark, data_dir):
    from cohortlens.operators import models
    from cohortlens.plans import modeling
    return modeling.holdout_family(_prepared(spark, data_dir)[0], models.MLP)


def svm_classifier(spark, data_dir):
    from cohortlens.operators import models
    from cohortlens.plans import modeling
    return modeling.holdout_family(_prepared(spark, data_dir)[0], models.SVM)


def random_search(spark, data_dir):
    from cohortlens.plans import modeling
    return modeling.random_search(_prepared(spark, data_dir)[0])


def refit_best(spark, data_dir, out_dir: str | None = None):
    """Refit the family that ``best_model_cv`` picks from the stored scores."""
    from cohortlens.plans import modeling
    matrix, names = _prepared(spark, data_dir)
    best = best_model_cv(spark, data_dir).first()["model"]
    return modeling.refit_best(matrix, names, best, out_dir or output_dir(spark, "refit_best", data_dir))


def feature_importance(spark, data_dir, out_dir: str | None = None):
    from cohortlens.plans import modeling
    matrix, names = _prepared(spark, data_dir)
    return modeling.feature_importance(matrix, names, out_dir or output_dir(spark, "feature_importance", data_dir))


def score_samples(spark, data_dir, model_dir: str | None = None):
    """Score every prepared sample with a saved model (by default the refit
    of the best cross-study family, made when absent)."""
    from cohortlens.operators import models
    from cohortlens.plans import modeling
    matrix, names = _prepared(spark, data_dir)
    if matrix.isEmpty():
        return models.no_predictions(spark, "study_id string, sample_id string, label int")
    if model_dir is None:
        out = output_dir(spark, "score_samples", data_dir)
        best = best_model_cv(spark, data_dir).first()["model"]
        modeling.refit_best(matrix, names, best, out)
        model_dir = f"{out}/model"
    return modeling.score_samples(matrix, names, model_dir)


def model_roundtrip(spark, data_dir, out_dir: str | None = None):
    from cohortlens.plans import modeling
    matrix, names = _prepared(spark, data_dir)
    best = best_model_cv(spark, data_dir).first()["model"]
    family = modeling.REFIT_FAMILIES[best]
    return modeling.model_roundtrip(matrix, names, family,
                                    out_dir or output_dir(spark, "model_roundtrip", data_dir))


# Finished comparisons of this process: (application, input folder) -> written predictions.
_COMPARED: dict[tuple[str, str], str] = {}


def loso_predictions(spark, data_dir):
    """The out-of-fold predictions that ``loso_model_comparison`` judges, computed once per prepared matrix."""
    from cohortlens.plans import modeling
    matrix, _ = _prepared(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _COMPARED:
        _COMPARED[key] = sinks.write_report(modeling.compared_predictions(matrix),
                                            output_dir(spark, "loso_predictions", data_dir), "predictions")
    return spark.read.parquet(_COMPARED[key])


def loso_model_comparison(spark, data_dir, out_dir: str | None = None):
    from cohortlens.plans import modeling
    matrix, names = _prepared(spark, data_dir)
    return modeling.loso_model_comparison(matrix, names, loso_predictions(spark, data_dir),
                                          out_dir or output_dir(spark, "loso_model_comparison", data_dir))


def loso_forest_report(spark, data_dir, out_dir: str | None = None):
    from cohortlens.plans import modeling
    matrix, names = _prepared(spark, data_dir)
    return modeling.loso_forest_report(matrix, names,
                                       out_dir or output_dir(spark, "loso_forest_report", data_dir))


def holdout_baseline(spark, data_dir, out_dir: str | None = None):
    from cohortlens.plans import modeling
    matrix, names = _prepared(spark, data_dir)
    return modeling.holdout_baseline(matrix, names, out_dir or output_dir(spark, "holdout_baseline", data_dir))


def holdout_model_selection(spark, data_dir, out_dir: str | None = None):
    from cohortlens.plans import modeling
    matrix, names = _prepared(spark, data_dir)
    return modeling.holdout_model_selection(matrix, names,
                                            out_dir or output_dir(spark, "holdout_model_selection", data_dir))
