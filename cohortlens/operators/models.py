"""Classifier families, fitting, scoring and validation protocols.

Every fit is a distributed MLlib job on the rows of a prepared matrix
(``study_id, sample_id, label, values``). A model is a ``PipelineModel``
whose first stage reads the ``values`` array, so it is saved and reloaded
with its scaling and feature map; the stored feature order travels with it.

Protocols:

* leave one study out (LOSO): every study in turn is the test side; the
  folds of all families are independent fits, run concurrently from a thread
  pool on one cached copy of the matrix (Spark schedules them side by side);
* a seeded 80/20 stratified holdout.

Class weights follow the "balanced" rule n / (2 n_c) over the training rows.
"""

from __future__ import annotations

import itertools
import os
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.transformers import (ArrayStandardScaler, ArrayToVector, MarginFeature,
                                               RandomFourierFeatures)

SEED = 42
KEYS = ["study_id", "sample_id"]
WEIGHT = "weight"
# Fits run at the same time, each its own chain of Spark jobs. On small
# matrices a fit is a chain of tiny jobs bound by scheduling latency, not by
# cores, so several fits per core keep the cluster busy. On large matrices
# every fit keeps the cluster busy alone, and each holds a copy of its rows.
# None means as many fits as ``fits_at_once`` gives.
DEFAULT_PARALLELISM = None
FITS_PER_CORE = 4
# Target bytes of matrix per partition for fitting (rows x width x 8).
FIT_PARTITION_BYTES = 32 * 1024 * 1024
# Rows from which a partition of its own pays off while cores are idle.
FIT_PARTITION_ROWS = 4096


@dataclass(frozen=True)
class Family:
    """A named model family: learner kind and its settings."""

    name: str
    kind: str
    params: dict = field(default_factory=dict)
    balanced: bool = True
    scaled: bool = False


# Settings of the comparison families: forest of 300 trees with unlimited
# depth (MLlib's maximum, 30) and at least 2 rows per leaf; logistic
# regression with C = 1 and up to 1000 iterations on scaled inputs; three
# boosted-tree presets (histogram: 100 rounds, depth 7, rate 0.1; depth-wise:
# 400 rounds, depth 4, rate 0.05, row and column sampling 0.8; leaf-wise:
# 500 rounds, rate 0.05, sampling 0.8, up to 31 leaves, for which depth 5 stands).
LOGISTIC = Family("logistic", "logistic", {"C": 1.0, "maxIter": 1000}, scaled=True)
FOREST = Family("forest", "forest",
                {"numTrees": 300, "maxDepth": 30, "minInstancesPerNode": 2})
SAMPLED = {"stepSize": 0.05, "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"}
BOOSTED_PRESETS = (
    Family("boosted_hist", "boosted", {"maxIter": 100, "maxDepth": 7, "stepSize": 0.1, "maxBins": 255}, balanced=False),
    Family("boosted_deep", "boosted", {"maxIter": 400, "maxDepth": 4, **SAMPLED}, balanced=False),
    Family("boosted_leafwise", "boosted", {"maxIter": 500, "maxDepth": 5, **SAMPLED}, balanced=False),
)
# Holdout selection families, all unweighted: logistic regression (up to
# 1000 iterations), forest of 200 trees, a network with hidden layers of 128
# and 64 units, an RBF kernel classifier, and boosted trees of 300 rounds at
# depth 5 with rate 0.05 and sampling 0.8.
MLP = Family("mlp", "mlp", {"hidden": [128, 64], "maxIter": 1000}, balanced=False, scaled=True)
SVM = Family("svm", "svm", {"numFeatures": 256, "regParam": 0.0, "maxIter": 100}, balanced=False,
             scaled=True)
HOLDOUT_FAMILIES = (
    Family("logistic", "logistic", {"C": 1.0, "maxIter": 1000}, balanced=False, scaled=True),
    Family("forest", "forest", {"numTrees": 200, "maxDepth": 30, "minInstancesPerNode": 1},
           balanced=False),
    MLP,
    SVM,
    Family("boosted", "boosted", {"maxIter": 300, "maxDepth": 5, **SAMPLED}, balanced=False),
)
# Forest search space: trees 200/300/400/500, depth unlimited/5/10/15, leaf
# size 1/2/4; five settings are sampled and each is scored by mean AUC over
# three stratified inner folds.
SEARCH_TREES = (200, 300, 400, 500)
SEARCH_DEPTHS = (30, 5, 10, 15)
SEARCH_LEAVES = (1, 2, 4)
SEARCH_SAMPLES = 5
INNER_FOLDS = 3


# -- weights and learners -------------------------------------------------------

def with_balanced_weights(train: DataFrame) -> DataFrame:
    """Add ``weight`` = n / (2 n_c) computed over ``train`` (two numbers
    reach the driver)."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w = F.lit(1.0)
    for label, n_c in counts.items():
        w = F.when(F.col("label") == label, F.lit(n / (2.0 * n_c))).otherwise(w)
    return train.withColumn(WEIGHT, w)


def build_pipeline(family: Family, n_rows: int, seed: int = SEED, n_features: int | None = None) -> Pipeline:
    """The unfitted pipeline of a family (``values`` array in, probability out).

    Tree learners keep the node of every row between levels (``cacheNodeIds``).
    Otherwise each task receives all trees grown so far, megabytes of them in a deep forest.
    """
    p = dict(family.params)
    stages = []
    src = "values"
    if family.scaled:
        stages.append(ArrayStandardScaler("values", "scaled"))
        src = "scaled"
    weight = {"weightCol": WEIGHT} if family.balanced else {}
    if family.kind == "svm":
        stages.append(RandomFourierFeatures(src, "fourier", numFeatures=p["numFeatures"], seed=seed))
        src = "fourier"
    stages.append(ArrayToVector(src, "features"))
    if family.kind == "logistic":
        # sklearn's C scales the summed weighted loss; MLlib averages it, so
        # the equivalent L2 strength is 1 / (C * total weight) = 1 / (C * n).
        stages.append(LogisticRegression(regParam=1.0 / (p["C"] * max(n_rows, 1)), elasticNetParam=0.0,
                                         maxIter=p["maxIter"], standardization=False, **weight))
    elif family.kind == "forest":
        stages.append(RandomForestClassifier(numTrees=p["numTrees"], maxDepth=p["maxDepth"],
                                             minInstancesPerNode=p["minInstancesPerNode"],
                                             featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True, **weight))
    elif family.kind == "boosted":
        stages.append(GBTClassifier(seed=seed, cacheNodeIds=True, **p, **weight))
    elif family.kind == "mlp":
        if n_features is None:
            raise ValueError("the network needs the input width")
        stages.append(MultilayerPerceptronClassifier(layers=[n_features, *p["hidden"], 2],
                                                     maxIter=p["maxIter"], seed=seed))
    elif family.kind == "svm":
        stages.append(LinearSVC(regParam=p["regParam"], maxIter=p["maxIter"], rawPredictionCol="svm_raw",
                                predictionCol="svm_prediction", **weight))
        stages.append(MarginFeature("svm_raw", "margin"))
        stages.append(LogisticRegression(featuresCol="margin", regParam=0.0, maxIter=100, **weight))
    else:
        raise ValueError(f"unknown model kind {family.kind!r}")
    return Pipeline(stages=stages)


def fit(family: Family, train: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit a family on ``train`` (weights added when the family is balanced)."""
    n_rows = train.count()
    if n_rows == 0:
        raise ValueError("no sample to fit a model on; the rejects of the preparation say what was left out")
    n_features = train.select(F.max(F.size("values"))).first()[0] or 0
    data = with_balanced_weights(train) if family.balanced else train
    return build_pipeline(family, n_rows, seed, n_features).fit(data)


def score(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """score = P(label 1) (the class-1 margin when the model has no
    probability); prediction = 1 when score > 0.5 (> 0 for margins)."""
    keep = keep or [c for c in rows.columns if c != "values"]
    out = model.transform(rows)
    if "probability" in out.columns:
        s = vector_to_array(F.col("probability"))[1]
        cut = 0.5
    else:
        s = vector_to_array(F.col("rawPrediction"))[1]
        cut = 0.0
    return out.select(*keep, s.alias("score")).withColumn(
        "prediction", (F.col("score") > cut).cast("int"))


def no_predictions(spark: SparkSession, keep: str) -> DataFrame:
    """The result of ``score`` where there is no sample to score; ``keep`` names the kept columns with their types."""
    return spark.createDataFrame([], f"{keep}, score double, prediction int")


# -- protocols -------------------------------------------------------------------

def fit_input(matrix: DataFrame, *more: str) -> DataFrame:
    """The matrix, with the columns ``more``, cached for repeated fits in partitions sized by its bytes.

    Tree learners run a few jobs per tree level, each with one task per
    partition; sizing partitions by rows x width keeps tasks large at scale
    and avoids many near-empty tasks on small matrices. A narrow matrix of many
    rows is still spread over the cores, as the work of a fit grows with the rows.
    """
    rows = matrix.select("study_id", "sample_id", "label", "values", *more)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("values")).alias("w")).first()
    n, width = int(stats["n"] or 0), int(stats["w"] or 0)
    parts = max(1, -(-(n * max(width, 1) * 8) // FIT_PARTITION_BYTES),
                min(matrix.sparkSession.sparkContext.defaultParallelism, n // FIT_PARTITION_ROWS))
    current = rows.rdd.getNumPartitions()
    sized = rows.coalesce(parts) if parts < current else rows.repartition(parts)
    return sized.persist()


def fits_at_once(data: DataFrame) -> int:
    """How many fits on ``data`` run at the same time: all their partitions are at most FITS_PER_CORE per core.

    A learner stores its own form of the rows while it fits. So the memory that
    the fits take together doesn't grow with the matrix times their number.
    """
    slots = FITS_PER_CORE * data.sparkSession.sparkContext.defaultParallelism
    return max(1, slots // max(1, data.rdd.getNumPartitions()))


def run_parallel(tasks, parallelism: int | None = DEFAULT_PARALLELISM, spark: SparkSession | None = None) -> list:
    """Run independent fitting tasks concurrently; results in task order."""
    if parallelism is None:
        cores = spark.sparkContext.defaultParallelism if spark is not None else 4
        parallelism = FITS_PER_CORE * cores
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: t(), tasks))


def fold_list(folds: DataFrame) -> list[tuple[int, str]]:
    """(fold_no, held_out) of the folds that are fitted (one row per fold)."""
    rows = folds.filter(~F.col("skipped")).select("fold_no", "held_out").distinct().collect()
    return sorted((r["fold_no"], r["held_out"]) for r in rows)


def loso_predictions(matrix: DataFrame, folds: DataFrame, families, fit_one=None,
                     parallelism: int | None = DEFAULT_PARALLELISM) -> DataFrame:
    """Out-of-fold predictions of every family on every fitted fold.

    Columns: model, held_out, study_id, sample_id, label, score, prediction.
    There are no rows when no fold can be fitted.
    ``fit_one(family, train)`` may replace the plain fit (e.g. a search).
    """
    fit_one = fit_one or (lambda fam, train: fit(fam, train))
    cached = fit_input(matrix)
    try:
        plan = [(fam, fold_no, held) for fold_no, held in fold_list(folds) for fam in families]

        def task(fam, held):
            def run():
                train = cached.filter(F.col("study_id") != F.lit(held))
                test = cached.filter(F.col("study_id") == F.lit(held))
                model = fit_one(fam, train)
                scored = score(model, test, ["study_id", "sample_id", "label"])
                return scored.select(F.lit(fam.name).alias("model"), F.lit(held).alias("held_out"),
                                     "study_id", "sample_id", "label", "score", "prediction")
            return run

        parts = run_parallel([task(f, h) for f, _, h in plan], parallelism or fits_at_once(cached), matrix.sparkSession)
        if not parts:
            return no_predictions(matrix.sparkSession, "model string, held_out string, study_id string, sample_id string, label int")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        # Written once so the union of many fitted plans is not re-run.
        return materialize_predictions(out)
    finally:
        cached.unpersist()


def materialize_predictions(df: DataFrame) -> DataFrame:
    from cohortlens.session import materialize
    return materialize(df)


def holdout_predictions(matrix: DataFrame, split: DataFrame, families,
                        parallelism: int | None = DEFAULT_PARALLELISM) -> tuple[DataFrame, dict]:
    """Fit each family on the train side, score the test side.

    Returns predictions (model, study_id, sample_id, label, score,
    prediction) and the fitted models by family name.
    """
    joined = fit_input(matrix.join(split.select(*KEYS, "side"), KEYS), "side")
    try:
        train = joined.filter(F.col("side") == "train").drop("side")
        test = joined.filter(F.col("side") == "test").drop("side")
        models = run_parallel([(lambda fam=fam: fit(fam, train)) for fam in families],
                              parallelism or fits_at_once(joined), matrix.sparkSession)
        parts = [score(m, test, ["study_id", "sample_id", "label"]).withColumn("model", F.lit(fam.name))
                 for fam, m in zip(families, models)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out = materialize_predictions(out.select("model", "study_id", "sample_id", "label", "score",
                                                 "prediction"))
        return out, {fam.name: m for fam, m in zip(families, models)}
    finally:
        joined.unpersist()


# -- forest search ---------------------------------------------------------------

def search_settings(seed: int = SEED, n: int = SEARCH_SAMPLES) -> list[dict]:
    """``n`` distinct settings sampled from the 48-point forest grid."""
    grid = [dict(numTrees=t, maxDepth=d, minInstancesPerNode=l)
            for t, d, l in itertools.product(SEARCH_TREES, SEARCH_DEPTHS, SEARCH_LEAVES)]
    return random.Random(seed).sample(grid, min(n, len(grid)))


def inner_folds(train: DataFrame, k: int = INNER_FOLDS, seed: int = SEED) -> DataFrame:
    """Stratified fold numbers 0..k-1: within each class, rows ordered by a
    seeded hash are dealt round-robin."""
    from cohortlens.operators.ordering import block_row_numbers, hash_block
    hashed = train.withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(c) for c in KEYS]))
    ranked = block_row_numbers(hashed, ["label"], [F.col("__h"), *[F.col(c) for c in KEYS]],
                               hash_block(F.col("__h")), "__rn")
    return ranked.withColumn("fold", ((F.col("__rn") - 1) % k).cast("int")).drop("__h", "__rn")


def tune_forest(train: DataFrame, base: Family = FOREST, seed: int = SEED,
                n_settings: int = SEARCH_SAMPLES, k: int = INNER_FOLDS,
                parallelism: int | None = DEFAULT_PARALLELISM) -> tuple[PipelineModel, dict, list[dict]]:
    """Random search over the forest grid by mean inner-fold AUC, then refit.

    Returns the refit model, the chosen setting and every tried setting with
    its mean AUC.
    """
    settings = search_settings(seed, n_settings)
    data = inner_folds(with_balanced_weights(train) if base.balanced else train, k, seed)
    n_rows = train.count()
    pipe = build_pipeline(base, n_rows, seed)
    rf = pipe.getStages()[-1]
    maps = [{rf.numTrees: s["numTrees"], rf.maxDepth: s["maxDepth"],
             rf.minInstancesPerNode: s["minInstancesPerNode"]} for s in settings]
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=maps, evaluator=evaluator, foldCol="fold",
                        parallelism=parallelism or len(maps),
                        seed=seed)
    cv_model = cv.fit(data)
    tried = [dict(s, mean_auc=float(m)) for s, m in zip(settings, cv_model.avgMetrics)]
    best = max(range(len(settings)), key=lambda i: (cv_model.avgMetrics[i], -i))
    return cv_model.bestModel, settings[best], tried


# -- saving ------------------------------------------------------------------

def save_model(model: PipelineModel, feature_names: list[str], path: str, spark: SparkSession) -> None:
    """Save the pipeline and its feature order side by side."""
    model.write().overwrite().save(os.path.join(path, "model"))
    spark.createDataFrame([(n, i) for i, n in enumerate(feature_names)], "feature string, idx int") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "feature_index"))


def load_model(path: str, spark: SparkSession) -> tuple[PipelineModel, list[str]]:
    model = PipelineModel.load(os.path.join(path, "model"))
    rows = spark.read.parquet(os.path.join(path, "feature_index")).orderBy("idx").collect()
    return model, [r["feature"] for r in rows]


def align_values(matrix: DataFrame, matrix_names: list[str], model_names: list[str]) -> DataFrame:
    """Reorder ``values`` from the matrix's feature order to the model's.

    A model feature absent from the matrix is 0; a matrix feature the model
    never saw is ignored.
    """
    pos = {n: i for i, n in enumerate(matrix_names)}
    picks = [F.element_at(F.col("values"), pos[n] + 1) if n in pos else F.lit(0.0) for n in model_names]
    arr = F.array(*picks) if picks else F.array().cast("array<double>")
    return matrix.withColumn("values", arr)
