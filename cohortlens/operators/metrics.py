"""Exact evaluation metrics over prediction tables.

A prediction table has at least ``label`` (0/1), ``prediction`` (0/1) and
``score`` (P(class 1), NULL at times) plus grouping columns such as model,
fold or study. Every metric is computed for all groups in one pass: counts
are conditional aggregates, and the exact AUC first collapses each group to
its distinct scores (one row per score with positive and negative counts),
so the only windows run over distinct scores, never over raw rows; the
AUC's running sums are taken per block of scores with offsets from earlier
blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column, empty) -> Column:
    """num / den, with ``empty`` (0.0 or NULL) for a zero denominator."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    return value if empty is None else F.coalesce(value, F.lit(float(empty)))


def confusion_counts(scores: DataFrame, group: list[str]) -> DataFrame:
    """tn, fp, fn, tp and n per group; every row counts, repeated or not."""
    label, pred = F.col("label"), F.col("prediction")
    return scores.groupBy(*group).agg(
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count(F.lit(1)).alias("n"),
    )


def score_counts(scores: DataFrame, group: list[str]) -> DataFrame:
    """Positives and negatives per group and distinct non-NULL score."""
    return (scores.filter(F.col("score").isNotNull())
            .groupBy(*group, "score")
            .agg(F.count_if(F.col("label") == 1).alias("pos"),
                 F.count_if(F.col("label") == 0).alias("neg")))


# Score blocks per unit of score: a monotonic coarse key for block-wise sums.
SCORE_BLOCKS_PER_UNIT = 1024


# Block of the ROC origin, before every score block.
ORIGIN_BLOCK = -(2 ** 62)


def score_block(score: Column) -> Column:
    return F.floor(score * F.lit(SCORE_BLOCKS_PER_UNIT))


def roc_auc(scores: DataFrame, group: list[str]) -> DataFrame:
    """Exact AUC per group: the share of (positive, negative) pairs ranked
    correctly, ties counting one half; NULL when a class is missing.

    Columns: group..., auc, n_pos, n_neg.
    """
    per_score = score_counts(scores, group).withColumn("__block", score_block(F.col("score")))
    # Negatives up to each score: the block's running sum plus the negatives
    # of earlier blocks, so no task orders all of a group's distinct scores.
    block_neg = per_score.groupBy(*group, "__block").agg(F.sum("neg").alias("__bneg"))
    earlier = Window.partitionBy(*group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_neg.select(*group, "__block",
                               F.coalesce(F.sum("__bneg").over(earlier), F.lit(0)).alias("__offset"))
    w = (Window.partitionBy(*group, "__block").orderBy("score")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = per_score.join(offsets, [*group, "__block"]).withColumn(
        "neg_upto", F.col("__offset") + F.sum("neg").over(w))
    # Negatives strictly below this score = running count minus this score's.
    pairs = F.col("pos") * (F.col("neg_upto") - F.col("neg") + F.col("neg") / 2.0)
    agg = running.groupBy(*group).agg(
        F.sum(pairs).alias("__pairs"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("__pairs") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*group, auc.alias("auc"), F.col("n_pos").cast("long"), F.col("n_neg").cast("long"))


def evaluate(scores: DataFrame, group: list[str]) -> DataFrame:
    """Counts, AUC and the derived rates per group.

    Zero-denominator conventions differ by report, so both forms are given:
    ``precision``/``recall``/``f1`` use 0, ``sensitivity``/``specificity``
    use NULL.
    """
    counts = confusion_counts(scores, group)
    auc = roc_auc(scores, group).select(*group, "auc")
    joined = counts.join(auc, group, "left")
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "n"))
    return joined.select(
        *group, "tn", "fp", "fn", "tp", "n",
        _ratio(tp + tn, n, 0).alias("accuracy"),
        _ratio(tp, tp + fp, 0).alias("precision"),
        _ratio(tp, tp + fn, 0).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn, 0).alias("f1"),
        _ratio(tp, tp + fn, None).alias("sensitivity"),
        _ratio(tn, tn + fp, None).alias("specificity"),
        F.col("auc").alias("roc_auc"),
    )


def binary_metrics(scores: DataFrame) -> DataFrame:
    """Per (model, held-out study): accuracy, precision, recall, F1, AUC, counts."""
    ev = evaluate(scores, ["model", "fold"])
    return ev.select(F.col("fold").alias("study_id"), "model", "accuracy", "precision", "recall",
                     "f1", "roc_auc", "tn", "fp", "fn", "tp")


def sensitivity_specificity(scores: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per model (or group): accuracy, AUC, sensitivity, specificity, size."""
    group = group or ["model"]
    ev = evaluate(scores, group)
    return ev.select(*group, "accuracy", "roc_auc", "sensitivity", "specificity",
                     F.col("n").alias("n_samples"))


def classification_report(scores: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and
    weighted means; zero denominators give 0."""
    group = group or ["model"]
    c = confusion_counts(scores, group)
    tn, fp, fn, tp, n = (F.col(x) for x in ("tn", "fp", "fn", "tp", "n"))
    # Class 1 is the positive class; class 0 swaps the roles.
    p1, r1 = _ratio(tp, tp + fp, 0), _ratio(tp, tp + fn, 0)
    p0, r0 = _ratio(tn, tn + fn, 0), _ratio(tn, tn + fp, 0)
    f1_1 = _ratio(2 * tp, 2 * tp + fp + fn, 0)
    f1_0 = _ratio(2 * tn, 2 * tn + fn + fp, 0)
    s1, s0 = (tp + fn), (tn + fp)
    base = c.select(*group, p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1_1"),
                    p0.alias("p0"), r0.alias("r0"), f1_0.alias("f1_0"),
                    s1.alias("s1"), s0.alias("s0"), n.alias("n"),
                    _ratio(tp + tn, n, 0).alias("acc"))

    def weighted(a, b):
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"), 0)

    rows = F.array(
        F.struct(F.lit("0").alias("row"), F.col("p0").alias("precision"), F.col("r0").alias("recall"),
                 F.col("f1_0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("row"), F.col("p1").alias("precision"), F.col("r1").alias("recall"),
                 F.col("f1_1").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("row"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"),
                 ((F.col("f1_0") + F.col("f1_1")) / 2).alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("row"), weighted("p0", "p1").alias("precision"),
                 weighted("r0", "r1").alias("recall"), weighted("f1_0", "f1_1").alias("f1"),
                 F.col("n").alias("support")),
    )
    out = base.select(*group, F.explode(rows).alias("r"))
    return out.select(*group, "r.row", "r.precision", "r.recall", "r.f1",
                      F.col("r.support").cast("long").alias("support"))


def roc_points(scores: DataFrame, group: list[str] | None = None) -> DataFrame:
    """ROC points per group having both classes.

    (0, 0) first (threshold NULL), then one point per distinct score in
    descending order (predict 1 at score >= threshold). An interior point is
    dropped when it shares its fpr, or its tpr, with both neighbours.

    Every ordered step works per block of scores: cumulative counts add the
    totals of earlier blocks, neighbours across a block edge come from the
    adjacent blocks' first and last points, and point numbers use block
    offsets, so no task orders all of a group's distinct scores.
    """
    from cohortlens.operators.ordering import block_row_numbers

    group = group or ["model", "fold"]
    per_score = score_counts(scores, group)
    totals = per_score.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).filter(
        (F.col("P") > 0) & (F.col("N") > 0))
    # Blocks ascend as scores descend; the origin gets a block before all others.
    ps = per_score.join(totals, group).withColumn("__b", score_block(-F.col("score")))
    sums = ps.groupBy(*group, "__b").agg(F.sum("pos").alias("__bp"), F.sum("neg").alias("__bn"))
    earlier = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*group, "__b", F.coalesce(F.sum("__bp").over(earlier), F.lit(0)).alias("__op"),
                          F.coalesce(F.sum("__bn").over(earlier), F.lit(0)).alias("__on"))
    w = (Window.partitionBy(*group, "__b").orderBy(F.desc("score"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pts = (ps.join(offsets, [*group, "__b"])
           .select(*group, "__b", F.col("score").alias("__key"), F.col("score").alias("threshold"),
                   ((F.col("__on") + F.sum("neg").over(w)) / F.col("N")).alias("fpr"),
                   ((F.col("__op") + F.sum("pos").over(w)) / F.col("P")).alias("tpr")))
    origin = totals.select(*group, F.lit(ORIGIN_BLOCK).cast("long").alias("__b"),
                           F.lit(float("inf")).alias("__key"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    seq = origin.unionByName(pts.withColumn("__b", F.col("__b").cast("long")))
    # Neighbours inside a block, then across block edges.
    inner = Window.partitionBy(*group, "__b").orderBy(F.desc("__key"))
    seq = (seq.withColumn("pf", F.lag("fpr").over(inner)).withColumn("nf", F.lead("fpr").over(inner))
           .withColumn("pt", F.lag("tpr").over(inner)).withColumn("nt", F.lead("tpr").over(inner)))
    edges = seq.groupBy(*group, "__b").agg(
        F.max_by(F.struct("fpr", "tpr"), "__key").alias("__first"),
        F.min_by(F.struct("fpr", "tpr"), "__key").alias("__last"))
    by_block = Window.partitionBy(*group).orderBy("__b")
    edges = edges.select(*group, "__b", F.lag("__last").over(by_block).alias("__prev"),
                         F.lead("__first").over(by_block).alias("__next"))
    seq = (seq.join(edges, [*group, "__b"])
           .withColumn("pf", F.coalesce("pf", F.col("__prev.fpr")))
           .withColumn("pt", F.coalesce("pt", F.col("__prev.tpr")))
           .withColumn("nf", F.coalesce("nf", F.col("__next.fpr")))
           .withColumn("nt", F.coalesce("nt", F.col("__next.tpr"))))
    interior = F.col("pf").isNotNull() & F.col("nf").isNotNull()
    flat = ((F.col("fpr") == F.col("pf")) & (F.col("fpr") == F.col("nf"))) | (
        (F.col("tpr") == F.col("pt")) & (F.col("tpr") == F.col("nt")))
    kept = seq.filter(~(interior & flat)).select(*group, "__b", "__key", "threshold", "fpr", "tpr")
    numbered = block_row_numbers(kept, group, [F.desc("__key")], F.col("__b"), "__rn")
    return numbered.select(*group, (F.col("__rn") - 1).cast("int").alias("point_no"),
                           "threshold", "fpr", "tpr")


def fold_summary_population(fold_metrics: DataFrame) -> DataFrame:
    """Per model: mean and population sd of fold accuracy and AUC.

    AUC statistics use the folds with an AUC; NULL when there are none.
    """
    return fold_metrics.groupBy("model").agg(
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_pop("accuracy").alias("std_accuracy"),
        F.avg("roc_auc").alias("mean_roc_auc"),
        F.stddev_pop("roc_auc").alias("std_roc_auc"),
        F.count(F.lit(1)).alias("n_folds"),
    )


def fold_summary_sample(fold_metrics: DataFrame) -> DataFrame:
    """Per model: mean and sample sd (0 for one fold); a NULL fold AUC makes
    both AUC statistics NULL."""
    agg = fold_metrics.groupBy("model").agg(
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_samp("accuracy").alias("sd_acc"),
        F.avg("roc_auc").alias("m_auc"),
        F.stddev_samp("roc_auc").alias("sd_auc"),
        F.count(F.lit(1)).alias("n"),
        F.count("roc_auc").alias("n_auc"),
    )
    complete = F.col("n_auc") == F.col("n")
    single = F.col("n") == 1
    return agg.select(
        "model", "mean_accuracy",
        F.when(single, F.lit(0.0)).otherwise(F.col("sd_acc")).alias("std_accuracy"),
        F.when(complete, F.col("m_auc")).alias("mean_roc_auc"),
        F.when(complete, F.when(single, F.lit(0.0)).otherwise(F.col("sd_auc"))).alias("std_roc_auc"),
    )


GROUP_COLUMNS = ["model", "group_type", "group_name"]


def cohort_metrics(scores: DataFrame) -> DataFrame:
    """Sensitivity, specificity, accuracy and AUC per model and study."""
    tagged = scores.withColumn("group_type", F.lit("cohort")).withColumn("group_name", F.col("study_id"))
    return sensitivity_specificity(tagged, GROUP_COLUMNS)


def subgroup_metrics(scores: DataFrame) -> DataFrame:
    """The same measures per age band and sex; groups overlap.

    Each row lists its memberships in an array and is exploded once, so all
    subgroups come out of one aggregation.
    """
    age = F.col("age_years")
    band = (F.when(age < 70, F.lit("age_lt_70")).when(age >= 70, F.lit("age_gte_70")))
    memberships = F.array(
        F.when(band.isNotNull(), F.struct(F.lit("age").alias("t"), band.alias("g"))),
        F.when(F.col("sex").isNotNull(),
               F.struct(F.lit("sex").alias("t"), F.concat(F.lit("sex_"), F.col("sex")).alias("g"))),
    )
    exploded = scores.select("*", F.explode(F.filter(memberships, lambda m: m.isNotNull())).alias("__m"))
    tagged = exploded.withColumn("group_type", F.col("__m.t")).withColumn("group_name", F.col("__m.g"))
    return sensitivity_specificity(tagged, GROUP_COLUMNS)


def subgroup_audit(scores: DataFrame) -> DataFrame:
    """Cohort and subgroup metrics together."""
    return cohort_metrics(scores).unionByName(subgroup_metrics(scores))


def best_model_cv(summary: DataFrame) -> DataFrame:
    """The model with the highest mean AUC (NULL last); the highest mean
    accuracy only when every mean AUC is NULL; then the first name."""
    # One number reaches the driver: whether any model has a mean AUC.
    any_auc = summary.filter(F.col("mean_roc_auc").isNotNull()).limit(1).count() > 0
    acc_key = F.lit(None).cast("double") if any_auc else F.col("mean_accuracy")
    return (summary.orderBy(F.desc_nulls_last("mean_roc_auc"), F.desc_nulls_last(acc_key), F.asc("model"))
            .limit(1).select("model", "mean_roc_auc", "mean_accuracy"))


def best_model_holdout(metrics: DataFrame, declared: list[str] | None = None) -> DataFrame:
    """The model with the highest coalesce(AUC, accuracy); ties go to the
    first model in the declared order (default: names in code-point order)."""
    crit = metrics.select("model", F.coalesce("roc_auc", "accuracy").alias("criterion"))
    if declared:
        order = F.array_position(F.array(*[F.lit(m) for m in declared]), F.col("model"))
        order = F.when(order > 0, order).otherwise(F.lit(len(declared) + 1))
    else:
        order = F.lit(0)
    return (crit.withColumn("__ord", order)
            .orderBy(F.desc_nulls_last("criterion"), "__ord", "model").limit(1)
            .select("model", "criterion"))


def minmax_scores(scores: DataFrame) -> DataFrame:
    """Per model, (s - min) / (max - min + 1e-8) over its non-NULL scores."""
    present = scores.filter(F.col("score").isNotNull())
    bounds = present.groupBy("model").agg(F.min("score").alias("__lo"), F.max("score").alias("__hi"))
    joined = present.join(bounds, "model")
    return joined.select(
        "score_id", "model",
        ((F.col("score") - F.col("__lo")) / (F.col("__hi") - F.col("__lo") + F.lit(1e-8))).alias("scaled"))
