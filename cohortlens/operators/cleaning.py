"""Cleaning of long measurement tables: missingness, imputation, log, z-score,
pathway scores.

Every operator works on long tables (one row per sample and feature) and takes
``scope``: the columns that delimit a statistics group. Per-study profiles use
``["study_id"]``; pooled profiles use a constant scope column, so a scope is
never empty. Statistics are
aggregates over (scope, feature) joined back to the rows, so the large table
is never sorted as a whole and the per-feature statistics stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize
from cohortlens.sizing import broadcast_if_small


def missingness_profile(measurements: DataFrame, samples: DataFrame, scope: list[str],
                        keys: list[str]) -> DataFrame:
    """Fraction of a scope's labelled samples lacking a value per feature.

    n counts the scope's samples (from ``samples``, so a sample whose file
    lacks the feature counts as missing); n_obs counts samples with a
    non-NULL value. Columns: scope..., feature, n, n_obs, missing_fraction.
    """
    n = samples.select(*keys).distinct().groupBy(*scope).agg(F.count(F.lit(1)).alias("n"))
    # Measurements hold one row per sample and feature, so counting values
    # counts samples.
    obs = measurements.groupBy(*scope, "feature").agg(F.count("value").alias("n_obs"))
    out = obs.join(n, scope)
    return out.select(*scope, "feature", "n", "n_obs",
                      ((F.col("n") - F.col("n_obs")) / F.col("n")).alias("missing_fraction"))


def filter_missing_features(profile: DataFrame, threshold: float, scope: list[str]) -> DataFrame:
    """(scope, feature) pairs whose missing fraction is at most ``threshold``."""
    return profile.filter(F.col("missing_fraction") <= F.lit(threshold)).select(
        *scope, "feature", "missing_fraction")


def dense_grid(samples: DataFrame, kept: DataFrame, scope: list[str], keys: list[str]) -> DataFrame:
    """Every sample of a scope paired with every kept feature of that scope, and the columns of ``kept``.

    The kept features are broadcast one row each after a size check, so that
    samples are not shuffled. A larger table is joined by scope.
    """
    return samples.select(*keys).distinct().join(broadcast_if_small(kept), scope)


# Rank error of the quantile sketches that bracket a median, as one part in so many.
SKETCH_ACCURACY = 10_000


def exact_medians(values: DataFrame, group: list[str], accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of
    the two middle values for an even count. Columns: group..., __median.

    A quantile sketch of each group gives two values with the median between
    them and all but a few in ``accuracy`` of the others outside. Then the
    values below are counted, and those between by distinct value, until the
    counts reach the middle. No task holds more of a group than that narrow range.
    """
    v = values.select(*group, F.col("value").cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    margin = 3.0 / accuracy
    ends = F.percentile_approx("__v", [0.5 - margin, 0.5 + margin], accuracy)
    ranges = v.groupBy(*group).agg(ends.alias("__ends"), F.count("__v").alias("__n")).select(
        *group, "__n", F.col("__ends")[0].alias("__from"), F.col("__ends")[1].alias("__to"))
    # Values below the range count together, as null.
    near = v.join(ranges, group).filter(F.col("__v") <= F.col("__to")).select(
        *group, "__n", F.when(F.col("__v") >= F.col("__from"), F.col("__v")).alias("__v"))
    tally = near.groupBy(*group, "__n", "__v").agg(F.count(F.lit(1)).alias("__c"))
    sorted_ = tally.groupBy(*group, "__n").agg(F.array_sort(F.collect_list(F.when(
        F.col("__v").isNotNull(), F.struct("__v", "__c")))).alias("__held"),
        F.coalesce(F.sum(F.when(F.col("__v").isNull(), F.col("__c"))), F.lit(0)).alias("__below"))

    def at(rank):
        """The value at a 1-based rank: the first one up to which enough are counted."""
        start = F.struct(F.col("__below").alias("seen"), F.lit(None).cast("double").alias("value"))
        return F.aggregate("__held", start, lambda a, h: F.struct(
            (a.seen + h["__c"]).alias("seen"),
            F.when(a.value.isNull() & (a.seen + h["__c"] >= rank), h["__v"]).otherwise(a.value).alias("value")), lambda a: a.value)
    middle = (at(F.floor((F.col("__n") + 1) / 2)) + at(F.floor(F.col("__n") / 2) + 1)) / 2
    return sorted_.select(*group, middle.alias("__median"))


def impute_median(measurements: DataFrame, samples: DataFrame, kept: DataFrame,
                  scope: list[str], keys: list[str]) -> DataFrame:
    """Full grid of samples and kept features; missing values get the median.

    The median is exact: the middle observed raw value of the (scope,
    feature), the mean of the two middle ones for an even count. Columns:
    keys..., feature, value, imputed.
    """
    return fill_gaps(measurements, samples, feature_medians(measurements, kept, scope), scope, keys)


def feature_medians(measurements: DataFrame, kept: DataFrame, scope: list[str]) -> DataFrame:
    """Each kept feature with the median of its observed values. Columns: scope..., feature, median."""
    kept = kept.select(*scope, "feature")
    observed = measurements.join(broadcast_if_small(kept), scope + ["feature"], "left_semi")
    medians = exact_medians(observed, scope + ["feature"]).withColumnRenamed("__median", "median")
    return materialize(kept.join(medians, scope + ["feature"], "left"))


def fill_gaps(measurements: DataFrame, samples: DataFrame, medians: DataFrame, scope: list[str],
              keys: list[str]) -> DataFrame:
    """The value of every sample for every feature of ``medians``, or else its median."""
    values = measurements.filter(F.col("value").isNotNull()).select(*keys, "feature", "value")
    filled = dense_grid(samples, medians, scope, keys).join(values, keys + ["feature"], "left")
    return filled.select(*keys, "feature", F.coalesce("value", "median").alias("value"), F.col("value").isNull().alias("imputed"))


def log_transform(imputed: DataFrame, clip: bool, scope: list[str], keys: list[str]):
    """ln(1 + x). With ``clip`` negative values are first raised to 0.

    Without clipping a (scope, feature) holding any value <= -1 is outside
    the log's domain: it is dropped and returned as a reject. Returns
    ``(logged, rejects)``; rejects has scope..., feature.
    """
    if clip:
        logged = imputed.select(*keys, "feature", F.log1p(F.greatest(F.col("value"), F.lit(0.0))).alias("value"))
        rejects = imputed.sparkSession.createDataFrame([], imputed.select(*scope, "feature").schema)
        return logged, rejects
    bad = (imputed.filter(F.col("value") <= -1.0).select(*scope, "feature").distinct())
    kept = imputed.join(bad, scope + ["feature"], "left_anti")
    logged = kept.select(*keys, "feature", F.log1p(F.col("value")).alias("value"))
    return logged, bad


def zscore(logged: DataFrame, scope: list[str], keys: list[str]) -> DataFrame:
    """(x - mean) / population sd per (scope, feature); a constant feature gives 0."""
    stats = logged.groupBy(*scope, "feature").agg(
        F.avg("value").alias("__mean"), F.stddev_pop("value").alias("__sd"))
    joined = logged.join(stats, scope + ["feature"])
    z = F.when(F.col("__sd") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("__mean")) / F.col("__sd"))
    return joined.select(*keys, "feature", z.alias("value"))


def log_statistics(imputed: DataFrame, clip: bool, scope: list[str]) -> DataFrame:
    """Mean and population sd of ln(1 + x) per (scope, feature), from one grouped pass.

    Without ``clip``, features with a value <= -1 are outside the log's domain
    and left out. Columns: scope..., feature, mean, sd.
    """
    x = F.greatest(F.col("value"), F.lit(0.0)) if clip else F.col("value")
    stats = imputed.groupBy(*scope, "feature").agg(
        F.min(x).alias("__lo"), F.avg(F.log1p(x)).alias("mean"), F.stddev_pop(F.log1p(x)).alias("sd"))
    return stats.filter(F.col("__lo") > -1.0).drop("__lo")


def standardised(value, clip: bool = False):
    """The z-score of ln(1 + value) by the columns mean and sd; a constant feature gives 0."""
    x = F.greatest(value, F.lit(0.0)) if clip else value
    return F.when(F.col("sd") == 0, F.lit(0.0)).otherwise((F.log1p(x) - F.col("mean")) / F.col("sd"))


def log_zscore(imputed: DataFrame, clip: bool, scope: list[str], keys: list[str]) -> DataFrame:
    """``zscore(log_transform(imputed))`` with one aggregation and one join."""
    joined = imputed.join(log_statistics(imputed, clip, scope), scope + ["feature"])
    return joined.select(*keys, "feature", standardised(F.col("value"), clip).alias("value"))


def drop_empty_samples(measurements: DataFrame, kept: DataFrame, scope: list[str],
                       keys: list[str]) -> DataFrame:
    """Samples with at least one observed value among the kept features.

    Columns: keys..., n_observed.
    """
    observed = measurements.filter(F.col("value").isNotNull()).join(
        kept.select(*scope, "feature"), scope + ["feature"], "left_semi")
    return observed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_observed"))


def pathway_scores(z: DataFrame, members: DataFrame, min_members: int, scope: list[str],
                   keys: list[str]) -> DataFrame:
    """Per-sample mean standardised value of the pathway members present.

    A scope with fewer than ``min_members`` members of a pathway has no score
    for it. Columns: keys..., pathway, score, n_members.
    """
    zm = z.join(members, "feature")
    counts = (zm.select(*scope, "pathway", "feature").distinct()
              .groupBy(*scope, "pathway").agg(F.count(F.lit(1)).cast("int").alias("n_members"))
              .filter(F.col("n_members") >= min_members))
    scores = zm.groupBy(*keys, "pathway").agg(F.avg("value").alias("score"))
    return scores.join(counts, scope + ["pathway"]).select(*keys, "pathway", "score", "n_members")


def study_indicators(samples: DataFrame, studies: list[str]) -> DataFrame:
    """One-hot study membership per sample over the given studies.

    ``studies`` is the (small) list of studies present; each sample row
    explodes it, so no join is needed. Columns: study_id, sample_id,
    indicator, value.
    """
    levels = F.array(*[F.lit(s) for s in studies]) if studies else F.array().cast("array<string>")
    base = samples.select("study_id", "sample_id").distinct()
    out = base.select("study_id", "sample_id", F.explode(levels).alias("__level"))
    return out.select(
        "study_id", "sample_id",
        F.concat(F.lit("study_"), F.col("__level")).alias("indicator"),
        F.when(F.col("__level") == F.col("study_id"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"))
