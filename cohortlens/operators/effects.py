"""Differences between cases and controls, combined over studies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combined_effects(measurements: DataFrame) -> DataFrame:
    """Inverse-variance mean of each feature's case-control difference.

    ``measurements`` has study_id, feature, label (1 case, 0 control) and a standardised
    value. A study counts for a feature with at least two cases and two controls, and
    values that vary within a class. Columns: feature, effect, std_error, z,
    heterogeneity (NULL for a single study), n_studies, n_samples.
    """
    def of(label, statistic):
        return statistic(F.when(F.col("label") == label, F.col("value")))
    studies = measurements.groupBy("study_id", "feature").agg(
        *[of(label, statistic).alias(f"{name}{label}") for label in (0, 1)
          for name, statistic in (("n", F.count), ("mean", F.avg), ("var", F.var_samp), ("lo", F.min), ("hi", F.max))])
    # Equal values can have a variance that is not quite 0, so their range decides.
    varied = studies.filter("n0 >= 2 and n1 >= 2 and (lo0 < hi0 or lo1 < hi1)").select(
        "study_id", "feature", (F.col("mean1") - F.col("mean0")).alias("d"), (F.col("n0") + F.col("n1")).alias("n"),
        (1 / (F.col("var1") / F.col("n1") + F.col("var0") / F.col("n0"))).alias("w"))
    # The spread around the combined effect follows from a weighted mean of squares taken around it.
    combined = varied.groupBy("feature").agg(
        F.sum("w").alias("w"), (F.sum(F.col("d") * F.col("w")) / F.sum("w")).alias("effect"),
        F.collect_list(F.struct("d", "w")).alias("studies"), F.count(F.lit(1)).alias("n_studies"), F.sum("n").alias("n_samples"))
    spread = F.aggregate("studies", F.lit(0.0), lambda a, s: a + s.w * (s.d - F.col("effect")) * (s.d - F.col("effect")))
    return combined.select("feature", "effect", (1 / F.sqrt("w")).alias("std_error"), (F.col("effect") * F.sqrt("w")).alias("z"),
                           F.when(F.col("n_studies") > 1, spread).alias("heterogeneity"), "n_studies", "n_samples")
