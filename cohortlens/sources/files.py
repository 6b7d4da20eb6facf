"""Choice and order of each study's measurement files per preparation profile.

The four profiles mirror four study workflows that pick files differently:

* expanded  -- the first ``.txt`` by path, else the first ``.csv``; one file.
* intersect -- ``S_datatable.txt``, then ``S_file_*.txt`` by path, then other
               ``.txt`` files by path; metadata files (``S_mwtab*``) excluded.
* paired    -- ``S_datatable.txt`` alone when it has more than one non-blank
               line, else the ``S_file_*.txt`` files by path.
* merged    -- every ``*_datatable.txt`` by path.

Names match case-sensitively; ``S`` is the study id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import is_blank
from cohortlens.sources.registry import study_files

PROFILES = ("expanded", "intersect", "paired", "merged")


def _is_file_series(name: Column, study: Column) -> Column:
    return F.startswith(name, F.concat(study, F.lit("_file_"))) & name.endswith(".txt")


def _ranked(cands: DataFrame, profile: str, priority: Column) -> DataFrame:
    """Keep candidates with a priority and number them by (priority, path)."""
    w = Window.partitionBy("study_id").orderBy("priority", "path")
    return (cands.withColumn("priority", priority).filter(F.col("priority").isNotNull())
            .withColumn("file_rank", F.row_number().over(w).cast("int"))
            .select(F.lit(profile).alias("profile"), "study_id", "path", "file_id", "file_rank",
                    "priority"))


def select_source_files(cohorts: DataFrame, raw_files: DataFrame, export_lines: DataFrame,
                        profiles: tuple[str, ...] = PROFILES) -> DataFrame:
    """One row per (profile, study, chosen file) with its 1-based rank.

    Columns: profile, study_id, path, file_id, file_rank.
    """
    files = study_files(cohorts, raw_files).select("study_id", "file_id", "path", "name")
    name, study = F.col("name"), F.col("study_id")
    datatable = name == F.concat(study, F.lit("_datatable.txt"))
    series = _is_file_series(name, study)
    out = []
    if "expanded" in profiles:
        prio = F.when(name.endswith(".txt"), F.lit(0)).when(name.endswith(".csv"), F.lit(1))
        ranked = _ranked(files, "expanded", prio)
        # Only the first file counts; a .csv is used only when no .txt exists.
        out.append(ranked.filter(F.col("file_rank") == 1))
    if "intersect" in profiles:
        metadata = F.startswith(name, F.concat(study, F.lit("_mwtab")))
        prio = (F.when(metadata, F.lit(None))
                .when(datatable, F.lit(0))
                .when(series, F.lit(1))
                .when(name.endswith(".txt"), F.lit(2)))
        out.append(_ranked(files, "intersect", prio))
    if "paired" in profiles:
        # Non-blank line counts of the studies' datatables only.
        dt_ids = files.filter(datatable).select("file_id")
        nonblank = (export_lines.join(dt_ids, "file_id", "left_semi")
                    .filter(~is_blank(F.col("line")))
                    .groupBy("file_id").agg(F.count(F.lit(1)).alias("n_nonblank")))
        cand = files.join(nonblank, "file_id", "left")
        usable_dt = (cand.filter(datatable & (F.coalesce(F.col("n_nonblank"), F.lit(0)) > 1))
                     .select("study_id").distinct().withColumn("use_dt", F.lit(True)))
        cand = cand.join(usable_dt, "study_id", "left")
        use_dt = F.coalesce(F.col("use_dt"), F.lit(False))
        prio = (F.when(use_dt & datatable, F.lit(0))
                .when(~use_dt & series, F.lit(1)))
        out.append(_ranked(cand, "paired", prio))
    if "merged" in profiles:
        prio = F.when(name.endswith("_datatable.txt"), F.lit(0))
        out.append(_ranked(files, "merged", prio))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.select("profile", "study_id", "path", "file_id", "file_rank")
