"""The expanded (default) preparation profile.

Every human metabolomics cohort of the registry is read from its first text
(else CSV) export, labelled by diagnosis substrings, harmonised with the alias
vocabulary, cleaned per study (missingness <= 0.5, median imputation, log,
z-score), given pathway scores (at least two members) and study indicators,
and combined over the union of features with zero fill.

Each stage is a lazily built, cached DataFrame, so a job asking for an
intermediate table runs only the plan up to it, and stages shared by later
steps are computed once.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.labels import label_substring
from cohortlens.functions.numbers import parse_decimal
from cohortlens.functions.text import file_name, strip_ws
from cohortlens.operators import cleaning, combine
from cohortlens.operators.features import detect_numeric_features, harmonize, pathway_members
from cohortlens.session import materialize
from cohortlens.sizing import broadcast_if_small
from cohortlens.sources import exports
from cohortlens.sources.files import select_source_files
from cohortlens.sources.registry import select_cohorts
from cohortlens.sources.tables import Tables
from cohortlens.sources.sinks import write_prepared, write_table

PROFILE = "expanded"
MISSING_THRESHOLD = 0.5
MIN_PATHWAY_MEMBERS = 2
SCOPE = ["study_id"]
KEYS = ["study_id", "sample_id"]


class ExpandedPrep:
    """Stages of the expanded profile over one set of input tables."""

    profile = PROFILE

    def __init__(self, tables: Tables, threshold: float = MISSING_THRESHOLD,
                 min_members: int = MIN_PATHWAY_MEMBERS):
        self.t = tables
        self.threshold = threshold
        self.min_members = min_members

    # -- reading -----------------------------------------------------------
    @cached_property
    def chosen_files(self) -> DataFrame:
        """The first export file of each selected cohort."""
        studies = select_cohorts(self.t.cohorts).select("study_id")
        files = select_source_files(self.t.cohorts, self.t.raw_files, self.t.export_lines,
                                    profiles=(PROFILE,))
        return files.join(broadcast_if_small(studies), "study_id", "left_semi").cache()

    @cached_property
    def lines(self) -> DataFrame:
        """Prepared lines of the chosen files only (filtered before parsing)."""
        ids = broadcast_if_small(self.chosen_files.select("file_id", "study_id"))
        el = self.t.export_lines.drop("study_id").join(ids, "file_id")
        # Written once: every later stage reads these lines, and the full line
        # table (the largest input) is then scanned a single time. The chosen
        # files may lie close together there, so their lines are dealt out anew.
        return materialize(exports.prepared_lines(el.repartition("file_id", "line_no")))

    @cached_property
    def formats(self) -> DataFrame:
        return exports.file_formats(self.lines)

    @cached_property
    def roles(self) -> DataFrame:
        return exports.column_roles(self.formats).filter(F.col("profile") == PROFILE)

    @cached_property
    def sample_lines(self) -> DataFrame:
        """Data lines with both roles; label is NULL where the diagnosis is neither a case nor a control."""
        roles = self.roles.filter(F.col("id_pos").isNotNull() & F.col("diagnosis_pos").isNotNull())
        rows = exports.sample_major_lines(self.lines, roles, PROFILE)
        return rows.withColumn("label", label_substring(F.col("diagnosis")))

    @property
    def labelled_lines(self) -> DataFrame:
        return self.sample_lines.filter(F.col("label").isNotNull())

    @cached_property
    def cells(self) -> DataFrame:
        """Long string cells of labelled lines: study_id, file_id, row_no,
        sample_id, label, feature (header name), raw."""
        return exports.explode_cells(
            self.labelled_lines, ["study_id", "file_id", "row_no", "sample_id", "label"])

    @cached_property
    def numeric(self) -> DataFrame:
        return detect_numeric_features(self.cells, PROFILE).cache()

    # -- long table ----------------------------------------------------------
    @cached_property
    def number_columns(self) -> DataFrame:
        """The numeric columns of each file with their harmonised names: file_id, feature, canonical; stored."""
        numeric = self.numeric.filter("numeric").select("file_id", "feature")
        return materialize(harmonize(numeric, "feature", self.t.feature_aliases, "canonical"))

    @cached_property
    def long_measurements(self) -> DataFrame:
        """One value per (study, sample, harmonised feature), with the label.

        Cells of numeric columns are parsed and averaged per key over their
        non-NULL values (repeated lines and names harmonising alike merge);
        the label comes from the sample's first line. A study has one file, so
        that line has a cell for each of the sample's features.
        """
        return materialize(self._values(self.cells, F.min_by("label", "row_no").alias("label")))

    def _values(self, cells: DataFrame, *more) -> DataFrame:
        """Mean value per study, sample and harmonised feature of the numeric columns, and ``more`` aggregates."""
        cells = cells.join(broadcast_if_small(self.number_columns), ["file_id", "feature"])
        return cells.groupBy(*KEYS, F.col("canonical").alias("feature")).agg(
            F.avg(parse_decimal(F.col("raw"))).alias("value"), *more)

    @cached_property
    def samples(self) -> DataFrame:
        return self.long_measurements.select(*KEYS, "label").distinct().cache()

    @cached_property
    def covariates(self) -> DataFrame:
        """Age and sex of each sample, as written on the line that gives its label.

        The leftmost column named age or age_years, and sex, counts, whatever
        its case. Values that aren't understood are NULL; none are filled in.
        """
        first = self.labelled_lines.groupBy(*KEYS).agg(F.min_by(F.struct("header", "fields"), "row_no").alias("line"))

        def cell(*names: str):
            named = F.transform("line.header", lambda name: F.lower(strip_ws(name)).isin(*names))
            return strip_ws(F.get("line.fields", F.array_position(named, True).cast("int") - 1))
        sex = F.lower(cell("sex"))
        return first.join(self.samples.select(*KEYS), KEYS, "left_semi").select(
            *KEYS, parse_decimal(cell("age", "age_years")).alias("age_years"),
            F.when(sex.isin("f", "female"), "F").when(sex.isin("m", "male"), "M").alias("sex"))

    # -- cleaning -------------------------------------------------------------
    @cached_property
    def missingness(self) -> DataFrame:
        return cleaning.missingness_profile(self.long_measurements, self.samples, SCOPE, KEYS)

    @cached_property
    def kept_features(self) -> DataFrame:
        return cleaning.filter_missing_features(self.missingness, self.threshold, SCOPE).cache()

    @cached_property
    def medians(self) -> DataFrame:
        return cleaning.feature_medians(self.long_measurements, self.kept_features, SCOPE)

    @cached_property
    def imputed(self) -> DataFrame:
        return cleaning.fill_gaps(self.long_measurements, self.samples, self.medians, SCOPE, KEYS)

    @cached_property
    def fitted(self) -> DataFrame:
        """What the labelled samples of a study say about its features: median, mean and sd.

        Enough to prepare further samples of the study alike. Columns:
        study_id, feature, median, mean and sd (of the logged values).
        """
        stats = cleaning.log_statistics(self.imputed, False, SCOPE)
        return materialize(self.medians.join(stats, [*SCOPE, "feature"]))

    @cached_property
    def _logged(self):
        logged, rejects = cleaning.log_transform(self.imputed, False, SCOPE, KEYS)
        return logged, rejects.cache()

    @property
    def logged(self) -> DataFrame:
        return self._logged[0]

    @property
    def log_rejects(self) -> DataFrame:
        return self._logged[1]

    @cached_property
    def z(self) -> DataFrame:
        return materialize(self.standardise(self.long_measurements, self.samples))

    def standardise(self, measurements: DataFrame, samples: DataFrame) -> DataFrame:
        """Z-scores of samples by the fitted preparation of their study.

        Missing values, and those outside the log's domain, become the study's median.
        """
        values = measurements.filter("value > -1").select(*KEYS, "feature", "value")
        grid = cleaning.dense_grid(samples, self.fitted, SCOPE, KEYS).join(values, [*KEYS, "feature"], "left")
        return grid.select(*KEYS, "feature", cleaning.standardised(F.coalesce("value", "median")).alias("value"))

    @cached_property
    def pathway_scores(self) -> DataFrame:
        members = pathway_members(self.t.feature_aliases)
        return cleaning.pathway_scores(self.z, members, self.min_members, SCOPE, KEYS)

    @cached_property
    def studies(self) -> list[str]:
        return sorted(r["study_id"] for r in self.z.select("study_id").distinct().collect())

    @cached_property
    def indicators(self) -> DataFrame:
        return cleaning.study_indicators(self.z, self.studies)

    # -- combining -------------------------------------------------------------
    @cached_property
    def columns(self) -> DataFrame:
        own = self.indicators.filter(F.col("value") == 1.0)
        return combine.matrix_columns(self.z, self.pathway_scores, own)

    @cached_property
    def feature_index(self) -> DataFrame:
        """The stored order of the matrix columns."""
        return combine.feature_index(self.columns)

    @cached_property
    def matrix(self) -> DataFrame:
        return combine.pivot_matrix(self.columns, self.samples, self.feature_index).cache()

    @cached_property
    def union_zero_fill(self) -> DataFrame:
        return combine.union_zero_fill(self.matrix, self.feature_index)

    # -- samples without a diagnosis to learn from ------------------------------
    @cached_property
    def undiagnosed(self) -> DataFrame:
        """Samples of the prepared studies none of whose lines has a label, in the matrix's feature order.

        They are prepared with their study's fitted statistics, which they don't
        change. Columns: study_id, sample_id, diagnosis (of the first line, trimmed), values.
        """
        lines = self.sample_lines.join(broadcast_if_small(self.fitted.select("study_id").distinct()), "study_id", "left_semi")
        first = F.min_by(strip_ws(F.col("diagnosis")), "row_no").alias("diagnosis")
        samples = materialize(lines.groupBy(*KEYS).agg(first, F.count("label").alias("n")).filter("n = 0").drop("n"))
        cells = exports.explode_cells(lines.filter(F.col("label").isNull()), ["study_id", "file_id", "row_no", "sample_id"])
        z = materialize(self.standardise(self._values(cells), samples))
        scores = cleaning.pathway_scores(z, pathway_members(self.t.feature_aliases), self.min_members, SCOPE, KEYS)
        own = cleaning.study_indicators(samples, self.studies).filter(F.col("value") == 1.0)
        unlabelled = samples.withColumn("label", F.lit(None).cast("int"))
        matrix = combine.pivot_matrix(combine.matrix_columns(z, scores, own), unlabelled, self.feature_index)
        return matrix.join(samples, KEYS).select(*KEYS, "diagnosis", "values")

    # -- rejects ---------------------------------------------------------------
    @cached_property
    def left_out(self) -> DataFrame:
        """Why each selected cohort without a row in the matrix, and each dropped feature, is left out.

        (profile, study_id, file_id, stage, reason, detail). A cohort has the first reason that
        holds, in the order of the stages select, read, label and clean; file_id is given where
        the chosen file could not be read. A dropped feature is named in detail.
        """
        sizes = self.lines.groupBy("file_id").agg(
            F.count_if(~F.col("blank")).alias("n_filled"), F.count_if(~F.col("blank") & ~F.col("comment")).alias("n_table"))
        files = (self.chosen_files.select("study_id", "file_id", file_name(F.col("path")).alias("name"))
                 .join(sizes, "file_id", "left").join(self.formats.select("file_id", "layout"), "file_id", "left")
                 .join(self.roles.select("file_id", "id_pos", "diagnosis_pos"), "file_id", "left"))
        labelled = self.labelled_lines.select("study_id", F.lit(True).alias("labelled")).distinct()
        missing = (select_cohorts(self.t.cohorts).select("study_id").distinct()
                   .join(self.z.select("study_id").distinct(), "study_id", "left_anti")
                   .join(files, "study_id", "left").join(labelled, "study_id", "left"))
        unread = (F.when(F.coalesce("n_filled", F.lit(0)) == 0, "no_lines").when(F.col("n_table") <= 1, "header_only")
                  .when(F.contains("name", F.lit("_mwtab")), "metadata_file")
                  .when((F.col("layout") == "feature_major") | F.col("id_pos").isNull(), "no_id_column")
                  .when(F.col("diagnosis_pos").isNull(), "no_diagnosis_column"))
        verdict = (F.when(F.col("file_id").isNull(), F.struct(F.lit("select").alias("stage"), F.lit("no_file").alias("reason")))
                   .when(unread.isNotNull(), F.struct(F.lit("read").alias("stage"), unread.alias("reason")))
                   .when(F.col("labelled").isNull(), F.struct(F.lit("label").alias("stage"), F.lit("no_labelled_rows").alias("reason")))
                   .otherwise(F.struct(F.lit("clean").alias("stage"), F.lit("no_numeric_features").alias("reason"))))
        none = F.lit(None)
        studies = missing.withColumn("why", verdict).select(
            F.lit(PROFILE).alias("profile"), "study_id", F.when(F.col("why.stage") == "read", F.col("file_id")).alias("file_id"),
            "why.stage", "why.reason", none.cast("string").alias("detail"))
        return studies.unionByName(self.log_rejects.select(
            F.lit(PROFILE).alias("profile"), "study_id", none.cast("long").alias("file_id"), F.lit("clean").alias("stage"),
            F.lit("dropped_feature").alias("reason"), F.col("feature").alias("detail")))

    def write(self, out_dir: str) -> DataFrame:
        """Write matrix, feature order, fitted statistics, rejects and summary; return the matrix."""
        write_table(self.fitted, os.path.join(out_dir, "fitted"))
        return write_prepared(self.matrix, self.feature_index, self.left_out,
                              combine.dataset_summary(self.matrix), out_dir)
