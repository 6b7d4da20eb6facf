"""Feature-level operators: numeric coercion, numeric-column detection and
synonym harmonisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.names import alias_key
from cohortlens.functions.numbers import is_missing_token, parse_decimal
from cohortlens.functions.text import strip_ws
from cohortlens.session import materialize
from cohortlens.sizing import broadcast_if_small


def coerce_numeric(cells: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Distinct raw cells with their parsed value (NULL when not a finite decimal)."""
    return (cells.select(F.col(raw_col).alias("raw")).filter(F.col("raw").isNotNull()).distinct()
            .select("raw", parse_decimal(F.col("raw")).alias("value")))


# Lines of a file in which the first cells of most columns are found.
EARLY_LINES = 1_000


def detect_numeric_features(cells: DataFrame, profile: str) -> DataFrame:
    """Whether each (file, feature) column holds numbers.

    ``cells`` has file_id, row_no, feature and raw, restricted to labelled
    data lines. expanded: the first five non-missing cells by row_no must all
    parse (fewer than five: all of them; none: not numeric). merged: any
    cell parses. Columns: profile, file_id, feature, numeric.
    """
    keyed = cells.select("file_id", "feature", "row_no", "raw")
    if profile == "merged":
        out = keyed.groupBy("file_id", "feature").agg(
            F.bool_or(parse_decimal(F.col("raw")).isNotNull()).alias("numeric"))
    elif profile == "expanded":
        # Most columns are settled by a file's first lines. Only the others are looked up in all lines.
        early = materialize(_first_cells(keyed.filter(F.col("row_no") <= EARLY_LINES)).filter("n_present = 5"))
        settled = broadcast_if_small(early.select("file_id", "feature"))
        out = early.unionByName(_first_cells(keyed.join(settled, ["file_id", "feature"], "left_anti")))
    else:
        raise ValueError(f"unknown profile {profile!r}")
    return out.select(F.lit(profile).alias("profile"), "file_id", "feature", "numeric")


def _first_cells(cells: DataFrame) -> DataFrame:
    """Per column: how many of its first five non-missing cells exist, and whether there are any and all parse."""
    # row_number() <= 5 becomes a grouped limit: at most five cells per
    # column and partition travel through the shuffle. Missing cells come last.
    w = Window.partitionBy("file_id", "feature").orderBy("missing", "row_no")
    first = (cells.withColumn("missing", is_missing_token(F.col("raw")))
             .withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 5))
    parses = F.when(~F.col("missing"), parse_decimal(F.col("raw")).isNotNull())
    return first.groupBy("file_id", "feature").agg(
        F.count_if(~F.col("missing")).alias("n_present"), F.coalesce(F.bool_and(parses), F.lit(False)).alias("numeric"))


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """Alias vocabulary keyed by its trimmed lower-case spelling.

    Columns: key, canonical. One row per key (the smallest canonical name if
    two spellings collide), broadcast after a size check.
    """
    lookup = (aliases.select(alias_key(F.col("alias")).alias("key"), "canonical")
              .groupBy("key").agg(F.min("canonical").alias("canonical")))
    return broadcast_if_small(lookup)


def harmonize(df: DataFrame, name_col: str, aliases: DataFrame, out_col: str = "feature") -> DataFrame:
    """Add ``out_col``: the canonical name of ``name_col`` or the trimmed name."""
    lookup = alias_lookup(aliases)
    keyed = df.withColumn("__key", alias_key(F.col(name_col)))
    lookup = lookup.select(F.col("key").alias("__lkey"), F.col("canonical").alias("__canonical"))
    joined = keyed.join(lookup, keyed["__key"] == lookup["__lkey"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("__canonical"), strip_ws(F.col(name_col)))).drop(
        "__key", "__lkey", "__canonical")


def harmonize_synonyms(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct raw names with their canonical name. Columns: name, canonical."""
    distinct = names.select("name").filter(F.col("name").isNotNull()).distinct()
    return harmonize(distinct, "name", aliases, "canonical").select("name", "canonical")


def pathway_members(aliases: DataFrame) -> DataFrame:
    """Canonical feature names that belong to a pathway. Columns: feature, pathway."""
    return broadcast_if_small(
        aliases.filter(F.col("pathway").isNotNull())
        .select(F.col("canonical").alias("feature"), "pathway").distinct())
