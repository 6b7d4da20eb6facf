"""Readers for exported assay tables stored as text lines.

Each raw text file arrives as one row per line (``file_id, line_no, line``).
The readers work on all files at once. A first pass gathers the facts of each
file (delimiter, header, column roles) in a small stored table. That table is
broadcast, after a check of its size, to a second pass, in which lines stream
into cells without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import count_char, is_blank, split_fields, strip_ws, unwrap
from cohortlens.session import materialize
from cohortlens.sizing import broadcast_if_small

# Column-role candidates of the expanded profile, in priority order.
EXPANDED_ID_CANDIDATES = ("Sample", "Sample_ID", "SampleID", "Subject_ID", "SubjectID", "ID")
EXPANDED_DIAGNOSIS_CANDIDATES = ("Diagnosis", "Group", "Condition", "Disease", "dx")
# Keywords of the merged profile, in priority order.
MERGED_ID_KEYWORDS = ("sample", "subject", "patient", "participant")
MERGED_DIAGNOSIS_KEYWORDS = ("disease", "diagnosis", "phenotype", "condition", "group")
# The intersect profile's id column is the first header containing this.
INTERSECT_ID_KEYWORD = "sample"

FEATURE_MAJOR_NAME_COLUMNS = ("Metabolite_name", "RefMet_name")


def prepared_lines(export_lines: DataFrame) -> DataFrame:
    """Unwrapped lines with blank and comment flags.

    Columns: file_id, line_no, study_id, text, blank, comment.
    """
    text = unwrap(F.col("line"))
    return export_lines.select(
        "file_id", "line_no", "study_id", text.alias("text"),
    ).withColumn("blank", is_blank(F.col("text"))).withColumn(
        "comment", F.startswith(strip_ws(F.col("text")), F.lit("#")))


def unwrap_exports(export_lines: DataFrame) -> DataFrame:
    """Every line with the html shell removed, and the paired profile's keep flag.

    A line is not kept when it is blank, or when it is the second non-blank
    line of its file and starts with 'factors' in any case.
    """
    lines = prepared_lines(export_lines)
    # Second non-blank line per file: a grouped limit (row_number <= 2) keeps
    # two rows per file and partition before the shuffle.
    w = Window.partitionBy("file_id").orderBy("line_no")
    second = (lines.filter(~F.col("blank")).select("file_id", "line_no")
              .withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 2)
              .filter(F.col("rn") == 2).select("file_id", F.col("line_no").alias("second_line_no")))
    out = lines.join(second, "file_id", "left")
    factors_line = (F.col("line_no") == F.col("second_line_no")) & F.startswith(
        F.lower(strip_ws(F.col("text"))), F.lit("factors"))
    keep = ~(F.col("blank") | F.coalesce(factors_line, F.lit(False)))
    return out.select("file_id", "line_no", F.col("text").alias("line"), keep.alias("paired_keep"))


def file_formats(lines: DataFrame) -> DataFrame:
    """Per file with a non-blank line: delimiter, header and layout; stored.

    Columns: file_id, study_id, delimiter, header_line_no, header (trimmed
    fields), layout, n_columns. The delimiter is a tab when tabs are at least
    as many as commas over all lines; the header is the first non-blank line
    not starting with '#'.
    """
    header_candidate = ~F.col("blank") & ~F.col("comment")
    per_file = lines.groupBy("file_id").agg(
        F.first("study_id", ignorenulls=True).alias("study_id"),
        F.sum(count_char(F.col("text"), "\t")).alias("n_tabs"),
        F.sum(count_char(F.col("text"), ",")).alias("n_commas"),
        F.count_if(~F.col("blank")).alias("n_nonblank"),
        F.min(F.when(header_candidate, F.struct(F.col("line_no"), F.col("text")))).alias("hdr"),
    ).filter(F.col("n_nonblank") > 0)
    delimiter = F.when(F.col("n_tabs") >= F.col("n_commas"), F.lit("\t")).otherwise(F.lit(","))
    per_file = per_file.withColumn("delimiter", delimiter)
    # The header is split once; later columns refer to the split result.
    with_fields = per_file.select(
        "file_id", "study_id", "delimiter", F.col("hdr.line_no").alias("header_line_no"),
        F.transform(split_fields(F.col("hdr.text"), F.col("delimiter")), lambda f: strip_ws(f)).alias("header"))
    has_names = F.array_contains("header", FEATURE_MAJOR_NAME_COLUMNS[0]) & F.array_contains(
        "header", FEATURE_MAJOR_NAME_COLUMNS[1])
    return materialize(with_fields.select(
        "file_id", "study_id", "delimiter", "header_line_no", "header",
        F.when(has_names, F.lit("feature_major")).otherwise(F.lit("sample_major")).alias("layout"),
        F.coalesce(F.size("header"), F.lit(0)).cast("int").alias("n_columns"),
    ))


def sniff_format(export_lines: DataFrame) -> DataFrame:
    """Delimiter, layout and header width of every file with a non-blank line."""
    return file_formats(prepared_lines(export_lines)).select(
        "file_id", "delimiter", "layout", "n_columns")


def _first_position(lower_header: Column, candidate: str, exact: bool) -> Column:
    """1-based position of the leftmost header equal to / containing the
    candidate (header already lower-cased), 0 when none."""
    c = candidate.lower()
    if exact:
        return F.array_position(lower_header, c)
    return F.array_position(F.transform(lower_header, lambda h: F.contains(h, F.lit(c))), True)


def _first_hit(positions: list[Column]) -> Column:
    """First non-zero position of a candidate list, NULL when all are 0."""
    return F.coalesce(*[F.nullif(p, F.lit(0)) for p in positions])


def column_roles(formats: DataFrame) -> DataFrame:
    """Id and diagnosis column positions (1-based) of each sample-major file.

    Columns: profile, id_pos, diagnosis_pos, id_column, diagnosis_column and
    those of ``formats``. Comparisons ignore case; the leftmost header wins
    within one candidate; candidate order outranks column order.
    """
    sm = formats.filter(F.col("layout") == "sample_major").select(
        "*", F.transform("header", lambda h: F.lower(h)).alias("lh"))
    lh = F.col("lh")

    def expanded(cands):
        exact = [_first_position(lh, c, True) for c in cands]
        sub = [_first_position(lh, c, False) for c in cands]
        return F.coalesce(_first_hit(exact), _first_hit(sub))

    def keywords(cands):
        return _first_hit([_first_position(lh, c, False) for c in cands])

    profiles = [
        ("expanded", expanded(EXPANDED_ID_CANDIDATES), expanded(EXPANDED_DIAGNOSIS_CANDIDATES)),
        ("merged", keywords(MERGED_ID_KEYWORDS), keywords(MERGED_DIAGNOSIS_KEYWORDS)),
        ("intersect", keywords((INTERSECT_ID_KEYWORD,)), F.lit(None).cast("int")),
    ]
    parts = []
    for name, id_pos, dx_pos in profiles:
        parts.append(sm.select(
            F.lit(name).alias("profile"), *formats.columns,
            id_pos.cast("int").alias("id_pos"), dx_pos.cast("int").alias("diagnosis_pos")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "profile", *formats.columns, "id_pos", "diagnosis_pos",
        F.get(F.col("header"), F.col("id_pos") - 1).alias("id_column"),
        F.get(F.col("header"), F.col("diagnosis_pos") - 1).alias("diagnosis_column"))


def resolve_column_roles(export_lines: DataFrame) -> DataFrame:
    """Id and diagnosis columns of every sample-major file under each profile."""
    return column_roles(file_formats(prepared_lines(export_lines))).select(
        "profile", "file_id", "id_column", "diagnosis_column")


def data_lines(lines: DataFrame, formats: DataFrame, skip_comments: bool) -> DataFrame:
    """Non-blank lines after each file's header, split into fields.

    ``formats`` has one row per file to read. Columns: file_id, row_no,
    fields, and those of ``formats``.
    """
    body = lines.filter(~F.col("blank"))
    if skip_comments:
        body = body.filter(~F.col("comment"))
    joined = body.select("file_id", "line_no", "text").join(broadcast_if_small(formats), "file_id")
    return (joined.filter(F.col("line_no") > F.col("header_line_no"))
            .withColumn("fields", split_fields(F.col("text"), F.col("delimiter")))
            .withColumnRenamed("line_no", "row_no")
            .drop("text"))


def sample_major_lines(lines: DataFrame, roles: DataFrame, profile: str) -> DataFrame:
    """Data lines of sample-major files, with the profile's role cells.

    Columns: file_id, study_id, row_no, sample_id (NULL without an id
    column), diagnosis (as written, NULL without a diagnosis column), fields,
    header, id_pos, diagnosis_pos.
    """
    rows = data_lines(lines, roles.filter(F.col("profile") == profile), skip_comments=True)
    return rows.select(
        "file_id", "study_id", "row_no",
        strip_ws(F.get(F.col("fields"), F.col("id_pos") - 1)).alias("sample_id"),
        F.get(F.col("fields"), F.col("diagnosis_pos") - 1).alias("diagnosis"),
        "fields", "header", "id_pos", "diagnosis_pos",
    )


def explode_cells(rows: DataFrame, keep: list[str], with_pos: bool = False) -> DataFrame:
    """One row per header column other than the roles: feature and raw cell.

    raw is NULL when the line has fewer fields than the header. With
    ``with_pos`` the 0-based column position is kept as ``pos``.
    """
    exploded = rows.select(*keep, "fields", "id_pos", "diagnosis_pos",
                           F.posexplode("header").alias("pos", "feature"))
    role = (exploded["pos"] + 1 == F.coalesce(F.col("id_pos"), F.lit(-1))) | (
        exploded["pos"] + 1 == F.coalesce(F.col("diagnosis_pos"), F.lit(-1)))
    extra = ["pos"] if with_pos else []
    return exploded.filter(~role).select(
        *keep, *extra, "feature", F.get(F.col("fields"), F.col("pos")).alias("raw"))


def read_sample_major(export_lines: DataFrame) -> DataFrame:
    """Long string cells of every sample-major file with both expanded roles."""
    lines = prepared_lines(export_lines)
    formats = file_formats(lines)
    roles = column_roles(formats).filter(
        F.col("id_pos").isNotNull() & F.col("diagnosis_pos").isNotNull())
    rows = sample_major_lines(lines, roles, "expanded")
    return explode_cells(
        rows.withColumn("diagnosis", strip_ws(F.col("diagnosis"))),
        ["file_id", "row_no", "sample_id", "diagnosis"])


def feature_major_lines(lines: DataFrame, formats: DataFrame) -> DataFrame:
    """Data lines of feature-major files, one per metabolite.

    Columns: file_id, study_id, row_no, metabolite_name, refmet_name, fields,
    header, first_sample_pos. Lines whose first field is 'Factors' (any case)
    are skipped; name cells are trimmed and NULL when empty. What depends on
    the names alone is best computed here, before ``sample_cells``.
    """
    fmt = feature_major_formats(formats)
    rows = data_lines(lines, fmt, skip_comments=False)
    first = F.lower(strip_ws(F.get(F.col("fields"), 0)))
    rows = rows.filter(F.coalesce(first != "factors", F.lit(True)))

    def name_cell(pos):
        v = strip_ws(F.get(F.col("fields"), pos - 1))
        return F.when(v != "", v)

    return rows.select(
        "file_id", "study_id", "row_no",
        name_cell(F.col("m_pos")).alias("metabolite_name"),
        name_cell(F.col("r_pos")).alias("refmet_name"),
        "fields", "header", "first_sample_pos")


def feature_major_formats(formats: DataFrame) -> DataFrame:
    """``formats`` of feature-major files, with the 1-based positions of both name columns.

    Samples are the columns after ``first_sample_pos``.
    """
    return formats.filter(F.col("layout") == "feature_major").withColumn(
        "m_pos", F.array_position("header", FEATURE_MAJOR_NAME_COLUMNS[0])).withColumn(
        "r_pos", F.array_position("header", FEATURE_MAJOR_NAME_COLUMNS[1])).withColumn(
        "first_sample_pos", F.greatest("m_pos", "r_pos"))


def sample_cells(rows: DataFrame, keep: list[str], with_pos: bool = False) -> DataFrame:
    """One row per feature-major line and sample column: ``keep``, sample_id and the raw cell.

    With ``with_pos`` the 0-based position among the sample columns is kept as ``pos``.
    """
    exploded = rows.select(*keep, "fields", "first_sample_pos", F.posexplode("header").alias("pos", "sample_id"))
    extra = [(F.col("pos") - F.col("first_sample_pos")).alias("pos")] if with_pos else []
    return exploded.filter(F.col("pos") + 1 > F.col("first_sample_pos")).select(
        *keep, *extra, "sample_id", F.get(F.col("fields"), F.col("pos")).alias("raw"))


def feature_major_cells(lines: DataFrame, formats: DataFrame) -> DataFrame:
    """Long cells of feature-major files: one per metabolite line and sample.

    Columns: file_id, study_id, row_no, metabolite_name, refmet_name,
    sample_id, raw.
    """
    return sample_cells(feature_major_lines(lines, formats),
                        ["file_id", "study_id", "row_no", "metabolite_name", "refmet_name"])


def read_feature_major(export_lines: DataFrame) -> DataFrame:
    """Long string cells of every feature-major file."""
    lines = prepared_lines(export_lines)
    return feature_major_cells(lines, file_formats(lines))


def synthesize_sample_ids(export_lines: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Ids for sample-major files that have no id column under merged roles.

    Data lines (after the header, non-blank, not '#') are numbered from 0 in
    line order; the id is the file stem, '_' and that number.
    """
    from cohortlens.functions.text import file_stem
    from cohortlens.operators.ordering import block_row_numbers, line_block

    lines = prepared_lines(export_lines)
    formats = file_formats(lines)
    roles = column_roles(formats).filter(
        (F.col("profile") == "merged") & F.col("id_pos").isNull())
    rows = sample_major_lines(lines, roles, "merged").select("file_id", "row_no")
    stems = raw_files.select("file_id", file_stem(F.col("path")).alias("stem"))
    numbered = block_row_numbers(rows, ["file_id"], [F.col("row_no")], line_block(F.col("row_no")), "n")
    return (numbered.withColumn("n", F.col("n") - 1)
            .join(stems, "file_id")
            .select("file_id", "row_no",
                    F.concat(F.col("stem"), F.lit("_"), F.col("n").cast("string")).alias("sample_id")))
