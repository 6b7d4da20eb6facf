"""Candidate study ids from stored study-search responses, and sequencing
run manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_ws

# Study ids always added to the harvest (the cohorts the workflow was built on).
FORCED_STUDY_IDS = ("ST000046", "ST000047", "ST000462")
VALID_STUDY_ID = r"^ST[0-9]{6}$"

# Runs are possessive: the regex engine would otherwise recurse once per character.
# A JSON string token and whether a colon follows it (then it is a key).
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"\s*(:?)'
# The value of a study_id / studyid key: a string token or a scalar.
_ID_VALUE = r'(?i)"study_?id"\s*:\s*("(?:[^"\\]++|\\.)*+"|[-+0-9.eE]+|true|false)'


def _unescape(token):
    """Decode a JSON string body (escapes included) to its text."""
    return F.from_json(F.concat(F.lit('["'), token, F.lit('"]')), "array<string>")[0]


def harvest_study_ids(responses: DataFrame) -> DataFrame:
    """Distinct candidate ids, sorted, with a validity flag.

    JSON bodies: every string value (not key) whose trimmed text starts with
    'ST' in any case, plus the values of study_id / studyid keys. Other
    bodies: tokens between non-alphanumeric characters that start with 'ST'
    and have at least five characters. Columns: study_id, is_valid.
    """
    body = F.col("body")
    parsed = responses.select("response_id", "body",
                              F.try_parse_json(body).isNotNull().alias("is_json"))
    parsed = parsed.filter(body.isNotNull())
    json_rows = parsed.filter("is_json")
    tokens = json_rows.select(F.explode(F.arrays_zip(
        F.regexp_extract_all(body, F.lit(_JSON_STRING), 1).alias("t"),
        F.regexp_extract_all(body, F.lit(_JSON_STRING), 2).alias("colon"))).alias("z"))
    values = (tokens.filter(F.col("z.colon") == "")
              .select(strip_ws(_unescape(F.col("z.t"))).alias("id"))
              .filter(F.upper(F.col("id")).startswith("ST")))
    keyed = json_rows.select(F.explode(F.regexp_extract_all(body, F.lit(_ID_VALUE), 1)).alias("v"))
    keyed = keyed.select(strip_ws(
        F.when(F.startswith(F.col("v"), F.lit('"')),
               _unescape(F.regexp_extract(F.col("v"), r'^"(.*)"$', 1))).otherwise(F.col("v"))).alias("id"))
    text = parsed.filter(~F.col("is_json")).select(
        F.explode(F.split(body, r"(?U)[^\p{Alnum}]+")).alias("id"))
    text = text.filter(F.upper(F.col("id")).startswith("ST") & (F.length("id") >= 5))
    forced = responses.sparkSession.createDataFrame([(s,) for s in FORCED_STUDY_IDS], "id string")
    ids = values.unionByName(keyed).unionByName(text).unionByName(forced).filter(F.col("id") != "")
    return (ids.distinct().select(F.col("id").alias("study_id"),
                                  F.regexp_like(F.col("id"), F.lit(VALID_STUDY_ID)).alias("is_valid"))
            .orderBy("study_id"))


def run_manifest(run_records: DataFrame) -> DataFrame:
    """Each sequencing run with its FASTQ location.

    Repeated header rows and rows without an accession are skipped.
    Columns: run_row_id, accession (trimmed), study_accession, fastq_ftp.
    """
    acc = strip_ws(F.col("accession"))
    return (run_records.filter(F.col("accession").isNotNull() & (acc != "")
                               & (F.col("accession") != "accession"))
            .select("run_row_id", acc.alias("accession"), "study_accession", "fastq_ftp"))
