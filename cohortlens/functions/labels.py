"""Label rules: free-text diagnoses and statuses to case (1) / control (0).

Each rule returns an integer column that is NULL when the text is not a case
or a control; callers drop those rows. The four rules differ on purpose: each
preparation profile keeps the rule of the study workflow it reproduces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_ws

# Exact status sets of the token rule (compared upper-cased and trimmed).
TOKEN_CASES = ("AD", "ALZHEIMER", "ALZHEIMER'S", "PROBABLE AD")
TOKEN_CONTROLS = ("CN", "CONTROL", "COGNITIVELY NORMAL", "HEALTHY")
TOKEN_EXCLUDED = ("MCI", "POSSIBLE AD", "UNKNOWN", "N/A")
# Letter runs that decide the token rule; controls are checked first.
TOKEN_CONTROL_WORDS = ("CONTROL", "CN", "HEALTHY")
TOKEN_CASE_WORDS = ("AD", "ALZHEIMER", "ALZHEIMERS")

# Substrings of the substring rule (lower-cased, trimmed); cases first.
SUBSTRING_CASE = "alzheimer"
SUBSTRING_CONTROLS = ("control", "normal", "healthy")

# Keywords of the keyword rule, in the order they are tried.
KEYWORD_RULES = (("alzheim", 1), ("control", 0), ("healthy", 0), ("normal", 0))


def label_exact(status: Column) -> Column:
    """'AD' -> 1, 'CN' -> 0 on an already trimmed, upper-cased status."""
    return F.when(status == "AD", F.lit(1)).when(status == "CN", F.lit(0))


def label_token(status: Column) -> Column:
    """Exact sets first, then letter tokens with controls winning."""
    u = F.upper(strip_ws(status))
    words = F.split(u, "[^A-Z]+")
    controls = F.array(*[F.lit(w) for w in TOKEN_CONTROL_WORDS])
    cases = F.array(*[F.lit(w) for w in TOKEN_CASE_WORDS])
    return (
        F.when(u.isin(*TOKEN_CASES), F.lit(1))
        .when(u.isin(*TOKEN_CONTROLS), F.lit(0))
        .when(u.isin(*TOKEN_EXCLUDED), F.lit(None).cast("int"))
        .when(F.arrays_overlap(words, controls), F.lit(0))
        .when(F.arrays_overlap(words, cases), F.lit(1))
    )


def label_substring(diagnosis: Column) -> Column:
    """Contains 'alzheimer' or is 'ad' -> 1; control words or 'cn' -> 0."""
    v = F.lower(strip_ws(diagnosis))
    control = v == "cn"
    for word in SUBSTRING_CONTROLS:
        control = control | F.contains(v, F.lit(word))
    return (
        F.when(F.contains(v, F.lit(SUBSTRING_CASE)) | (v == "ad"), F.lit(1))
        .when(control, F.lit(0))
    )


def label_keyword(cell: Column) -> Column:
    """First keyword contained in the lower-cased (untrimmed) cell decides."""
    v = F.lower(cell)
    out = None
    for word, label in KEYWORD_RULES:
        cond = F.contains(v, F.lit(word))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
