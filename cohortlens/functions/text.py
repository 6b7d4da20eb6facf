"""Column expressions for raw text lines: unwrapping, blank tests, splitting.

All of these run inside the JVM (whole-stage code generation), so the large
line table is never handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal shell some exports are wrapped in.
HTML_OPEN = "<html><body><pre>"
HTML_CLOSE = "</pre></body></html>"

# Leading or trailing white space of any kind (tabs, no-break spaces ...).
_OUTER_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, _OUTER_WS, "")


def is_blank(c: Column) -> Column:
    """True when the text is empty after stripping white space."""
    return ~F.regexp_like(c, F.lit(r"(?U)\S"))


def unwrap(line: Column) -> Column:
    """Drop the html shell tokens and one trailing carriage return."""
    text = F.replace(F.replace(line, F.lit(HTML_OPEN), F.lit("")), F.lit(HTML_CLOSE), F.lit(""))
    return F.regexp_replace(text, r"\r\z", "")


def count_char(c: Column, ch: str) -> Column:
    """Number of occurrences of one character."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def _quoted_fields(line: Column, delim: str) -> Column:
    # Each field is preceded by exactly one delimiter once one is prepended, so
    # every match is non-empty; a field is a run of plain characters and
    # quoted segments (a stray quote counts as a plain character). Runs are
    # possessive: the regex engine would otherwise recurse once per character.
    d = "\\t" if delim == "\t" else delim
    pattern = f'{d}((?:[^{d}"]++|"(?:[^"]++|"")*+"|")*+)'
    fields = F.regexp_extract_all(F.concat(F.lit(delim), line), F.lit(pattern), 1)
    return F.transform(
        fields,
        lambda f: F.replace(F.regexp_replace(f, r'"((?:[^"]++|"")*+)"', "$1"), F.lit('""'), F.lit('"')),
    )


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields on the file's delimiter, outside double quotes.

    Quotes are removed and doubled quotes inside a quoted field become one.
    Fields are not trimmed. Lines without quotes take the plain split.
    """
    has_quote = F.instr(line, '"') > 0
    return (
        F.when(delimiter == "\t",
               F.when(has_quote, _quoted_fields(line, "\t")).otherwise(F.split(line, "\t", -1)))
        .otherwise(
               F.when(has_quote, _quoted_fields(line, ",")).otherwise(F.split(line, ",", -1)))
    )


def file_name(path: Column) -> Column:
    """Last part of a slash-separated path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_dir(path: Column) -> Column:
    """Path without its last part (empty for a bare name)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_stem(path: Column) -> Column:
    """File name without its last suffix."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")
