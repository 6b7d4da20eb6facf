"""Numeric parsing of raw cells.

Spark's own casts accept forms such as ``1d``, ``0x1p3``, ``NaN`` or ``inf``,
so a plain decimal pattern guards the cast, and non-finite results count as
missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_ws

# Optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent; surrounding white space is allowed and dropped.
DECIMAL_PATTERN = r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# Largest finite double; a decimal beyond it would parse to infinity.
MAX_DOUBLE = 1.7976931348623157e308

# Cell texts read as missing (after trimming) by the tabular readers the
# preparation profiles mirror; they are pandas' default missing-value tokens.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def parse_decimal(raw: Column) -> Column:
    """The trimmed cell as a double, NULL unless it is a finite decimal.

    One regular-expression extraction yields the decimal text ('' when the
    cell is anything else), so the cell is scanned once.
    """
    value = F.nullif(F.regexp_extract(raw, DECIMAL_PATTERN, 1), F.lit("")).try_cast("double")
    return F.when(F.abs(value) <= F.lit(MAX_DOUBLE), value)


def is_missing_token(raw: Column) -> Column:
    """True for NULL cells and for the missing-value tokens."""
    return raw.isNull() | strip_ws(raw).isin(*MISSING_TOKENS)
