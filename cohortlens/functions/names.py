"""Feature-name rules: safe identifiers, namespaced names, preferred names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_ws


def normalize_name(name: Column) -> Column:
    """Trim; white-space runs and runs outside [0-9A-Za-z_] become '_'.

    Leading and trailing '_' are stripped and an empty result is 'feature'.
    Adjacent '_' are kept as they are.
    """
    s = strip_ws(name)
    s = F.regexp_replace(s, r"(?U)\s+", "_")
    s = F.regexp_replace(s, r"[^0-9A-Za-z_]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s == "", F.lit("feature")).otherwise(s)


def namespaced_feature(study_id: Column, stem: Column, metabolite: Column, refmet: Column) -> Column:
    """study + '_' + file stem + '_' + normalized(metabolite + '__' + refmet)."""
    m = F.coalesce(metabolite, F.lit("unknown"))
    r = F.coalesce(refmet, F.lit(""))
    return F.concat(study_id, F.lit("_"), stem, F.lit("_"), normalize_name(F.concat(m, F.lit("__"), r)))


def preferred_name(metabolite: Column, refmet: Column) -> Column:
    """The RefMet name when present, else the metabolite name."""
    return F.coalesce(refmet, metabolite)


def alias_key(name: Column) -> Column:
    """Lookup key of the alias vocabulary: trimmed and lower-cased."""
    return F.lower(strip_ws(name))
