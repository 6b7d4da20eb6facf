"""Allow and block rules for web addresses, matched by host suffix and path prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.line_dedup import LOWER, UPPER
from cohortlens.session import materialize
from cohortlens.sizing import broadcast_if_small

#: Addresses joined apart, the most visited ones.
COMMON = 1000
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _entry(text: Column) -> dict[str, Column]:
    digest = F.sha2(text, 256)
    return {"short": F.left(digest, F.lit(8)), "digest": digest}


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` (url, ...) with host, path, rule and verdict added.

    The host is what follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z
    lower-cased; the path follows up to ``?`` or ``#``. A null url, or one without
    ``://``, has neither. ``rules`` (host, path, verdict) fit their host and
    its subdomains where the path starts with theirs. The longest fitting rule
    decides, then the longer host, then the greater verdict ("block" over
    "allow"). Without one, rule is null and the verdict is ``default``. Extra
    columns named like the added ones are replaced.

    Each distinct (host, path) is expanded into the host-suffix and
    path-prefix expressions of the shapes that the rules have. They meet the rules on
    a short digest prefix; the full digest then confirms. The shapes (labels
    in the host, characters in the path) are at most a few thousand, however
    many rules there are. Pages of the most visited addresses, or without a host, get their verdict
    without a shuffle; any other address has at most a thousandth of the pages.
    """
    rules = rules.select(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict").where(
        "host <> '' and verdict is not null")
    labels = lambda host: F.length(host) - F.length(F.replace(host, F.lit("."))) + 1
    shapes = sorted(map(tuple, rules.select(labels(F.col("host")), F.length("path")).distinct().collect()))
    listed = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict")
    listed = listed.withColumns(_entry(F.col("rule")))

    extra = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    url = F.coalesce(F.col("url"), F.lit(""))
    parsed = pages.select(*extra, F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER).alias("host"),
                          F.regexp_extract(url, ADDRESS, 2).alias("path"))
    known = F.expr("array(" + ", ".join(f"struct({n} as labels, {m} as chars)" for n, m in shapes) + ")"
                   if shapes else "cast(array() as array<struct<labels:int,chars:int>>)")
    fitting = F.filter(known, lambda s: (s.labels <= labels(F.col("host"))) & (s.chars <= F.length("path")))
    expressions = F.transform(fitting, lambda s: F.concat(
        F.call_function("substring_index", F.col("host"), F.lit("."), -s.labels), F.left("path", s.chars)))
    addresses = materialize(parsed.where("host <> ''").groupBy("host", "path").agg(F.count("*").alias("uses")))
    asked = addresses.select("host", "path", F.explode(expressions).alias("expression"))
    asked = asked.select("host", "path", *[c.alias(f"asked_{k}") for k, c in _entry(F.col("expression")).items()])
    found = (asked.join(listed, (F.col("asked_short") == F.col("short")) & (F.col("asked_digest") == F.col("digest")))
             .groupBy("host", "path")
             .agg(F.max(F.struct(F.length("rule").alias("n"), "host_length", "verdict", "rule")).alias("best")))
    found = materialize(found)
    address = ["host", "path"]
    most_used = addresses.orderBy(F.desc("uses"), *address).limit(COMMON).select(*address, F.lit(True).alias("is_common"))
    common = broadcast_if_small(materialize(most_used.join(found, address, "left")))
    direct = parsed.join(common, address, "left").where("is_common or host = ''").drop("is_common")
    others = parsed.where("host <> ''").join(common, address, "left_anti").join(found, address, "left")
    return (direct.unionByName(others)
            .select(*extra, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
