"""What each filter of a cleaning run removes, alone and with the others, in every order."""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.mixing import WORD
from cohortlens.session import materialize

#: What is counted: documents, and of these the good and the toxic ones.
COUNTS = ("n", "good", "toxic")


def solve(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """Gauss-Jordan elimination of [A | B] with a regular A; gives the rows of A^-1 B."""
    size = len(rows)
    for at in range(size):
        swap = next(r for r in range(at, size) if rows[r][at])
        rows[at], rows[swap] = rows[swap], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for r in range(size):
            if r != at and rows[r][at]:
                rows[r] = [x - rows[r][at] * y for x, y in zip(rows[r], rows[at], strict=True)]
    return [row[size:] for row in rows]


def shapley_coefficients(filters: int) -> list[list[int]]:
    """For each filter, how often each coalition's removals count in its Shapley value, summed over all orders.

    The Shapley values are the additive model x of the removals v(S) with the least weighted squared error, where
    a coalition of s out of m filters weighs (m - 1) / (C(m, s) s (m - s)) and the x add up to v(all). With the
    multiplier of that constraint, the normal equations are linear in v. They are solved once, in exact fractions, with
    a right-hand side for each coalition, so the coefficients serve every table.
    """
    m, full = filters, (1 << filters) - 1
    weight = {s: Fraction(m - 1, comb(m, s) * s * (m - s)) for s in range(1, m)}
    inner = range(1, full)
    rows = []
    for i in range(m):
        own = [s for s in inner if s >> i & 1]
        left = [sum((weight[s.bit_count()] for s in own if s >> j & 1), Fraction(0)) for j in range(m)]
        right = [weight[s.bit_count()] if s in own else Fraction(0) for s in range(full)] + [Fraction(0)]
        rows.append([*left, Fraction(1), *right])
    rows.append([*[Fraction(1)] * m, Fraction(0), *[Fraction(0)] * full, Fraction(1)])
    return [[int(x * factorial(m)) for x in row] for row in solve(rows)[:m]]


def fails_filters(text: Column) -> list[Column]:
    """Whether a text (null: empty) fails A: length, B: repetition, C: capitals, D: symbols."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            100 * capitals > 5 * F.length(text), F.regexp_like(text, F.lit("[#$%&*|]"))]


def with_copies(docs: DataFrame, fails: list[Column], text: Column, part: Column, labels: DataFrame) -> DataFrame:
    """(part, fails, n, good, toxic): documents counted by the filters they fail, as bits of ``fails``.

    ``fails`` gives the filters that look at one document (doc_id, ...). The next bit marks documents whose
    text, null being empty, also has a smaller doc_id. good and toxic count those that
    ``labels`` (doc_id, quality, toxic) marks 1. A document without a label counts as neither, one without doc_id is no copy.
    Rows with the same doc_id and text are no copies of each other.
    """
    bits = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    rows = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), bits.alias("fails"),
                       F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"))
    marked = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name)
                                            for name, c in (("good", "quality"), ("toxic", "toxic"))])
    rows = materialize(rows.join(marked, "doc_id", "left").groupBy("doc_id", "digest", "part", "fails")
                       .agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS[1:]]))
    # All rows count as copies first. Then each text's first document is taken back, so no group of copies is gathered.
    copy = F.lit(1 << len(fails))
    first = (rows.where("doc_id is not null").groupBy("digest")
             .agg(F.min(F.struct("doc_id", "part", "fails", *COUNTS)).alias("first")).select("first.*"))
    to = F.array(F.struct("fails", F.lit(1).alias("sign")), F.struct((F.col("fails") + copy).alias("fails"), F.lit(-1).alias("sign")))
    moved = first.select("part", F.explode(to).alias("to"), *COUNTS)
    every = rows.select("part", F.when(F.col("doc_id").isNull(), F.col("fails")).otherwise(F.col("fails") + copy).alias("fails"), *COUNTS)
    return (every.unionByName(moved.select("part", "to.fails", *[(F.col(c) * F.col("to.sign")).alias(c) for c in COUNTS]))
            .groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in COUNTS]))


def audit_filters(counted: DataFrame, names: str) -> DataFrame:
    """Every order of the filters ``names`` (one letter each), step by step, for each part of a corpus.

    ``counted`` (part, fails, n, good, toxic) says how many documents fail which filters; bit i of ``fails`` stands for
    names[i]. A row is a step (from 1) of an order in a part: kept documents after it; removed by it; redundant,
    which fail its filter but went earlier; unique_fails, which fail no other filter; good_lost and toxic_lost among
    the removed; and shapley, what the filter removes summed over all orders. All is derived from the removals of
    each coalition of filters, of which a part has 2^m.
    """
    m, full = len(names), (1 << len(names)) - 1
    steps = [{"filter_order": "".join(names[i] for i in order), "step": at + 1, "own": 1 << i,
              "before": sum(1 << j for j in order[:at]), "nr": i} for order in permutations(range(m)) for at, i in enumerate(order)]
    kinds = F.collect_list(F.struct("fails", *COUNTS))
    removals = lambda c: F.transform(F.sequence(F.lit(0), F.lit(full)), lambda s: F.aggregate(
        "kinds", F.lit(0).cast("long"), lambda sum_, k: sum_ + F.when(k.fails.bitwiseAND(s) > 0, k[c]).otherwise(0)))
    parts = counted.groupBy("part").agg(kinds.alias("kinds"), F.sum("n").alias("total")).select(
        "part", "total", *[removals(c).alias(c) for c in COUNTS])
    weights = F.array(*[F.array(*[F.lit(x).cast("long") for x in row]) for row in shapley_coefficients(m)])
    shapley = F.transform(weights, lambda row: F.aggregate(F.zip_with(row, "n", lambda w, v: w * v), F.lit(0).cast("long"), lambda a, b: a + b))
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int,nr:int>>")
    rows = parts.withColumn("shapley", shapley).withColumn("s", F.explode(listed)).withColumn("after", F.col("s.before") + F.col("s.own"))
    gain = lambda c: F.get(c, F.col("after")) - F.get(c, F.col("s.before"))
    return rows.select("part", "s.filter_order", "s.step", (F.col("total") - F.get("n", "after")).alias("kept"), gain("n").alias("removed"),
                       (F.get("n", F.col("s.own")) - gain("n")).alias("redundant"),
                       (F.get("n", F.lit(full)) - F.get("n", full - F.col("s.own"))).alias("unique_fails"),
                       gain("good").alias("good_lost"), gain("toxic").alias("toxic_lost"), F.get("shapley", F.col("s.nr")).alias("shapley"))
