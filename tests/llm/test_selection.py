"""Hard negatives, source mixes and filter audits against plain versions, on rows made up for these tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import filter_audit, hard_negatives, mixing
from tests.llm import plain

VECTORS = "vec_id long, embedding array<double>, label int, anchor_id string"


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_hard_negatives(spark, monkeypatch):
    """Blocks of a few rows, ties, copies of one vector in a third of the rows, and rows that take no part."""
    monkeypatch.setattr(hard_negatives, "ITEMS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    pick = np.random.default_rng(4)
    found = pick.integers(-3, 4, (300, 6)) / 8
    found[::3] = found[0]
    table = [(i, v.tolist(), int(pick.integers(0, 3))) for i, v in enumerate(found)]
    table += [(400, None, 1), (410, [None] * 6, 1), (420, [float("nan")] * 6, 1), (430, [0.5] * 6, None), (440, [float("inf")] * 6, 2),
              (450, [0.0] * 6, 1), (460, [0.5, 0.25, 0.0, 0.0, 0.0, 0.0], 2)]
    df = spark.createDataFrame([(*row, "x") for row in table], VECTORS)
    want = plain.hard_negatives(table, lambda i: i % 10 == 0)
    assert len(want) > 500 and rows(hard_negatives.hard_negatives(df, "vec_id % 10 = 0")) == want
    assert rows(hard_negatives.hard_negatives(df.union(df), "vec_id % 10 = 0")) == want
    short = df.withColumn("embedding", F.when(F.col("vec_id") == 460, F.slice("embedding", 1, 2)).otherwise(F.col("embedding")))
    assert rows(hard_negatives.hard_negatives(short, "vec_id % 10 = 0")) == want


def test_hard_negatives_of_odd_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(empty, "true").count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0], 2, "")], VECTORS)
    assert hard_negatives.hard_negatives(one, "true").count() == 0
    huge = spark.createDataFrame([(1, [1e200], 1, ""), (2, [1e200], 1, "")], VECTORS)
    with pytest.raises(Exception, match="smaller scale"):
        hard_negatives.hard_negatives(huge, "true").count()


def mixed(spark, docs, weights, **kw):
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, source string, size long, target string")
    return mixing.mix_sources(table, spark.createDataFrame(list(weights.items()), "source string, weight double"), **kw)


def test_mixed_sources_come_near_their_targets(spark):
    pick = np.random.default_rng(6)
    docs = [(i, None if i % 7 == 0 else f"s{i % 7}", int(size)) for i, size in enumerate(pick.lognormal(5, 1.2, 6000))]
    docs += [(9000 + i, "large", int(size)) for i, size in enumerate(pick.lognormal(5, 1.2, 4000))] + [(9999 + i, "blank", 0) for i in range(5)]
    weights = {None: 5.0, "s1": 2.0, "s2": 1.0, "s3": 0.5, "s4": 9.0, "s5": 3.0, "s6": 3.0, "large": 4.0, "blank": 2.0}
    result = mixed(spark, docs, weights, preference="sqrt(size)")
    got, sizes, taken = result.collect(), Counter(), Counter()
    assert sorted(r["doc_id"] for r in got) == sorted(d[0] for d in docs)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 2
    want = plain.source_targets(sizes, weights)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    assert any(sizes[s] < want[s] < 2 * sizes[s] for s in sizes) and any(0 < want[s] < sizes[s] for s in sizes)
    assert all(abs(taken[s] - want[s]) <= 30 for s in sizes)
    again = mixed(spark, docs[::-1], weights, preference="sqrt(size)")
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_preferred_documents_are_likelier_to_be_sampled(spark):
    docs = [(i, "a", 10) for i in range(4000)] + [(i, "b", 10) for i in range(4000, 8000)]
    got = mixed(spark, docs, {"a": 1.0, "b": 3.0}, share=0.8, preference="if(doc_id % 2 = 0, 3, 1)").collect()
    odds = {}
    for parity in (0, 1):
        share = np.mean([r["copies"] for r in got if r["source"] == "a" and r["doc_id"] % 2 == parity])
        odds[parity] = share / (1 - share)
    assert 2.4 < odds[0] / odds[1] < 3.7


def test_mixing_odd_tables(spark):
    assert mixed(spark, [], {"a": 1.0}).count() == 0
    assert [r["taken"] for r in mixed(spark, [(1, "a", None), (2, "b", 7)], {"a": 1.0}).collect()] == [0, 0]
    twice = [(1, "a", 5), (1, "a", 5), (2, "a", 9)]
    assert len({r["taken"] for r in mixed(spark, twice, {"a": 1.0}).where("doc_id = 1").collect()}) == 1
    texts = spark.createDataFrame([(None,), ("",), (" \t\n",), ("one\x0btwo three  four",), ("x " * 200_000,)], "text string")
    assert [r[0] for r in texts.select(mixing.word_count(F.col("text"))).collect()] == [0, 0, 0, 3, 200_000]


def audited(docs, labels):
    text = F.col("text")
    return filter_audit.audit_filters(filter_audit.with_copies(docs, filter_audit.fails_filters(text), text, F.col("source"), labels), "ABCDE")


def test_filter_audit(spark):
    pick = np.random.default_rng(8)
    texts = [None, "", "", "short", "a b " * 40, "SHOUTED " * 60, " ".join(map(str, range(60))), " ".join(map(str, range(60))) + " 5%",
             " ".join(f"W{i}" for i in range(70)) + " #", "x" * 100_000]
    docs = [(i, texts[pick.integers(0, len(texts))] if i % 3 else texts[6], [None, "", "web", "books"][pick.integers(0, 4)]) for i in range(400)]
    labels = {i: (int(pick.integers(0, 2)), int(pick.integers(0, 2))) for i in range(0, 400, 2)}
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, source string, part int, fails int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(1, None, None)], "doc_id long, quality int, toxic int")
    assert rows(audited(table, marks)) == plain.audit(docs, labels)
    repeated = docs + docs[:50]
    more = table.union(table.where("doc_id < 50"))
    assert rows(audited(more, marks.union(marks))) == plain.audit(repeated, labels)
    assert audited(table.where("false"), marks).count() == 0
    unnamed = table.where("doc_id < 2").withColumn("doc_id", F.lit(None).cast("long"))
    assert audited(unnamed, marks).where("filter_order like 'E%' and step = 1 and removed > 0").count() == 0


def test_coefficients_give_shapley_values():
    """For three filters: a document that fails k of them counts 6 / k times for each."""
    for i, row in enumerate(filter_audit.shapley_coefficients(3)):
        for fails in range(8):
            removals = [int(fails & s > 0) for s in range(8)]
            want = 6 // fails.bit_count() if fails >> i & 1 else 0
            assert sum(a * b for a, b in zip(row, removals, strict=True)) == want
