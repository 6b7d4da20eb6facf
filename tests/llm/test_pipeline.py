"""The stages of the corpus pipeline on a few documents made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, n_lines string, n_dropped string, secrets string, n_chars long, others string"


def table(spark, texts):
    """Documents with columns named like the operators' results."""
    return spark.createDataFrame([(i, t, "a", "b", "c", len(t or ""), "d") for i, t in enumerate(texts)], COLUMNS)


def kept(got, docs):
    assert got.dtypes == docs.dtypes
    rows = got.orderBy("doc_id").collect()
    assert all((r["n_lines"], r["n_dropped"], r["secrets"], r["others"]) == ("a", "b", "c", "d") for r in rows)
    assert all(r["n_chars"] == len(r["text"] or "") for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_shared_lines_leave_other_columns_alone(spark):
    docs = table(spark, [f"own line {i}\nshared" for i in range(11)] + ["", "alone"])
    got = kept(corpus_pipeline.drop_shared_lines(spark, docs, ""), docs)
    assert got == {0: "own line 0\nshared"} | {i: f"own line {i}" for i in range(1, 11)} | {11: "", 12: "alone"}


def test_secrets_are_redacted_in_place(spark):
    # The credential is made up for this test.
    docs = table(spark, ["plain words", "password = abcDEF123456 end", ""])
    got = kept(corpus_pipeline.redact_secrets(spark, docs, ""), docs)
    assert got == {0: "plain words", 1: "<redacted> end", 2: ""}


def test_one_document_of_a_group_stays(spark):
    words = " ".join(f"w{i}" for i in range(200))
    docs = table(spark, [words, words + " more", "another text of a few words", None, ""])
    assert set(kept(corpus_pipeline.keep_one_of_each_group(spark, docs, ""), docs)) == {0, 2, 3, 4}


def test_bad_documents_go(spark, tmp_path):
    good = [" ".join(f"word{(i * j) % 97}" for j in range(40)) + "." for i in range(1, 41)]
    docs = table(spark, good + [t.replace(" ", " $$$ ## ") for t in good])
    labels = docs.select("doc_id", (F.col("doc_id") < 40).cast("int").alias("quality")).where("doc_id % 2 = 0")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert set(kept(corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)), docs)) == set(range(40))


def test_documents_are_packed(spark):
    packed = corpus_pipeline.pack_sequences(spark, table(spark, ["a b c", None]), "").collect()
    assert {r["doc_id"] for r in packed} == {0, 1} and len({r["sequence_id"] for r in packed}) == 1
