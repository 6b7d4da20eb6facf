"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), with ``docs`` as the stage before left
them, and gives a DataFrame. All but the last keep the columns of ``documents``.
``run`` stores each stage's rows before the next one starts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import bpe, line_dedup, ngram_join, packing, quality, secret_scan
from cohortlens.session import work_path

#: Documents whose quality score is lower go.
LEAST_QUALITY = 0.7


def _aside(docs: DataFrame) -> DataFrame:
    """doc_id and text, with the other columns kept in one, so that no result of an operator replaces them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))


def _restored(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the changed text, and its length where the table states it."""
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted on ``labels`` finds good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    chain = quality.train_quality(docs.select("doc_id", "text"), labels)
    return docs.where(quality.quality_score("text", chain) >= LEAST_QUALITY)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that ten documents or more share stay only where they come first; documents left blank go."""
    cut = (line_dedup.drop_shared_lines(_aside(docs), keep_first=True)
           .where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(line_dedup.BLANKS)) != "")))
    return _restored(cut, docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    others = ngram_join.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    ratios = secret_scan.train_character_models(secret_scan.labelled_strings(docs))
    found = secret_scan.scan_secrets(_aside(docs), ratios)
    return _restored(found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(docs, bpe.load_tokenizer(spark), with_ids=False)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and give what the last one returns."""
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
