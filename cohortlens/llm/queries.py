"""Ready-made jobs over the corpus tables: ``job(spark, data_dir)`` gives a DataFrame.

``data_dir`` holds ``documents``, ``embeddings``, ``pages`` and ``labels`` as ``<table>.parquet``. The
tokenizer is word_bpe_49k.json in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm import (bpe, embedding_dedup, filter_audit, mixing, neighbours, ngram_join, packing, quality, secret_scan,
                            substring_dedup, url_filter)
from cohortlens.llm.line_dedup import drop_shared_lines

URL_RULES = """
SELECT * FROM VALUES
  ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules(host, path, verdict)
"""


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and representative of every vector at a cosine of 0.95."""
    return embedding_dedup.near_vectors(_table(spark, data_dir, "embeddings", "vec_id", "embedding"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of each whose vec_id is divisible by 20."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings", "vec_id", "embedding"), "vec_id % 20 = 0")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because ten documents or more have them."""
    kept = drop_shared_lines(_table(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"), F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents", "doc_id", "text"), bpe.load_tokenizer(spark), with_ids=False)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document by 5-word shingles at a similarity of 0.8."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents", "doc_id", "text"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of ``URL_RULES`` on every page."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages", "page_id", "url"), spark.sql(URL_RULES)).drop("url")


def _spelled(spans: Column) -> Column:
    kinds = F.array(*[F.lit(kind) for kind, *_ in secret_scan.PATTERNS], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.rank), s.start, s.end)), ",")


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, by fixed patterns and by character models."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    ratios = secret_scan.train_character_models(secret_scan.labelled_strings(docs))
    found = secret_scan.scan_secrets(docs, ratios).select("doc_id", "secrets")
    of = lambda rank: F.size(F.filter("secrets", lambda s: s.rank == rank)).cast("long")
    return found.select("doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"),
                        F.sha2(_spelled(F.filter("secrets", lambda s: s.rank < 3)), 256).alias("base_sha256"),
                        _spelled(F.col("secrets")).alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    definition = bpe.load_tokenizer(spark)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = bpe.encoder(definition)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = coder.encode(text)
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                             hashlib.sha256(coder.decode(ids).encode("utf-8")).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    return _table(spark, data_dir, "documents", "doc_id", "text").mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages of 50 words that an earlier one has."""
    kept = substring_dedup.drop_repeated_passages(_table(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned without the quarter held out by a checksum of doc_id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    chain = quality.train_quality(docs, _table(spark, data_dir, "labels", "doc_id", "quality").where(~held_out))
    return docs.withColumn("score", quality.quality_score("text", chain)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2, 1, 5, 2, 1 and so on.

    Where only a part of a source's documents is repeated, longer ones are likelier to be.
    """
    docs = _table(spark, data_dir, "documents", "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = docs.select("source").distinct().select("source", F.get(F.array(F.lit(5), F.lit(2), F.lit(1)), place % 3).alias("weight"))
    return mixing.mix_sources(docs, weights, preference="sqrt(size)").select("doc_id", "size", "source_size", "target", "taken")


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What filters on length, repetition, capitals, symbols and copies remove from each source, in every order."""
    docs, text = _table(spark, data_dir, "documents", "doc_id", "text", "source"), F.col("text")
    counted = filter_audit.with_copies(docs, filter_audit.fails_filters(text), text, F.col("source"),
                                       _table(spark, data_dir, "labels", "doc_id", "quality", "toxic"))
    return filter_audit.audit_filters(counted, "ABCDE")
