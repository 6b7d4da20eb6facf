"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without outer blanks, with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() changes only A-Z in ASCII text, and is much faster there.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1,
                      keep_first: bool = False) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``text`` cut to its remaining lines.

    A line is dropped everywhere if its key (see ``line_key``) has at least
    ``min_length`` characters and occurs in ``min_documents`` documents or
    more. With ``keep_first`` its first occurrence by document and position
    stays. Adds n_lines (before) and n_dropped; extra columns of these names
    are replaced. Each row counts as a document of its own; rows equal in id
    and text get equal results. A null or empty text is one empty line.

    Only hashes of lines travel: grouped by hash and document over range
    partitions, so that a very common line spreads over several tasks. Its first
    occurrence is the least of those that the tasks found.
    What returns to a document is a bitmap of its dropped lines.
    """
    extra = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = docs.select(F.struct(*extra).alias("doc")).withColumn(
        "id", F.struct(F.col("doc.doc_id").alias("doc_id"), F.xxhash64(text).alias("h"), F.length(text).alias("n")))

    keys = F.transform(F.split(text, "\n"), line_key)
    hashes = F.transform(keys, lambda k, i: F.when(
        F.length(k) >= min_length, F.struct(F.xxhash64(k).alias("a"), F.hash(k).alias("b"), i.alias("at"))))
    lines = (rows.select("id", F.explode(hashes).alias("line")).where("line is not null")
             .select("line.a", "line.b", "id", "line.at"))
    held = materialize(lines.repartitionByRange("a", "b", "id")
                       .groupBy("a", "b", "id").agg(F.collect_list("at").alias("at"), F.count("at").alias("n")))
    # A repeated row adds its lines twice under one id; n tells how many rows there are.
    shared = (held.groupBy("a", "b")
              .agg(F.count("id").alias("documents"), F.min(F.struct("id", F.array_min("at").alias("at"))).alias("first"))
              .where(F.col("documents") >= min_documents).drop("documents"))
    dropped = (held.join(shared, ["a", "b"]).select("id", "first", F.explode(F.array_distinct("at")).alias("at"))
               .where(F.lit(not keep_first) | (F.struct("id", "at") != F.col("first"))))
    bitmaps = (dropped.groupBy("id", F.floor(F.col("at") / 64).cast("int").alias("word"))
               .agg(F.expr("bit_or(shiftleft(1L, at % 64))").alias("bits"))
               .groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"),
                                  F.max("word").alias("last"))
               .select("id", F.transform(F.sequence(F.lit(0), "last"),
                                         lambda w: F.coalesce(F.try_element_at("words", w), F.lit(0).cast("long"))).alias("gone")))

    split = F.split(text, "\n")
    stay = F.filter(split, lambda line, i: F.coalesce(
        F.getbit(F.get("gone", F.floor(i / 64).cast("int")), i % 64), F.lit(0)) == 0)
    joined = rows.join(bitmaps.withColumnRenamed("id", "of"), F.col("id").eqNullSafe(F.col("of")), "left")
    out = joined.select("doc", F.size(split).cast("long").alias("n_lines"),
                        F.when(F.col("gone").isNull(), split).otherwise(stay).alias("stay"))
    return out.select(*[F.array_join("stay", "\n").alias(c) if c.lower() == "text" else F.col("doc")[c].alias(c)
                        for c in extra],
                      "n_lines", (F.col("n_lines") - F.size("stay")).alias("n_dropped"))
