"""Removal of long passages that repeat an earlier document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import signed, sliding_min, window_hashes, word_hashes
from cohortlens.session import materialize

#: Words in the grams that choose where blocks begin and end.
ANCHOR = 8
IDENTITY = ["doc_id", "text_hash"]
BLOCK = ["start", "count", "anchor", "content"]


def reference_blocks(windows: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """(start, count, anchor, content) of the blocks of a document.

    A block is a run of neighbouring windows with the same smallest gram, its
    anchor. Equal windows have equal anchors wherever they stand, so copies of a passage are
    cut alike. ``content`` is a hash of all windows of the block.
    """
    lowest = sliding_min(window_hashes(words, min(ANCHOR, width)), width - min(ANCHOR, width) + 1)
    start = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    count = np.diff(np.append(start, len(lowest)))
    return start, count, lowest[start], np.add.reduceat(windows, start)


def _rows(batch: pd.DataFrame, keep: np.ndarray, **columns: list) -> pd.DataFrame:
    """The identities of ``batch``, each as often as ``keep`` says, beside ``columns``."""
    out = {name: batch[name].repeat(keep).reset_index(drop=True) for name in IDENTITY}
    return pd.DataFrame(out | {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in columns.items()})


def drop_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of ``docs`` (doc_id, text, ...).

    A window is ``width`` consecutive words. A word goes if a window covers it
    whose words also stand, in this order, in a document with a smaller doc_id;
    windows are judged on the input. The remaining words are joined by one space. A null text has
    no words. A row without doc_id neither loses words nor serves as reference; rows with one
    doc_id don't affect each other. Extra columns are left out.

    Relative parsing: every document is a reference, cut into blocks and indexed by their anchors. A
    document is read as factors, runs of its blocks that an earlier reference holds whole. Where references
    differ within a block, at the boundary of a factor, its single windows are
    looked up. Only hashes travel; each text is moved once, to its factors.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    known = docs.where(F.col("doc_id").isNotNull())

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"], strict=True):
                words = word_hashes(text)
                if len(words) >= width:
                    start, count, anchor, content = reference_blocks(window_hashes(words, width), words, width)
                    rows.append((doc_id, text_hash, start.astype("i4"), count.astype("i4"), signed(anchor), signed(content)))
            yield pd.DataFrame(rows, columns=[*IDENTITY, *BLOCK])

    lists = "start array<int>, count array<int>, anchor array<long>, content array<long>"
    stored = materialize(known.mapInPandas(index, f"doc_id long, text_hash long, {lists}"))
    blocks = stored.select(*IDENTITY, F.inline(F.arrays_zip(*BLOCK)))
    shared = (blocks.groupBy("anchor")
              .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                   (F.min("content") != F.max("content")).alias("differ"))
              .where("first < last").select("anchor", "differ"))
    held = materialize(blocks.join(shared, "anchor"))
    copies = held.groupBy("anchor", "content", "count").agg(F.min("doc_id").alias("origin"))
    factors = (held.join(copies, ["anchor", "content", "count"])
               .withColumn("whole", F.col("doc_id") > F.col("origin")).where("whole or differ")
               .groupBy(*IDENTITY).agg(F.collect_list(F.struct("start", "count", "whole")).alias("factors")))
    factors = materialize(factors)
    parsed = known.join(factors, IDENTITY)

    def boundaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places, hashes, sizes = [], [], np.zeros(len(batch), int)
            for i, (text, spans) in enumerate(zip(batch["text"], batch["factors"], strict=True)):
                open_spans = [np.arange(s["start"], s["start"] + s["count"]) for s in spans if not s["whole"]]
                if open_spans:
                    place = np.concatenate(open_spans)
                    places.append(place)
                    hashes.append(signed(window_hashes(word_hashes(text), width)[place]))
                    sizes[i] = len(place)
            yield _rows(batch, sizes, start=places, window=hashes)

    single = materialize(parsed.mapInPandas(boundaries, "doc_id long, text_hash long, start int, window long"))
    origins = (single.groupBy("window").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("last"))
               .where("origin < last").drop("last"))
    repeats = (single.join(origins, "window").where("doc_id > origin")
               .groupBy(*IDENTITY).agg(F.collect_set("start").alias("windows")))
    whole = factors.select(*IDENTITY, F.filter("factors", lambda f: f.whole).alias("factors"))
    marks = whole.join(repeats, IDENTITY, "left").withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, factors, windows in zip(batch["text"], batch["factors"], batch["windows"], strict=True):
                words = (text or "").encode("utf-8").split()
                change = np.zeros(len(words) + 1, int)
                for f in factors if factors is not None else []:
                    change[f["start"]] += 1
                    change[f["start"] + f["count"] + width - 1] -= 1
                if windows is not None:
                    change[windows] += 1  # distinct starts
                    change[np.asarray(windows) + width] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]) if gone.any() else b" ".join(words)
                out.append((len(words), int(gone.sum()), kept.decode("utf-8")))
            n_words, n_removed, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": n_words, "n_removed": n_removed, "text": kept})

    joined = docs.join(marks, (docs.doc_id == F.col("id")) & (docs.text_hash == F.col("hash")), "left")
    return (joined.select("doc_id", "text", "factors", "windows")
            .mapInPandas(remove, "doc_id long, n_words long, n_removed long, text string"))
