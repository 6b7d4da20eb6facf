"""Hard negatives for contrastive training: near rows of another label."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize

#: Items and anchors that one task compares; anchors that it scores at once.
ITEMS, ANCHORS, AT_ONCE = 4096, 2048, 128

PAIR = "anchor_id long, score long, vec_id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _whole(vectors: pd.Series, scale: int, width: int) -> np.ndarray:
    """Rows of whole numbers floor(scale * x), the shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return np.floor(out * scale)


def _first(anchor: np.ndarray, score: np.ndarray, vec_id: np.ndarray, count: int) -> np.ndarray:
    """Places of each anchor's first ``count`` pairs: highest score, then smallest id."""
    order = np.lexsort((vec_id, -score, anchor))
    starts = np.flatnonzero(np.diff(anchor[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < count]


def _top(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's first ``count`` allowed scores."""
    held = np.where(allowed, scores, -np.inf)
    least = np.full((len(held), 1), -np.inf)
    if held.shape[1] > count:
        least = np.partition(held, -count, axis=1)[:, -count, None]
    a, b = np.nonzero(allowed & (held >= least))
    kept = _first(a, scores[a, b], ids[b], count)
    return a[kept], b[kept]


def mine_negatives(batches: Iterator[pd.DataFrame], positives: int, negatives: int, least: int, most: int) -> Iterator[pd.DataFrame]:
    """Walk pairs (anchor_id, score, negative, vec_id, ...) in that order, scores falling.

    An anchor's first ``positives`` pairs of its own label each open a window, from ``most`` down to
    ``least`` percent of their score. A pair of another label goes to every window that it lies in. A
    window closes with its last negative or below its lower end, so only open windows are held.
    """
    anchor, seen, windows = None, 0, []
    for batch in batches:
        out = []
        for a, score, negative, vec_id in zip(*(batch[c].tolist() for c in ("anchor_id", "score", "negative", "vec_id")), strict=True):
            if a != anchor:
                anchor, seen, windows = a, 0, []
            if not negative:
                if seen < positives:
                    windows.append([vec_id, score, 0])
                    seen += 1
                continue
            windows = [w for w in windows if w[2] < negatives and 100 * score >= least * w[1]]
            for window in windows:
                if 100 * score <= most * window[1]:
                    window[2] += 1
                    out.append((a, window[0], window[2], vec_id, window[1], score))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in MINED.split(", ")])


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for training triplets.

    ``vectors`` has vec_id, embedding and label; anchors are the rows where the SQL condition ``is_anchor``
    holds. A score is the inner product of two vectors whose components x became floor(``scale`` * x). An
    anchor's positives are the ``positives`` best other rows of its label. Each gets the best ``negatives``
    rows of other labels that score from ``least`` to ``most`` percent of the positive's own score. Ties go
    to the smaller vec_id. Anchors without such rows are absent.

    Rows without vec_id, label or vector, or with a null or non-finite component, take no part. Of rows with
    equal vec_id one counts, the least by label and vector. A vector shorter than others is compared as if
    zeros followed. A score that could reach 2^53 is an error, as it would no longer be exact. Extra columns
    are ignored.

    Anchors meet all rows in blocks, twice: first to find the positives, then the rows in their windows. Each
    block passes on only what could be among an anchor's first, so an anchor's pairs stay few. Those are
    shuffled by anchor, sorted within partitions by falling score, and read as a stream.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").alias("vector"))
    rows = rows.where("""vec_id is not null and label is not null and vector is not null
        and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))""")
    index = materialize(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    size = index.agg(F.count("vec_id").alias("rows"), F.count_if(F.expr(is_anchor)).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    item_blocks, anchor_blocks, width = size["rows"] // ITEMS + 1, size["anchors"] // ANCHORS + 1, size["width"] or 0

    def compare(anchors: DataFrame, pick, schema: str) -> DataFrame:
        """``pick(scores, same_label, other_row, anchors, item_ids)`` for every block of anchors and of rows."""
        block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        sides = (index.select("*", F.lit(None).cast("array<long>").alias("found"), F.lit(False).alias("asks"), block(item_blocks).alias("i"),
                              every(anchor_blocks).alias("a"))
                 .union(anchors.select("vec_id", "label", "vector", "found", F.lit(True), every(item_blocks), block(anchor_blocks))))

        def run(group: pd.DataFrame) -> pd.DataFrame:
            asks = group["asks"].to_numpy(bool)
            numbers, out = _whole(group["vector"], scale, width), []
            mine, items = group[asks], group[~asks]
            own, theirs = numbers[asks], numbers[~asks]
            if len(mine) and len(items) and width * np.abs(own).max(initial=0) * np.abs(theirs).max(initial=0) >= 2 ** 53:
                raise ValueError("components are too large for exact scores; choose a smaller scale")
            ids, labels = items["vec_id"].to_numpy(), items["label"].to_numpy()
            for at in range(0, len(mine) if len(items) else 0, AT_ONCE):
                some = mine.iloc[at:at + AT_ONCE]
                same = some["label"].to_numpy()[:, None] == labels
                out.append(pick(own[at:at + AT_ONCE] @ theirs.T, same, some["vec_id"].to_numpy()[:, None] != ids, some, ids))
            return pd.concat(out) if out else pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})

        return sides.groupBy("i", "a").applyInPandas(run, schema)

    def near(scores, same, other, anchors, ids):
        a, b = _top(scores, same & other, ids, positives)
        return pd.DataFrame({"anchor_id": anchors["vec_id"].to_numpy()[a], "score": scores[a, b].astype(np.int64), "vec_id": ids[b]})

    def in_windows(scores, same, other, anchors, ids):
        found, parts = anchors["found"].tolist(), []
        for n in range(max(map(len, found))):
            top = np.array([f[n] if n < len(f) else -1 for f in found], float)[:, None]  # below 0 no window is open
            parts.append(_top(scores, ~same & (100 * scores <= most * top) & (100 * scores >= least * top), ids, negatives))
        a, b = np.unique(np.hstack([np.array(p) for p in parts]), axis=1)
        return pd.DataFrame({"anchor_id": anchors["vec_id"].to_numpy()[a], "score": scores[a, b].astype(np.int64), "vec_id": ids[b]})

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    anchors = index.where(is_anchor).withColumn("found", F.lit(None).cast("array<long>"))
    close = materialize(compare(anchors, near, PAIR).withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives).drop("n"))
    windows = close.groupBy("anchor_id").agg(F.collect_list("score").alias("found"))
    asking = index.join(windows, F.col("vec_id") == F.col("anchor_id"))
    pairs = (close.withColumn("negative", F.lit(False))
             .unionByName(compare(asking, in_windows, PAIR).withColumn("negative", F.lit(True))))
    # At a score of 0 a window holds just that score, so positives come before negatives of equal score.
    stream = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    return stream.mapInPandas(lambda batches: mine_negatives(batches, positives, negatives, least, most), MINED)
