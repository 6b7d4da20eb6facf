"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 4000

# Classes of bytes: other marks, a-z, A-Z, digits, blanks, stops and quotes, beyond ASCII.
_CLASSES = np.zeros(256, np.int64)
for _number, _members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\r\x0b\x0c", b".,;:!?'\"()-", range(128, 256)), 1):
    _CLASSES[list(_members)] = _number
N_CLASSES = 7
N_FEATURES = 3 * (N_CLASSES + 4) + 1


class Chain(NamedTuple):
    """A fitted field: line weights, with the features' means and scales, and 2 x 2 transition scores."""

    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    moves: np.ndarray


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(features, lengths) of the lines of ``text``; null or empty is one empty line.

    A line is described by the shares of its kinds of characters, its length and word length,
    how far its words repeat, and the same of the lines before and after it.
    """
    raw = (text or "").encode("utf-8")
    data = np.frombuffer(raw + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    lengths = np.diff(np.concatenate(([-1], ends))) - 1
    line = np.repeat(np.arange(len(ends)), lengths + 1)
    counts = np.bincount(line * N_CLASSES + _CLASSES[data], minlength=len(ends) * N_CLASSES).reshape(-1, N_CLASSES)
    counts[:, 0] -= 1  # the line break itself
    size = np.maximum(lengths, 1)[:, None]
    words = [part.split() for part in raw.split(b"\n")]
    number = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    own = np.column_stack((counts / size, np.log1p(lengths), np.log1p(lengths / np.maximum(number, 1)),
                           distinct / np.maximum(number, 1), lengths == 0))
    around = np.pad(own, ((1, 1), (0, 0)))
    return np.column_stack((own, around[:-2], around[2:], np.ones(len(own)))), lengths


def marginals(scores: list[np.ndarray], moves: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Forward-backward over many documents at once.

    ``scores`` has each line's score for being good. Gives each line's
    probability of being good, and the expected number of moves between labels. Documents are
    stepped through together, longest first, so memory follows the number of lines.
    """
    sizes = np.array([len(s) for s in scores])
    order = np.argsort(-sizes, kind="stable")
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max()), "right")
    start = np.concatenate(([0], np.cumsum(active)))
    where = [None] * len(scores)
    flat = np.zeros((start[-1], 2))
    for place, doc in enumerate(order):
        where[doc] = start[:sizes[doc]] + place
        flat[where[doc], 1] = scores[doc]
    ahead, behind = flat.copy(), np.zeros_like(flat)
    for t in range(1, len(active)):
        now, before = slice(start[t], start[t + 1]), slice(start[t - 1], start[t - 1] + active[t])
        ahead[now] += np.logaddexp(ahead[before, :1] + moves[0], ahead[before, 1:] + moves[1])
    expected = np.zeros((2, 2))
    total = np.logaddexp(*ahead[[w[-1] for w in where]].T)[order]
    for t in range(len(active) - 1, 0, -1):
        now, before = slice(start[t], start[t + 1]), slice(start[t - 1], start[t - 1] + active[t])
        later = flat[now] + behind[now]
        behind[before] = np.logaddexp(later[:, :1] + moves[:, 0], later[:, 1:] + moves[:, 1])
        expected += np.exp(ahead[before][:, :, None] + moves + later[:, None, :] - total[:active[t], None, None]).sum(axis=0)
    both = ahead + behind
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    return [good[w] for w in where], expected


def fit_chain(features: list[np.ndarray], labels: np.ndarray, steps: int = 150, penalty: float = 1.0) -> Chain:
    """Maximum likelihood with an L2 penalty, by Adam; every line has its document's label."""
    lines = np.concatenate(features)
    mean, scale = lines.mean(axis=0), lines.std(axis=0)
    mean[-1], scale[scale < 1e-9] = 0, 1
    lines = (lines - mean) / scale
    cuts = np.cumsum([len(f) for f in features])[:-1]
    truth = np.repeat(labels, [len(f) for f in features]).astype(float)
    inner = np.array([len(f) - 1 for f in features])
    seen = np.diag([inner[labels == 0].sum(), inner[labels == 1].sum()]).astype(float)
    values, first, second = (np.zeros(N_FEATURES + 4) for _ in range(3))
    for step in range(1, steps + 1):
        weights, moves = values[:-4], values[-4:].reshape(2, 2)
        good, expected = marginals(np.split(lines @ weights, cuts), moves)
        slope = np.concatenate((lines.T @ (truth - np.concatenate(good)), (seen - expected).ravel())) - penalty * values
        slope /= len(truth)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values = values + 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    return Chain(values[:-4], mean, scale, values[-4:].reshape(2, 2))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Chain:
    """Fit on ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    At most ``rows`` labelled documents are used, picked by a hash of doc_id. Other
    labels, null ones too, are ignored. Without any usable label every line is as likely good as bad.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "features": [line_features(t)[0].astype("f4").tobytes() for t in batch["text"]]})

    # At most ``rows`` pairs of numbers are broadcast.
    found = docs.join(F.broadcast(chosen), "doc_id")
    got = found.select("quality", "text").mapInPandas(describe, "quality int, features binary").collect()
    if not got:
        return Chain(np.zeros(N_FEATURES), np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros((2, 2)))
    # Long documents are fitted as several chains, so that no step waits for one of them.
    parts = [(f[at:at + 32], r["quality"]) for r in got
             for f in [np.frombuffer(r["features"], "f4").reshape(-1, N_FEATURES).astype(float)] for at in range(0, len(f), 32)]
    return fit_chain([f for f, _ in parts], np.array([label for _, label in parts]))


def quality_score(text: str, chain: Chain) -> Column:
    """The share of good text in the column ``text``, 0 to 1.

    The lines' probabilities of being good are averaged, weighted by length. A null or empty
    text is judged as one empty line.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 500):
            described = [line_features(t) for t in texts.iloc[at:at + 500]]
            good, _ = marginals([((f - chain.mean) / chain.scale) @ chain.weights for f, _ in described], chain.moves)
            out += [float(np.average(g, weights=n + 1)) for g, (_, n) in zip(good, described, strict=True)]
        return pd.Series(out, dtype="float64")

    return score(text)
