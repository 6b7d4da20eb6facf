"""Exact AUC against a brute-force count of ranked pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlens.operators import metrics


def brute_auc(rows):
    pos = [s for lab, s in rows if lab == 1 and s is not None]
    neg = [s for lab, s in rows if lab == 0 and s is not None]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pair_count(spark):
    rng = random.Random(11)
    # Made-up scores: continuous values over many score blocks, ties, margins outside [0, 1], NULLs.
    data = {
        "cont": [(rng.randint(0, 1), rng.random()) for _ in range(400)],
        "ties": [(rng.randint(0, 1), round(rng.random(), 1)) for _ in range(300)],
        "margins": [(rng.randint(0, 1), rng.gauss(0, 5)) for _ in range(300)],
        "one_class": [(1, rng.random()) for _ in range(20)],
        "nulls": [(rng.randint(0, 1), None if rng.random() < 0.3 else rng.random()) for _ in range(100)],
    }
    rows = [(g, lab, s) for g, rs in data.items() for lab, s in rs]
    df = spark.createDataFrame(rows, "g string, label int, score double").withColumn("prediction", F.lit(0))
    got = {r["g"]: r["auc"] for r in metrics.roc_auc(df, ["g"]).collect()}
    for g, rs in data.items():
        want = brute_auc(rs)
        if want is None:
            assert got[g] is None
        else:
            assert abs(got[g] - want) < 1e-12, g


def test_example_from_the_definition(spark):
    # Labels 1,1,1,0,0,0 with scores 0.9,0.6,0.4,0.6,0.3,0.1 give 7.5 / 9.
    rows = [("x", 1, 0.9), ("x", 1, 0.6), ("x", 1, 0.4), ("x", 0, 0.6), ("x", 0, 0.3), ("x", 0, 0.1)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    assert abs(metrics.roc_auc(df, ["g"]).first()["auc"] - 7.5 / 9) < 1e-12


def brute_roc(rows):
    pos = sum(1 for lab, _ in rows if lab == 1)
    neg = sum(1 for lab, _ in rows if lab == 0)
    pts = [(None, 0.0, 0.0)]
    for t in sorted({s for _, s in rows}, reverse=True):
        tp = sum(1 for lab, s in rows if lab == 1 and s >= t)
        fp = sum(1 for lab, s in rows if lab == 0 and s >= t)
        pts.append((t, fp / neg, tp / pos))
    keep = [pts[0]]
    for i in range(1, len(pts) - 1):
        (_, pf, pt), (_, f, t), (_, nf, nt) = pts[i - 1], pts[i], pts[i + 1]
        if not ((f == pf and f == nf) or (t == pt and t == nt)):
            keep.append(pts[i])
    keep.append(pts[-1])
    return [(i, t, f, tp) for i, (t, f, tp) in enumerate(keep)]


def test_roc_points_match_plain_curve(spark):
    rng = random.Random(13)
    # Made-up scores spread over many score blocks, with some ties.
    rows = [(rng.randint(0, 1), round(rng.random(), rng.choice([1, 3, 6]))) for _ in range(300)]
    df = spark.createDataFrame([("g", lab, s) for lab, s in rows], "g string, label int, score double")
    got = [(r["point_no"], r["threshold"], r["fpr"], r["tpr"])
           for r in metrics.roc_points(df, ["g"]).orderBy("point_no").collect()]
    want = brute_roc(rows)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[1] == w[1] and abs(g[2] - w[2]) < 1e-12 and abs(g[3] - w[3]) < 1e-12
