"""The expanded profile's cleaning steps against a pandas computation.

Starting from the long measurement table that the Spark job builds, pandas
recomputes missingness, the 0.5 filter, median imputation on the full grid,
the log with its domain check, z-scores and pathway scores, one study at a
time, and the Spark tables must agree.
"""

from __future__ import annotations

import statistics

import numpy as np
import pandas as pd
import pytest

from cohortlens.plans.expanded import ExpandedPrep
from cohortlens.sources.tables import Tables

KEY = ["study_id", "sample_id", "feature"]


@pytest.fixture(scope="module")
def prep(spark, small_dir):
    return ExpandedPrep(Tables(spark, small_dir))


@pytest.fixture(scope="module")
def expected(prep, small_dir):
    lm = prep.long_measurements.toPandas()
    samples = lm[["study_id", "sample_id"]].drop_duplicates()
    n = samples.groupby("study_id").size()
    observed = lm[lm["value"].notna()]
    n_obs = observed.groupby(["study_id", "feature"])["sample_id"].nunique()
    miss = lm[["study_id", "feature"]].drop_duplicates().copy()
    miss["n"] = miss["study_id"].map(n)
    miss["n_obs"] = [n_obs.get((s, f), 0) for s, f in zip(miss["study_id"], miss["feature"])]
    miss["missing_fraction"] = (miss["n"] - miss["n_obs"]) / miss["n"]
    kept = miss[miss["missing_fraction"] <= 0.5][["study_id", "feature"]]
    grid = samples.merge(kept, on="study_id")
    medians = observed.groupby(["study_id", "feature"])["value"].median().rename("median").reset_index()
    imp = grid.merge(lm[KEY + ["value"]], on=KEY, how="left").merge(medians, on=["study_id", "feature"], how="left")
    imp["imputed"] = imp["value"].isna()
    imp["value"] = imp["value"].fillna(imp["median"])
    bad = imp[imp["value"] <= -1][["study_id", "feature"]].drop_duplicates()
    logged = imp.merge(bad, on=["study_id", "feature"], how="left", indicator=True)
    logged = logged[logged["_merge"] == "left_only"].copy()
    logged["value"] = np.log1p(logged["value"])
    stats = logged.groupby(["study_id", "feature"])["value"].agg(["mean", lambda x: x.std(ddof=0)])
    stats.columns = ["mean", "sd"]
    z = logged.merge(stats.reset_index(), on=["study_id", "feature"])
    z["value"] = np.where(z["sd"] == 0, 0.0, (z["value"] - z["mean"]) / z["sd"].replace(0, 1))
    aliases = pd.read_parquet(f"{small_dir}/feature_aliases.parquet")
    members = aliases[aliases["pathway"].notna()][["canonical", "pathway"]].drop_duplicates()
    zm = z.merge(members, left_on="feature", right_on="canonical")
    counts = zm.groupby(["study_id", "pathway"])["feature"].nunique().rename("n_members").reset_index()
    counts = counts[counts["n_members"] >= 2]
    scores = zm.groupby(["study_id", "sample_id", "pathway"])["value"].mean().rename("score").reset_index()
    scores = scores.merge(counts, on=["study_id", "pathway"])
    return {"missingness": miss, "imputed": imp, "logged": logged, "z": z, "pathway_scores": scores}


def rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df[cols].itertuples(index=False))


@pytest.mark.parametrize("stage,cols", [
    ("missingness", ["study_id", "feature", "n", "n_obs", "missing_fraction"]),
    ("imputed", KEY + ["value", "imputed"]),
    ("logged", KEY + ["value"]),
    ("z", KEY + ["value"]),
    ("pathway_scores", ["study_id", "sample_id", "pathway", "score", "n_members"]),
])
def test_stage_matches_pandas(prep, expected, stage, cols):
    got = getattr(prep, stage).toPandas()
    want = expected[stage]
    assert len(got) == len(want)
    assert rows(got.astype(object).where(got.notna(), None), cols) == rows(want.astype(object), cols)


def test_zscores_have_mean_zero_and_unit_sd(prep):
    z = prep.z.toPandas()
    for _, g in z.groupby(["study_id", "feature"]):
        sd = g["value"].std(ddof=0)
        assert abs(g["value"].mean()) < 1e-9
        assert abs(sd - 1.0) < 1e-9 or abs(sd) < 1e-12


def test_feature_coverage_counts_match_lists(spark, small_dir):
    from cohortlens import jobs
    rows = jobs.feature_coverage(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r["n_studies"] == len(r["studies"]) == len(set(r["studies"]))
        assert r["studies"] == sorted(r["studies"])
        assert 1 <= r["n_studies"] <= r["n_all_studies"]


def test_combined_matrix_agrees_with_long_tables(prep, expected):
    z = expected["z"]
    scores = expected["pathway_scores"]
    index = prep.feature_index.orderBy("idx").collect()
    names = [r["feature"] for r in index]
    assert names == sorted(names) and [r["idx"] for r in index] == list(range(len(names)))
    studies = sorted(z["study_id"].unique())
    assert [n for n in names if n.startswith("study_")] == [f"study_{s}" for s in studies]
    pos = {n: i for i, n in enumerate(names)}
    matrix = {(r["study_id"], r["sample_id"]): (r["label"], r["values"]) for r in prep.matrix.collect()}
    samples = z[["study_id", "sample_id"]].drop_duplicates()
    assert set(matrix) == set(map(tuple, samples.itertuples(index=False)))
    for (s, sid), (_, values) in matrix.items():
        assert len(values) == len(names)
        assert values[pos[f"study_{s}"]] == 1.0
        assert sum(values[pos[f"study_{o}"]] for o in studies) == 1.0
    for r in z.itertuples(index=False):
        assert abs(matrix[(r.study_id, r.sample_id)][1][pos[r.feature]] - r.value) < 1e-9
    for r in scores.itertuples(index=False):
        assert abs(matrix[(r.study_id, r.sample_id)][1][pos[f"{r.pathway}_pathway_score"]] - r.score) < 1e-9
    zero = prep.union_zero_fill
    assert zero.count() == len(matrix) * len(names)
    summary = prep.matrix.agg({"label": "sum"}).first()[0]
    from cohortlens.operators.combine import dataset_summary
    d = dataset_summary(prep.matrix).first()
    assert (d["n_samples"], d["n_features"], d["n_studies"], d["n_cases"]) == (
        len(matrix), len(names), len(studies), summary)


def test_balanced_weights_and_empty_samples(spark, small_dir, prep):
    from cohortlens import jobs
    w = {r["label"]: (r["n_class"], r["weight"]) for r in jobs.balanced_weights(spark, small_dir).collect()}
    n = sum(c for c, _ in w.values())
    for c, (n_c, weight) in w.items():
        assert abs(weight - n / (2 * n_c)) < 1e-12
    lm = prep.long_measurements.toPandas()
    samples = lm[["study_id", "sample_id"]].drop_duplicates()
    per_study = samples.groupby("study_id").size()
    obs = lm[lm["value"].notna()]
    frac = 1 - obs.groupby(["study_id", "feature"])["sample_id"].nunique().div(per_study, level="study_id")
    frac = frac.reindex(lm.set_index(["study_id", "feature"]).index.unique(), fill_value=1.0)
    kept = {k for k, v in frac.items() if v <= 0.4}
    counts = {}
    for r in obs.itertuples(index=False):
        if (r.study_id, r.feature) in kept:
            counts[(r.study_id, r.sample_id)] = counts.get((r.study_id, r.sample_id), 0) + 1
    got = {(r["study_id"], r["sample_id"]): r["n_observed"] for r in jobs.drop_empty_samples(spark, small_dir).collect()}
    assert got == counts


def test_scale_train_test_centres_the_train_side(spark, small_dir):
    import numpy as np
    from cohortlens import jobs
    rows = jobs.scale_train_test(spark, small_dir).collect()
    train = np.array([r["values"] for r in rows if r["side"] == "train"])
    assert np.allclose(train.mean(axis=0), 0.0, atol=1e-9)
    sd = train.std(axis=0)
    assert np.all((np.abs(sd - 1.0) < 1e-9) | (sd < 1e-12))


def test_distributed_median_equals_plain_median(spark):
    import random
    from cohortlens.operators.cleaning import exact_medians
    rng = random.Random(5)
    # Made-up values: one large group with ties, small groups of odd and even size, a NULL.
    rows = [("big", float(rng.randint(0, 50))) for _ in range(5001)]
    rows += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("odd", v) for v in (7.0, -1.0, 3.0)]
    rows += [("one", 4.5), ("one", None), ("two", -0.5), ("two", 1e12)] + [("same", 2.0)] * 3000
    rows += [("spread", rng.lognormvariate(0, 3)) for _ in range(20_000)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(6)
    held = {}
    for g, v in rows:
        held.setdefault(g, []).extend([v] if v is not None else [])
    want = {g: statistics.median(vs) for g, vs in held.items()}
    # A coarse sketch leaves most of a large group outside the range around its median.
    for accuracy in (10_000, 100):
        assert {r["g"]: r["__median"] for r in exact_medians(df, ["g"], accuracy).collect()} == want
