"""What the expanded profile leaves out accounts for every selected cohort."""

from __future__ import annotations

import pytest

from cohortlens import jobs
from cohortlens.plans.expanded import ExpandedPrep
from cohortlens.sources.registry import select_cohorts
from cohortlens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_cohort_is_prepared_or_left_out_once(spark, request, folder):
    prep = ExpandedPrep(Tables(spark, request.getfixturevalue(folder)))
    rows = prep.left_out.collect()
    prepared = {r[0] for r in prep.matrix.select("study_id").distinct().collect()}
    missing = [r.study_id for r in rows if r.reason != "dropped_feature"]
    assert len(missing) == len(set(missing)) and not prepared & set(missing)
    assert prepared | set(missing) == {r[0] for r in select_cohorts(prep.t.cohorts).select("study_id").collect()}
    assert all((r.file_id is not None) == (r.stage == "read") for r in rows)
    assert all((r.detail is not None) == (r.reason == "dropped_feature") for r in rows)
    with_lines = {r[0] for r in prep.lines.filter("not blank").select("file_id").distinct().collect()}
    assert all((r.file_id in with_lines) == (r.reason != "no_lines") for r in rows if r.stage == "read")


# A made-up registry and its files: one study for each reason, and one that can be prepared.
TABLE = "Sample_ID\tDiagnosis\tGlucose\n"
STUDIES = {
    "good": TABLE + "a\tAlzheimer\t1\nb\tcontrol\t2\nc\tcontrol\t4",
    "empty": "\n",
    "header": TABLE.strip(),
    "no_id": "Person\tDiagnosis\tGlucose\na\tAlzheimer\t1",
    "no_dx": "Sample_ID\tAge\tGlucose\na\t70\t1",
    "unlabelled": TABLE + "a\tunknown\t1",
    "wordy": TABLE + "a\tAlzheimer\thigh",
    "negative": TABLE.strip() + "\tUrea\na\tAlzheimer\t-3\t1\nb\tcontrol\t5\t2",
}
EXPECTED = {"empty": "no_lines", "header": "header_only", "no_id": "no_id_column", "no_dx": "no_diagnosis_column",
            "unlabelled": "no_labelled_rows", "wordy": "no_numeric_features", "negative": "dropped_feature"}
ASSAYS = {
    "pair": "Metabolite_name\tRefMet_name\ts1\ts2\nGlucose\tGlucose\t1\t2\nUrea\tUrea\t-5\t2",
    "words": "Metabolite_name\tRefMet_name\tw1\nGlucose\tGlucose\thigh",
    "unknown": "Metabolite_name\tRefMet_name\tu1\nGlucose\tGlucose\t1",
}
STATUS = {"pair": {"s1": "AD", "s2": "CN"}, "words": {"w1": "AD"}, "unknown": {"u1": "??"}}


@pytest.fixture
def made_up(spark, tmp_path):
    texts = {f"{s}/{s}_datatable.txt": t for s, t in (STUDIES | ASSAYS).items()}
    texts |= {f"{s}/{s}_mwtab_1.txt": "\n".join(f'"Sample ID":"{i}","Factors":{{"Cognitive Status":"{v}"}}' for i, v in of.items())
              for s, of in STATUS.items()}
    files = [(n, f"data/raw/{path}", text) for n, (path, text) in enumerate(texts.items())]
    tables = {
        "cohorts": ([(s, "metabolomics", "human", "plasma", f"data/raw/{s}", s, None) for s in STUDIES | ASSAYS],
                    "study_id string, data_type string, species string, matrix string, raw_dir string, processed_prefix string, notes string"),
        "raw_files": ([(n, path, len(text)) for n, path, text in files], "file_id long, path string, size_bytes long"),
        "export_lines": ([(n, at, path.split("/")[2], line) for n, path, text in files for at, line in enumerate(text.split("\n"), 1)],
                         "file_id long, line_no long, study_id string, line string"),
        "feature_aliases": ([("glc", "Glucose", None)], "alias string, canonical string, pathway string"),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        if name == "raw_files":
            df = df.selectExpr("*", "timestamp'2020-01-01' as modified_at")
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_every_reason_in_every_profile(spark, made_up):
    found = {}
    for r in jobs.quarantine_inputs(spark, made_up).collect():
        found.setdefault(r["profile"], {}).setdefault(r["study_id"], []).append(r["reason"])
    unread = {s: ["no_id_column"] for s in ASSAYS}
    assert found["expanded"] == {s: [r] for s, r in EXPECTED.items()} | unread
    # Other profiles take logs of nothing or of other values, and find ids and diagnoses by their own rules.
    merged = {s: [r] for s, r in EXPECTED.items() if s not in ("negative", "no_id")} | {s: ["no_diagnosis_column"] for s in ASSAYS}
    assert found["merged"] == merged
    tables = {"empty": ["no_lines"], "header": ["header_only"]} | {s: ["no_id_column"] for s in STUDIES if s not in ("empty", "header")}
    assert found["intersect"] == tables | {"words": ["no_numeric_features"], "unknown": ["no_labelled_rows"]}
    # The paired profile takes a datatable only if it has data.
    del tables["empty"], tables["header"]
    assert found["paired"] == tables | {"words": ["no_numeric_features"], "unknown": ["no_labelled_rows"], "pair": ["dropped_feature"]}


def test_prepared_matrix_lists_what_it_lacks(spark, made_up, tmp_path):
    jobs.prepare_expanded(spark, made_up, str(tmp_path / "out"))
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects"))
    assert {r["study_id"] for r in rejects.collect()} == set(EXPECTED) | set(ASSAYS)


def test_no_prepared_study_has_samples_to_score(spark, made_up, tmp_path):
    for name in ("cohorts", "raw_files", "export_lines", "feature_aliases"):
        rows = spark.read.parquet(f"{made_up}/{name}.parquet")
        (rows.filter("study_id = 'wordy'") if name == "cohorts" else rows).write.parquet(f"{tmp_path}/one/{name}.parquet")
    scored = jobs.score_undiagnosed_samples(spark, f"{tmp_path}/one")
    assert scored.columns == ["study_id", "sample_id", "diagnosis", "score", "prediction"] and scored.isEmpty()
