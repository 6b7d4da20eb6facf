"""Name and value rules applied by the jobs, against the same rules in plain
Python over the (separately checked) reader outputs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from cohortlens import jobs
from tests.test_readers import NULL_TOKENS, key, normalize, parse
from cohortlens.operators.features import EARLY_LINES, detect_numeric_features


def norm_rows(rows):
    return sorted((tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r)
                   for r in rows), key=key)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_name_and_value_jobs(spark, request, which):
    d = request.getfixturevalue(which)
    sm = jobs.read_sample_major(spark, d).collect()
    fm = jobs.read_feature_major(spark, d).collect()

    raws = {r["raw"] for r in sm} | {r["raw"] for r in fm}
    assert norm_rows(jobs.coerce_numeric(spark, d).collect()) == norm_rows((x, parse(x)) for x in raws)

    names = {r["feature"] for r in sm}
    assert norm_rows(jobs.normalize_feature_names(spark, d).collect()) == norm_rows(
        (n, normalize(n)) for n in names)

    triples = {(r["file_id"], r["metabolite_name"], r["refmet_name"]) for r in fm}
    assert norm_rows(jobs.preferred_feature_name(spark, d).collect()) == norm_rows(
        (f, m, r, r if r is not None else m) for f, m, r in triples)

    paths = dict(zip(*(pq.read_table(os.path.join(d, "raw_files.parquet"), columns=["file_id", "path"])
                       .column(c).to_pylist() for c in ("file_id", "path"))))
    study = {r["file_id"]: r["study_id"] for r in fm}
    stem = {f: os.path.splitext(p.rsplit("/", 1)[-1])[0] for f, p in paths.items()}
    want = [(f, m, r, f"{study[f]}_{stem[f]}_" + normalize(f"{m if m is not None else 'unknown'}__{r or ''}"))
            for f, m, r in triples]
    assert norm_rows(jobs.namespace_features(spark, d).collect()) == norm_rows(want)

    aliases = {a["alias"].strip().lower(): a["canonical"]
               for a in pq.read_table(os.path.join(d, "feature_aliases.parquet")).to_pylist()}
    all_names = names | {r if r is not None else m for _, m, r in triples if (r or m) is not None}
    assert norm_rows(jobs.harmonize_synonyms(spark, d).collect()) == norm_rows(
        (n, aliases.get(n.strip().lower(), n.strip())) for n in all_names)


def test_detect_numeric_expanded(spark, small_dir):
    cells = [r for r in jobs.read_sample_major(spark, small_dir).collect()]
    labels = {(r["file_id"], r["row_no"]) for r in jobs.label_substring(spark, small_dir).collect()}
    by_col = {}
    for r in sorted(cells, key=lambda r: r["row_no"]):
        if (r["file_id"], r["row_no"]) not in labels:
            continue
        v = r["raw"]
        if v is None or v.strip() in NULL_TOKENS:
            by_col.setdefault((r["file_id"], r["feature"]), [])
            continue
        by_col.setdefault((r["file_id"], r["feature"]), []).append(v)
    want = {k: bool(vs) and all(parse(v) is not None for v in vs[:5]) for k, vs in by_col.items()}
    got = {(r["file_id"], r["feature"]): r["numeric"]
           for r in jobs.detect_numeric_features(spark, small_dir).collect() if r["profile"] == "expanded"}
    assert got == want


def test_numeric_columns_beyond_the_first_lines(spark):
    """Made-up columns whose first five cells lie in the first lines, after them, or on both sides."""
    late = EARLY_LINES + 1
    columns = {"early": [(n, "1") for n in range(1, 6)] + [(late, "x")],
               "late": [(n, "NA") for n in range(1, 9)] + [(late + n, "2.5") for n in range(5)] + [(late + 9, "x")],
               "both": [(1, "1"), (2, "2"), (late, "x")],
               "few": [(3, "7"), (late, "")],
               "bad": [(1, "x")] + [(n, "1") for n in range(2, 9)],
               "none": [(1, "NA"), (late, None)]}
    rows = [(1, name, n, raw) for name, cells in columns.items() for n, raw in cells]
    cells = spark.createDataFrame(rows, "file_id long, feature string, row_no long, raw string")
    got = {r["feature"]: r["numeric"] for r in detect_numeric_features(cells, "expanded").collect()}
    assert got == {"early": True, "late": True, "both": False, "few": True, "bad": False, "none": False}
