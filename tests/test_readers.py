"""The export readers against a plain-Python reading of the same lines.

The Python side reads each file's lines in order and splits them with the
``csv`` module: an independent, per-file version of what the Spark jobs do
over all files at once.
"""

from __future__ import annotations

import csv
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cohortlens import jobs
from cohortlens.sources import exports

ID_CANDIDATES = ["Sample", "Sample_ID", "SampleID", "Subject_ID", "SubjectID", "ID"]
DIAGNOSIS_CANDIDATES = ["Diagnosis", "Group", "Condition", "Disease", "dx"]


def unwrap(line: str) -> str:
    line = line.replace("<html><body><pre>", "").replace("</pre></body></html>", "")
    return line[:-1] if line.endswith("\r") else line


def split(line: str, delim: str) -> list[str]:
    return next(csv.reader([line], delimiter=delim, quotechar='"'))


def files_of(data_dir: str) -> dict[int, list[tuple[int, str]]]:
    t = pq.read_table(os.path.join(data_dir, "export_lines.parquet"), columns=["file_id", "line_no", "line"])
    out = defaultdict(list)
    for f, n, line in zip(*(t.column(c).to_pylist() for c in ("file_id", "line_no", "line"))):
        out[f].append((n, unwrap(line)))
    return {f: sorted(v) for f, v in out.items()}


def formats(files):
    out = {}
    for f, lines in files.items():
        texts = [x for _, x in lines]
        if not any(x.strip() for x in texts):
            continue
        delim = "\t" if sum(x.count("\t") for x in texts) >= sum(x.count(",") for x in texts) else ","
        header_no, header = next((n, x) for n, x in lines if x.strip() and not x.startswith("#"))
        fields = [h.strip() for h in split(header, delim)]
        layout = "feature_major" if {"Metabolite_name", "RefMet_name"} <= set(fields) else "sample_major"
        out[f] = (delim, header_no, fields, layout)
    return out


def resolve(fields, candidates):
    low = [h.lower() for h in fields]
    for cand in candidates:
        for i, h in enumerate(low):
            if h == cand.lower():
                return i
    for cand in candidates:
        for i, h in enumerate(low):
            if cand.lower() in h:
                return i
    return None


def expected_sample_major(files, fmts):
    rows = []
    for f, (delim, header_no, fields, layout) in fmts.items():
        if layout != "sample_major":
            continue
        i_id, i_dx = resolve(fields, ID_CANDIDATES), resolve(fields, DIAGNOSIS_CANDIDATES)
        if i_id is None or i_dx is None:
            continue
        for n, x in files[f]:
            if n <= header_no or not x.strip() or x.startswith("#"):
                continue
            cells = split(x, delim)
            get = (lambda k: cells[k] if k < len(cells) else None)
            sid = get(i_id).strip() if get(i_id) is not None else None
            dx = get(i_dx).strip() if get(i_dx) is not None else None
            for k, name in enumerate(fields):
                if k in (i_id, i_dx):
                    continue
                rows.append((f, n, sid, dx, name, get(k)))
    return rows


def expected_feature_major(files, fmts, study_of):
    rows = []
    for f, (delim, header_no, fields, layout) in fmts.items():
        if layout != "feature_major":
            continue
        body = [(n, x) for n, x in files[f] if x.strip()]
        header = [h.strip() for h in split(body[0][1], delim)]
        i_m, i_r = header.index("Metabolite_name"), header.index("RefMet_name")
        for n, x in body[1:]:
            cells = split(x, delim)
            if cells and cells[0].strip().lower() == "factors":
                continue
            get = (lambda k: cells[k] if k < len(cells) else None)
            m = (get(i_m) or "").strip() or None
            r = (get(i_r) or "").strip() or None
            for k, name in enumerate(header):
                if k in (i_m, i_r):
                    continue
                rows.append((f, study_of.get(f), n, m, r, name, get(k)))
    return rows


def study_ids(data_dir):
    t = pq.read_table(os.path.join(data_dir, "export_lines.parquet"), columns=["file_id", "study_id"])
    out = {}
    for f, s in zip(t.column("file_id").to_pylist(), t.column("study_id").to_pylist()):
        if s is not None:
            out[f] = max(out.get(f, s), s)
    return out


def key(r):
    return tuple((x is None, str(x)) for x in r)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sniff_format(spark, request, which):
    d = request.getfixturevalue(which)
    fmts = formats(files_of(d))
    want = sorted(((f, "tab" if v[0] == "\t" else "comma", v[3], len(v[2])) for f, v in fmts.items()), key=key)
    got = sorted((tuple(r) for r in jobs.sniff_format(spark, d).collect()), key=key)
    got = [(f, "tab" if dl in ("\t", "tab") else "comma", lay, n) for f, dl, lay, n in got]
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_read_sample_major(spark, request, which):
    d = request.getfixturevalue(which)
    files = files_of(d)
    want = sorted(expected_sample_major(files, formats(files)), key=key)
    got = sorted((tuple(r) for r in jobs.read_sample_major(spark, d).collect()), key=key)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_read_feature_major(spark, request, which):
    d = request.getfixturevalue(which)
    files = files_of(d)
    want = sorted(expected_feature_major(files, formats(files), study_ids(d)), key=key)
    got = sorted((tuple(r) for r in jobs.read_feature_major(spark, d).collect()), key=key)
    assert len(got) == len(want)
    assert got == want


MERGED_ID = ["sample", "subject", "patient", "participant"]
MERGED_DIAGNOSIS = ["disease", "diagnosis", "phenotype", "condition", "group"]


def first_keyword(fields, keywords):
    low = [h.lower() for h in fields]
    for kw in keywords:
        for i, h in enumerate(low):
            if kw in h:
                return i
    return None


def roles(fmts):
    out = {}
    for f, (delim, header_no, fields, layout) in fmts.items():
        if layout != "sample_major":
            continue
        out[("expanded", f)] = (resolve(fields, ID_CANDIDATES), resolve(fields, DIAGNOSIS_CANDIDATES))
        out[("merged", f)] = (first_keyword(fields, MERGED_ID), first_keyword(fields, MERGED_DIAGNOSIS))
        out[("intersect", f)] = (first_keyword(fields, ["sample"]), None)
    return out


def data_lines(files, fmts, f):
    header_no = fmts[f][1]
    return [(n, x) for n, x in files[f] if n > header_no and x.strip() and not x.startswith("#")]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_resolve_column_roles(spark, request, which):
    d = request.getfixturevalue(which)
    fmts = formats(files_of(d))
    name = (lambda f, i: None if i is None else fmts[f][2][i])
    want = sorted(((p, f, name(f, i), name(f, j)) for (p, f), (i, j) in roles(fmts).items()), key=key)
    got = sorted((tuple(r) for r in jobs.resolve_column_roles(spark, d).collect()), key=key)
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_label_keyword_and_synthesized_ids(spark, request, which):
    d = request.getfixturevalue(which)
    files = files_of(d)
    fmts = formats(files)
    r = roles(fmts)
    stems = {}
    t = pq.read_table(os.path.join(d, "raw_files.parquet"), columns=["file_id", "path"])
    for f, p in zip(t.column("file_id").to_pylist(), t.column("path").to_pylist()):
        stems[f] = os.path.splitext(p.rsplit("/", 1)[-1])[0]
    labels, ids = [], []
    for (profile, f), (i_id, i_dx) in r.items():
        if profile != "merged":
            continue
        lines = data_lines(files, fmts, f)
        if i_id is None:
            ids += [(f, n, f"{stems[f]}_{k}") for k, (n, _) in enumerate(lines)]
        if i_dx is None:
            continue
        for n, x in lines:
            cells = split(x, fmts[f][0])
            cell = cells[i_dx] if i_dx < len(cells) else None
            if cell is None:
                continue
            v = cell.lower()
            hit = next((lab for kw, lab in (("alzheim", 1), ("control", 0), ("healthy", 0), ("normal", 0))
                        if kw in v), None)
            if hit is not None:
                labels.append((f, n, cell, hit))
    got = sorted((tuple(x) for x in jobs.label_keyword(spark, d).collect()), key=key)
    assert got == sorted(labels, key=key)
    got_ids = sorted((tuple(x) for x in jobs.synthesize_sample_ids(spark, d).collect()), key=key)
    assert got_ids == sorted(ids, key=key)


NULL_TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def parse(raw):
    import math
    import re
    if raw is None:
        return None
    t = raw.strip()
    if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", t, flags=re.ASCII):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def normalize(name):
    import re
    s = re.sub(r"\s+", "_", name.strip())
    s = re.sub(r"[^0-9A-Za-z_]+", "_", s).strip("_")
    return s or "feature"


def merged_files(d):
    import pyarrow.parquet as pq2
    cohorts = pq2.read_table(os.path.join(d, "cohorts.parquet")).to_pylist()
    raw = pq2.read_table(os.path.join(d, "raw_files.parquet"), columns=["file_id", "path"]).to_pylist()
    out = {}
    for c in cohorts:
        if c["raw_dir"] is None:
            continue
        for r in raw:
            name = r["path"][len(c["raw_dir"]) + 1:]
            if r["path"].startswith(c["raw_dir"] + "/") and name and "/" not in name and name.endswith("_datatable.txt"):
                out[r["file_id"]] = (c["study_id"], r["path"])
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_union_and_dedupe(spark, request, which):
    d = request.getfixturevalue(which)
    files = files_of(d)
    fmts = formats(files)
    r = roles(fmts)
    chosen = merged_files(d)
    stems = {f: os.path.splitext(p.rsplit("/", 1)[-1])[0] for f, (_, p) in chosen.items()}
    union = []
    for f, (study, path) in chosen.items():
        if f not in fmts or fmts[f][3] != "sample_major":
            continue
        i_id, i_dx = r[("merged", f)]
        if i_dx is None:
            continue
        delim, _, fields, _ = fmts[f]
        lines = data_lines(files, fmts, f)
        labelled = []
        for k, (n, x) in enumerate(lines):
            cells = split(x, delim)
            get = (lambda j, cells=cells: cells[j] if j < len(cells) else None)
            dx = get(i_dx)
            lab = None if dx is None else next(
                (lab for kw, lab in (("alzheim", 1), ("control", 0), ("healthy", 0), ("normal", 0)) if kw in dx.lower()),
                None)
            if lab is None:
                continue
            sid = (get(i_id) or "").strip() if i_id is not None else f"{stems[f]}_{k}"
            labelled.append((n, sid, lab, get))
        cols = [j for j in range(len(fields)) if j not in (i_id, i_dx)]
        numeric = [j for j in cols if any(parse(g(j)) is not None for _, _, _, g in labelled
                                          if g(j) is not None and g(j).strip() not in NULL_TOKENS)]
        rightmost = {}
        for j in numeric:
            rightmost[normalize(fields[j])] = j
        for n, sid, lab, get in labelled:
            for name, j in rightmost.items():
                union.append((f, n, sid, name, parse(get(j)), lab, path))
    got = sorted((tuple(x) for x in jobs.union_datasets(spark, d).collect()), key=key)
    assert got == sorted((u[:6] for u in union), key=key)
    first = {}
    for f, n, sid, *_rest in union:
        path = _rest[-1]
        if sid not in first or (path, n) < first[sid][:2]:
            first[sid] = (path, n, f)
    dedup = [(sid, name, v, lab, f, n) for f, n, sid, name, v, lab, path in union if first[sid] == (path, n, f)]
    got = sorted((tuple(x) for x in jobs.dedupe_samples(spark, d).collect()), key=key)
    assert got == sorted(dedup, key=key)


def intersect_files(d):
    import pyarrow.parquet as pq2
    cohorts = pq2.read_table(os.path.join(d, "cohorts.parquet")).to_pylist()
    raw = pq2.read_table(os.path.join(d, "raw_files.parquet"), columns=["file_id", "path"]).to_pylist()
    out = {}
    for c in cohorts:
        if c["raw_dir"] is None:
            continue
        s = c["study_id"]
        for r in raw:
            name = r["path"][len(c["raw_dir"]) + 1:]
            if not (r["path"].startswith(c["raw_dir"] + "/") and name and "/" not in name):
                continue
            if name.startswith(s + "_mwtab"):
                continue
            if name == s + "_datatable.txt" or name.endswith(".txt"):
                out[r["file_id"]] = s
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_merge_assays(spark, request, which):
    d = request.getfixturevalue(which)
    files = files_of(d)
    fmts = formats(files)
    chosen = intersect_files(d)
    aliases = {a["alias"].strip().lower(): a["canonical"]
               for a in pq.read_table(os.path.join(d, "feature_aliases.parquet")).to_pylist()}
    cells = defaultdict(list)
    for f, study, n, m, r, sample, raw in expected_feature_major(files, fmts, {}):
        if f not in chosen:
            continue
        name = r if r is not None else m
        if name is None:
            continue
        feature = aliases.get(name.strip().lower(), name.strip())
        cells[(chosen[f], sample, feature)].append(parse(raw))
    want = []
    for k, vs in cells.items():
        vals = [v for v in vs if v is not None]
        want.append((*k, round(sum(vals) / len(vals), 9) if vals else None))
    got = [(a, b, c, None if v is None else round(v, 9)) for a, b, c, v in
           (tuple(x) for x in jobs.merge_assays(spark, d).collect())]
    assert sorted(got, key=key) == sorted(want, key=key)


def test_lines_stream_without_a_shuffle(spark, small_dir):
    """Only facts of files are exchanged, even where Spark may not broadcast by itself."""
    lines = spark.read.parquet(f"{small_dir}/export_lines.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for read in (exports.read_sample_major, exports.read_feature_major):
            plan = read(lines)._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
