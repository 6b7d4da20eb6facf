"""Comparing a Spark result with the result of reference SQL in DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ("cohorts", "feature_aliases", "raw_files", "export_lines", "run_records",
          "search_responses", "model_scores")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same(df, sql: str, data_dir: str) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row: {g} vs {w}"
