"""Run reference SQL in DuckDB over a folder of Parquet tables and compare row sets."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("movie_ratings", "movie_lines", "rating_lines", "height_survey")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), "" if x is None else x) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want, label: str = "") -> None:
    g, w = normalized(got), normalized(want)
    assert len(g) == len(w), f"{label}: {len(g)} rows, reference has {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if len(x) != len(y) or not all(close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{label}: {len(bad)} rows differ, first {bad[:3]}"
