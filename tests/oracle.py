"""Run a DuckDB statement over the Parquet tables and compare it with a Spark result."""

import math
import os
import re

import duckdb
import pandas as pd


def duck(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in re.findall(r"[A-Za-z_]+(?=\.parquet)", " ".join(os.listdir(root))):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return ("~null",)
    if v is pd.NaT or v is pd.NA:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        s = v.isoformat()
        return ("t", s[:10] if len(s) >= 10 and s[10:].strip("T0:") == "" else s)
    return ("s", str(v))


def _coarse(v):
    if isinstance(v, tuple) and v and v[0] == "n":
        return ("n", float(f"{v[1]:.6g}"))
    if isinstance(v, tuple) and v and v[0] == "l":
        return ("l", tuple(_coarse(x) for x in v[1]))
    return v


def rows_of(pdf, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: repr(tuple(_coarse(v) for v in r)))


def _close(x, y):
    if x == y:
        return True
    if isinstance(x, tuple) and isinstance(y, tuple) and x and y and x[0] == y[0]:
        if x[0] == "n":
            return math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9)
        if x[0] == "l" and len(x[1]) == len(y[1]):
            return all(_close(a, b) for a, b in zip(x[1], y[1]))
    return False


def _row_close(a, b):
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def assert_same(spark_df, sql: str, root: str, ordered_by=None):
    expected = duck(sql, root)
    cols = list(expected.columns)
    got = spark_df.toPandas()
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"missing columns {missing}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if not _row_close(x, y)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
