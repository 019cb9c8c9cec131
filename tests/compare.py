"""Comparing a Spark result with an expected pandas frame as multisets."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd


def duck_query(folder, sql: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-7) -> None:
    cols = list(actual.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = sorted(rows_of(actual, cols), key=lambda r: str(_key(r)))
    e = sorted(rows_of(expected, cols), key=lambda r: str(_key(r)))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, re_)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (c, ra, re_)
            else:
                if hasattr(x, "date") and not hasattr(y, "date"):
                    x = x.date()
                if hasattr(y, "date") and not hasattr(x, "date"):
                    y = y.date()
                assert x == y, (c, ra, re_)
