"""Compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from tests.conftest import TABLES


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def one(v):
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return repr(round(float(v), 6))
        return repr(v)
    return tuple((v is None, one(v)) for v in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b) or a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    columns = list(spark_df.columns)
    assert columns == list(expected.columns), (columns, list(expected.columns))
    got = _rows(spark_df.toPandas(), columns)
    exp = _rows(expected, columns)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert all(_close(x, y) for x, y in zip(g, e)), f"\n got {g}\n exp {e}"
