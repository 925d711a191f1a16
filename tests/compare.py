"""Result comparison helpers: order-free, with a tolerance for floating point."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "graphs", "nodes", "edge_lines", "cell_updates", "vectors", "vector_blocks",
    "lineitem", "orders", "customer", "supplier", "part", "nation",
]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12):
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(ref_df.columns), (cols, list(ref_df.columns))
    float_cols = [c for c in cols if pd.api.types.is_float_dtype(spark_df[c]) or pd.api.types.is_float_dtype(ref_df[c])]
    key_cols = [c for c in cols if c not in float_cols]
    a = _rows(spark_df, key_cols + float_cols)
    b = _rows(ref_df, key_cols + float_cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    nk = len(key_cols)
    for ra, rb in zip(a, b):
        assert ra[:nk] == rb[:nk], (ra, rb)
        for x, y in zip(ra[nk:], rb[nk:]):
            if x is None or y is None:
                assert x is None and y is None, (ra, rb)
            else:
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
