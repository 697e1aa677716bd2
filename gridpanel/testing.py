"""Test helpers: the folder of the tables, and comparing a Spark result with a DuckDB statement over them."""

from __future__ import annotations

import glob
import math
import os

import pandas as pd


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


def duckdb_connection(root: str):
    """An in-memory DuckDB with every ``root/*.parquet`` table as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_float_dtype(s):
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else round(v, digits))
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        else:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else
                           (round(v, digits) if isinstance(v, float) else str(v)))
    return out


def frames_equal(left: pd.DataFrame, right: pd.DataFrame, digits: int = 6) -> tuple[bool, str]:
    """Order-insensitive equality of two tables after rounding floats to ``digits``."""
    if list(left.columns) != list(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = _normalise(left, digits).astype(str)
    b = _normalise(right, digits).astype(str)
    cols = list(a.columns)
    a = a.sort_values(cols).reset_index(drop=True)
    b = b.sort_values(cols).reset_index(drop=True)
    diff = (a != b).any(axis=1)
    if diff.any():
        i = int(diff.idxmax())
        return False, f"{int(diff.sum())} rows differ; first: {a.iloc[i].to_dict()} vs {b.iloc[i].to_dict()}"
    return True, ""


def compare_in_duckdb(con, spark_df, sql: str, scratch: str, digits: int = 6) -> tuple[bool, str]:
    """Compare a Spark result with a DuckDB statement without collecting either.

    The Spark rows are written as Parquet under ``scratch`` and DuckDB takes
    the multiset difference in both directions after rounding doubles.
    """
    spark_df.write.mode("overwrite").parquet(scratch)
    left = f"read_parquet('{scratch}/*.parquet')"
    cols_l = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM {left}").fetchall()]
    desc_r = con.execute(f"DESCRIBE {sql}").fetchall()
    cols_r = [r[0] for r in desc_r]
    if cols_l != cols_r:
        return False, f"columns differ: {cols_l} vs {cols_r}"
    types = {r[0]: r[1] for r in desc_r}

    def proj(alias: str) -> str:
        out = []
        for c in cols_r:
            q = f'{alias}."{c}"'
            if types[c] in ("DOUBLE", "FLOAT"):
                out.append(f"CASE WHEN isnan({q}) THEN NULL ELSE round({q}, {digits}) END AS \"{c}\"")
            else:
                out.append(f"CAST({q} AS VARCHAR) AS \"{c}\"")
        return ", ".join(out)

    a = f"SELECT {proj('l')} FROM {left} l"
    b = f"SELECT {proj('r')} FROM ({sql}) r"
    n_a = con.execute(f"SELECT count(*) FROM {left}").fetchone()[0]
    n_b = con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
    if n_a != n_b:
        return False, f"row counts differ: {n_a} vs {n_b}"
    only_a = con.execute(f"SELECT count(*) FROM ({a} EXCEPT ALL {b})").fetchone()[0]
    if only_a:
        sample = con.execute(f"SELECT * FROM ({a} EXCEPT ALL {b}) LIMIT 2").fetchall()
        other = con.execute(f"SELECT * FROM ({b} EXCEPT ALL {a}) LIMIT 2").fetchall()
        return False, f"{only_a} rows differ: {sample} vs {other}"
    return True, ""
