"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["answer_log", "scoring_log", "content_log", "questions", "lectures",
          "fold_predictions", "run_scores"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                        if os.path.isdir(path) else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if hasattr(v, "tolist") and not hasattr(v, "is_integer"):
        v = v.tolist()
        if isinstance(v, list):
            return tuple(_norm(x) for x in v)
        return _norm(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def compare(spark_df, con, sql: str, tol: float = 1e-6) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty when equal)."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    problems = []
    if list(want.columns) != cols:
        problems.append(f"columns differ: spark {cols} duckdb {list(want.columns)}")
        return problems
    a = sorted(rows_of(got, cols), key=repr)
    b = sorted(rows_of(want, cols), key=repr)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} duckdb {len(b)}")
    bad = 0
    for x, y in zip(a, b):
        for i, (u, v) in enumerate(zip(x, y)):
            same = u == v or (isinstance(u, float) and isinstance(v, (float, int)) and abs(u - v) <= tol * max(1, abs(v)))
            if not same:
                bad += 1
                if bad <= 5:
                    problems.append(f"{cols[i]}: spark {u!r} duckdb {v!r} in {x} vs {y}")
                break
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
