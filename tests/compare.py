"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["readings", "meters", "alert_settings", "sensor_minutes", "uploads", "upload_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(con, sql: str) -> pd.DataFrame:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return pd.DataFrame(rel.fetchall(), columns=cols)


def _norm(x):
    if x is None or x is pd.NaT:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if isinstance(x, pd.Timestamp):
        return x.to_pydatetime().replace(tzinfo=None)
    if hasattr(x, "tolist") and not isinstance(x, (str, bytes)):
        return tuple(_norm(y) for y in x.tolist())
    if isinstance(x, (list, tuple)):
        return tuple(_norm(y) for y in x)
    if hasattr(x, "item"):
        return x.item()
    return x


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def frames_match(spark_df, expected: pd.DataFrame, columns=None, rel=1e-9, abs_tol=1e-9):
    """Compare rows as multisets (order ignored), floats within tolerance.

    Returns (ok, message).
    """
    cols = columns or list(expected.columns)
    got_rows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    exp_rows = [tuple(_norm(v) for v in row) for row in expected[cols].itertuples(index=False)]
    if len(got_rows) != len(exp_rows):
        return False, f"row count {len(got_rows)} != {len(exp_rows)}"
    got_rows.sort(key=_key)
    exp_rows.sort(key=_key)
    for g, e in zip(got_rows, exp_rows):
        if not all(_close(a, b, rel, abs_tol) for a, b in zip(g, e)):
            return False, f"first mismatch: got {g} expected {e}"
    return True, "ok"
