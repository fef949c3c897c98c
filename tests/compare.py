"""Helpers that run DuckDB statements over the Parquet tables and compare results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

FEED_TABLES = ["routes", "stops", "trips", "stop_times", "calendar", "calendar_dates", "delay_reports", "delay_history"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(sf_dir: str, sql: str) -> pd.DataFrame:
    return duck(sf_dir).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, tol):
    if type(a) is datetime.date and isinstance(b, datetime.datetime):
        # DuckDB hands dates over as midnights.
        a = datetime.datetime.combine(a, datetime.time())
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) or hasattr(a, "tolist"):
        la = list(a.tolist() if hasattr(a, "tolist") else a)
        lb = list(b.tolist() if hasattr(b, "tolist") else b)
        return len(la) == len(lb) and all(_same(x, y, tol) for x, y in zip(la, lb))
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        a = a.replace(tzinfo=None)
        b = b.replace(tzinfo=None)
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-9):
    """Row-by-row equality of a Spark result and an expected pandas frame."""
    cols = list(expected.columns)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in row) for row in expected.itertuples(index=False, name=None)]
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    if key:
        idx = [cols.index(k) for k in key]
        kf = lambda r: tuple((v is None, "" if v is None else str(v)) for v in (r[i] for i in idx))
    else:
        kf = lambda r: tuple((v is None, "" if v is None else str(v)) for v in r)
    got.sort(key=kf)
    exp.sort(key=kf)
    bad = []
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if not _same(a, b, tol):
                bad.append((c, g, e))
                break
        if len(bad) >= 5:
            break
    assert not bad, "mismatched rows:\n" + "\n".join(f"{c}: got {g}\n   want {e}" for c, g, e in bad)
