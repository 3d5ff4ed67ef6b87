"""Compare a Spark DataFrame with the rows DuckDB returns for reference SQL."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb
import pandas as pd

RAW_TABLES = ("weekly_ops", "category_ops", "ops_units", "category_params")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime) and v.tzinfo is not None:
        v = v.astimezone(timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__ if v is not None else ""), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-6, ordered: bool = False):
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b, rel, abs_), f"column {c}: {a!r} != {b!r} in row {g}"
