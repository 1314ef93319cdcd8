"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import glob
import math
import numbers
import os

import duckdb
import pandas as pd


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _naive_utc(v):
    t = pd.Timestamp(v)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo is not None else t


def _close(a, b, rtol, atol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or hasattr(a, "__len__") and not isinstance(a, str):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (pd.Timestamp,)) or isinstance(b, (pd.Timestamp,)):
        return _naive_utc(a) == _naive_utc(b)
    if isinstance(a, (bool,)) or isinstance(b, (bool,)):
        return bool(a) == bool(b)
    if isinstance(a, numbers.Real) and isinstance(b, numbers.Real):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= atol + rtol * abs(b)
    return str(a) == str(b)


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-9, atol: float = 1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"

    def keyed(df):
        out = {}
        for rec in df.to_dict("records"):
            k = tuple(_norm(rec[c]) for c in keys)
            k = tuple(round(x, 9) if isinstance(x, float) else x for x in k)
            assert k not in out, f"duplicate key {k}"
            out[k] = rec
        return out

    g, e = keyed(got), keyed(expected)
    assert set(g) == set(e), f"keys differ: {sorted(set(g) ^ set(e), key=str)[:5]}"
    bad = []
    for k, rec in e.items():
        for c in expected.columns:
            if not _close(g[k][c], rec[c], rtol, atol):
                bad.append((k, c, g[k][c], rec[c]))
    assert not bad, f"{len(bad)} cells differ, e.g. {bad[:5]}"
