"""Compare a Spark result with a DuckDB result as multisets of rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("instruments", "bars", "quotes", "articles", "news_payloads", "holdings", "scenarios", "lexicon",
          "fx_rates", "risk_profiles")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]


def close_enough(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close_enough(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-7, abs_: float = 1e-9) -> None:
    """Rows of ``spark_df`` equal ``expected`` as a multiset; columns by name, floats within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a = sorted(rows_of(got, cols), key=_sort_key)
    b = sorted(rows_of(expected, cols), key=_sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not close_enough(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
