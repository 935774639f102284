"""Helpers shared by the tests: data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

PLANS_DIR = Path(__file__).resolve().parent.parent / "touchline" / "plans"

FOOTBALL_TABLES = ("profiles", "market_value_history", "players_stats", "landed",
                   "competitions", "matches", "holidays", "ledger")


def data_root(name: str = "sf0.01") -> str:
    """Folder of one scale (or of the small ``odd`` copy) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def reference_sql(name: str) -> str:
    return (PLANS_DIR / f"{name}.sql").read_text()


def duck_query(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FOOTBALL_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, (dt.datetime,)):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2:
            return tuple(sorted((k, _norm(x, digits)) for k, x in items))
        return tuple(_norm(x, digits) for x in items)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    pdf = pdf[columns]
    return [tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False, digits: int = 9):
    """Spark result and expected rows hold the same multiset (or sequence)."""
    got_pdf = spark_df.toPandas()
    columns = list(got_pdf.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    got = rows_of(got_pdf, columns, digits)
    want = rows_of(expected, columns, digits)
    if ordered:
        assert got == want, _diff(got, want)
    else:
        assert Counter(got) == Counter(want), _diff(got, want)


def _diff(got, want) -> str:
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
