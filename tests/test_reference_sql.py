"""Each query with reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from gridlens.operators import sql
from gridlens.plans import jobs
from gridlens.sources.schemas import RAW_SCHEMAS


def _duck(sf_dir: str, text: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, name)}.parquet')")
    return con.execute(text).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns):
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sql.available())
def test_query_matches_reference_sql(spark, sf_small, name):
    expected = _duck(sf_small, sql.load(name))
    got = getattr(jobs, name)(spark, sf_small)
    assert list(expected.columns) == got.columns
    actual = got.toPandas()
    want, have = _rows(expected, got.columns), _rows(actual, got.columns)
    assert len(want) == len(have)
    for w, h in zip(want, have):
        assert all(_close(x, y) for x, y in zip(w, h)), [(c, x, y) for c, x, y in zip(got.columns, w, h) if not _close(x, y)]
