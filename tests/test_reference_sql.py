"""Queries compared with their reference SQL, run by DuckDB on the same tables.

Both sides are compared as bags of rows, with the column names and order.
"""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from layerhouse.plans import queries
from layerhouse.plans.reference_sql import available, reference_sql
from tests.conftest import BRONZE_TABLES

LAYER_ONLY = {"dim_customer", "dim_products", "fact_sales"}
NAMES = [n for n in available() if n not in LAYER_ONLY]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in BRONZE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in res.fetchall())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    df = getattr(queries, name)(spark, folder)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    cols, want = _duck(folder, reference_sql(name))
    assert df.columns == cols
    assert got == want, (got - want, want - got)


@pytest.mark.parametrize("name", ["dim_customer", "dim_products"])
def test_dimension_rows_match_reference(spark, odd, name):
    """Every column but the surrogate key, whose order among equal rows is open."""
    df = getattr(queries, name)(spark, odd)
    cols, want = _duck(odd, reference_sql(name))
    assert df.columns == cols
    assert Counter(tuple(r)[1:] for r in df.collect()) == Counter(r[1:] for r in want.elements())
