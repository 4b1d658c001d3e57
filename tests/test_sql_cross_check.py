"""Spark jobs against their SQL statements run in DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest
from conftest import data_dir

from tidewater.plans import deposits, text

TABLES = ["humidity_lines", "temperature_lines", "action_lines", "purchase_lines", "deposits", "text_lines", "subscription_events"]


def normal(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(v)
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_search_index_equals_sql(spark, name):
    """Logarithms of two engines may differ in the last digit, so weights are compared apart."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW text_lines AS SELECT * FROM read_parquet('{data_dir(name)}/text_lines.parquet')")
    expect = {row[:2]: row[2:] for row in con.sql(text.TEXT_SEARCH_INDEX_SQL).fetchall()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in text.text_search_index(spark, data_dir(name)).collect()}
    assert {k: v[:-1] for k, v in got.items()} == {k: v[:-1] for k, v in expect.items()}
    assert all(math.isclose(v[-1], expect[k][-1], rel_tol=1e-14) for k, v in got.items())
