"""Each query with a stored SQL statement returns the rows that statement computes."""

from __future__ import annotations

import pytest

from ontime import plans
from ontime.plans import catalog
from tests.oracle import assert_same, duckdb_rows

STATEMENTS = plans.statements()
NAMES = sorted(n for n in STATEMENTS if hasattr(catalog, n))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, sf001, name):
    got = getattr(catalog, name)(spark, sf001)
    assert_same(got, duckdb_rows(sf001, STATEMENTS[name]))


@pytest.mark.parametrize("name", [n for n in NAMES if n not in ("label_delays",)])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(catalog, name)(spark, odd_dir)
    assert_same(got, duckdb_rows(odd_dir, STATEMENTS[name]))
