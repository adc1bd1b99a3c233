"""Check that each query with a reference SQL version returns the same columns, types and rows."""

import pytest

from rentlens.queries import (
    catalog,
    cleaning_sql,
    extraction_sql,
    market_sql,
    quality_sql,
    releases_sql,
    snapshots_sql,
    streams_sql,
)
from tests.support import assert_same_table, run_sql

SQL_MODULES = (
    extraction_sql,
    snapshots_sql,
    cleaning_sql,
    quality_sql,
    releases_sql,
    market_sql,
    streams_sql,
)
SQL_QUERY_CASES = [
    pytest.param(getattr(module, name.upper()), id=name, marks=pytest.mark.query(name))
    for name, query in catalog().items()
    for module in SQL_MODULES
    if module.__name__ == f"{query.__module__}_sql" and hasattr(module, name.upper())
]


@pytest.mark.parametrize("sql", SQL_QUERY_CASES)
def test_query_matches_reference_sql(result, data_dir, sql):
    assert_same_table(result, run_sql(sql, data_dir))
