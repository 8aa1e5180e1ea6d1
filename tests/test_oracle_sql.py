"""Every query with an exact result against its DuckDB oracle SQL."""

import os

import pytest

from labourcost import runs
from labourcost.operators import history_sql, rates_sql, reports_sql, roster_sql, shifts_sql
from labourcost.sinks import published_sql
from tests import compare

MODULES = [history_sql, rates_sql, shifts_sql, roster_sql, reports_sql, published_sql]
CASES = sorted(
    {
        name.lower(): getattr(m, name)
        for m in MODULES
        for name in dir(m)
        if name.isupper() and not name.startswith("_") and name not in ("CTES", "CLOCK", "ISO_DATE", "PERIODS", "MONTHS")
    }.items()
)


@pytest.fixture(scope="module")
def connections(data_root):
    cons = {}
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        if os.path.isdir(path):
            cons[folder] = (path, compare.duckdb_over(path))
    return cons


@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_oracle_sql(spark, connections, name, sql):
    for folder, (path, con) in connections.items():
        got = compare.spark_rows(getattr(runs, name)(spark, path))
        expected = compare.sql_rows(con, sql)
        assert not compare.diff(got, expected), f"{folder}: {compare.diff(got, expected)}"
