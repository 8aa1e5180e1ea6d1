"""Helpers that compare a Spark result with a DuckDB oracle result as multisets."""

import datetime
import decimal
import math

import duckdb

TABLES = ["employees", "timesheets", "employee_lines", "timesheet_lines", "employee_changes", "salary_per_hour"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the staged tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df) -> list:
    return normalised(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> list:
    return normalised(con.execute(sql).fetchall())


def diff(got: list, expected: list, limit: int = 5) -> str:
    """A short description of the multiset difference, empty when equal."""
    if got == expected:
        return ""
    from collections import Counter

    g, e = Counter(got), Counter(expected)
    extra = list((g - e).elements())[:limit]
    missing = list((e - g).elements())[:limit]
    return f"{len(got)} rows vs {len(expected)} expected; unexpected {extra}; missing {missing}"
