"""Compare a Spark result with the rows a DuckDB query returns over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import duckdb

from dinerflow.tables import TABLE_NAMES, table_path


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(df, folder: str, sql: str) -> int:
    """The Spark DataFrame and the SQL return the same multiset of rows (columns by name)."""
    cols, expected = duckdb_rows(folder, sql)
    got_rows = df.collect()
    assert df.columns == cols or sorted(df.columns) == sorted(cols), (df.columns, cols)
    idx = [cols.index(c) for c in df.columns]
    exp = Counter(tuple(_norm(r[i]) for i in idx) for r in expected)
    got = Counter(tuple(_norm(v) for v in r) for r in got_rows)
    if exp != got:
        missing = list((exp - got).elements())[:5]
        extra = list((got - exp).elements())[:5]
        raise AssertionError(f"rows differ: {len(expected)} expected, {len(got_rows)} got\n"
                             f"missing: {missing}\nextra: {extra}")
    return len(got_rows)
