"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from distrilake.sources.feeds import FEED_SCHEMAS, feed_path


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every feed of ``folder`` as a view."""
    con = duckdb.connect()
    for name in FEED_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feed_path(folder, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return float(f"{f:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against DuckDB SQL."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = normalized(cur.fetchall())
    got = normalized(spark_df.collect())
    if list(spark_df.columns) != names:
        return False, f"columns differ: spark {spark_df.columns} sql {names}"
    if got == expected:
        return True, f"{len(got)} rows equal"
    got_set, expected_set = set(got), set(expected)
    missing = [r for r in expected if r not in got_set][:3]
    extra = [r for r in got if r not in expected_set][:3]
    return False, f"spark {len(got)} rows, sql {len(expected)}; missing {missing}; extra {extra}"
