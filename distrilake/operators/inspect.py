"""Quick looks at tables: row counts and repeatable previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count: ``table_name, rows``.

    Each count is a global aggregate (partial per task); the results are
    unioned, so all counts come back from one action.
    """
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` (then every other column, NULLs first) repeatable.

    Spark keeps only the top ``n`` rows of each task before merging them.
    """
    if order_by is None:
        return df.limit(n)
    order = list(order_by) + [c for c in df.columns if c not in order_by]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
