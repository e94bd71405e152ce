"""Gold join of clean sales to GPS events, and its audit without the join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_deliveries(sales: DataFrame, gps: DataFrame, key: str = "id_factura") -> DataFrame:
    """Inner equi-join on the raw key; m sales rows x n GPS rows per key.

    GPS columns whose names clash with sales columns get a ``gps_`` prefix.
    Both sides grow with the data, so Spark shuffles them on the key (or
    broadcasts the GPS side when its measured size allows); adaptive
    execution splits a skewed key.
    """
    clashes = {c: f"gps_{c}" for c in gps.columns if c != key and c in sales.columns}
    right = gps.withColumnsRenamed(clashes) if clashes else gps
    return sales.join(right, key, "inner")


def key_counts(left: DataFrame, right: DataFrame, key: str = "id_factura") -> DataFrame:
    """Per-key row counts of both sides, from one shuffle of the two key columns.

    The two sides are tagged, unioned and aggregated (partially on the map
    side), instead of being joined.  Returns ``key, l, r``.
    """
    tagged = left.select(F.col(key), F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(F.col(key), F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    return tagged.groupBy(key).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))


def join_counts(left: DataFrame, right: DataFrame, key: str = "id_factura") -> DataFrame:
    """left_rows, right_rows, joined_rows and matched_keys of an inner join.

    ``joined_rows`` is the sum over keys of left x right counts, equal to the
    inner join's row count without building it.  NULL keys never match.
    """
    counts = key_counts(left, right, key)
    matched = F.col(key).isNotNull() & (F.col("l") > 0) & (F.col("r") > 0)
    return counts.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("right_rows"),
        F.coalesce(F.sum(F.when(matched, F.col("l") * F.col("r"))), F.lit(0))
        .cast("bigint")
        .alias("joined_rows"),
        F.count_if(matched).alias("matched_keys"),
    )
