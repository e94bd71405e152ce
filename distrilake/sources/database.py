"""Relational sources and sinks: the inventory database and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Extract a table in ``num_partitions`` parallel range queries on ``column``.

    Spark issues one ``WHERE column >= a AND column < b`` query per task; the
    first and last ranges are open-ended, so every row is read exactly once.
    """
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def write_warehouse(df: DataFrame, target: str, table: str | None = None, properties: dict | None = None) -> None:
    """Replace a warehouse table.

    ``target`` is a JDBC URL (``jdbc:...``), in which case ``table`` names the
    relational table, or a lake folder written as Parquet.
    """
    if target.startswith("jdbc:"):
        if not table:
            raise ValueError("a JDBC target needs a table name")
        df.write.jdbc(target, table, mode="overwrite", properties=properties or {})
    else:
        df.write.mode("overwrite").parquet(target)
