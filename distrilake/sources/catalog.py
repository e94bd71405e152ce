"""Tables and views in the session's catalog, among them tables that grow by whole loads."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from distrilake.sources.lake import Lake, path_exists

LOAD_ID = "load_id"


def table_folder(spark: SparkSession, name: str) -> str:
    """Where the rows of ``name`` (``schema.table``) lie in the lake."""
    return Lake(spark).path("tables", *name.split("."))


def loads_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """The catalog table ``name`` with all its loads, made if there is none.

    A session without a metastore knows no tables of earlier ones; it takes
    the loads that it finds in the table's folder.
    """
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != LOAD_ID)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.split('.')[0]}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {LOAD_ID} string) USING parquet "
            f"PARTITIONED BY ({LOAD_ID}) LOCATION '{table_folder(spark, name)}'"
        )
        if path_exists(spark, table_folder(spark, name)):
            spark.catalog.recoverPartitions(name)
    return spark.table(name)


def append_load(spark: SparkSession, name: str, df: DataFrame) -> str:
    """Add the rows of ``df`` to the catalog table ``name`` as one load; returns its id.

    They are written to a folder of their own, which then becomes a partition
    of the table.  A load that stops before that adds nothing, and loads that
    overlap cannot lose each other's rows.  Ids sort by time.
    """
    loads_table(spark, name, df.schema)
    load = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    folder = f"{table_folder(spark, name)}/{LOAD_ID}={load}"
    df.write.parquet(folder)
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({LOAD_ID} = '{load}') LOCATION '{folder}'")
    return load


def forget_other_kind(spark: SparkSession, name: str, view: bool) -> None:
    """Take ``name`` from the catalog if it is a table where a view is wanted, or the reverse.  Files stay."""
    if spark.catalog.tableExists(name) and (spark.catalog.getTable(name).tableType == "VIEW") != view:
        spark.sql(f"DROP {'TABLE' if view else 'VIEW'} {name}")


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Make ``name`` a lasting view of ``query`` for every session of the catalog."""
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.split('.')[0]}")
    forget_other_kind(spark, name, view=True)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)
