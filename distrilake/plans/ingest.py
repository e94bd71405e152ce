"""Ingestion jobs: landing every source, lake layout by load date and load
id, range extraction, CRM landing and merging, exports and view publishing."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from distrilake.operators import star
from distrilake.operators.cleaning import clean_sales
from distrilake.operators.reconcile import current_accounts, flatten_crm
from distrilake.plans.common import as_text, counted, log, restore_types, rows_of
from distrilake.plans.facts import Facts
from distrilake.plans.star import store_sales_and_deliveries
from distrilake.sources.database import read_jdbc
from distrilake.sources.feeds import FEED_SCHEMAS, read_feed
from distrilake.sources.files import (
    read_csv_inferred,
    read_json,
    read_csv_strings,
    write_csv,
    write_csv_single,
    write_parquet,
    write_partitioned,
)
from distrilake.sources.lake import Lake, escape_partition, path_exists, source_id
from distrilake.sources.catalog import append_load, create_view, forget_other_kind

SOURCES = ("ventas_raw", "entregas_gps", "movimientos_inventario", "cuentas_crm")


def _land_one(spark: SparkSession, folder: str, source: str, load_date: str) -> tuple:
    try:
        df, obs = counted(read_feed(spark, folder, source), source)
        write_parquet(df, Lake(spark).bronze("sources", source, f"load_date={load_date}"))
        return (source, "ok", rows_of(obs))
    except Exception as exc:
        log.error("landing %s failed: %s", source, exc)
        return (source, "failed", None)


def land_sources(spark: SparkSession, folder: str, load_date: str | None = None, sources=SOURCES) -> DataFrame:
    """Land each source under its own folder and the load date, independently.

    The sources are written concurrently (Spark runs the jobs side by side);
    a missing or failing source is reported as 'failed' and does not stop
    the others.  The status table is written next to the landed data.
    """
    load_date = load_date or dt.date.today().isoformat()
    with ThreadPoolExecutor(max_workers=max(1, len(sources))) as pool:
        results = list(pool.map(lambda s: _land_one(spark, folder, s, load_date), sources))
    status = spark.createDataFrame(results, "source string, status string, rows bigint")
    path = Lake(spark).bronze("_status", f"load_date={load_date}")
    write_parquet(status.coalesce(1), path)
    return spark.read.parquet(path)


def write_by_load_date(spark: SparkSession, folder: str) -> DataFrame:
    """Land sales under ``ventas/load_date=...``; a rerun replaces only its dates.

    Returns rows and files per load date written by this run, read back from
    the zone; the join on the written dates prunes the other partitions.
    """
    raw = read_feed(spark, folder, "ventas_raw").withColumn("load_date", F.to_date("recibido"))
    path = Lake(spark).path("lake", "ventas")
    write_partitioned(raw, path, "load_date")
    written = raw.select("load_date").distinct()
    back = spark.read.parquet(path).join(written, "load_date", "left_semi")
    return back.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("archivo").alias("files")
    )


def write_silver_history(spark: SparkSession, raw: DataFrame, path: str) -> T.StructType:
    """Clean each export file's rows and keep them under ``<path>/load_id=<archivo>``.

    A load that is already kept is never written again, whatever ``raw`` holds
    for it.  Returns the history's row schema.
    """
    silver = clean_sales(raw).withColumnRenamed("archivo", "load_id")
    schema = silver.schema
    if path_exists(spark, path):
        kept = spark.read.schema(schema).parquet(path).select("load_id").distinct()
        silver = silver.join(kept, "load_id", "left_anti").select(*schema.names)
    write_partitioned(silver, path, "load_id")
    return schema


SILVER_HISTORY_COLUMNS = (
    "load_id", "id_factura", "linea", "fecha", "producto", "cliente", "cantidad", "valor",
    "vendedor", "observacion", "recibido",
)


def read_silver_load(spark: SparkSession, path: str, load_id: str, schema: T.StructType) -> DataFrame:
    """One past load: only the ``load_id=<L>`` folder is listed and read.

    The partition column comes back through partition discovery against the
    history's base path; an unknown load gives an empty result.
    """
    part = f"{path}/load_id={escape_partition(load_id)}"
    try:
        one = spark.read.option("basePath", path).schema(schema).parquet(part)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        one = spark.createDataFrame([], schema)
    return one.select(*SILVER_HISTORY_COLUMNS)


def silver_load_history(spark: SparkSession, folder: str, load_id: str | None = None) -> DataFrame:
    """Keep silver per load id and read back one load (default: the latest file).

    Each export folder has a history of its own.
    """
    raw = read_feed(spark, folder, "ventas_raw")
    path = Lake(spark).for_source("silver", "ventas_history", folder)
    schema = write_silver_history(spark, raw, path)
    if load_id is None:
        load_id = raw.agg(F.max("archivo")).first()[0] or ""
    return read_silver_load(spark, path, load_id, schema)


def extract_inventory(
    spark: SparkSession,
    folder: str,
    parts: int = 8,
    url: str | None = None,
    table: str = "movimientos_inventario",
    properties: dict | None = None,
) -> DataFrame:
    """Extract movements in parallel id ranges into bronze, one row per movement.

    The export is scanned once and shuffled into ranges of ``movimiento_id``
    whose borders follow the ids found, so uneven ids still spread evenly and
    the number of tasks follows the data; repeated rows meet in their range and
    collapse there.  Given a JDBC ``url``, the movements come from the inventory
    database instead: the bounds from one ``min/max`` query, then ``parts``
    parallel range queries.
    """
    if url is not None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN(movimiento_id) AS lo, MAX(movimiento_id) AS hi FROM {table}) b", properties=properties or {}
        ).first()
        source = read_jdbc(spark, url, table, "movimiento_id", int(bounds[0] or 0), int(bounds[1] or 0), parts, properties)
        source = restore_types(source, FEED_SCHEMAS["movimientos_inventario"])
        path = Lake(spark).bronze("movimientos_inventario")
        write_parquet(source.dropDuplicates(["movimiento_id"]), path)
        return spark.read.parquet(path)
    source = read_feed(spark, folder, "movimientos_inventario")
    extracted = source.repartitionByRange("movimiento_id").dropDuplicates(["movimiento_id"])
    path = Lake(spark).bronze("movimientos_inventario")
    write_parquet(extracted, path)
    return spark.read.parquet(path)


def land_crm_accounts(spark: SparkSession, folder: str, json_path: str | None = None) -> DataFrame:
    """Land the CRM export flat (contact fields pulled out), repeats included.

    The export is read with the declared schema, from the folder's Parquet
    file or, with ``json_path``, from JSON lines.  JSON lines that do not
    fit the schema are written with their raw text to
    ``bronze/cuentas_crm_rejects`` and counted in the log, not dropped.
    """
    lake = Lake(spark)
    if json_path is None:
        accounts = read_feed(spark, folder, "cuentas_crm")
    else:
        read = read_json(spark, json_path, FEED_SCHEMAS["cuentas_crm"])
        rejects, obs = counted(read.filter(F.col("_corrupt_record").isNotNull()).select("crm_id", "_corrupt_record"), "crm_rejects")
        write_parquet(rejects, lake.bronze("cuentas_crm_rejects"))
        log.info("land_crm_accounts: %d export lines do not fit the schema", rows_of(obs))
        accounts = read.filter(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    path = lake.bronze("cuentas_crm")
    write_parquet(flatten_crm(accounts), path)
    return spark.read.parquet(path)


def upsert_crm_accounts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the CRM export into the accounts table; the latest saved version of each account counts.

    ``table`` names the catalog table that keeps all saved versions, one
    partition per load; by default each export folder feeds its own.  Loading
    a batch again, or an older one after a newer one, changes nothing.
    """
    table = table or f"lake.cuentas_crm_{source_id(folder)}"
    append_load(spark, table, flatten_crm(read_feed(spark, folder, "cuentas_crm")))
    return current_accounts(spark.table(table))


def silver_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export silver sales as one CSV file with a header; read it back as text.

    Values are written in their canonical text form (dates yyyy-MM-dd), NULL
    as an empty field.  Unless a value spans lines, which the write finds out,
    every line is a row and several tasks share the reading of the file.
    """
    clean = as_text(clean_sales(read_feed(spark, folder, "ventas_raw")))
    path = Lake(spark).path("exports", "ventas_clean_csv")
    breaks = Observation("csv_line_breaks")
    spans_lines = F.concat_ws("", *clean.columns).rlike("[\r\n]")
    write_csv_single(clean.observe(breaks, F.bool_or(spans_lines).alias("found")), path)
    return read_csv_strings(spark, path, multiLine=breaks.get.get("found") is not False)


def sales_feed_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales export as CSV, read it back with inferred types, list them."""
    path = Lake(spark).path("exports", "ventas_raw_csv")
    write_csv(read_feed(spark, folder, "ventas_raw"), path)
    inferred = read_csv_inferred(spark, path)
    rows = [(f.name, f.dataType.simpleString()) for f in inferred.schema.fields]
    return spark.createDataFrame(rows, "column string, inferred_type string")


#: Dashboard views over the stored facts: the rows of ``sales_by_region`` and ``delivery_compliance_by_route``.
KPI_VIEWS = {
    "ww_ventas_region": """
        SELECT region, CAST(sum(valor) AS decimal(28,2)) AS amount, sum(cantidad) AS units,
               count(DISTINCT id_factura) AS invoices, count(DISTINCT cliente) AS customers
        FROM dw.fact_ventas GROUP BY region""",
    "ww_cumplimiento_ruta": """
        SELECT ruta, count(*) AS invoices, count_if(coalesce(on_time, false)) AS on_time,
               count_if(coalesce(on_time, false)) / count(*) AS on_time_rate
        FROM dw.fact_entregas WHERE attempt = 1 GROUP BY ruta""",
}


def publish_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the lake's ``views`` zone and make it what SQL readers find under ``name``."""
    forget_other_kind(spark, name, view=False)
    df.write.mode("overwrite").option("path", Lake(spark).path("views", name)).saveAsTable(name)
    return spark.table(name)


def publish_kpi_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard views for all sessions of the catalog and report their sizes.

    The views of sales and deliveries follow the stored facts, whatever
    updates these; here they are stored from an export folder first.
    ``ww_stock`` is written as a table.
    """
    store_sales_and_deliveries(spark, folder)
    published = {name: create_view(spark, name, query) for name, query in KPI_VIEWS.items()}
    published["ww_stock"] = publish_table(spark, star.stock_status(Facts(spark, folder).movements), "ww_stock")
    sizes = None
    for name, view in published.items():
        size = view.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("view_name"), F.lit(name == "ww_stock").alias("materialized"), "rows"
        )
        sizes = size if sizes is None else sizes.unionByName(size)
    return sizes
