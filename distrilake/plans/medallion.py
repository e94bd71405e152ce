"""The load from raw feeds to the warehouse delivery fact, stage by stage.

bronze (all-text copies of the feeds) -> silver (clean sales) -> gold (clean
sales joined to GPS events) -> warehouse (the delivery fact).  Every stage
reads what the previous one wrote and counts its rows while writing.

A whole load keeps its layers under ``<layer>/load_id=<id>/<table>``; the
single-stage jobs keep the current table at ``<layer>/<table>``.  The two
never nest, so replacing one never touches the other.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distrilake.operators.cleaning import (
    cast_sale_numbers,
    clean_sales as clean_sales_rows,
    dedup_rows,
    drop_incomplete,
    normalize_sale_text as normalize_rows,
    parse_dates,
)
from distrilake.operators.inspect import preview, row_counts
from distrilake.operators.joins import enrich_deliveries as join_gps, join_counts
from distrilake.operators.warehouse import fact_deliveries as shape_fact
from distrilake.plans.common import (
    append_audit,
    as_text,
    counted,
    log,
    new_run_id,
    read_audit,
    restore_types,
    rows_of,
)
from distrilake.plans.quality import check_clean_rate
from distrilake.sources.database import write_warehouse
from distrilake.sources.feeds import FEED_SCHEMAS, read_feed
from distrilake.sources.files import write_parquet
from distrilake.sources.lake import Lake

BRONZE_FEEDS = ("ventas_raw", "entregas_gps")
DEFAULT_LOAD_ID = "Carga_Default"


# --- bronze -----------------------------------------------------------------

def land_feed(df: DataFrame, path: str) -> int:
    """Write an all-text copy of a feed, replacing the previous one."""
    text, obs = counted(as_text(df), "bronze")
    write_parquet(text, path)
    return rows_of(obs)


def read_bronze(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A bronze copy with the feed's declared types restored."""
    return restore_types(spark.read.parquet(path), FEED_SCHEMAS[feed])


def land_bronze(spark: SparkSession, folder: str, feeds=BRONZE_FEEDS) -> DataFrame:
    """Land the sales export and GPS feed as bronze copies; rows per copy.

    Feeds are read with declared schemas and written as text, nothing
    cleaned or dropped; the returned counts come from reading the copies
    back.  A failed write raises.
    """
    lake = Lake(spark)
    counts = None
    for feed in feeds:
        path = lake.bronze(feed)
        land_feed(read_feed(spark, folder, feed), path)
        back = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        back = back.select(F.lit(feed).alias("feed"), "rows")
        counts = back if counts is None else counts.unionByName(back)
    return counts


# --- silver -----------------------------------------------------------------

def clean_sales(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Clean the sales export into the silver table, replacing the previous one.

    With ``strict=True`` an unreadable quantity or amount fails the job
    instead of becoming NULL.
    """
    lake = Lake(spark)
    raw, raw_obs = counted(read_feed(spark, folder, "ventas_raw"), "raw")
    clean, clean_obs = counted(clean_sales_rows(raw, strict), "clean")
    path = lake.silver("ventas_clean")
    write_parquet(clean, path)
    log.info("clean_sales: %d rows read, %d kept", rows_of(raw_obs), rows_of(clean_obs))
    return spark.read.parquet(path)


def dedup_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows identical in every column counted once, values unchanged."""
    return dedup_rows(read_feed(spark, folder, "ventas_raw"))


def sales_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` clean sales rows in a fully determined order.

    Ordered by recibido, id_factura, linea, producto, valor, then the other
    columns, NULLs first; Spark keeps only the top ``n`` per task.
    """
    clean = clean_sales_rows(read_feed(spark, folder, "ventas_raw"))
    return preview(clean, n, ["recibido", "id_factura", "linea", "producto", "valor"])


# --- gold and warehouse -----------------------------------------------------

def enrich_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table: clean sales lines joined to GPS events."""
    lake = Lake(spark)
    clean, clean_obs = counted(clean_sales_rows(read_feed(spark, folder, "ventas_raw")), "sales")
    gps, gps_obs = counted(read_feed(spark, folder, "entregas_gps"), "gps")
    gold, gold_obs = counted(join_gps(clean, gps), "gold")
    path = lake.gold("deliveries_enriched")
    write_parquet(gold, path)
    log.info(
        "enrich_deliveries: %d sales, %d gps, %d joined",
        rows_of(clean_obs), rows_of(gps_obs), rows_of(gold_obs),
    )
    return spark.read.parquet(path)


def load_fact_deliveries(spark: SparkSession, folder: str, target: str | None = None) -> str:
    """Replace the warehouse table fact_deliveries; return where it lives."""
    lake = Lake(spark)
    clean = clean_sales_rows(read_feed(spark, folder, "ventas_raw"))
    gold = join_gps(clean, read_feed(spark, folder, "entregas_gps"))
    fact, obs = counted(shape_fact(gold), "fact")
    target = target or lake.warehouse("fact_deliveries")
    write_warehouse(fact, target)
    log.info("fact_deliveries: %d rows loaded", rows_of(obs))
    return target


def fact_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse delivery fact, as loaded."""
    return spark.read.parquet(load_fact_deliveries(spark, folder))


# The warehouse's own published check on the loaded delivery fact.
FACT_DELIVERY_KEYS_SQL = "SELECT sale_fk, delivery_id FROM fact_deliveries"


def fact_delivery_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sale and delivery keys read back from the loaded fact through SQL."""
    spark.read.parquet(load_fact_deliveries(spark, folder)).createOrReplaceTempView("fact_deliveries")
    return spark.sql(FACT_DELIVERY_KEYS_SQL)


# --- one whole load ---------------------------------------------------------

def end_to_end_load(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD_ID, gate_threshold: float | None = None
) -> DataFrame:
    """bronze -> silver -> gold -> warehouse, each layer under ``load_id``.

    Each stage reads the previous stage's files.  A failing stage raises, so
    no later stage runs.  Row counts are observed while writing and appended
    to the transformation log with the run id and load id.  With
    ``gate_threshold`` the silver clean rate must be above it or the load
    stops before gold.
    """
    run_id = _run_load(spark, folder, load_id, gate_threshold)
    lake = Lake(spark)
    log.info("load %s finished as run %s", load_id, run_id)
    return spark.read.parquet(lake.warehouse(f"load_id={load_id}", "fact_deliveries"))


def _run_load(spark: SparkSession, folder: str, load_id: str, gate_threshold: float | None = None) -> str:
    lake = Lake(spark)
    part = f"load_id={load_id}"
    run_id = new_run_id()

    # bronze: the feeds are independent, so they are landed side by side
    with ThreadPoolExecutor(max_workers=len(BRONZE_FEEDS)) as pool:
        landed = pool.map(lambda feed: land_feed(read_feed(spark, folder, feed), lake.bronze(part, feed)), BRONZE_FEEDS)
        bronze_rows = dict(zip(BRONZE_FEEDS, landed))

    # silver
    raw, raw_obs = counted(read_bronze(spark, lake.bronze(part, "ventas_raw"), "ventas_raw"), "raw")
    deduped, dedup_obs = counted(dedup_rows(raw), "dedup")
    kept, kept_obs = counted(
        drop_incomplete(normalize_rows(parse_dates(deduped))).transform(cast_sale_numbers), "kept"
    )
    silver_path = lake.silver(part, "ventas_clean")
    write_parquet(kept, silver_path)
    if gate_threshold is not None:
        check_clean_rate(rows_of(raw_obs), rows_of(kept_obs), gate_threshold)

    # gold
    silver = spark.read.parquet(silver_path)
    gps = read_bronze(spark, lake.bronze(part, "entregas_gps"), "entregas_gps")
    gold, gold_obs = counted(join_gps(silver, gps), "gold")
    gold_path = lake.gold(part, "deliveries_enriched")
    write_parquet(gold, gold_path)

    # warehouse
    fact, fact_obs = counted(shape_fact(spark.read.parquet(gold_path)), "fact")
    write_warehouse(fact, lake.warehouse(part, "fact_deliveries"))

    n_raw, n_dedup, n_kept = rows_of(raw_obs), rows_of(dedup_obs), rows_of(kept_obs)
    n_gold, n_fact = rows_of(gold_obs), rows_of(fact_obs)
    if n_raw != bronze_rows["ventas_raw"]:
        raise RuntimeError(f"silver read {n_raw} rows, bronze holds {bronze_rows['ventas_raw']}")
    steps = [
        ("dedup", n_raw, n_dedup),
        ("parse_date", n_dedup, n_dedup),
        ("normalize", n_dedup, n_dedup),
        ("drop_incomplete", n_dedup, n_kept),
        ("cast_numbers", n_kept, n_kept),
        ("join_gps", n_kept, n_gold),
        ("fact", n_gold, n_fact),
    ]
    append_audit(spark, lake.audit("transformations"), run_id, load_id, steps)
    return run_id


def transformation_audit(spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD_ID) -> DataFrame:
    """Rows in and out of every step of one load, from the append-only log."""
    run_id = _run_load(spark, folder, load_id)
    log_df = read_audit(spark, Lake(spark).audit("transformations"))
    return log_df.filter(F.col("run_id") == run_id).select(
        "step",
        "rows_in",
        "rows_out",
        (F.col("rows_in") - F.col("rows_out")).alias("dropped"),
    )


# --- counts -----------------------------------------------------------------

def clean_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows before and after cleaning, in one aggregation."""
    raw = read_feed(spark, folder, "ventas_raw")
    tagged = raw.select(F.lit(1).alias("i"), F.lit(0).alias("o")).unionByName(
        clean_sales_rows(raw).select(F.lit(0).alias("i"), F.lit(1).alias("o"))
    )
    return tagged.agg(
        F.coalesce(F.sum("i"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("rows_out"),
    )


def join_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on each side of the gold join and rows it produces, without joining."""
    clean = clean_sales_rows(read_feed(spark, folder, "ventas_raw"))
    return join_counts(clean, read_feed(spark, folder, "entregas_gps"))


COUNTED_FEEDS = ("ventas_raw", "entregas_gps", "movimientos_inventario", "cuentas_crm")


def feed_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every landed feed and of the delivery fact ready to load.

    The fact's count is the gold join's, taken from per-key counts.
    """
    feeds = row_counts({feed: read_feed(spark, folder, feed) for feed in COUNTED_FEEDS})
    clean = clean_sales_rows(read_feed(spark, folder, "ventas_raw"))
    fact = join_counts(clean, read_feed(spark, folder, "entregas_gps")).select(
        F.lit("fact_deliveries").alias("table_name"), F.col("joined_rows").alias("rows")
    )
    return feeds.unionByName(fact)
