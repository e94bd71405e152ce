"""Reconciliation jobs: invoices, product codes and customers across systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distrilake.functions import normalize_code
from distrilake.operators import reconcile
from distrilake.operators.star import code_mapping, distinct_movements
from distrilake.plans.common import log
from distrilake.plans.facts import Facts
from distrilake.plans.star import store_table
from distrilake.sources.files import write_parquet
from distrilake.sources.lake import Lake


def trace_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoice labelled traced, no_delivery or no_invoice, exposing what the gold join drops."""
    f = Facts(spark, folder)
    return reconcile.trace_invoices(f.clean, f.gps)


def invoice_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices sent in several export files and how many lines the latest version changed."""
    return reconcile.invoice_versions(Facts(spark, folder).deduped_sales)


def crosswalk_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory codes the hand-kept crosswalk maps to more than one ERP product."""
    return reconcile.crosswalk_conflicts(Facts(spark, folder).crosswalk)


def product_code_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes used in sales or inventory that master data does not know."""
    f = Facts(spark, folder)
    return reconcile.product_code_gaps(f.clean, f.products, f.movements, f.crosswalk)


def match_crm_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each current CRM account linked to its ERP customer: exact name key, else unique nearest."""
    return Facts(spark, folder).crm_matches


def customer_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """ERP customers and CRM accounts grouped when name keys, tax ids or matches link them."""
    f = Facts(spark, folder)
    return reconcile.customer_duplicate_groups(f.customers, f.current_crm, f.crm_matches)


def crm_receivables_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    """CRM receivables of each matched customer against their loaded sales."""
    f = Facts(spark, folder)
    return reconcile.crm_receivables_vs_sales(f.current_crm, f.crm_matches, f.loaded_sales)


def unified_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store one master record per business as ``dw.clientes_unificados`` and return them."""
    f = Facts(spark, folder)
    groups = reconcile.customer_duplicate_groups(f.customers, f.current_crm, f.crm_matches)
    store_table(spark, reconcile.unified_customers(groups, f.customers, f.current_crm, f.loaded_sales), "dw.clientes_unificados")
    return spark.table("dw.clientes_unificados")


def receivables_by_executive(spark: SparkSession, folder: str) -> DataFrame:
    """CRM receivables and matched customers' loaded sales per account executive."""
    f = Facts(spark, folder)
    return reconcile.receivables_by_executive(f.current_crm, f.crm_matches, f.loaded_sales)


def crosswalk_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three ERP products for every inventory code that the crosswalk leaves open.

    To tell how far they can be trusted, products are suggested for the mapped
    codes as well, and the log says for how many the mapped one is among them.
    """
    suggested = _suggestions(Facts(spark, folder))
    path = Lake(spark).for_source("quality", "crosswalk_suggestions", folder)
    write_parquet(suggested, path)
    suggested = spark.read.parquet(path)
    hidden = suggested.filter("known IS NOT NULL").groupBy("cod_inventario").agg(F.max((F.col("producto") == F.col("known")).cast("int")).alias("found"))
    found, codes = hidden.agg(F.coalesce(F.sum("found"), F.lit(0)), F.count("*")).first()
    log.info("crosswalk_suggestions: %d of %d known mappings are among the suggestions", found, codes)
    return suggested.filter("known IS NULL").drop("known")


def _suggestions(f: Facts) -> DataFrame:
    """Suggestions for all inventory codes, with the product that the crosswalk maps them to as ``known``."""
    movements = distinct_movements(f.movements).withColumn("cod_inventario", normalize_code("cod_inventario"))
    exits = movements.filter("tipo = 'SALIDA'").groupBy("cod_inventario", "fecha").agg((-F.sum("cantidad")).cast("double").alias("units"))
    first, last = (f.movements.select(edge("fecha")).scalar() for edge in (F.min, F.max))
    sales = f.loaded_sales.filter((F.col("cantidad") > 0) & F.col("fecha").between(first, last) & F.col("producto").isNotNull())
    sales = sales.groupBy("producto", "fecha").agg(F.sum("cantidad").cast("double").alias("units"))
    mapping = code_mapping(f.crosswalk).select(F.col("_code").alias("cod_inventario"), F.col("_producto").alias("known"))
    return reconcile.suggest_products(exits, sales, F.date_diff(last, first) + 1).join(mapping, "cod_inventario", "left")
