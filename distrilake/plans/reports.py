"""Report jobs over the facts, deliveries, stock and receivables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from distrilake.operators import reports
from distrilake.plans.common import counted, log, rows_of
from distrilake.plans.facts import Facts
from distrilake.plans.star import store_sales_and_deliveries
from distrilake.sources.files import write_parquet
from distrilake.sources.lake import Lake


def margin_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Gross margin each customer brings, for price negotiations."""
    f = Facts(spark, folder)
    return reports.margin_by_customer(f.sales, f.products)


def products_bought_together(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Products that customers buy on the same invoice, for joint offers."""
    return reports.products_bought_together(Facts(spark, folder).sales)


def lapsed_customers_by_month(spark: SparkSession, folder: str | None = None, days: int = 90) -> DataFrame:
    """Customers per month end and region, and those silent for over ``days`` days."""
    return reports.lapsed_customers_by_month(Facts(spark, folder).sales, days)


def executive_scorecard(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Monthly sales and punctuality per region, read from the stored warehouse facts.

    Given an export folder, the two facts are stored from it first.
    """
    if folder is not None:
        store_sales_and_deliveries(spark, folder)
    stored = Facts(spark)
    return reports.executive_scorecard(stored.sales, stored.route_events)


def sales_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file, how many landed rows were loaded and what became of the others."""
    return reports.sales_row_accounting(Facts(spark, folder).raw_sales)


def feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Export files whose units or amounts are distributed unlike those of earlier files."""
    return reports.feed_drift(Facts(spark, folder).raw_sales)


def line_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each sales line was delivered in full, in part or not at all."""
    f = Facts(spark, folder)
    return reports.line_delivery_status(f.loaded_sales, f.gps, f.feed("lineas_entregadas"))


def stockout_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken run of days a product was out of stock in a depot."""
    return reports.stockout_episodes(Facts(spark, folder).movements)


def receivables_aging(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Open balances per customer by days overdue; payments without a document go to ``silver/pagos_sin_documento``."""
    f = Facts(spark, folder)
    invoices, payments = f.feed("cartera_facturas"), f.feed("pagos_clientes")
    aside, obs = counted(reports.unmatched_payments(invoices, payments), "payments")
    write_parquet(aside, Lake(spark).silver("pagos_sin_documento"))
    log.info("receivables_aging: %d payments name no known document", rows_of(obs))
    return reports.receivables_aging(invoices, payments, as_of)


def order_to_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice followed from sale to delivery to payment."""
    f = Facts(spark, folder)
    return reports.order_to_cash(f.loaded_sales, f.gps, f.feed("cartera_facturas"), f.feed("pagos_clientes"))


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's reported sales changed after its close."""
    return reports.sales_restatements(Facts(spark, folder).raw_sales)
