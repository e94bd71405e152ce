"""Dashboard and report jobs over the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from distrilake.operators import kpis
from distrilake.plans.facts import Facts


def sales_by_region(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Regional sales view: amount, units, invoices and customers per region."""
    return kpis.sales_by_region(Facts(spark, folder).sales)


def delivery_compliance_by_route(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Share of invoices whose first delivery kept its promise, per route."""
    return kpis.delivery_compliance(Facts(spark, folder).route_events, "ruta")


def delivery_compliance_by_seller(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Share of invoices whose first delivery kept its promise, per seller."""
    return kpis.delivery_compliance(Facts(spark, folder).route_events, "vendedor")


def product_totals(spark: SparkSession, folder: str | None = None, date_from=None, date_to=None, lines=None, regions=None) -> DataFrame:
    """Dashboard card: distinct products, units and amount sold under the optional filters."""
    return kpis.product_totals(
        Facts(spark, folder).sales, date_from=date_from, date_to=date_to, lines=lines, regions=regions
    )


def quantity_by_month(spark: SparkSession, folder: str | None = None, date_from=None, date_to=None, lines=None, regions=None) -> DataFrame:
    """Dashboard series: units, amount and invoices per month under the optional filters."""
    return kpis.quantity_by_month(
        Facts(spark, folder).sales, date_from=date_from, date_to=date_to, lines=lines, regions=regions
    )


def weekly_report(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Weekly executive summary of sales, deliveries and net stock movement."""
    f = Facts(spark, folder)
    return kpis.weekly_report(f.sales, f.route_events, f.inventory)


def monthly_close_by_line(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Month-end close: sales per month, line and department with line and month subtotals."""
    return kpis.monthly_close_by_line(Facts(spark, folder).sales)


def top_products_by_line(spark: SparkSession, folder: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products in each business line."""
    return kpis.top_products_by_line(Facts(spark, folder).sales, k)


def seller_ranking(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Sellers ranked by amount within each region and month, with their share."""
    return kpis.seller_ranking(Facts(spark, folder).sales)


def sales_growth_by_line(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Month-over-month sales growth per business line."""
    return kpis.sales_growth_by_line(Facts(spark, folder).sales)


def running_sales_ytd(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Daily sales per business line with the running year-to-date total."""
    return kpis.running_sales_ytd(Facts(spark, folder).sales)


def new_customers_by_month(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Active, new and returning buying customers per month."""
    return kpis.new_customers_by_month(Facts(spark, folder).sales)


def redelivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of invoices per route that needed more than one delivery event."""
    return kpis.redelivery_rate(Facts(spark, folder).route_events)


def route_fuel_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel per distance for each route and month, from delivered stops."""
    return kpis.route_fuel_efficiency(Facts(spark, folder).events)


def delivery_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from invoice date to first actual delivery, per route."""
    f = Facts(spark, folder)
    return kpis.delivery_lead_time(f.route_events, f.clean)


def delivery_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of first-attempt delay per route."""
    return kpis.delivery_delay_percentiles(Facts(spark, folder).route_events)


def approx_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per month and business line."""
    return kpis.approx_customers_by_month(Facts(spark, folder).sales)


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Purchasing summary per customer for commercial follow-up."""
    return kpis.customer_sales_summary(Facts(spark, folder).sales)


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Units and amount returned per product and their share of units sold."""
    return kpis.returns_by_product(Facts(spark, folder).sales)


def vehicle_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stops, invoices, routes and distance per vehicle and day."""
    return kpis.vehicle_daily_load(Facts(spark, folder).events)


def late_sales_arrivals(spark: SparkSession, folder: str, late_days: int = 7) -> DataFrame:
    """How late sales rows reach the lake, per invoice month."""
    return kpis.late_sales_arrivals(Facts(spark, folder).clean, late_days)


def price_deviation_by_product(spark: SparkSession, folder: str, tolerance: float = 0.2) -> DataFrame:
    """Per product, how many sales lines are priced away from the list price."""
    f = Facts(spark, folder)
    return kpis.price_deviation_by_product(f.sales, f.products, tolerance)


def weekly_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Sales amount, invoices and customers per week and region."""
    return kpis.weekly_sales_by_region(Facts(spark, folder).sales)


def route_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly first-attempt on-time rate per route and its change from the month before."""
    return kpis.route_delay_trend(Facts(spark, folder).route_events)


def invoice_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """How each clean invoice's deliveries went: attempts, first delay, last state, status."""
    f = Facts(spark, folder)
    return kpis.invoice_delivery_status(f.route_events, f.clean)
