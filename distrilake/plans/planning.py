"""Jobs for depots, fleet, demand and the sales cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from distrilake.operators import cube, planning, reports
from distrilake.plans.facts import Facts
from distrilake.plans.star import store_table

CUBE = "dw.cubo_ventas"


def executive_sales_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales credited to the account executive in charge on the day of sale."""
    f = Facts(spark, folder)
    return reports.executive_sales_credit(f.loaded_sales, f.crm_rows, f.crm_matches)


def demand_forecast(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Weekly units per product for the coming four weeks, and a test on the last four."""
    return planning.demand_forecast(Facts(spark, folder).sales)


def depot_transfer_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers between depots apart from sales exits, cross-dock movements included."""
    f = Facts(spark, folder)
    return planning.depot_transfers(f.movements.unionByName(f.feed("movimientos_cruce"), allowMissingColumns=True))


def stock_age_by_lot(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Which lots the stock on hand consists of and how long they have lain."""
    return planning.stock_age_by_lot(Facts(spark, folder).movements, as_of)


def vehicle_trips(spark: SparkSession, folder: str, gap_hours: float = 8, max_kmh: float = 120) -> DataFrame:
    """Each vehicle's trips with their distance and impossible jumps."""
    return planning.vehicle_trips(Facts(spark, folder).gps, gap_hours, max_kmh)


def sales_cube(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Store the sales cube as ``dw.cubo_ventas`` and return its totals at every level."""
    store_table(spark, cube.build_cube(Facts(spark, folder).sales), CUBE)
    return cube.all_levels(spark.table(CUBE))


def cube_totals(spark: SparkSession, months=None, lines=None, regions=None) -> DataFrame:
    """Totals of the chosen months, business lines and regions together, from the stored cube alone."""
    return cube.totals(spark.table(CUBE), months, lines, regions)
