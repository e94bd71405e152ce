"""Star-schema jobs: dimensions and facts, written to the gold zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distrilake.functions import normalize_code
from distrilake.operators import reconcile, star
from distrilake.operators.joins import enrich_deliveries
from distrilake.operators.warehouse import fact_deliveries
from distrilake.plans.common import counted, log, new_run_id, rows_of
from distrilake.plans.facts import Facts
from distrilake.sources.catalog import forget_other_kind
from distrilake.sources.files import write_parquet
from distrilake.sources.lake import Lake


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace gold table ``name`` with ``df`` and return it read back."""
    path = Lake(spark).gold(name)
    out, obs = counted(df, name)
    write_parquet(out, path)
    log.info("%s: %d rows written", name, rows_of(obs))
    return spark.read.parquet(path)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension; raises if two master rows conflict on one code."""
    dim = star.dim_product(Facts(spark, folder).products)
    return _written(spark, star.surrogate_key(dim, "product_key"), "dim_product")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: ERP customers with location, channel and linked CRM accounts."""
    f = Facts(spark, folder)
    dim = reconcile.dim_customer(f.customers, f.current_crm, f.crm_matches)
    return _written(spark, star.surrogate_key(dim, "customer_key"), "dim_customer")


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension: every day from the first to the last sale date."""
    return _written(spark, star.dim_time(Facts(spark, folder).clean), "dim_time")


def dim_depot(spark: SparkSession, folder: str) -> DataFrame:
    """Depot dimension from the depots seen in stock movements."""
    return _written(spark, star.dim_depot(Facts(spark, folder).movements), "dim_depot")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: loaded sales lines with business line, region and department."""
    return _written(spark, Facts(spark, folder).sales, "fact_sales")


def fact_route_events(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery fact: GPS events of known invoices with delay, on-time flag and attempt."""
    return _written(spark, Facts(spark, folder).route_events, "fact_route_events")


def fact_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory fact: net movement, running stock and earliest expiry per code, depot and day."""
    return _written(spark, Facts(spark, folder).inventory, "fact_inventory")


def unify_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Stock movements with their ERP product code: mapped, unmapped or ambiguous."""
    f = Facts(spark, folder)
    return star.unify_product_codes(f.movements, f.crosswalk)


def stock_status(spark: SparkSession, folder: str, as_of=None, max_units: int = 500) -> DataFrame:
    """Stock-outs and overstock per code and depot as of a date."""
    return star.stock_status(Facts(spark, folder).movements, as_of, max_units)


def expiring_entries(spark: SparkSession, folder: str, as_of=None, days: int = 30) -> DataFrame:
    """Stock entries whose lots expire within ``days`` of ``as_of``."""
    return star.expiring_entries(Facts(spark, folder).movements, as_of, days)


def stock_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly entries, exits and net stock per business line and depot."""
    f = Facts(spark, folder)
    return star.stock_by_line(f.movements, f.crosswalk, f.products)


def stock_coverage_days(spark: SparkSession, folder: str, as_of=None, window_days: int = 30) -> DataFrame:
    """Days of stock left per code and depot at the recent daily exit rate."""
    return star.stock_coverage_days(Facts(spark, folder).movements, as_of, window_days)


def daily_stock_snapshot(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Closing stock per code and depot for every calendar day, quiet days included."""
    return star.daily_stock_snapshot(Facts(spark, folder).movements, as_of)


# --- warehouse tables by name -----------------------------------------------

def store_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Write ``df`` and make it what the catalog table ``name`` (``schema.table``) reads.

    Each write has a folder of its own and the table moves to it once it is
    complete, so a failed write leaves the table as it was.
    """
    schema, table = name.split(".")
    lake = Lake(spark)
    path = lake.warehouse(schema, f"{table}-{new_run_id()}")
    out, obs = counted(df, name)
    write_parquet(out, path)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{lake.warehouse(schema)}'")
    forget_other_kind(spark, name, view=False)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    log.info("%s: %d rows stored", name, rows_of(obs))


def store_sales_and_deliveries(spark: SparkSession, folder: str) -> None:
    """Store the sales and delivery facts of an export folder in the warehouse."""
    f = Facts(spark, folder)
    store_table(spark, f.sales, "dw.fact_ventas")
    store_table(spark, f.route_events, "dw.fact_entregas")


def _unmatched(fact: DataFrame, column: str, dimension: DataFrame) -> F.Column:
    """Rows of ``fact`` whose code is NULL or not in ``dimension``, as a scalar subquery."""
    known = dimension.select(normalize_code(column).alias("_code")).distinct()
    return fact.join(known, normalize_code(fact[column]) == known["_code"], "left_anti").select(F.count("*")).scalar()


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Store the whole star schema under ``dw`` and report sizes and unmatched keys.

    Fact rows with unmatched keys are kept.  A table that cannot be built
    raises; those stored before it stay.
    """
    f = Facts(spark, folder)
    dim_customer = reconcile.dim_customer(f.customers, f.current_crm, f.crm_matches)
    tables = {
        "dw.dim_producto": star.surrogate_key(star.dim_product(f.products), "product_key"),
        "dw.dim_cliente": star.surrogate_key(dim_customer, "customer_key"),
        "dw.dim_tiempo": star.dim_time(f.clean),
        "dw.dim_bodega": star.dim_depot(f.movements),
        "dw.fact_ventas": f.sales,
        "dw.fact_entregas": f.route_events,
        "dw.fact_inventario": f.inventory,
        "dw.fact_deliveries": fact_deliveries(enrich_deliveries(f.clean, f.gps)),
    }
    for name, df in tables.items():
        store_table(spark, df, name)
    products, customers = spark.table("dw.dim_producto"), spark.table("dw.dim_cliente")
    none = F.lit(None).cast("long")
    report = None
    for name in tables:
        table = spark.table(name)
        row = table.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            (_unmatched(table, "producto", products) if name in ("dw.fact_ventas", "dw.fact_inventario") else none).alias("no_product"),
            (_unmatched(table, "cliente", customers) if name == "dw.fact_ventas" else none).alias("no_customer"),
        )
        report = row if report is None else report.unionByName(row)
    return report
