"""The derived tables most jobs start from, built lazily from one export folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from distrilake.operators.cleaning import clean_sales, dedup_rows
from distrilake.operators.reconcile import current_accounts, flatten_crm, match_customers
from distrilake.operators.star import (
    distinct_events,
    fact_inventory,
    fact_route_events,
    fact_sales,
    load_sales_rows,
)
from distrilake.sources.feeds import read_feed


class Facts:
    """Feeds of ``folder`` and the clean, loaded and fact tables derived from them.

    Without a folder, the facts and dimensions are the stored warehouse tables
    and no feed can be read.

    Every attribute is a lazy DataFrame; nothing runs until a job acts on it.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder

    def feed(self, name: str) -> DataFrame:
        if self.folder is None:
            raise ValueError(f"{name} is a feed and needs an export folder")
        return read_feed(self.spark, self.folder, name)

    @cached_property
    def raw_sales(self) -> DataFrame:
        return self.feed("ventas_raw")

    @cached_property
    def deduped_sales(self) -> DataFrame:
        return dedup_rows(self.raw_sales)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_sales(self.raw_sales)

    @cached_property
    def gps(self) -> DataFrame:
        return self.feed("entregas_gps")

    @cached_property
    def events(self) -> DataFrame:
        """GPS events counted once per event id."""
        return distinct_events(self.gps)

    @cached_property
    def movements(self) -> DataFrame:
        return self.feed("movimientos_inventario")

    @cached_property
    def products(self) -> DataFrame:
        return self.feed("productos_maestro")

    @cached_property
    def crosswalk(self) -> DataFrame:
        return self.feed("homologacion_productos")

    @cached_property
    def customers(self) -> DataFrame:
        return self.feed("clientes_erp")

    @cached_property
    def grants(self) -> DataFrame:
        return self.feed("permisos")

    @cached_property
    def query_history(self) -> DataFrame:
        return self.feed("historial_consultas")

    @cached_property
    def crm_rows(self) -> DataFrame:
        """CRM export flattened, one row per saved version, repeats included."""
        return flatten_crm(self.feed("cuentas_crm"))

    @cached_property
    def current_crm(self) -> DataFrame:
        return current_accounts(self.crm_rows)

    @cached_property
    def crm_matches(self) -> DataFrame:
        return match_customers(self.current_crm, self.customers)

    @cached_property
    def loaded_sales(self) -> DataFrame:
        return load_sales_rows(self.raw_sales)

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact: loaded sales lines with line, region and department."""
        if self.folder is None:
            return self.spark.table("dw.fact_ventas")
        return fact_sales(self.loaded_sales, self.products, self.customers)

    @cached_property
    def route_events(self) -> DataFrame:
        if self.folder is None:
            return self.spark.table("dw.fact_entregas")
        return fact_route_events(self.gps, self.clean)

    @cached_property
    def inventory(self) -> DataFrame:
        if self.folder is None:
            return self.spark.table("dw.fact_inventario")
        return fact_inventory(self.movements, self.crosswalk)
