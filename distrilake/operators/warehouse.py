"""Shaping the gold table into the warehouse delivery fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distrilake.functions import numeric_key, to_double

FACT_DELIVERIES_COLUMNS = (
    "delivery_id", "sale_fk", "product_fk", "customer_fk", "delivery_date",
    "delivery_status", "latitude", "longitude",
)
DELIVERED = "Entregado"


def fact_deliveries(gold: DataFrame) -> DataFrame:
    """One fact row per gold row: numeric keys, constant status, coordinates.

    ``delivery_id`` and ``sale_fk`` are both the invoice's numeric key, the
    date is the sale's date and the status is constant, as the warehouse
    table defines them.  Coordinates are read as decimal numbers.
    """
    invoice_key = numeric_key("id_factura", "bigint")
    return gold.select(
        invoice_key.alias("delivery_id"),
        invoice_key.alias("sale_fk"),
        numeric_key("producto", "int").alias("product_fk"),
        numeric_key("cliente", "int").alias("customer_fk"),
        F.col("fecha").alias("delivery_date"),
        F.lit(DELIVERED).alias("delivery_status"),
        to_double("latitud").alias("latitude"),
        to_double("longitud").alias("longitude"),
    )
