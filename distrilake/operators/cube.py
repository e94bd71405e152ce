"""Sales added up so far that any choice of months, lines and regions is answered from a few rows.

Distinct customers and invoices cannot be added up, so the cube keeps
mergeable sketches of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("month", "linea_negocio", "region")
#: Sketches of 2**14 registers miss the count by 0.8% in the mean.
PRECISION = 14


def build_cube(sales: DataFrame) -> DataFrame:
    """One row per month, business line and region, with sketches of customers and invoices."""
    return sales.groupBy(F.trunc("fecha", "month").alias("month"), "linea_negocio", "region").agg(
        F.sum("valor").cast("decimal(28,2)").alias("amount"),
        F.sum("cantidad").alias("units"),
        F.hll_sketch_agg("cliente", PRECISION).alias("customers"),
        F.hll_sketch_agg("id_factura", PRECISION).alias("invoices"),
    )


def merged() -> list[Column]:
    """Aggregates that turn cube rows into totals."""
    count = lambda name: F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(name)
    return [F.sum("amount").cast("decimal(28,2)").alias("amount"), F.sum("units").alias("units"), count("customers"), count("invoices")]


def all_levels(cube: DataFrame) -> DataFrame:
    """Totals for every choice of dimensions to keep; ``level`` names those kept."""
    kept = [F.when(F.grouping(name) == 0, F.lit(name)) for name in DIMENSIONS]
    rows = cube.cube(*DIMENSIONS).agg(F.concat_ws("+", *kept).alias("level"), *merged())
    return rows.select("level", *DIMENSIONS, "amount", "units", "customers", "invoices")


def totals(cube: DataFrame, months=None, lines=None, regions=None) -> DataFrame:
    """One row for the chosen values together; None chooses all."""
    chosen = [F.col(name).isin(list(values)) for name, values in zip(DIMENSIONS, (months, lines, regions)) if values is not None]
    return cube.filter(reduce(Column.__and__, chosen, F.lit(True))).agg(*merged())
