"""Star schema: loaded sales, facts and dimensions.

Joins carry no hints: Spark broadcasts a side that it has measured to be
small and shuffles the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from distrilake.functions import (
    blank_to_null,
    normalize_code,
    parse_decimal_text,
    parse_sale_date,
    to_int,
)
from distrilake.operators.cleaning import quarantine

# --- loaded sales -----------------------------------------------------------

LOADED_SALES_COLUMNS = (
    "id_factura", "linea", "fecha", "producto", "cliente", "cantidad", "valor",
    "vendedor", "archivo", "recibido",
)


def invoice_of(col: str = "id_factura") -> F.Column:
    """An invoice number as compared across versions: spaces trimmed."""
    return F.btrim(F.col(col), F.lit(" "))


def invoice_versions_seen(raw: DataFrame) -> DataFrame:
    """Greatest landed time (``recibido``) per invoice: ``invoice, current``."""
    return raw.groupBy(invoice_of().alias("invoice")).agg(F.max("recibido").alias("current"))


def type_loaded_sales(valid: DataFrame) -> DataFrame:
    """Valid raw rows typed for the sales table (money as decimal(18,2))."""
    return valid.select(
        invoice_of().alias("id_factura"),
        to_int("linea").alias("linea"),
        parse_sale_date("fecha").alias("fecha"),
        normalize_code("producto").alias("producto"),
        blank_to_null(normalize_code("cliente")).alias("cliente"),
        to_int("cantidad").alias("cantidad"),
        parse_decimal_text("valor").alias("valor"),
        "vendedor",
        "archivo",
        "recibido",
    )


def one_row_per_line(typed: DataFrame, keys: tuple[str, ...] = ("id_factura", "linea")) -> DataFrame:
    """One row per ``keys``, the invoice and line: greatest valor, then cantidad, then least producto and export file.

    A single aggregation with a struct minimum, so a hot invoice is
    combined on the map side instead of being sorted in one task.
    """
    rest = ["archivo", *(c for c in typed.columns if c not in (*keys, "valor", "cantidad", "producto", "archivo"))]
    best = F.min(
        F.struct(
            (-F.col("valor")).alias("nv"),
            (-F.col("cantidad").cast("long")).alias("nc"),
            F.col("producto"),
            *[F.col(c) for c in rest],
            F.col("valor"),
            F.col("cantidad"),
        )
    ).alias("b")
    picked = typed.groupBy(*keys).agg(best)
    return picked.select(*[F.col(f"b.{c}").alias(c) if c not in keys else F.col(c) for c in LOADED_SALES_COLUMNS])


def current_version_rows(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """The batch rows that belong to their invoice's current version."""
    return batch.join(
        ledger.withColumnRenamed("invoice", "_inv"),
        (invoice_of() == F.col("_inv")) & (F.col("recibido") == F.col("current")),
        "left_semi",
    )


def load_sales_rows(raw: DataFrame) -> DataFrame:
    """The sales table as one load of ``raw`` into an empty table gives it.

    Repeated rows need no step of their own: ``one_row_per_line`` keeps one of
    them, so only the columns of the table are read and shuffled.  No row lands
    after its invoice's current version, so ``>=`` selects that version; with
    the invoice as the only join key, ``one_row_per_line`` finds the rows where
    the join has put them and does not shuffle them again.
    """
    valid, _ = quarantine(raw)
    latest = invoice_versions_seen(raw)
    current = (F.col("id_factura") == F.col("invoice")) & (F.col("recibido") >= F.col("current"))
    return one_row_per_line(type_loaded_sales(valid).join(latest, current, "left_semi"))


# --- product and customer lookups -------------------------------------------

def product_lines(products: DataFrame) -> DataFrame:
    """Normalized ERP product code -> business line (one row per code)."""
    return products.groupBy(normalize_code("producto").alias("_code")).agg(
        F.min("linea").alias("linea_negocio")
    )


def customer_places(customers: DataFrame) -> DataFrame:
    """Normalized ERP customer code -> region and department (one row per code)."""
    return customers.groupBy(normalize_code("cliente").alias("_cust")).agg(
        F.min(F.struct("region", "departamento")).alias("_place")
    )


FACT_SALES_COLUMNS = (
    "id_factura", "linea", "fecha", "producto", "cliente", "vendedor", "cantidad",
    "valor", "linea_negocio", "region", "departamento",
)


def fact_sales(loaded: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per loaded sales line with business line, region and department.

    Left joins on normalized codes against one-row-per-code lookups, so no
    sales row is dropped or repeated.
    """
    lines = product_lines(products)
    places = customer_places(customers)
    out = loaded.join(lines, normalize_code(loaded["producto"]) == lines["_code"], "left").join(
        places, normalize_code(loaded["cliente"]) == places["_cust"], "left"
    )
    return out.select(
        *[F.col(c) for c in FACT_SALES_COLUMNS[:9]],
        F.col("_place.region").alias("region"),
        F.col("_place.departamento").alias("departamento"),
    )


# --- GPS route events -------------------------------------------------------

FACT_ROUTE_EVENT_COLUMNS = (
    "evento_id", "id_factura", "ruta", "vendedor", "placa", "estado", "fecha_prometida",
    "fecha_entrega", "delay_minutes", "on_time", "attempt", "km", "combustible_litros",
)


def distinct_events(gps: DataFrame, key: str = "evento_id") -> DataFrame:
    """GPS rows with equal event id are copies; keep one."""
    return gps.dropDuplicates([key])


def fact_route_events(gps: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per GPS event of an invoice present in clean sales.

    ``delay_minutes`` truncates toward zero, ``on_time`` is NULL when not
    delivered, and ``attempt`` ranks an invoice's events by delivery time
    then event id, undelivered last.
    """
    invoices = clean.select("id_factura").distinct()
    events = distinct_events(gps).join(invoices, "id_factura", "left_semi")
    order = Window.partitionBy("id_factura").orderBy(
        F.col("fecha_entrega").asc_nulls_last(), F.col("evento_id")
    )
    return events.select(
        "evento_id", "id_factura", "ruta", "vendedor", "placa", "estado",
        "fecha_prometida", "fecha_entrega",
        F.timestamp_diff("MINUTE", "fecha_prometida", "fecha_entrega").alias("delay_minutes"),
        (F.col("fecha_entrega") <= F.col("fecha_prometida")).alias("on_time"),
        F.row_number().over(order).alias("attempt"),
        "km", "combustible_litros",
    )


def first_attempts(route_events: DataFrame) -> DataFrame:
    """Each invoice's first event; ``on_time`` false when it was not delivered."""
    return route_events.filter(F.col("attempt") == 1).withColumn(
        "on_time", F.coalesce(F.col("on_time"), F.lit(False))
    )


# --- inventory --------------------------------------------------------------

def distinct_movements(movements: DataFrame) -> DataFrame:
    """Movement rows with equal movement id are copies; keep one."""
    return movements.dropDuplicates(["movimiento_id"])


def code_mapping(crosswalk: DataFrame) -> DataFrame:
    """Normalized inventory code -> ERP code and whether it is mapped or ambiguous."""
    pairs = crosswalk.select(
        normalize_code("cod_inventario").alias("_code"), normalize_code("producto").alias("_p")
    )
    grouped = pairs.groupBy("_code").agg(
        F.count_distinct("_p").alias("_n"), F.min("_p").alias("_p")
    )
    return grouped.select(
        "_code",
        F.when(F.col("_n") == 1, F.col("_p")).alias("_producto"),
        F.when(F.col("_n") == 1, F.lit("mapped")).otherwise(F.lit("ambiguous")).alias("_status"),
    )


def unify_product_codes(movements: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each movement with its ERP product code: mapped, unmapped or ambiguous."""
    mapping = code_mapping(crosswalk)
    joined = movements.join(mapping, normalize_code(movements["cod_inventario"]) == mapping["_code"], "left")
    return joined.select(
        "movimiento_id", "cod_inventario", "bodega", "fecha", "cantidad",
        F.col("_producto").alias("producto"),
        F.coalesce(F.col("_status"), F.lit("unmapped")).alias("match_status"),
    )


def fact_inventory(movements: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Net movement, running balance and earliest expiry per code, depot and day.

    Movements are aggregated per day first; the running window then sorts
    at most one row per day for each (code, depot).
    """
    daily = distinct_movements(movements).groupBy("cod_inventario", "bodega", "fecha").agg(
        F.sum("cantidad").cast("bigint").alias("net"),
        F.min("vencimiento").alias("earliest_expiry"),
        F.count(F.lit(1)).alias("movements"),
    )
    running = (
        Window.partitionBy("cod_inventario", "bodega")
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    mapping = code_mapping(crosswalk)
    out = daily.withColumn("balance", F.sum("net").over(running)).join(
        mapping, normalize_code(daily["cod_inventario"]) == mapping["_code"], "left"
    )
    return out.select(
        "cod_inventario", "bodega", "fecha", F.col("_producto").alias("producto"),
        "net", "balance", "earliest_expiry", "movements",
    )


def latest_day(df: DataFrame, column: str = "fecha") -> F.Column:
    """The greatest ``column`` value as a scalar subquery (planned, not collected)."""
    return df.select(F.max(column)).scalar()


def stock_status(movements: DataFrame, as_of=None, max_units: int = 500) -> DataFrame:
    """Balance, last movement and stock-out / overstock flag per code and depot."""
    moves = distinct_movements(movements)
    cutoff = latest_day(movements) if as_of is None else F.lit(as_of).cast("date")
    grouped = moves.filter(F.col("fecha") <= cutoff).groupBy("cod_inventario", "bodega").agg(
        F.sum("cantidad").cast("bigint").alias("balance"),
        F.max("fecha").alias("last_movement"),
    )
    return grouped.withColumn(
        "status",
        F.when(F.col("balance") <= 0, "stockout")
        .when(F.col("balance") > max_units, "overstock")
        .otherwise("ok"),
    )


def expiring_entries(movements: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Stock entries whose lots expire within ``days`` of ``as_of``."""
    cutoff = latest_day(movements) if as_of is None else F.lit(as_of).cast("date")
    # Copies of a movement are equal, so filtering first lets the scan skip rows.
    entries = movements.filter(
        (F.col("tipo") == "ENTRADA")
        & F.col("vencimiento").isNotNull()
        & (F.col("fecha") <= cutoff)
        & (F.col("vencimiento") >= cutoff)
        & (F.col("vencimiento") <= F.date_add(cutoff, days))
    )
    return distinct_movements(entries).groupBy("cod_inventario", "bodega").agg(
        F.sum("cantidad").cast("bigint").alias("units"),
        F.count_distinct("lote").alias("lots"),
        F.min("vencimiento").alias("earliest_expiry"),
    )


def stock_by_line(movements: DataFrame, crosswalk: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly entries, exits and net per business line and depot."""
    unified = unify_product_codes(distinct_movements(movements), crosswalk)
    lines = product_lines(products)
    joined = unified.join(lines, unified["producto"] == lines["_code"], "left")
    return joined.groupBy(
        F.trunc("fecha", "month").alias("month"), F.col("linea_negocio").alias("linea"), "bodega"
    ).agg(
        F.coalesce(F.sum(F.when(F.col("cantidad") > 0, F.col("cantidad"))), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(F.sum(F.when(F.col("cantidad") < 0, F.col("cantidad"))), F.lit(0)).cast("bigint").alias("exits"),
        F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("net"),
        F.count(F.lit(1)).alias("movements"),
    )


# --- dimensions -------------------------------------------------------------

class DimensionKeyError(ValueError):
    """Two source rows give one dimension key with different attributes."""


def surrogate_key(df: DataFrame, name: str) -> DataFrame:
    """A distinct non-null integer per row, assigned without a global sort.

    Values are fixed once the dimension is written; they are unique but not
    dense.
    """
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def dim_product(products: DataFrame) -> DataFrame:
    """One row per normalized ERP product code; conflicting duplicates raise.

    The check runs as its own small aggregation over the product master.
    """
    code = normalize_code("producto").alias("producto")
    attrs = ["nombre", "categoria", "linea", "activo"]
    master = [c for c in products.columns if c != "producto"]
    grouped = products.groupBy(code).agg(
        F.count_distinct(F.struct(*master)).alias("_variants"),
        F.min(F.struct(*attrs)).alias("_a"),
    )
    conflicts = grouped.filter(F.col("_variants") > 1).select("producto").limit(5).collect()
    if conflicts:
        raise DimensionKeyError(
            "product codes with conflicting master rows: " + ", ".join(r.producto for r in conflicts)
        )
    return grouped.select("producto", *[F.col(f"_a.{a}").alias(a) for a in attrs])


def dim_time(dates: DataFrame, column: str = "fecha") -> DataFrame:
    """Every calendar day from the first to the last date, with ISO week fields.

    The day range comes from one global min/max; its size is bounded by the
    calendar, not by the data volume.
    """
    bounds = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    return days.select(
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.weekofyear("day").alias("week"),
        (F.weekday("day") + 1).alias("day_of_week"),
        F.to_date(F.date_trunc("week", "day")).alias("week_start"),
        F.trunc("day", "month").alias("month_start"),
    )


def dim_depot(movements: DataFrame) -> DataFrame:
    """One row per normalized depot code found in the movements."""
    return distinct_movements(movements).groupBy(normalize_code("bodega").alias("bodega")).agg(
        F.count_distinct("movimiento_id").alias("movements"),
        F.min("fecha").alias("first_movement"),
        F.max("fecha").alias("last_movement"),
        F.count_distinct("cod_inventario").alias("products"),
    )


def stock_coverage_days(movements: DataFrame, as_of=None, window_days: int = 30) -> DataFrame:
    """Days of stock left per code and depot at the recent daily exit rate.

    Balance as of ``as_of`` (default the latest movement day) divided by the
    average daily exits over the ``window_days`` days ending on it; NULL
    when nothing left the depot in that window.
    """
    moves = distinct_movements(movements)
    cutoff = latest_day(movements) if as_of is None else F.lit(as_of).cast("date")
    recent = (F.col("fecha") > F.date_sub(cutoff, window_days)) & (F.col("cantidad") < 0)
    grouped = moves.filter(F.col("fecha") <= cutoff).groupBy("cod_inventario", "bodega").agg(
        F.sum("cantidad").cast("bigint").alias("balance"),
        (-F.coalesce(F.sum(F.when(recent, F.col("cantidad"))), F.lit(0))).cast("double").alias("_exits"),
    )
    daily = F.col("_exits") / F.lit(float(window_days))
    return grouped.select(
        "cod_inventario", "bodega", "balance", daily.alias("daily_exits"),
        F.when(daily > 0, F.col("balance") / daily).alias("coverage_days"),
    )


def daily_stock_snapshot(movements: DataFrame, as_of=None) -> DataFrame:
    """Closing stock per code and depot for every day up to ``as_of``.

    Each (code, depot) gets one row per calendar day from its first
    movement to ``as_of`` (default the latest movement day); ``moved`` tells
    whether anything moved that day, and days without movements carry the
    previous balance.  Days are generated per key, and the running window
    sorts one key's days at a time.
    """
    moves = distinct_movements(movements)
    cutoff = latest_day(movements) if as_of is None else F.lit(as_of).cast("date")
    daily = moves.filter(F.col("fecha") <= cutoff).groupBy("cod_inventario", "bodega", "fecha").agg(
        F.sum("cantidad").cast("bigint").alias("net")
    )
    first = daily.groupBy("cod_inventario", "bodega").agg(F.min("fecha").alias("_first"))
    days = first.select(
        "cod_inventario", "bodega",
        F.explode(F.sequence("_first", cutoff, F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
    grid = days.join(daily.withColumnRenamed("fecha", "day"), ["cod_inventario", "bodega", "day"], "left")
    running = (
        Window.partitionBy("cod_inventario", "bodega")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return grid.select(
        "cod_inventario", "bodega", "day",
        F.sum(F.coalesce(F.col("net"), F.lit(0))).over(running).cast("bigint").alias("balance"),
        F.col("net").isNotNull().alias("moved"),
    )
