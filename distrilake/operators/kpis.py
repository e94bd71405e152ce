"""Dashboard and report metrics over the facts.

Grouped metrics aggregate partially on the map side before any shuffle, so
a hot customer, product or region does not concentrate raw rows in one
task; windows run only over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from distrilake.functions import normalize_code
from distrilake.operators.star import first_attempts

MONEY = "decimal(18,2)"


def _money_sum(col: str = "valor") -> F.Column:
    return F.sum(col).cast(MONEY)


def _units_sum(col: str = "cantidad") -> F.Column:
    return F.sum(col).cast("bigint")


def month_of(col: str = "fecha") -> F.Column:
    """First day of the month of a date column."""
    return F.trunc(F.col(col), "month")


def per_invoice(sales: DataFrame, *keys: str | F.Column) -> DataFrame:
    """Amount and units per ``keys``, invoice and customer.

    Counting distinct invoices and customers copies every row for each count
    and grouping, so lines are added up before.
    """
    return sales.groupBy(*keys, "id_factura", "cliente").agg(F.sum("valor").alias("valor"), F.sum("cantidad").alias("cantidad"))


def sales_by_region(sales: DataFrame) -> DataFrame:
    """Amount, units, invoices and customers per region (NULL region a group).

    The amount has the wider type of a sum, which the whole history of a region needs.
    """
    return per_invoice(sales, "region").groupBy("region").agg(
        F.sum("valor").cast("decimal(28,2)").alias("amount"),
        _units_sum().alias("units"),
        F.count_distinct("id_factura").alias("invoices"),
        F.count_distinct("cliente").alias("customers"),
    )


def delivery_compliance(route_events: DataFrame, by: str) -> DataFrame:
    """Share of invoices whose first event was delivered by its promise."""
    first = first_attempts(route_events)
    return first.groupBy(by).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if("on_time").alias("on_time"),
    ).withColumn("on_time_rate", F.try_divide(F.col("on_time"), F.col("invoices")).cast("double"))


def filter_sales(sales: DataFrame, date_from=None, date_to=None, lines=None, regions=None) -> DataFrame:
    """Apply optional dashboard filters; a set filter never keeps NULL."""
    out = sales
    if date_from is not None:
        out = out.filter(F.col("fecha") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        out = out.filter(F.col("fecha") <= F.lit(date_to).cast("date"))
    if lines is not None:
        out = out.filter(F.col("linea_negocio").isin(list(lines)))
    if regions is not None:
        out = out.filter(F.col("region").isin(list(regions)))
    return out


def product_totals(sales: DataFrame, **filters) -> DataFrame:
    """Distinct products, units and amount under the filters (zeros when empty)."""
    kept = filter_sales(sales, **filters)
    return kept.agg(
        F.count_distinct("producto").alias("products"),
        F.coalesce(_units_sum(), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(_money_sum(), F.lit(0)).cast(MONEY).alias("amount"),
    )


def quantity_by_month(sales: DataFrame, **filters) -> DataFrame:
    """Units, amount and invoices per month under the dashboard filters (months without sales absent)."""
    kept = filter_sales(sales, **filters)
    return kept.groupBy(month_of().alias("month")).agg(
        _units_sum().alias("units"),
        _money_sum().alias("amount"),
        F.count_distinct("id_factura").alias("invoices"),
    )


def week_of(col: str) -> F.Column:
    """The Monday starting the week of a date or timestamp column."""
    return F.to_date(F.date_trunc("week", F.col(col)))


def weekly_report(sales: DataFrame, route_events: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sales, deliveries and net stock movement per Monday-started week.

    Each source is aggregated per week on its own, then the three narrow
    results are unioned and summed (no join); a source with nothing in a
    week contributes zeros.
    """
    zero_money = F.lit(0).cast(MONEY)
    zero = F.lit(0).cast("bigint")
    s = sales.groupBy(week_of("fecha").alias("week_start")).agg(
        _money_sum().alias("sales_amount"),
        F.count_distinct("id_factura").alias("invoices"),
    ).select("week_start", "sales_amount", "invoices", zero.alias("deliveries"), zero.alias("on_time"), zero.alias("stock_net"))
    d = route_events.filter(F.col("fecha_entrega").isNotNull()).groupBy(
        week_of("fecha_entrega").alias("week_start")
    ).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if("on_time").alias("on_time")
    ).select("week_start", zero_money.alias("sales_amount"), zero.alias("invoices"), "deliveries", "on_time", zero.alias("stock_net"))
    i = inventory.groupBy(week_of("fecha").alias("week_start")).agg(
        _units_sum("net").alias("stock_net")
    ).select("week_start", zero_money.alias("sales_amount"), zero.alias("invoices"), zero.alias("deliveries"), zero.alias("on_time"), "stock_net")
    both = s.unionByName(d).unionByName(i)
    return both.groupBy("week_start").agg(
        F.coalesce(F.sum("sales_amount"), zero_money).cast(MONEY).alias("sales_amount"),
        F.coalesce(F.sum("invoices"), zero).cast("bigint").alias("invoices"),
        F.coalesce(F.sum("deliveries"), zero).cast("bigint").alias("deliveries"),
        F.coalesce(F.sum("on_time"), zero).cast("bigint").alias("on_time"),
        F.coalesce(F.sum("stock_net"), zero).cast("bigint").alias("stock_net"),
    )


def monthly_close_by_line(sales: DataFrame) -> DataFrame:
    """Month x line x department with line and month subtotals.

    Exactly the three grouping sets reported are computed (no grand
    total); ``grouping_id`` tells a subtotal from a NULL line or department
    in the data.
    """
    keys = ["month", "linea_negocio", "departamento"]
    sets = [keys, ["month", "linea_negocio"], ["month"]]
    grouped = per_invoice(sales, month_of().alias("month"), *keys[1:]).groupingSets(sets, *keys).agg(
        F.grouping_id().alias("_g"),
        _money_sum().alias("amount"),
        _units_sum().alias("units"),
        F.count_distinct("id_factura").alias("invoices"),
        F.count_distinct("cliente").alias("customers"),
    )
    level = F.when(F.col("_g") == 0, "department").when(F.col("_g") == 1, "line").otherwise("month")
    return grouped.select(
        level.alias("level"), "month", "linea_negocio", "departamento", "amount", "units", "invoices", "customers"
    )


def top_products_by_line(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by amount in each business line, ties broken by code."""
    per_product = sales.filter(F.col("linea_negocio").isNotNull() & F.col("producto").isNotNull()).groupBy(
        "linea_negocio", "producto"
    ).agg(_money_sum().alias("amount"), _units_sum().alias("units"))
    order = Window.partitionBy("linea_negocio").orderBy(F.col("amount").desc(), F.col("producto").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("linea_negocio", "rank", "producto", "amount", "units")


def seller_ranking(sales: DataFrame) -> DataFrame:
    """Sellers ranked by amount within each month and region, with their share of it."""
    per_seller = sales.groupBy(month_of().alias("month"), "region", "vendedor").agg(
        _money_sum().alias("amount"), F.count_distinct("id_factura").alias("invoices")
    )
    group = Window.partitionBy("month", "region")
    order = group.orderBy(F.col("amount").desc(), F.col("vendedor").asc())
    total = F.sum("amount").over(group)
    return per_seller.select(
        "month", "region", "vendedor", "amount", "invoices",
        F.row_number().over(order).alias("rank"),
        F.when(total != 0, F.col("amount").cast("double") / total.cast("double")).alias("share"),
    )


def monthly_amount_by_line(sales: DataFrame) -> DataFrame:
    """Sales amount per month and business line."""
    return sales.groupBy(month_of().alias("month"), "linea_negocio").agg(_money_sum().alias("amount"))


def sales_growth_by_line(sales: DataFrame) -> DataFrame:
    """Month-over-month growth per line; the previous month must be the calendar one."""
    monthly = monthly_amount_by_line(sales)
    order = Window.partitionBy("linea_negocio").orderBy("month")
    prev_month = F.lag("month").over(order)
    prev_amount = F.lag("amount").over(order)
    out = monthly.select(
        "month", "linea_negocio", "amount",
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_amount).alias("prev_amount"),
    )
    growth = F.when(
        F.col("prev_amount").isNotNull() & (F.col("prev_amount") != 0),
        (F.col("amount") - F.col("prev_amount")).cast("double") / F.col("prev_amount").cast("double"),
    )
    return out.withColumn("growth", growth)


def running_sales_ytd(sales: DataFrame) -> DataFrame:
    """Daily amount per business line with its running year-to-date total."""
    daily = sales.groupBy("linea_negocio", "fecha").agg(_money_sum().alias("amount"))
    ytd = (
        Window.partitionBy("linea_negocio", F.year("fecha"))
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("ytd", F.sum("amount").over(ytd).cast(MONEY))


def new_customers_by_month(sales: DataFrame) -> DataFrame:
    """Active, new and returning customers per month.

    Customer-months are made distinct first; the first month per customer
    comes from a second aggregation and is joined back by customer.
    """
    active = sales.select(month_of().alias("month"), "cliente").distinct()
    first = active.groupBy("cliente").agg(F.min("month").alias("first_month"))
    joined = active.join(first, "cliente")
    out = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
    )
    return out.withColumn("returning", F.col("active") - F.col("new_customers"))


def redelivery_rate(route_events: DataFrame) -> DataFrame:
    """Per route of the first attempt: invoices, those needing two or more events, and failed first attempts."""
    per_invoice = route_events.groupBy("id_factura").agg(
        F.min_by(F.struct("ruta", "fecha_entrega"), "attempt").alias("_first"),
        F.count_distinct("evento_id").alias("_events"),
    )
    out = per_invoice.groupBy(F.col("_first.ruta").alias("ruta")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("_events") >= 2).alias("redelivered"),
        F.count_if(F.col("_first.fecha_entrega").isNull()).alias("failed_first"),
    )
    return out.withColumn("redelivery_rate", (F.col("redelivered") / F.col("invoices")).cast("double"))


def route_fuel_efficiency(events: DataFrame) -> DataFrame:
    """Stops, distance, fuel and litres per 100 km per route and month of delivered events."""
    delivered = events.filter(F.col("fecha_entrega").isNotNull())
    both = F.col("km").isNotNull() & F.col("combustible_litros").isNotNull()
    out = delivered.groupBy("ruta", F.trunc("fecha_entrega", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("km").alias("km"),
        F.sum("combustible_litros").alias("fuel"),
        F.sum(F.when(both, F.col("combustible_litros"))).alias("_f"),
        F.sum(F.when(both, F.col("km"))).alias("_k"),
    )
    return out.select(
        "ruta", "month", "stops", "km", "fuel",
        F.when(F.col("_k") != 0, 100 * F.col("_f") / F.col("_k")).alias("liters_per_100km"),
    )


def delivery_lead_time(route_events: DataFrame, clean: DataFrame) -> DataFrame:
    """Hours from sale date (midnight) to first actual delivery, per route."""
    sale = clean.groupBy("id_factura").agg(F.min("fecha").alias("_sale"))
    per_invoice = route_events.groupBy("id_factura").agg(
        F.min("fecha_entrega").alias("_delivered"),
        F.min_by("ruta", "attempt").alias("ruta"),
    ).filter(F.col("_delivered").isNotNull())
    joined = per_invoice.join(sale, "id_factura")
    hours = F.timestamp_diff("MICROSECOND", F.col("_sale").cast("timestamp_ntz"), F.col("_delivered")) / F.lit(3_600_000_000.0)
    return joined.withColumn("_h", hours.cast("double")).groupBy("ruta").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg("_h").alias("avg_hours"),
        F.min("_h").alias("min_hours"),
        F.max("_h").alias("max_hours"),
    )


def delivery_delay_percentiles(route_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of first-attempt delay per route.

    ``percentile_approx`` keeps a bounded sketch per route, so the work per
    group does not grow with its size; each answer is an observed delay.
    """
    first = route_events.filter((F.col("attempt") == 1) & F.col("delay_minutes").isNotNull())
    out = first.groupBy("ruta").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("delay_minutes", [0.5, 0.9], accuracy).alias("_p"),
    )
    return out.select(
        "ruta", "deliveries",
        F.col("_p")[0].cast("double").alias("p50_minutes"),
        F.col("_p")[1].cast("double").alias("p90_minutes"),
    )


def approx_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct customers per month and line."""
    return sales.groupBy(month_of().alias("month"), "linea_negocio").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("cliente", rsd).cast("double").alias("customers"),
    )


def customer_sales_summary(sales: DataFrame) -> DataFrame:
    """Per customer: region, invoices, lines, amount, first and last purchase and average invoice."""
    out = sales.groupBy("cliente").agg(
        F.max("region").alias("region"),
        F.count_distinct("id_factura").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        _money_sum().alias("amount"),
        F.min("fecha").alias("first_purchase"),
        F.max("fecha").alias("last_purchase"),
    )
    return out.withColumn("avg_invoice", (F.col("amount").cast("double") / F.col("invoices")).cast("double"))


def returns_by_product(sales: DataFrame) -> DataFrame:
    """Per product with returns: return lines, units and amount returned, units sold and return rate."""
    counted = sales.filter(F.col("cantidad").isNotNull())
    is_return = F.col("cantidad") < 0
    out = counted.groupBy("producto").agg(
        F.count_if(is_return).alias("return_lines"),
        (-F.sum(F.when(is_return, F.col("cantidad")))).cast("bigint").alias("units_returned"),
        (-F.sum(F.when(is_return, F.col("valor")))).cast(MONEY).alias("amount_returned"),
        F.coalesce(F.sum(F.when(F.col("cantidad") > 0, F.col("cantidad"))), F.lit(0)).cast("bigint").alias("units_sold"),
    ).filter(F.col("return_lines") > 0)
    return out.withColumn(
        "return_rate",
        F.when(F.col("units_sold") != 0, F.col("units_returned").cast("double") / F.col("units_sold")),
    )


def vehicle_daily_load(events: DataFrame) -> DataFrame:
    """Per vehicle and delivery day: stops, invoices, routes and distance, for fleet planning."""
    delivered = events.filter(F.col("fecha_entrega").isNotNull())
    return delivered.groupBy("placa", F.to_date("fecha_entrega").alias("day")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("id_factura").alias("invoices"),
        F.count_distinct("ruta").alias("routes"),
        F.sum("km").alias("km"),
    )


def late_sales_arrivals(clean: DataFrame, late_days: int = 7) -> DataFrame:
    """Per invoice month: rows, rows landing more than ``late_days`` after their date, worst lag and files."""
    lag = F.datediff(F.to_date("recibido"), F.col("fecha"))
    out = clean.withColumn("_lag", lag).groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") > late_days).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
        F.count_distinct("archivo").alias("files"),
    )
    return out.select(
        "month", "rows", "late_rows",
        (F.col("late_rows") / F.col("rows")).cast("double").alias("late_share"),
        "max_lag_days", "files",
    )


def price_deviation_by_product(sales: DataFrame, products: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Sales lines priced away from the list price, per product.

    Unit amount is valor / cantidad over lines with positive units; a line
    is off price when it differs from the product's list price by more
    than ``tolerance`` (as a share of the list price).  Products without a
    list price are left out.
    """
    prices = (
        products.filter(F.col("precio").isNotNull() & (F.col("precio") > 0)).groupBy(
            normalize_code("producto").alias("producto")
        ).agg(F.min("precio").alias("precio"))
    )
    lines = sales.filter(F.col("cantidad") > 0).join(prices, "producto")
    deviation = (F.col("valor").cast("double") / F.col("cantidad")) / F.col("precio") - 1
    return lines.withColumn("_dev", deviation).groupBy("producto").agg(
        F.first("precio").alias("precio"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.abs("_dev") > tolerance).alias("off_price_lines"),
        F.avg("_dev").alias("avg_deviation"),
    ).withColumn("off_price_share", (F.col("off_price_lines") / F.col("lines")).cast("double"))


def weekly_sales_by_region(sales: DataFrame) -> DataFrame:
    """Sales amount, invoices and customers per Monday-started week and region."""
    return sales.groupBy(week_of("fecha").alias("week_start"), "region").agg(
        _money_sum().alias("amount"),
        F.count_distinct("id_factura").alias("invoices"),
        F.count_distinct("cliente").alias("customers"),
    )


def route_delay_trend(route_events: DataFrame) -> DataFrame:
    """Monthly first-attempt on-time rate per route and its change.

    The month is that of the promised time of the invoice's first event;
    ``change`` is the rate minus the same route's rate in the calendar
    month before (NULL when that month had no invoices on the route).
    """
    first = first_attempts(route_events).withColumn("month", F.trunc("fecha_prometida", "month"))
    monthly = first.groupBy("ruta", "month").agg(
        F.count(F.lit(1)).alias("invoices"), F.count_if("on_time").alias("on_time")
    ).withColumn("on_time_rate", (F.col("on_time") / F.col("invoices")).cast("double"))
    order = Window.partitionBy("ruta").orderBy("month")
    previous = F.when(F.lag("month").over(order) == F.add_months(F.col("month"), -1), F.lag("on_time_rate").over(order))
    return monthly.withColumn("change", F.col("on_time_rate") - previous)


def invoice_delivery_status(route_events: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per clean invoice with how its deliveries went.

    attempts (events), the first attempt's delay and punctuality, the first
    actual delivery time, the state of the last attempt and a status:
    'delivered', 'not_delivered' (events but none delivered) or 'no_event'.
    Per-invoice aggregates, so a busy invoice is combined before shuffling.
    """
    per_invoice = route_events.groupBy("id_factura").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by(F.struct("delay_minutes", "on_time"), "attempt").alias("_first"),
        F.min("fecha_entrega").alias("delivered_at"),
        F.max_by("estado", "attempt").alias("last_estado"),
    )
    invoices = clean.select("id_factura").distinct()
    out = invoices.join(per_invoice, "id_factura", "left")
    status = (
        F.when(F.col("attempts").isNull(), "no_event")
        .when(F.col("delivered_at").isNotNull(), "delivered")
        .otherwise("not_delivered")
    )
    return out.select(
        "id_factura",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("_first.delay_minutes").alias("first_delay_minutes"),
        F.col("_first.on_time").alias("first_on_time"),
        "delivered_at",
        "last_estado",
        status.alias("status"),
    )
