"""Commercial, delivery, stock and collection reports over the facts and feeds.

Rows are aggregated to the grain that a report needs before they are joined
or ordered, so a hot customer, product or depot is combined on the map side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from distrilake.functions import normalize_code, to_double, to_int
from distrilake.operators.cleaning import quarantine, with_reject_reasons
from distrilake.operators.kpis import month_of
from distrilake.operators.star import (
    current_version_rows,
    distinct_events,
    distinct_movements,
    first_attempts,
    invoice_of,
    invoice_versions_seen,
    latest_day,
    load_sales_rows,
    one_row_per_line,
    type_loaded_sales,
)

TOTAL = "decimal(28,2)"


# --- sales ------------------------------------------------------------------

def margin_by_customer(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Gross margin per customer from units sold and the master's unit margins.

    Lines whose product has no margin count in ``amount`` and in
    ``lines_without_margin`` only; ``margin_rate`` compares the margin with the
    amount of the lines that have one.
    """
    margins = products.groupBy(normalize_code("producto").alias("_code")).agg(
        F.min(F.when(~F.isnan("margen"), F.col("margen"))).alias("_margin")
    )
    bought = sales.groupBy("cliente", normalize_code("producto").alias("_product")).agg(
        F.sum("valor").alias("_amount"), F.sum("cantidad").alias("_units"), F.count("*").alias("_lines")
    )
    known = F.col("_margin").isNotNull()
    margin = F.sum(F.col("_units") * F.col("_margin"))
    return bought.join(margins, F.col("_product") == F.col("_code"), "left").groupBy("cliente").agg(
        F.sum("_amount").cast(TOTAL).alias("amount"),
        margin.alias("margin"),
        F.try_divide(margin, F.sum(F.when(known, F.col("_amount"))).cast("double")).alias("margin_rate"),
        F.coalesce(F.sum(F.when(~known, F.col("_lines"))), F.lit(0)).alias("lines_without_margin"),
    )


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products sold on one invoice, with their lift over chance.

    The join meets only the products of one invoice, each counted once.
    """
    sold = sales.filter(F.col("cantidad") > 0).select("id_factura", "producto").distinct()
    pairs = (
        sold.withColumnRenamed("producto", "product_a")
        .join(sold.withColumnRenamed("producto", "product_b"), "id_factura")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count("*").alias("invoices"))
    )
    single = sold.groupBy("producto").agg(F.count("*").alias("_n"))
    everything = sold.select(F.count_distinct("id_factura")).scalar()
    return (
        pairs.join(single.select(F.col("producto").alias("product_a"), F.col("_n").alias("invoices_a")), "product_a")
        .join(single.select(F.col("producto").alias("product_b"), F.col("_n").alias("invoices_b")), "product_b")
        .select(
            "product_a", "product_b", "invoices", "invoices_a", "invoices_b",
            (F.col("invoices").cast("double") * everything / F.col("invoices_a") / F.col("invoices_b")).alias("lift"),
        )
    )


def lapsed_customers_by_month(sales: DataFrame, days: int = 90) -> DataFrame:
    """Customers seen so far per month end and region, and those lapsed.

    A customer lapses when the last purchase lies more than ``days`` before
    the month end.  Each customer adds a change to the months where a count
    moves, and running sums over these changes give the counts, so customers
    are never repeated for every month.
    """
    months = sales.groupBy("cliente", "region", month_of().alias("month")).agg(F.max("fecha").alias("last"))
    history = Window.partitionBy("cliente").orderBy("month")
    lapse = F.trunc(F.date_add("last", days + 1), "month")
    lapses = F.col("next").isNull() | (F.col("lapse") < F.col("next"))

    def change(month: Column, customers: int, lapsed: int) -> Column:
        return F.struct(month.alias("month"), F.lit(customers).alias("customers"), F.lit(lapsed).alias("lapsed"))

    changes = (
        months.withColumns({"next": F.lead("month").over(history), "first": F.row_number().over(history) == 1, "lapse": lapse})
        .select("region", F.explode(F.array_compact(F.array(
            F.when(F.col("first"), change(F.col("month"), 1, 0)),
            F.when(lapses, change(F.col("lapse"), 0, 1)),
            F.when(lapses & F.col("next").isNotNull(), change(F.col("next"), 0, -1)),
        ))).alias("c")).select("region", "c.*")
        .groupBy("region", "month").agg(F.sum("customers").alias("customers"), F.sum("lapsed").alias("lapsed"))
    )
    end = sales.select(F.trunc(F.max("fecha"), "month")).scalar()
    quiet = changes.groupBy("region").agg(F.min("month").alias("start")).select(
        "region", F.explode(F.sequence("start", end, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.lit(0).alias("customers"), F.lit(0).alias("lapsed"),
    )
    running = Window.partitionBy("region").orderBy("month")
    return (
        changes.unionByName(quiet).filter(F.col("month") <= end)
        .groupBy("region", "month").agg(F.sum("customers").alias("customers"), F.sum("lapsed").alias("lapsed"))
        .select("month", "region", F.sum("customers").over(running).alias("customers"), F.sum("lapsed").over(running).alias("lapsed"))
    )


def executive_scorecard(sales: DataFrame, route_events: DataFrame) -> DataFrame:
    """Sales per month and region beside the punctuality of those same invoices.

    Sales are summed per invoice before its first delivery attempt is joined,
    so several events never multiply an amount.
    """
    place = [month_of().alias("month"), F.col("region")]
    first = first_attempts(route_events).select("id_factura", F.col("on_time").alias("_kept"))
    invoices = sales.groupBy(*place, "id_factura").agg(F.sum("valor").alias("amount")).join(first, "id_factura", "left")
    buyers = sales.select(*place, "cliente").distinct()
    rows = invoices.select("month", "region", "amount", "_kept", F.lit(1).alias("_invoice"), F.lit(0).alias("_buyer")).unionByName(
        buyers.select("month", "region", F.col("cliente").isNotNull().cast("int").alias("_buyer"), F.lit(0).alias("_invoice")),
        allowMissingColumns=True,
    )
    return rows.groupBy("month", "region").agg(
        F.sum("amount").cast(TOTAL).alias("amount"),
        F.sum("_invoice").alias("invoices"),
        F.sum("_buyer").alias("customers"),
        F.count("_kept").alias("tracked"),
        F.count_if("_kept").alias("on_time"),
    ).withColumn("on_time_rate", F.try_divide(F.col("on_time").cast("double"), F.col("tracked")))


def sales_row_accounting(raw: DataFrame) -> DataFrame:
    """What became of every landed sales row, per export file.

    A row is a repeat of an equal one, superseded by a later version of its
    invoice, rejected by a quality rule, displaced by another row of the same
    invoice line, or loaded.  Notes take part as digests, so their text is not
    shuffled, and once repeats are counted a row goes on with its verdict alone.
    """
    narrow = raw.withColumn("observacion", F.unhex(F.sha2("observacion", 256)))
    rows = with_reject_reasons(narrow.groupBy(*narrow.columns).agg(F.count("*").alias("_copies"))).select(
        "archivo", "recibido", "_copies", invoice_of().alias("invoice"), (F.size("reasons") > 0).alias("_bad")
    )
    old, bad = F.col("recibido") < F.col("current"), F.col("_bad")
    fates = rows.join(invoice_versions_seen(raw), "invoice", "left").groupBy("archivo").agg(
        F.sum("_copies").alias("received"),
        F.sum(F.col("_copies") - 1).alias("repeated"),
        F.count_if(old).alias("superseded"),
        F.count_if(~old & bad).alias("rejected"),
        F.count_if(~old & ~bad).alias("_valid"),
    )
    loaded = load_sales_rows(raw).groupBy("archivo").agg(F.count("*").alias("_loaded"), F.sum("valor").cast(TOTAL).alias("_amount"))
    kept = F.coalesce("_loaded", F.lit(0))
    return fates.join(loaded, "archivo", "left").select(
        "archivo", "received", "repeated", "superseded", "rejected",
        (F.col("_valid") - kept).alias("displaced"), kept.alias("loaded"),
        F.coalesce("_amount", F.lit(0).cast(TOTAL)).alias("amount"),
    )


# --- deliveries and stock ---------------------------------------------------

def line_delivery_status(loaded: DataFrame, gps: DataFrame, handed_over: DataFrame) -> DataFrame:
    """Whether each sales line was delivered in full, in part or not at all."""
    events = distinct_events(gps.select("evento_id", "id_factura", "fecha_entrega"))
    some = F.col("entregado") > 0
    units = (
        handed_over.select("evento_id", "linea", "entregado").dropDuplicates(["evento_id", "linea"])
        .join(events, "evento_id")
        .groupBy("id_factura", "linea").agg(
            F.sum("entregado").alias("_delivered"),
            F.count_if(some).alias("_deliveries"),
            F.max(F.when(some, F.col("fecha_entrega"))).alias("last_delivery"),
        )
    )
    delivered = F.coalesce("_delivered", F.lit(0))
    lines = loaded.filter(F.col("cantidad") > 0).select("id_factura", "linea", F.col("cantidad").cast("long").alias("ordered"))
    return lines.join(units, ["id_factura", "linea"], "left").select(
        "id_factura", F.col("linea").cast("int").alias("linea"), "ordered", delivered.alias("delivered"),
        F.coalesce("_deliveries", F.lit(0)).alias("deliveries"), "last_delivery",
        F.when(delivered >= F.col("ordered"), "full").when(delivered <= 0, "none").otherwise("partial").alias("status"),
    )


def stockout_episodes(movements: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a product was out of stock in a depot.

    A closing balance holds until the day before the next movement, so runs
    are built from the days with movements alone.
    """
    end = latest_day(movements)
    key = Window.partitionBy("cod_inventario", "bodega").orderBy("fecha")
    spans = (
        distinct_movements(movements).groupBy("cod_inventario", "bodega", "fecha").agg(F.sum("cantidad").alias("_net"))
        .select(
            "cod_inventario", "bodega", "fecha", F.sum("_net").over(key).alias("_balance"),
            F.coalesce(F.date_sub(F.lead("fecha").over(key), 1), end).alias("_until"),
        )
        .withColumn("_run", F.count_if(F.col("_balance") > 0).over(key))
    )
    return (
        spans.filter(F.col("_balance") <= 0).groupBy("cod_inventario", "bodega", "_run")
        .agg(F.min("fecha").alias("start_day"), F.max("_until").alias("end_day"), F.min("_balance").alias("lowest_balance"))
        .select(
            "cod_inventario", "bodega", "start_day", "end_day",
            (F.date_diff("end_day", "start_day") + 1).cast("long").alias("days"), "lowest_balance",
            (F.col("end_day") == end).alias("ongoing"),
        )
    )


# --- collection -------------------------------------------------------------

def unmatched_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments, counted once, that name no document or an unknown one."""
    return payments.dropDuplicates(["pago_id"]).join(invoices.select("documento_id"), "documento_id", "left_anti").select(*payments.columns)


def receivables_aging(invoices: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """Open balances per customer by days overdue on ``as_of``, in pesos.

    ``as_of`` is the latest issue day unless given.  Overpaid documents add to
    ``credit`` instead of lowering what others owe.
    """
    day = latest_day(invoices, "emision") if as_of is None else F.lit(as_of).cast("date")
    paid = payments.filter(F.col("fecha") <= day).dropDuplicates(["pago_id"]).groupBy("documento_id").agg(F.sum("valor_centavos").alias("_paid"))
    open_documents = (
        invoices.filter(F.col("emision") <= day).join(paid, "documento_id", "left")
        .select(
            normalize_code("cliente").alias("cliente"), F.date_diff(day, "vence").alias("_late"),
            (F.col("valor_centavos") - F.coalesce("_paid", F.lit(0))).alias("_balance"),
        )
        .filter(F.col("_balance") != 0)
    )
    late, owed = F.col("_late"), F.col("_balance") > 0

    def pesos(condition: Column, sign: int = 1) -> Column:
        cents = F.coalesce(F.sum(F.when(condition, F.col("_balance") * sign)), F.lit(0))
        return _in_pesos(cents)

    return open_documents.groupBy("cliente").agg(
        pesos(owed).alias("outstanding"),
        pesos(owed & (late <= 0)).alias("not_due"),
        pesos(owed & late.between(1, 30)).alias("days_1_30"),
        pesos(owed & late.between(31, 60)).alias("days_31_60"),
        pesos(owed & late.between(61, 90)).alias("days_61_90"),
        pesos(owed & (late > 90)).alias("days_over_90"),
        pesos(owed & late.isNull()).alias("no_due_date"),
        pesos(~owed, -1).alias("credit"),
    )


def _in_pesos(cents: Column) -> Column:
    return (cents.cast("decimal(26,0)") * F.expr("0.01BD")).cast(TOTAL)


def order_to_cash(loaded: DataFrame, events: DataFrame, documents: DataFrame, payments: DataFrame) -> DataFrame:
    """Every invoice from sale to delivery to payment in one row.

    Each source is brought to one row per invoice before the joins, so that
    repeated events or several documents and payments multiply nothing.
    ``settled_on`` is the payment day from whose end on the payments so far
    cover what is owed for good: a returned cheque reopens the invoice.
    """
    sales = loaded.groupBy("id_factura").agg(F.min("fecha").alias("sale_date"), F.sum("valor").cast(TOTAL).alias("sold"))
    deliveries = events.groupBy(invoice_of().alias("id_factura")).agg(F.min("fecha_entrega").alias("delivered_at"))
    documents = documents.select("documento_id", invoice_of().alias("id_factura"), "valor_centavos")
    debts = documents.groupBy("id_factura").agg(F.sum("valor_centavos").alias("_owed"))
    days = (
        payments.dropDuplicates(["pago_id"]).select("documento_id", "fecha", F.col("valor_centavos").alias("_paid"))
        .join(documents.select("documento_id", "id_factura"), "documento_id")
        .groupBy("id_factura", "fecha").agg(F.sum("_paid").alias("_paid"))
    )
    in_order = Window.partitionBy("id_factura").orderBy("fecha")
    followed = days.join(debts, "id_factura").withColumns({
        "_short": F.sum("_paid").over(in_order) < F.col("_owed"), "_next": F.lead("fecha").over(in_order),
    })
    paid = followed.groupBy("id_factura").agg(
        F.sum("_paid").alias("_paid"),
        F.when(F.bool_or("_short"), F.max_by("_next", F.when(F.col("_short"), F.col("fecha")))).otherwise(F.min("fecha")).alias("settled_on"),
    )
    credit = debts.join(paid, "id_factura", "left").select(
        "id_factura", _in_pesos(F.col("_owed")).alias("owed"), _in_pesos(F.coalesce("_paid", F.lit(0))).alias("paid"), "settled_on"
    )
    status = (
        F.when(F.col("sold").isNull(), "no_sale").when(F.col("delivered_at").isNull(), "undelivered")
        .when(F.col("paid") < F.col("owed"), "unpaid").otherwise("closed")
    )
    return sales.join(credit, "id_factura", "full").join(deliveries, "id_factura", "left").select(
        "id_factura", "sale_date", "sold", "delivered_at", "owed", "paid", "settled_on", status.alias("status")
    )


def sales_restatements(raw: DataFrame) -> DataFrame:
    """Each sales month's amount and invoices as known at the end of every month since.

    The last version of an invoice that lands within a month stands until the
    next month in which it is sent again.  Each version is therefore added once
    and taken back once, and running sums over the few months give the figures;
    no month rereads the sales of earlier ones.
    """
    landed = F.trunc("recibido", "month")
    versions = raw.groupBy(invoice_of().alias("invoice"), landed.alias("since")).agg(F.max("recibido").alias("current"))
    versions = versions.withColumn("until", F.lead("since").over(Window.partitionBy("invoice").orderBy("since")))
    valid, _ = quarantine(current_version_rows(raw, versions.select("invoice", "current")))
    lines = one_row_per_line(type_loaded_sales(valid), ("id_factura", "linea", "recibido"))
    amounts = lines.groupBy(F.col("id_factura").alias("invoice"), F.col("recibido").alias("current"), F.trunc("fecha", "month").alias("month")).agg(
        F.sum("valor").alias("amount")
    )
    steps = F.array(
        F.struct(F.col("since").alias("known_at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("known_at"), F.lit(-1).alias("sign"))
    )
    changes = (
        amounts.join(versions, ["invoice", "current"]).select("month", "amount", F.inline(steps)).filter("known_at IS NOT NULL")
        .groupBy("month", "known_at").agg(F.sum(F.col("amount") * F.col("sign")).cast(TOTAL).alias("change"), F.sum("sign").alias("_more"))
    )
    last = raw.select(F.trunc(F.max("recibido"), "month").alias("last"))
    every_month = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("known_at")
    months = changes.groupBy("month").agg(F.min("known_at").alias("first")).withColumn("last", last.scalar()).select("month", every_month)
    so_far = Window.partitionBy("month").orderBy("known_at")
    filled = months.join(changes, ["month", "known_at"], "left").withColumn("change", F.coalesce("change", F.lit(0).cast(TOTAL)))
    return filled.select(
        "month", "known_at", F.sum("change").over(so_far).cast(TOTAL).alias("amount"),
        F.coalesce(F.sum("_more").over(so_far), F.lit(0)).cast("long").alias("invoices"), "change",
    )


def executives_in_charge(versions: DataFrame, matches: DataFrame, days: DataFrame) -> DataFrame:
    """For each ``cliente`` and ``fecha`` in ``days``, the account executive in charge on that day.

    That is the one of the latest account version saved until the day's end.
    Versions and days are brought into one order per customer, and each day
    takes the last executive before it, so versions are never paired with days.
    """
    saved = F.struct("actualizado", F.col("crm_id"))
    changes = versions.join(matches.filter(F.col("cliente").isNotNull()), "crm_id").groupBy("cliente", F.to_date("actualizado").alias("fecha")).agg(
        F.max_by("ejecutivo", saved).alias("ejecutivo")
    )
    asked = days.select("cliente", "fecha", F.lit(None).cast("string").alias("ejecutivo"), F.lit(True).alias("asked"))
    until = Window.partitionBy("cliente").orderBy("fecha", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = changes.withColumn("asked", F.lit(False)).unionByName(asked)
    return line.withColumn("ejecutivo", F.last("ejecutivo", ignorenulls=True).over(until)).filter("asked").drop("asked")


def executive_sales_credit(loaded: DataFrame, versions: DataFrame, matches: DataFrame) -> DataFrame:
    """Sales per month and account executive in charge of the customer on the day of sale.

    ``versions`` are all saved versions of CRM accounts and ``matches`` their
    ERP customers.  Sales of customers without an executive that day form a
    group of their own.
    """
    charge = executives_in_charge(versions, matches, loaded.select("cliente", "fecha").distinct())
    invoices = loaded.groupBy("cliente", "fecha", "id_factura").agg(F.sum("valor").alias("valor"))
    return invoices.join(charge, ["cliente", "fecha"], "left").groupBy(F.trunc("fecha", "month").alias("month"), "ejecutivo").agg(
        F.sum("valor").cast("decimal(28,2)").alias("amount"),
        F.count_distinct("id_factura").alias("invoices"),
        F.count_distinct("cliente").alias("customers"),
    )


#: Points at which two distributions are compared, and size of the sketches behind them.
POINTS = 1024


@F.pandas_udf(T.DoubleType())
def greatest_gap(own: pd.Series, other: pd.Series) -> pd.Series:
    """The greatest difference between the shares of values up to any number, from sorted quantiles."""

    def gap(a: np.ndarray, b: np.ndarray) -> float:
        x = np.concatenate([a, b])
        return np.abs(np.searchsorted(a, x, "right") - np.searchsorted(b, x, "right")).max() / POINTS

    return pd.Series([None if a is None or b is None else gap(a, b) for a, b in zip(own, other)], dtype="float64")


def feed_drift(raw: DataFrame) -> DataFrame:
    """How far the units and amounts of each export file are distributed unlike those of all earlier files.

    ``drift`` is the greatest difference between the shares of values up to any
    number.  Files are compared through quantile sketches of one size, merged
    in the order of their names; the window that merges them holds one row per
    file.
    """
    typed = {"cantidad": to_int("cantidad").cast("double"), "valor": to_double("valor")}
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), number.alias("value")) for name, number in typed.items()])
    rows = raw.select("archivo", F.inline(measures))
    value = F.when(~F.isnan("value"), F.col("value"))
    files = rows.groupBy("archivo", "measure").agg(
        F.count("*").alias("rows"), F.count(value).alias("readable"), F.kll_sketch_agg_double(value, POINTS).alias("own")
    )
    earlier = Window.partitionBy("measure").orderBy("archivo").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumns({"before": F.kll_merge_agg_double("own", POINTS).over(earlier), "n_before": F.coalesce(F.sum("readable").over(earlier), F.lit(0))})
    smaller = F.least("readable", "n_before")
    steps = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    quantiles = [F.when(smaller > 0, F.kll_sketch_get_quantile_double(sketch, steps)) for sketch in ("own", "before")]
    files = files.withColumn("drift", greatest_gap(*quantiles))
    drifted = F.coalesce(F.col("drift") > 0.05 + 2 / F.sqrt(smaller), F.lit(False))
    return files.select("archivo", "measure", "rows", "readable", "drift", drifted.alias("drifted"))
