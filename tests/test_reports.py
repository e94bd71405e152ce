"""Reports against answers worked out by hand; all rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from distrilake.operators import reconcile, reports
from distrilake.operators.star import load_sales_rows
from distrilake.plans import kpis, medallion, star
from distrilake.plans import reconcile as reconcile_jobs
from distrilake.plans import reports as jobs
from distrilake.plans.common import as_text
from distrilake.plans.facts import Facts
from distrilake.sources.feeds import VENTAS_RAW, read_feed
from distrilake.sources.files import write_csv

SALES = "id_factura string, linea int, fecha date, producto string, cliente string, cantidad int, valor decimal(18,2), region string"


def day(text):
    return dt.date.fromisoformat(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(
        [
            ("F1", 1, day("2026-01-10"), "A", "C1", 2, D("20.00"), "N"),
            ("F1", 2, day("2026-01-10"), "B", "C1", 1, D("5.00"), "N"),
            ("F1", 3, day("2026-01-10"), "A", "C1", 1, D("10.00"), "N"),
            ("F2", 1, day("2026-01-31"), "A", "C2", 4, D("40.00"), None),
            ("F2", 2, day("2026-01-31"), "B", "C2", -1, D("-5.00"), None),
            ("F3", 1, day("2026-05-01"), "B", "C1", 3, D("15.00"), "N"),
            ("F3", 2, day("2026-05-01"), "C", "C1", 1, D("7.00"), "N"),
        ],
        SALES,
    )


def test_margin_counts_lines_without_one_apart(spark, sales):
    products = spark.createDataFrame([(" a ", 3.0), ("B", None), ("C", float("nan"))], "producto string, margen double")
    assert rows(reports.margin_by_customer(sales, products)) == [
        ("C1", D("57.00"), 9.0, 0.3, 3), ("C2", D("35.00"), 12.0, 0.3, 1),
    ]


def test_products_bought_together(sales):
    # Invoices with sold units: F1 {A, B}, F2 {A}, F3 {B, C}.
    assert rows(reports.products_bought_together(sales)) == [("A", "B", 1, 2, 2, 0.75), ("B", "C", 1, 2, 1, 1.5)]


def test_customers_lapse_after_the_given_days(sales):
    n, nowhere = {}, {}
    for month, region, customers, lapsed in rows(reports.lapsed_customers_by_month(sales)):
        (nowhere if region is None else n)[month.month] = (customers, lapsed)
    # C1 bought on 10 January and 1 May: 110 days before 30 April, back in May.
    assert n == {1: (1, 0), 2: (1, 0), 3: (1, 0), 4: (1, 1), 5: (1, 0)}
    # C2 bought on 31 January: 89 days before 30 April, 120 before 31 May.
    assert nowhere == {1: (1, 0), 2: (1, 0), 3: (1, 0), 4: (1, 0), 5: (1, 1)}
    exactly = {r[0].month: r[3] for r in rows(reports.lapsed_customers_by_month(sales, days=89)) if r[1] is None}
    assert exactly[4] == 0
    assert reports.lapsed_customers_by_month(sales.limit(0)).count() == 0


def test_scorecard_never_multiplies_amounts(spark, sales):
    events = spark.createDataFrame(
        [("F1", 1, True), ("F1", 2, False), ("F3", 1, None), ("F9", 1, True)], "id_factura string, attempt int, on_time boolean"
    )
    assert rows(reports.executive_scorecard(sales, events)) == [
        (day("2026-01-01"), "N", D("35.00"), 1, 1, 1, 1, 1.0),
        (day("2026-01-01"), None, D("35.00"), 1, 1, 0, 0, None),
        (day("2026-05-01"), "N", D("22.00"), 1, 1, 1, 0, 0.0),
    ]


def test_every_landed_row_has_one_fate(spark):
    t0, t1 = dt.datetime(2026, 1, 5, 8), dt.datetime(2026, 1, 5, 12)

    def sale(invoice, line, valor, at, cliente="C"):
        return (invoice, line, "2026-01-04", "P", cliente, "1", valor, "V1", "note", f"{at:%H}.csv", at)

    raw = spark.createDataFrame(
        [
            sale("F1", "1", "1.00", t0), sale("F1", "1", "1.00", t0),  # superseded, with a repeat
            sale("F1 ", "1", "2.00", t1), sale("F1", "1", "3.00", t1),  # displaced, loaded
            sale("F2", "1", "4.00", t0), sale("F2", "2", "x", t0),  # loaded, rejected
        ],
        VENTAS_RAW,
    )
    assert rows(reports.sales_row_accounting(raw)) == [
        ("08.csv", 4, 1, 1, 1, 0, 1, D("4.00")), ("12.csv", 2, 0, 0, 0, 1, 1, D("3.00")),
    ]


def test_row_accounting_agrees_with_the_sales_table(spark, data_dir):
    f = Facts(spark, os.path.join(data_dir, "odd"))
    fates = reports.sales_row_accounting(f.raw_sales).collect()
    assert all(r.received == r.repeated + r.superseded + r.rejected + r.displaced + r.loaded for r in fates)
    assert sum(r.received for r in fates) == f.raw_sales.count()
    table = f.loaded_sales.selectExpr("count(*) AS n", "sum(valor) AS amount").first()
    assert (sum(r.loaded for r in fates), sum(r.amount for r in fates)) == (table.n, table.amount)


def test_lines_delivered_in_parts(spark, sales):
    late, later = dt.datetime(2026, 1, 12, 9), dt.datetime(2026, 1, 13, 9)
    gps = spark.createDataFrame([("F1", 1, late), ("F1", 1, late), ("F1", 2, later), ("F2", 3, late)], "id_factura string, evento_id long, fecha_entrega timestamp_ntz")
    units = spark.createDataFrame([(1, 1, 1), (1, 1, 1), (2, 1, 1), (1, 2, 0), (3, 1, 3), (3, 9, 5), (8, 1, 1)], "evento_id long, linea long, entregado int")
    found = {(r[0], r[1]): tuple(r[2:]) for r in reports.line_delivery_status(sales, gps, units).collect()}
    assert found == {
        ("F1", 1): (2, 2, 2, later, "full"), ("F1", 2): (1, 0, 0, None, "none"), ("F1", 3): (1, 0, 0, None, "none"),
        ("F2", 1): (4, 3, 1, late, "partial"), ("F3", 1): (3, 0, 0, None, "none"), ("F3", 2): (1, 0, 0, None, "none"),
    }


def test_stockouts_span_quiet_days(spark):
    moves = [
        (1, "I1", "B1", day("2026-01-01"), 5), (2, "I1", "B1", day("2026-01-03"), -5), (2, "I1", "B1", day("2026-01-03"), -5),
        (3, "I1", "B1", day("2026-01-05"), -2), (4, "I1", "B1", day("2026-01-08"), 9), (5, "I1", "B1", day("2026-01-09"), -7),
        (6, "I2", "B1", day("2026-01-10"), 1), (7, "I1", "B1", day("2026-01-08"), -9), (8, "I1", "B1", day("2026-01-08"), 9),
    ]
    table = spark.createDataFrame(moves, "movimiento_id long, cod_inventario string, bodega string, fecha date, cantidad int")
    assert rows(reports.stockout_episodes(table)) == [
        ("I1", "B1", day("2026-01-03"), day("2026-01-07"), 5, -2, False),
        ("I1", "B1", day("2026-01-09"), day("2026-01-10"), 2, 0, True),
    ]


def test_receivables_by_days_overdue(spark):
    invoices = spark.createDataFrame(
        [
            (1, "c1", day("2026-01-01"), day("2026-03-02"), 1000), (2, " C1", day("2026-01-01"), day("2026-01-31"), 500),
            (3, "C1", day("2026-01-01"), None, 250), (4, "C2", day("2026-03-03"), day("2026-03-03"), 100),
            (5, "C1", day("2026-01-01"), day("2025-12-01"), 300), (6, "C3", day("2026-01-01"), day("2026-01-01"), 80),
        ],
        "documento_id long, cliente string, emision date, vence date, valor_centavos long",
    )
    payments = spark.createDataFrame(
        [
            (1, 1, day("2026-02-01"), 400), (1, 1, day("2026-02-01"), 400), (2, 1, day("2026-02-02"), -100), (3, 5, day("2026-02-01"), 375),
            (4, 6, day("2026-02-01"), 80), (5, None, day("2026-02-01"), 9), (6, 77, day("2026-02-01"), 9), (7, 2, day("2026-04-01"), 500),
        ],
        "pago_id long, documento_id long, fecha date, valor_centavos long",
    )
    zero = D("0.00")
    assert rows(reports.receivables_aging(invoices, payments)) == [
        ("C1", D("14.50"), zero, D("7.00"), D("5.00"), zero, zero, D("2.50"), D("0.75")),
        ("C2", D("1.00"), D("1.00"), zero, zero, zero, zero, zero, zero),
    ]
    assert sorted(r.pago_id for r in reports.unmatched_payments(invoices, payments).collect()) == [5, 6]


def test_star_schema_answers_by_name_and_feeds_reports(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    report = {r.table_name: r for r in star.load_star_schema(spark, folder).collect()}
    assert len(report) == 8
    for name, row in report.items():
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == row.rows
    assert rows(spark.table("dw.fact_deliveries")) == rows(medallion.fact_deliveries(spark, folder))
    assert report["dw.fact_ventas"].no_customer is not None and report["dw.fact_entregas"].no_product is None
    from_facts = kpis.sales_by_region(spark)
    assert rows(from_facts) == rows(kpis.sales_by_region(spark, folder))
    assert "ventas_raw" not in from_facts._jdf.queryExecution().toString()
    assert rows(jobs.executive_scorecard(spark)) == rows(jobs.executive_scorecard(spark, folder))


def test_csv_and_parquet_exports_give_the_same_bronze(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    at = dt.datetime(2026, 1, 5, 8, 0, 0, 123456)
    notes = ['say "hi", then\r\nleave\\', "", " ", "\t", None, 'a\nb', "\\", '"', "a\rb", "#x", "ñandú"]
    made_up = spark.createDataFrame([("001", "1", " 2026-01-04", "", None, "1", "2", "V", n, "f", at) for n in notes], VENTAS_RAW)
    sales = read_feed(spark, odd, "ventas_raw").unionByName(made_up)
    gps = read_feed(spark, odd, "entregas_gps")
    sales.write.parquet(f"{scratch}/a/ventas_raw.parquet")
    gps.write.parquet(f"{scratch}/a/entregas_gps.parquet")
    write_csv(as_text(sales), f"{scratch}/b/ventas_raw.csv")
    write_csv(as_text(gps), f"{scratch}/b/entregas_gps.csv")
    for feed in medallion.BRONZE_FEEDS:
        copies = []
        for folder in ("a", "b"):
            medallion.land_feed(read_feed(spark, f"{scratch}/{folder}", feed), f"{scratch}/{folder}-{feed}")
            copies.append(rows(spark.read.parquet(f"{scratch}/{folder}-{feed}")))
        assert copies[0] == copies[1]


def test_invoices_are_followed_until_payments_cover_them_for_good(spark):
    sales = spark.createDataFrame(
        [("F1", day("2026-01-02"), D("60.00")), ("F1", day("2026-01-01"), D("40.00")), ("F2", day("2026-01-03"), D("5.00")),
         ("F3", day("2026-01-04"), D("7.00"))],
        "id_factura string, fecha date, valor decimal(18,2)",
    )
    at = dt.datetime(2026, 1, 5, 9)
    events = spark.createDataFrame(
        [(1, " F1", at), (1, " F1", at), (2, "F1", at + dt.timedelta(days=1)), (3, "F3", None), (4, "F2", at)],
        "evento_id long, id_factura string, fecha_entrega timestamp_ntz",
    )
    documents = spark.createDataFrame([(1, "F1", 6000), (2, "F1 ", 4000), (3, "F2", 500), (4, "F9", 100)], "documento_id long, id_factura string, valor_centavos long")
    payments = spark.createDataFrame(
        # Covered on the 10th, reopened by a returned cheque on the 12th, covered for good on the 20th.
        [(1, 1, day("2026-01-10"), 6000), (1, 1, day("2026-01-10"), 6000), (2, 2, day("2026-01-10"), 4000), (3, 2, day("2026-01-12"), -4000),
         (4, 2, day("2026-01-20"), 4000), (5, 2, day("2026-01-25"), 50), (6, 3, day("2026-01-11"), 500), (7, 3, day("2026-01-15"), -1), (8, None, day("2026-01-15"), 9)],
        "pago_id long, documento_id long, fecha date, valor_centavos long",
    )
    assert rows(reports.order_to_cash(sales, events, documents, payments)) == [
        ("F1", day("2026-01-01"), D("100.00"), at, D("100.00"), D("100.50"), day("2026-01-20"), "closed"),
        ("F2", day("2026-01-03"), D("5.00"), at, D("5.00"), D("4.99"), None, "unpaid"),
        ("F3", day("2026-01-04"), D("7.00"), None, None, None, None, "undelivered"),
        ("F9", None, None, None, D("1.00"), D("0.00"), None, "no_sale"),
    ]


def test_restated_months_keep_what_was_known_before(spark):
    def line(invoice, number, date, amount, landed, customer="C1"):
        return (invoice, number, date, "P1", customer, "1", amount, "V1", None, landed, dt.datetime.fromisoformat(landed))

    landed = [
        line("F1", "1", "2026-01-10", "10", "2026-01-11"),
        line("F1", "1", "2026-01-10", "12", "2026-01-20"),  # corrected within the month: only this one counts
        line(" F1", "1", "2026-01-10", "15", "2026-03-02"),
        line("F2", "1", "2026-01-31", "7", "2026-02-01"),
        line("F3", "1", "2026-02-05", "3", "2026-02-06"),
        line("F3", "1", "2026-02-05", "x", "2026-04-01"),  # the last version has no valid line left
    ]
    raw = spark.createDataFrame(landed, VENTAS_RAW)
    expected = [
        ("2026-01-01", "2026-01-01", "12.00", 1, "12.00"), ("2026-01-01", "2026-02-01", "19.00", 2, "7.00"),
        ("2026-01-01", "2026-03-01", "22.00", 2, "3.00"), ("2026-01-01", "2026-04-01", "22.00", 2, "0.00"),
        ("2026-02-01", "2026-02-01", "3.00", 1, "3.00"), ("2026-02-01", "2026-03-01", "3.00", 1, "0.00"),
        ("2026-02-01", "2026-04-01", "0.00", 0, "-3.00"),
    ]
    typed = [(day(m), day(k), D(a), n, D(c)) for m, k, a, n, c in expected]
    assert rows(reports.sales_restatements(raw)) == sorted(typed, key=repr)
    earlier = reports.sales_restatements(raw.filter("recibido < '2026-03-01'"))
    assert rows(earlier) == sorted((r for r in typed if r[1] < day("2026-03-01")), key=repr)
    assert reports.sales_restatements(raw.limit(0)).count() == 0


def test_each_business_has_one_master_record(spark):
    groups = spark.createDataFrame(
        [("erp", "C2", "g1"), ("erp", "C1", "g1"), ("crm", "A2", "g1"), ("crm", "A1", "g1"), ("crm", "A3", "g1"), ("crm", "A9", "g2"), ("erp", "c1 ", "g3")],
        "system string, id string, group_id string",
    )
    customers = spark.createDataFrame([("C1", "Uno"), ("C2", "Dos"), ("c1 ", "Tres")], "cliente string, nombre string")
    at = lambda n: dt.datetime(2026, 1, n)
    accounts = spark.createDataFrame(
        [("A1", "Una", "a1@x", None, 5.0, at(2)), ("A2", "Otra", "a2@x", "22", float("nan"), at(2)), ("A3", "Mas", None, "33", None, at(1)), ("A9", "Sola", None, None, None, at(1))],
        "crm_id string, nombre string, email string, telefono string, cartera double, actualizado timestamp_ntz",
    )
    sales = spark.createDataFrame(
        [("C1", day("2026-01-01"), D("1.00")), ("C2", day("2026-02-01"), D("2.00")), ("X", day("2026-03-01"), D("4.00")), ("Y", day("2026-01-01"), D("8.00"))],
        "cliente string, fecha date, valor decimal(18,2)",
    )
    assert rows(reconcile.unified_customers(groups, customers, accounts, sales)) == [
        ("g1", "Uno", ["C1", "C2"], ["A1", "A2", "A3"], "a1@x", "22", 5.0, D("3.00"), day("2026-02-01")),
        ("g2", "Sola", [], ["A9"], None, None, None, D("0.00"), None),
        ("g3", "Tres", ["c1 "], [], None, None, None, D("0.00"), None),
        (None, None, [], [], None, None, None, D("12.00"), day("2026-03-01")),
    ]


def test_master_records_keep_every_customer_account_and_sale(spark, data_dir):
    facts = Facts(spark, os.path.join(data_dir, "sf0.001"))
    records = reconcile_jobs.unified_customers(spark, facts.folder)
    total, = facts.loaded_sales.selectExpr("sum(valor)").first()
    assert records.selectExpr("sum(amount)").first()[0] == total
    for column, ids in (("customers", facts.customers.select("cliente")), ("accounts", facts.current_crm.select("crm_id"))):
        assert rows(records.selectExpr(f"explode({column})")) == rows(ids)
    assert spark.table("dw.clientes_unificados").count() == records.count()


def shuffles(df) -> list[str]:
    """What the plan of ``df`` shuffles by, if no side of a join is broadcast."""
    before = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    df.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_sales_rows_are_shuffled_once(spark):
    raw = spark.createDataFrame([], VENTAS_RAW)
    # One for the rows and one for the greatest landing time of each invoice.
    assert len(shuffles(load_sales_rows(raw))) == 2


def test_accounting_shuffles_whole_rows_once(spark):
    raw = spark.createDataFrame([], VENTAS_RAW)
    assert len([s for s in shuffles(reports.sales_row_accounting(raw)) if "observacion" in s]) == 1
