"""Invariants the jobs promise, checked on the odd tables and on small
made-up rows."""

import datetime as dt
import os
import shutil
import uuid
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from distrilake.operators import kpis, reconcile, star
from distrilake.operators.cleaning import clean_sales, dedup_rows, quarantine
from distrilake.operators.joins import enrich_deliveries, join_counts
from distrilake.plans import governance, ingest, medallion, quality
from distrilake.plans.common import as_text
from distrilake.plans.facts import Facts
from distrilake.sources.catalog import append_load
from distrilake.sources.feeds import VENTAS_RAW, read_feed

T0 = dt.datetime(2026, 1, 5, 8, 0)
T1 = dt.datetime(2026, 1, 6, 8, 0)
T2 = dt.datetime(2026, 1, 7, 8, 0)


def odd(data_dir):
    return os.path.join(data_dir, "odd")


def sale(inv, line, fecha="2026-01-04", producto="PRD 1", cliente="CLIENTE 1", cantidad="2", valor="10.00", at=T0):
    # Made-up sales line for this test.
    return (inv, str(line), fecha, producto, cliente, cantidad, valor, "V001", None, f"ventas_{at:%Y%m%d_%H}00.csv", at)


def test_quarantine_accounts_for_every_row(spark, data_dir):
    raw = read_feed(spark, odd(data_dir), "ventas_raw")
    deduped = dedup_rows(raw)
    valid, rejects = quarantine(deduped)
    n_raw, n_dedup = raw.count(), deduped.count()
    assert n_raw == (n_raw - n_dedup) + rejects.count() + valid.count()
    assert rejects.filter(F.size("reasons") == 0).count() == 0


def test_gold_join_fans_out_per_key(spark, data_dir):
    f = Facts(spark, odd(data_dir))
    counts = join_counts(f.clean, f.gps).first()
    assert enrich_deliveries(f.clean, f.gps).count() == counts.joined_rows


def test_two_by_three_gives_six(spark):
    sales = spark.createDataFrame([("FAC1", 1), ("FAC1", 2), (None, 3), ("fac9", 4)], "id_factura string, linea int")
    gps = spark.createDataFrame([("FAC1", 10), ("FAC1", 11), ("FAC1", 12), (None, 13), ("FAC9", 14)], "id_factura string, evento_id int")
    assert enrich_deliveries(sales, gps).count() == 6
    assert join_counts(sales, gps).first().asDict() == {"left_rows": 4, "right_rows": 5, "joined_rows": 6, "matched_keys": 1}


def _table_rows(table):
    return sorted(tuple(r) for r in table.table().collect())


def sales_table(spark):
    """An empty sales table of its own."""
    return quality.SalesTable(spark, f"lake.ventas_test_{uuid.uuid4().hex}")


def test_load_sales_replays_change_nothing(spark):
    target = sales_table(spark)
    first = spark.createDataFrame(
        [sale("FAC1", 1, at=T1), sale("FAC1", 2, at=T1), sale(" FAC2", 1, at=T1), sale("FAC3", 1, at=T1)], VENTAS_RAW
    )
    second = spark.createDataFrame(
        [
            sale("FAC1", 1, cantidad="5", at=T2),  # newer version of FAC1: line 2 gone
            sale("FAC2", 1, valor="99.00", at=T0),  # older version of FAC2: ignored
            sale("FAC3", 1, fecha="sin fecha", at=T2),  # newer FAC3, rejected
        ],
        VENTAS_RAW,
    )
    target.load(first)
    report = target.load(second)
    assert (report["landed"], report["rejected"]) == (3, 1)
    state = _table_rows(target)
    assert [(r[0], r[1], r[5]) for r in state] == [("FAC1", 1, 5), ("FAC2", 1, 2)]
    for batch in (second, first):
        target.load(batch)
        assert _table_rows(target) == state
    assert [(r.id_factura, r.reasons) for r in target.rejects().collect()] == [("FAC3", ["fecha"])]


def test_a_version_split_over_two_loads_is_whole(spark):
    target = sales_table(spark)
    for line in (1, 2):
        target.load(spark.createDataFrame([sale("FAC1", line, at=T1)], VENTAS_RAW))
    assert [r[:2] for r in _table_rows(target)] == [("FAC1", 1), ("FAC1", 2)]


def test_overlapping_loads_keep_each_others_rows(spark):
    target = sales_table(spark)
    target.load(spark.createDataFrame([sale("FAC0", 1)], VENTAS_RAW))
    batches = [spark.createDataFrame([sale(f"FAC{i}", 1)], VENTAS_RAW) for i in range(1, 7)]
    with ThreadPoolExecutor(len(batches)) as pool:
        list(pool.map(target.load, batches))
    assert [r[0] for r in _table_rows(target)] == [f"FAC{i}" for i in range(7)]


@pytest.mark.parametrize("stop", ["rows", "partition"])
def test_a_stopped_load_adds_nothing_and_can_run_again(spark, monkeypatch, stop):
    first = spark.createDataFrame([sale("FAC1", 1, at=T1)], VENTAS_RAW)
    failing = spark.createDataFrame([sale("FAC2", 1, at=T1), sale("FAC1", 1, cantidad="9", at=T2)], VENTAS_RAW)
    target = sales_table(spark)
    target.load(first)
    before, plain_sql = _table_rows(target), type(spark).sql

    def broken(*args, **_):
        if stop == "rows" or "ADD IF NOT EXISTS" in args[1]:
            raise OSError("stopped")
        return plain_sql(*args)

    with monkeypatch.context() as patch:
        patch.setattr(*((DataFrameWriter, "parquet") if stop == "rows" else (type(spark), "sql")), broken)
        with pytest.raises(OSError):
            target.load(failing)
    assert _table_rows(target) == before
    target.load(failing)
    assert [(r[0], r[5]) for r in _table_rows(target)] == [("FAC1", 9), ("FAC2", 2)]


def test_a_new_session_finds_the_loads(spark):
    target = sales_table(spark)
    target.load(spark.createDataFrame([sale("FAC1", 1)], VENTAS_RAW))
    state = _table_rows(target)
    spark.sql(f"DROP TABLE {target.name}")  # what a session without a metastore starts with
    assert _table_rows(target) == state


def test_smallest_integer_of_units_loads(spark):
    row = star.load_sales_rows(spark.createDataFrame([sale("FAC1", 1, cantidad="-2147483648")] * 2, VENTAS_RAW)).collect()
    assert [r.cantidad for r in row] == [-2147483648]


def test_sales_by_region_does_not_read_the_notes(spark, data_dir):
    sales = Facts(spark, os.path.join(data_dir, "sf0.001")).sales
    assert "observacion" not in kpis.sales_by_region(sales)._jdf.queryExecution().executedPlan().toString()


def test_product_master_rows_that_differ_in_price_conflict(spark):
    schema = "producto string, nombre string, categoria string, linea string, precio double, margen double, activo boolean"
    rows = [("PRD 1", "Jabón", "Baño", "ASEO", price, 1.0, True) for price in (2.0, 3.0)]
    with pytest.raises(star.DimensionKeyError):
        star.dim_product(spark.createDataFrame(rows, schema))
    assert star.dim_product(spark.createDataFrame(rows[:1] * 2, schema)).count() == 1


def test_load_sales_keeps_one_row_per_line(spark):
    rows = [sale("FAC1", 1, valor="5.00"), sale("FAC1", 1, valor="7.005"), sale("FAC1", 1, valor="7.005", producto="PRD 0"), sale("FAC1", 1, valor="7.005")]
    table = star.load_sales_rows(spark.createDataFrame(rows, VENTAS_RAW)).collect()
    assert len(table) == 1 and str(table[0].valor) == "7.01" and table[0].producto == "PRD 0"


def test_crm_merge_is_idempotent(spark):
    # Made-up CRM account versions for this test.
    schema = "crm_id string, nombre string, nit string, cartera double, ejecutivo string, email string, telefono string, actualizado timestamp_ntz"
    a = spark.createDataFrame([("A1", "Tienda 1", None, 1.0, "Ana", None, None, T0), ("A1", "Tienda Uno 1", None, 2.0, "Ana", None, None, T1)], schema)
    b = spark.createDataFrame([("A1", "Tienda 1 SAS", None, 3.0, "Ana", None, None, T2), ("B2", "Otro 2", None, None, "Luis", None, None, T0)], schema)
    table = f"lake.cuentas_test_{uuid.uuid4().hex}"

    def rows_after(*batches):
        for batch in batches:
            append_load(spark, table, batch)
        return sorted(tuple(r) for r in reconcile.current_accounts(spark.table(table)).collect())

    once = rows_after(b, a)
    assert rows_after(a, b) == once
    assert [(r[0], r[1], r[-1]) for r in once] == [("A1", "Tienda 1 SAS", 3), ("B2", "Otro 2", 1)]


def test_dim_product_keys_and_conflicts(spark, data_dir):
    dim = star.surrogate_key(star.dim_product(Facts(spark, odd(data_dir)).products), "product_key")
    assert dim.count() == dim.select("product_key").distinct().count() == dim.select("producto").distinct().count()
    assert dim.filter(F.col("product_key").isNull()).count() == 0
    conflicting = spark.createDataFrame(
        [("PRD 1", "A", "C", "ASEO", 1.0, 1.0, True), (" prd 1 ", "B", "C", "ASEO", 1.0, 1.0, True)],
        "producto string, nombre string, categoria string, linea string, precio double, margen double, activo boolean",
    )
    with pytest.raises(star.DimensionKeyError):
        star.dim_product(conflicting)


def test_dim_customer_keeps_every_customer(spark, data_dir):
    f = Facts(spark, odd(data_dir))
    dim = reconcile.dim_customer(f.customers, f.current_crm, f.crm_matches)
    assert dim.count() == f.customers.count()
    matched = f.crm_matches.filter(F.col("cliente").isNotNull()).count()
    assert dim.agg(F.sum("crm_accounts")).first()[0] == matched


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_customer_groups_equal_union_find(spark, data_dir):
    f = Facts(spark, odd(data_dir))
    got = {(r.system, r.id): (r.group_id, r.group_size) for r in reconcile.customer_duplicate_groups(f.customers, f.current_crm, f.crm_matches).collect()}
    from distrilake.functions import name_key, tax_id_digits

    erp = f.customers.select(F.concat(F.lit("erp:"), "cliente").alias("id"), name_key("nombre").alias("k"), tax_id_digits("nit").alias("t"))
    crm = f.current_crm.select(F.concat(F.lit("crm:"), "crm_id").alias("id"), name_key("nombre").alias("k"), tax_id_digits("nit").alias("t"))
    nodes = [tuple(r) for r in erp.unionByName(crm).collect()]
    ids = [n[0] for n in nodes]
    by_key, by_tax, edges = {}, {}, []
    for i, k, t in nodes:
        by_key.setdefault(k, []).append(i)
        if t is not None:
            by_tax.setdefault(t, []).append(i)
    for group in list(by_key.values()) + list(by_tax.values()):
        edges += [(group[0], other) for other in group[1:]]
    edges += [(f"crm:{r.crm_id}", f"erp:{r.cliente}") for r in f.crm_matches.filter(F.col("cliente").isNotNull()).collect()]
    roots = _union_find(ids, edges)
    sizes = pd.Series(list(roots.values())).value_counts().to_dict()
    expected = {(i.split(":")[0], i.split(":", 1)[1]): (roots[i], sizes[roots[i]]) for i in ids}
    assert got == expected


def test_components_follow_long_chains(spark):
    # A chain reversed so the smallest id sits at the far end, plus a pair.
    chain = [(f"n{i + 1:03d}", f"n{i:03d}") for i in range(200)] + [("x1", "x0")]
    edges = spark.createDataFrame(chain, "src string, dst string")
    vertices = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
    labels = {r.id: r.label for r in reconcile.connected_components(edges, vertices, max_rounds=30).collect()}
    assert {labels[f"n{i:03d}"] for i in range(201)} == {"n000"} and labels["x1"] == "x0"


def test_name_matching_is_exact_against_brute_force(spark):
    # Made-up business names for this test: one big block without digits,
    # short keys and near ties.
    erp_names = ["Tienda Sol", "Tienda Luna", "Tienda Lunas", "Abc", "Ab", "Mercado 12 Norte", "Mercado 12 Sur", "Droguería Paz 3"]
    crm_names = ["tienda sol sas", "Tienda Lun", "TIENDA LUNAS LTDA", "abd", "a", "Mercado 12 Nort", "Drogueria Paz 3 S.A.", "Otra Cosa", "Tienda Luna S.A."]
    erp = spark.createDataFrame([(f"C{i}", n) for i, n in enumerate(erp_names)], "cliente string, nombre string")
    crm = spark.createDataFrame([(f"A{i}", n) for i, n in enumerate(crm_names)], "crm_id string, nombre string")
    got = {r.crm_id: (r.cliente, r.match, r.distance) for r in reconcile.match_customers(crm, erp).collect()}
    ek = reconcile._keyed(erp, "cliente").collect()
    expected = {}
    for c in reconcile._keyed(crm, "crm_id").collect():
        same = [(e.id, spark.sql(f"select levenshtein('{c.key}', '{e.key}')").first()[0]) for e in ek if e.block == c.block]
        close = [(i, d) for i, d in same if d <= 3]
        best = min((d for _, d in close), default=None)
        winners = [i for i, d in close if d == best]
        if best is not None and len(winners) == 1:
            expected[c.id] = (winners[0], "exact" if best == 0 else "fuzzy", best)
        else:
            expected[c.id] = (None, "none", None)
    assert got == expected


def test_approx_customers_within_five_percent(spark, data_dir):
    sales = Facts(spark, os.path.join(data_dir, "sf0.01")).sales
    approx = kpis.approx_customers_by_month(sales)
    exact = sales.groupBy(kpis.month_of().alias("month"), "linea_negocio").agg(F.count_distinct("cliente").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = approx.join(exact, ["month", "linea_negocio"], "full").collect()
    assert joined and all(r.rows == r.n and abs(r.customers - r.exact) <= 0.05 * r.exact for r in joined)


def test_delay_percentiles_rank_tolerance(spark, data_dir):
    events = Facts(spark, os.path.join(data_dir, "sf0.01")).route_events
    got = {r.ruta: r for r in kpis.delivery_delay_percentiles(events).collect()}
    firsts = events.filter((F.col("attempt") == 1) & F.col("delay_minutes").isNotNull()).select("ruta", "delay_minutes").toPandas()
    for ruta, group in firsts.groupby("ruta", dropna=False):
        delays = sorted(group.delay_minutes)
        n = len(delays)
        row = got[ruta]
        assert row.deliveries == n
        tol = max(1, int(0.01 * n))
        for q, value in ((0.5, row.p50_minutes), (0.9, row.p90_minutes)):
            target = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, d in enumerate(delays) if d == value]
            assert ranks and min(abs(r - max(target, 1)) for r in ranks) <= tol


def test_inferred_csv_types(spark, data_dir):
    types = dict(ingest.sales_feed_inferred(spark, os.path.join(data_dir, "sf0.001")).collect())
    assert types["linea"] == "int" and types["recibido"] == "timestamp"
    assert all(types[c] == "string" for c in ("id_factura", "fecha", "producto", "cliente", "cantidad", "valor", "archivo"))


def test_loads_keep_their_own_folders(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    a = medallion.end_to_end_load(spark, folder, "load_a").count()
    medallion.clean_sales(spark, folder)
    medallion.fact_deliveries(spark, folder)
    assert spark.read.parquet(medallion.Lake(spark).warehouse("load_id=load_a", "fact_deliveries")).count() == a
    b = medallion.end_to_end_load(spark, folder, "load_b").count()
    again = medallion.end_to_end_load(spark, folder, "load_a").count()
    assert a == b == again > 0
    audit = medallion.read_audit(spark, medallion.Lake(spark).audit("transformations"))
    assert audit.filter(F.col("load_id") == "load_a").select("run_id").distinct().count() == 2


def test_missing_source_does_not_stop_others(spark, data_dir, scratch):
    for name in ("ventas_raw", "entregas_gps", "cuentas_crm"):
        shutil.copy(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), scratch)
    status = {r.source: (r.status, r.rows) for r in ingest.land_sources(spark, scratch, "2026-01-01").collect()}
    assert status["movimientos_inventario"] == ("failed", None)
    assert all(status[s][0] == "ok" and status[s][1] > 0 for s in ("ventas_raw", "entregas_gps", "cuentas_crm"))


def test_failed_stage_stops_the_load(spark, data_dir, scratch):
    shutil.copy(os.path.join(data_dir, "sf0.001", "ventas_raw.parquet"), scratch)
    with pytest.raises(Exception):
        medallion.end_to_end_load(spark, scratch, "broken")
    assert not os.path.exists(medallion.Lake(spark).silver("load_id=broken", "ventas_clean"))


@pytest.mark.parametrize("clean,passed", [(98, False), (99, True), (0, False)])
def test_quality_gate_is_strict(spark, clean, passed):
    total = 100 if clean else 0
    rows = [sale(f"FAC{i}", 1, cliente="CLIENTE 1" if i < clean else "  ") for i in range(total)]
    raw = spark.createDataFrame(rows, VENTAS_RAW)
    result = quality.gate(raw, clean_sales(raw))
    assert result.first().passed is passed
    if not passed:
        with pytest.raises(quality.QualityGateError):
            quality.require_gate(result)


def test_failed_gate_stops_loading(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    with pytest.raises(quality.QualityGateError):
        medallion.end_to_end_load(spark, folder, "gated", gate_threshold=0.9999)
    assert not os.path.exists(medallion.Lake(spark).gold("load_id=gated", "deliveries_enriched"))
    target = sales_table(spark)
    with pytest.raises(quality.QualityGateError):
        target.load(read_feed(spark, folder, "ventas_raw"), gate_threshold=0.9999)
    assert target.table().isEmpty()
    assert medallion.end_to_end_load(spark, folder, "gated", gate_threshold=0.9).count() > 0


def test_silver_history_is_kept_per_export_folder(spark, scratch):
    for folder, invoice in (("a", "FAC1"), ("b", "FAC2")):
        spark.createDataFrame([sale(invoice, 1)], VENTAS_RAW).write.parquet(f"{scratch}/{folder}/ventas_raw.parquet")
    found = [ingest.silver_load_history(spark, f"{scratch}/{folder}").collect() for folder in ("a", "b", "a")]
    assert [[r.id_factura for r in rows] for rows in found] == [["FAC1"], ["FAC2"], ["FAC1"]]


def test_regional_amounts_may_pass_the_limit_of_one_line(spark):
    line = "fecha date, id_factura string, cliente string, region string, valor decimal(18,2), cantidad int"
    rows = [(None, f"F{i}", "C", "NORTE", Decimal("9999999999999999.99"), 1) for i in range(3)]
    found = kpis.sales_by_region(spark.createDataFrame(rows, line))
    assert found.schema["amount"].dataType.simpleString() == "decimal(28,2)"
    assert tuple(found.first()) == ("NORTE", Decimal("29999999999999999.97"), 3, 3, 1)


def test_silver_history_reads_one_load(spark, data_dir, scratch):
    raw = read_feed(spark, os.path.join(data_dir, "sf0.001"), "ventas_raw")
    path = f"{scratch}/history"
    schema = ingest.write_silver_history(spark, raw, path)
    load = raw.agg(F.min("archivo")).first()[0]
    one = ingest.read_silver_load(spark, path, load, schema)
    assert one.inputFiles() and all(f"load_id={load}" in f for f in one.inputFiles())
    assert one.count() == clean_sales(raw.filter(F.col("archivo") == load)).count()
    assert ingest.read_silver_load(spark, path, "no such load", schema).count() == 0


def test_rewriting_one_load_date_leaves_the_others(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = {r.load_date: r.rows for r in ingest.write_by_load_date(spark, folder).collect()}
    raw = read_feed(spark, folder, "ventas_raw").withColumn("load_date", F.to_date("recibido"))
    day = min(before)
    from distrilake.sources.files import write_partitioned

    write_partitioned(raw.filter(F.col("load_date") == day), medallion.Lake(spark).path("lake", "ventas"), "load_date")
    after = spark.read.parquet(medallion.Lake(spark).path("lake", "ventas")).groupBy("load_date").count()
    assert {r.load_date: r["count"] for r in after.collect() if r.load_date in before} == before


def test_each_export_folder_feeds_its_own_sales_table(spark, data_dir):
    small, other = os.path.join(data_dir, "sf0.001"), odd(data_dir)
    first = quality.load_sales(spark, small).count()
    quality.load_sales(spark, other)
    assert quality.load_sales(spark, small).count() == first == star.load_sales_rows(read_feed(spark, small, "ventas_raw")).count()


def test_entitlements(spark, data_dir):
    folder = odd(data_dir)
    f = Facts(spark, folder)
    assert governance.filter_by_entitlement(spark, folder, "nobody-at-all").count() == 0
    managers = f.grants.filter(F.col("rol") == "GERENTE").select("usuario").distinct().collect()
    full = [m.usuario for m in managers if f.grants.filter(F.col("usuario") == m.usuario).select(F.upper("linea")).distinct().count() >= 3]
    if full:
        visible = governance.filter_by_entitlement(spark, folder, full[0]).count()
        assert visible == f.sales.filter(F.upper("linea_negocio").isin("ALIMENTOS", "ASEO", "COSMETICOS")).count()


def test_masking_by_role(spark, data_dir):
    folder = odd(data_dir)
    assert governance.mask_product_prices(spark, folder, " gerente ").filter(F.col("precio").isNotNull()).count() > 0
    assert governance.mask_product_prices(spark, folder, None).filter(F.col("precio").isNotNull()).count() == 0
    shown = governance.mask_crm_contacts(spark, folder, "AUDITOR").collect()
    hidden = governance.mask_crm_contacts(spark, folder, "ANALISTA").collect()
    assert len(shown) == len(hidden)
    for s, h in zip(shown, hidden):
        for col in ("email", "telefono", "ejecutivo"):
            assert (s[col] is None) == (h[col] is None) and (s[col] is None or len(s[col]) == len(h[col]))


def test_stock_flags(spark):
    # Made-up stock movements for this test.
    rows = [(1, "INV-1", "B01", dt.date(2026, 1, 1), None, 10, "ENTRADA", "L1", T0),
            (2, "INV-1", "B01", dt.date(2026, 1, 2), None, -10, "SALIDA", "L1", T0),
            (2, "INV-1", "B01", dt.date(2026, 1, 2), None, -10, "SALIDA", "L1", T0),
            (3, "INV-2", "B01", dt.date(2026, 1, 1), None, 900, "ENTRADA", "L2", T0),
            (4, "INV-3", "B02", dt.date(2026, 1, 1), None, 5, "ENTRADA", "L3", T0),
            (5, "INV-3", "B02", dt.date(2026, 1, 3), None, 600, "ENTRADA", "L3", T0)]
    moves = spark.createDataFrame(rows, "movimiento_id long, cod_inventario string, bodega string, fecha date, vencimiento date, cantidad int, tipo string, lote string, registrado timestamp_ntz")
    got = {(r.cod_inventario, r.status) for r in star.stock_status(moves, as_of="2026-01-02", max_units=500).collect()}
    assert got == {("INV-1", "stockout"), ("INV-2", "overstock"), ("INV-3", "ok")}


def test_jobs_plan_without_python_or_cartesian(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    from distrilake.plans import kpis as kpi_jobs
    from distrilake.plans import reconcile as rec_jobs

    for job in (kpi_jobs.sales_by_region, kpi_jobs.weekly_report, kpi_jobs.delivery_compliance_by_route, rec_jobs.match_crm_customers, rec_jobs.trace_invoices):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython"):
            assert bad not in plan, (job.__name__, bad)


def test_single_csv_export(spark, data_dir):
    out = ingest.silver_csv_export(spark, os.path.join(data_dir, "sf0.001"))
    files = [f for f in os.listdir(medallion.Lake(spark).path("exports", "ventas_clean_csv")) if f.endswith(".csv")]
    assert len(files) == 1
    assert out.count() == clean_sales(read_feed(spark, os.path.join(data_dir, "sf0.001"), "ventas_raw")).count()


@pytest.mark.parametrize("note, shared", [('dice "hola", ok', True), ("a\nb", False), ("a\rb", False)])
def test_single_csv_export_is_read_by_several_tasks_unless_notes_span_lines(spark, scratch, note, shared):
    # Made-up notes: one on a single line, two that span lines.
    rows = [(*sale(f"FAC{i}", i)[:8], note if i == 7 else None, *sale(f"FAC{i}", i)[9:]) for i in range(1, 401)]
    spark.createDataFrame(rows, VENTAS_RAW).write.parquet(f"{scratch}/ventas_raw.parquet")
    split = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(split, "8k")
    try:
        out = ingest.silver_csv_export(spark, scratch)
        tasks, back = out.rdd.getNumPartitions(), sorted(map(tuple, out.collect()))
    finally:
        spark.conf.unset(split)
    clean = as_text(clean_sales(read_feed(spark, scratch, "ventas_raw")))
    assert (tasks > 1) == shared and back == sorted(map(tuple, clean.collect())) and len(back) == 400


def test_empty_single_csv_export(spark, scratch):
    spark.createDataFrame([], VENTAS_RAW).write.parquet(f"{scratch}/ventas_raw.parquet")
    assert ingest.silver_csv_export(spark, scratch).collect() == []


def test_bronze_copy_keeps_text_exactly(spark, scratch):
    rows = [sale("001", 1, fecha=" 2026-05-03 ", producto="", cliente="\t"), sale("1", 2, producto=None)]
    raw = spark.createDataFrame(rows, VENTAS_RAW)
    assert medallion.land_feed(raw, f"{scratch}/bronze") == 2
    back = medallion.read_bronze(spark, f"{scratch}/bronze", "ventas_raw")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.text(alphabet=" \tabcñÑé1-", max_size=8), min_size=1, max_size=10))
def test_normalizing_twice_equals_once(spark, values):
    from distrilake.functions import blank_to_null, normalize_code

    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(blank_to_null(normalize_code("v")).alias("v"))
    twice = once.select(blank_to_null(normalize_code("v")).alias("v"))
    assert once.collect() == twice.collect()


def test_scans_read_only_needed_columns(spark, data_dir):
    from distrilake.plans import kpis as kpi_jobs

    plan = kpi_jobs.delivery_compliance_by_route(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    gps_scans = [line for line in plan.splitlines() if "entregas_gps" in line and "ReadSchema" in line]
    assert gps_scans and all("latitud" not in line and "combustible_litros" not in line for line in gps_scans)


def test_strict_cleaning_fails_on_unreadable_numbers(spark, data_dir):
    with pytest.raises(Exception, match="unreadable"):
        medallion.clean_sales(spark, os.path.join(data_dir, "sf0.001"), strict=True)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abc ", min_size=0, max_size=9), min_size=1, max_size=12),
       st.lists(st.text(alphabet="abc ", min_size=0, max_size=9), min_size=1, max_size=12))
def test_name_candidates_include_every_close_pair(spark, crm_keys, erp_keys):
    # Random short keys over a tiny alphabet, all in one block: every pair
    # within 3 edits must be a candidate.
    def keyed(keys, prefix):
        rows = [(f"{prefix}{n}", k, "", len(k)) for n, k in enumerate(keys)]
        return spark.createDataFrame(rows, "id string, key string, block string, len int")

    crm, erp = keyed(crm_keys, "c"), keyed(erp_keys, "e")
    got = {(r.crm_id, r.erp_id) for r in reconcile.name_candidates(crm, erp).collect()}

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            prev, row[0] = row[0], i
            for j, cb in enumerate(b, 1):
                prev, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, prev + (ca != cb))
        return row[-1]

    close = {(f"c{i}", f"e{j}") for i, a in enumerate(crm_keys) for j, b in enumerate(erp_keys) if distance(a, b) <= 3}
    assert close <= got


def test_empty_and_all_null_inputs(spark, data_dir):
    f = Facts(spark, os.path.join(data_dir, "sf0.001"))
    empty = spark.createDataFrame([], VENTAS_RAW)
    nulls = spark.createDataFrame([(None,) * 10 + (T0,)] * 3, VENTAS_RAW)
    for raw in (empty, nulls):
        assert clean_sales(raw).count() == 0
        loaded = star.load_sales_rows(raw)
        assert loaded.count() == 0
        sales = star.fact_sales(loaded, f.products, f.customers)
        assert kpis.sales_by_region(sales).count() == 0
        assert kpis.product_totals(sales).first().asDict() == {"products": 0, "units": 0, "amount": 0}
    valid, rejects = quarantine(dedup_rows(nulls))
    assert valid.count() == 0 and rejects.first().reasons == ["fecha", "cliente", "producto", "cantidad", "valor"]


def test_fact_sales_keeps_rows_and_amount(spark, data_dir):
    f = Facts(spark, odd(data_dir))
    loaded = f.loaded_sales.agg(F.count(F.lit(1)), F.sum("valor")).first()
    fact = f.sales.agg(F.count(F.lit(1)), F.sum("valor")).first()
    assert tuple(loaded) == tuple(fact)
    assert f.sales.select("id_factura", "linea").distinct().count() == fact[0]
