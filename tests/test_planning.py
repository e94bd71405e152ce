"""Refresh, credit, stock, fleet, forecast and cube jobs on made-up rows worked out by hand, and against exact counts."""

import dataclasses
import datetime as dt
import os
import random
import shutil
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from distrilake.operators import planning, reconcile, reports
from distrilake.plans import ingest, kpis, refresh, star
from distrilake.plans import planning as jobs
from distrilake.plans.facts import Facts
from distrilake.sources.feeds import CUENTAS_CRM, ENTREGAS_GPS, MOVIMIENTOS_INVENTARIO, VENTAS_RAW

DAY = dt.date(2026, 1, 5)


def day(n):
    return DAY + dt.timedelta(days=n)


def at(n, hour=8):
    return dt.datetime.combine(day(n), dt.time(hour))


# --- refresh ----------------------------------------------------------------


def sale(invoice, line, landed, cantidad="2", fecha="2026-01-04"):
    return (invoice, str(line), fecha, "PRD 1", "CLIENTE 1", cantidad, "10.00", "V001", None, "a.csv", at(landed))


def event(number, invoice, landed):
    return (invoice, number, "4.5", "-74.0", "R01", "V001", "TRK-001", "ENTREGADO", at(0), at(0, 7), 1.0, 1.0, at(landed))


def move(number, n, cantidad, landed=None, lote="L1", bodega="B01", tipo="ENTRADA", vence=None, code="INV-1"):
    return (number, code, bodega, day(n), vence, cantidad, tipo, lote, at(n if landed is None else landed))


@pytest.fixture()
def exports(spark, data_dir, scratch):
    """An export folder with made-up feeds, landed on days 0 to 2."""
    rows = {
        "ventas_raw": (VENTAS_RAW, [
            sale("FAC1", 1, 0), sale("FAC1", 2, 0), sale("FAC1", 1, 1, "7"),  # re-sent without line 2
            sale("FAC2", 1, 0), sale("FAC2", 1, 1, fecha="sin fecha"),  # re-sent, but rejected
            sale("FAC3", 1, 0), sale("FAC4", 1, 2),
        ]),
        "entregas_gps": (ENTREGAS_GPS, [event(1, "FAC1", 0), event(2, "FAC4", 0), event(3, "FAC3", 2), event(3, "FAC3", 2), event(4, "FAC9", 1)]),
        "movimientos_inventario": (MOVIMIENTOS_INVENTARIO, [move(1, 0, 5), move(2, 1, -2), move(3, 0, 9, landed=2), move(4, 0, 1, bodega="B02")]),
        "cuentas_crm": (CUENTAS_CRM, [("A1", name, None, 1.0, "Ana", None, at(n)) for n, name in ((0, "Uno"), (1, "Dos"), (1, "Dos"))]),
    }
    for feed, (schema, lines) in rows.items():
        spark.createDataFrame(lines, schema).write.parquet(f"{scratch}/{feed}.parquet")
    for feed in ("productos_maestro", "clientes_erp", "homologacion_productos"):
        shutil.copy(os.path.join(data_dir, "sf0.001", f"{feed}.parquet"), scratch)
    return scratch


def stored_equals_full_build(spark, folder):
    full = {
        "dw.fact_ventas": star.fact_sales, "dw.fact_entregas": star.fact_route_events,
        "dw.fact_inventario": star.fact_inventory, "dw.cuentas_crm": ingest.upsert_crm_accounts,
    }
    for view, job in full.items():
        stored, built = (sorted(map(tuple, df.collect()), key=repr) for df in (spark.table(view), job(spark, folder)))
        assert stored == built, view


@pytest.mark.parametrize("since", [at(-9), at(0), at(1), at(9)])
def test_refresh_equals_a_full_build_wherever_the_last_one_was(spark, exports, since):
    first = refresh.refresh_cycle(spark, exports, since).collect()
    stored_equals_full_build(spark, exports)
    assert [r.target_rows for r in first] == [3, 3, 3, 1] and all(r.status == "ok" for r in first)
    assert refresh.refresh_cycle(spark, exports, since).collect() == first
    stored_equals_full_build(spark, exports)


def test_refresh_takes_in_what_lands_between_cycles(spark, exports):
    refresh.refresh_cycle(spark, exports, at(1))
    assert {r.invoices for r in kpis.sales_by_region(spark).collect()} == {3}
    more = [sale("FAC9", 1, 5), sale("FAC3", 1, 5, "1"), sale("FAC3", 2, 5)]
    spark.createDataFrame(more, VENTAS_RAW).write.mode("append").parquet(f"{exports}/ventas_raw.parquet")
    found = {r.source: r for r in refresh.refresh_cycle(spark, exports, at(4)).collect()}
    assert found["ventas_raw"].new_rows == 3 and found["entregas_gps"].new_rows == 0
    stored_equals_full_build(spark, exports)  # the event of FAC9 landed before its invoice


def test_refresh_finds_the_rows_of_named_keys_once(spark, exports, monkeypatch):
    kept = []

    def watched(target):
        def build(facts, rows):
            kept.append([r.storageLevel.useMemory for r in rows.values()])
            return target.build(facts, rows)

        return dataclasses.replace(target, build=build)

    monkeypatch.setattr(refresh, "TARGETS", tuple(map(watched, refresh.TARGETS)))
    assert all(r.status == "ok" for r in refresh.refresh_cycle(spark, exports, at(1)).collect())
    assert sum(all(k) for k in kept) == len(refresh.TARGETS)


def test_a_failing_source_leaves_the_others_refreshed(spark, exports):
    spark.range(3).write.mode("overwrite").parquet(f"{exports}/cuentas_crm.parquet")
    spark.createDataFrame([("x",)], "fecha string").write.mode("overwrite").parquet(f"{exports}/movimientos_inventario.parquet")
    found = [(r.new_rows, r.target_rows, r.status) for r in refresh.refresh_cycle(spark, exports, at(1)).collect()]
    assert found[:2] == [(1, 3, "ok"), (2, 3, "ok")] and found[2] == (None, None, "failed")


# --- credit -----------------------------------------------------------------


def test_sales_go_to_the_executive_of_that_day(spark):
    sales = spark.createDataFrame(
        [("F1", "C1", day(0), D("1.00")), ("F2", "C1", day(1), D("2.00")), ("F2", "C1", day(1), D("4.00")), ("F3", "C1", day(3), D("8.00")), ("F4", "C2", day(3), D("16.00"))],
        "id_factura string, cliente string, fecha date, valor decimal(18,2)",
    )
    versions = spark.createDataFrame(
        [("A1", at(1, 23), "Ana"), ("A1", at(1, 22), "Eva"), ("A2", at(3), "Luis"), ("A3", at(3), "Mar"), ("A1", at(4), "Eva"), ("A9", at(0), "Otro")],
        "crm_id string, actualizado timestamp_ntz, ejecutivo string",
    )
    matches = spark.createDataFrame([("A1", "C1"), ("A2", "C1"), ("A3", "C1"), ("A9", None)], "crm_id string, cliente string")
    found = {r.ejecutivo: tuple(r)[2:] for r in reports.executive_sales_credit(sales, versions, matches).collect()}
    assert found == {None: (D("17.00"), 2, 2), "Ana": (D("6.00"), 1, 1), "Mar": (D("8.00"), 1, 1)}


# --- stock ------------------------------------------------------------------


def test_transfers_balance(spark):
    rows = [
        move(1, 0, -10, tipo="SALIDA", bodega="B02"), move(2, 0, -5, tipo="SALIDA", bodega="B01"), move(2, 0, -5, tipo="SALIDA", bodega="B01"),
        move(3, 0, 8, bodega="B03"), move(4, 0, 99, tipo="AJUSTE", bodega="B03"),
        move(5, 0, -7, tipo="SALIDA", lote="L2"), move(6, 1, 4), move(7, 1, -4, tipo="SALIDA"),
    ]
    found = {tuple(r)[0:3:2]: tuple(r)[3:] for r in planning.depot_transfers(spark.createDataFrame(rows, MOVIMIENTOS_INVENTARIO)).collect()}
    assert found == {
        (day(0), "B01"): (5, 0, -5, 7, 0), (day(0), "B02"): (3, 0, -3, 7, 0), (day(0), "B03"): (0, 8, 8, 0, 0), (day(1), "B01"): (0, 0, 0, 0, 0),
    }


def test_stock_age_equals_a_queue(spark):
    rng = random.Random(2)
    rows = [move(i, rng.randint(0, 9), rng.randint(-9, 12), lote=f"L{rng.randint(0, 2)}", bodega=f"B{rng.randint(0, 3)}", vence=rng.choice([None, day(90), day(80)])) for i in range(150)]
    expected = {}
    for depot in {r[2] for r in rows}:
        of = sorted((r for r in rows if r[2] == depot and r[3] <= day(8)), key=lambda r: (r[3], r[0]))
        gone = -sum(r[5] for r in of if r[5] < 0)
        for r in of:
            if r[5] > 0:
                taken = min(gone, r[5])
                gone -= taken
                if r[5] > taken:
                    units, expiry = expected.get((depot, r[7], r[3]), (0, []))
                    expected[depot, r[7], r[3]] = (units + r[5] - taken, expiry + [r[4]] * (r[4] is not None))
    found = planning.stock_age_by_lot(spark.createDataFrame(rows + rows[:20], MOVIMIENTOS_INVENTARIO), day(8)).collect()
    assert {(r.bodega, r.lote, r.fecha): (r.units, r.age_days, r.earliest_expiry) for r in found} == {
        k: (units, (day(8) - k[2]).days, min(expiry, default=None)) for k, (units, expiry) in expected.items()
    }


# --- fleet ------------------------------------------------------------------


def test_trips_skip_stops_without_a_place(spark):
    stops = [(1, 0, 8, "0", "0"), (2, 0, 9, None, "0"), (3, 0, 10, "0", "1"), (4, 0, 11, "0", "91"), (5, 0, 19, "91", "0"), (6, 1, 4, "0", "0")]
    rows = [("F", n, lat, lon, "R", "V", "TRK-1", "ENTREGADO", at(d, h), at(d, h), 1.0, 1.0, at(d, h)) for n, d, h, lat, lon in stops]
    found = sorted(tuple(r)[1:] for r in planning.vehicle_trips(spark.createDataFrame(rows, ENTREGAS_GPS)).collect())
    assert [(r[:4], round(r[4], 2), r[5]) for r in found] == [
        ((at(0, 8), at(0, 19), 5, 2), round(91 * 6371 * 3.14159265 / 180, 2), 1), ((at(1, 4), at(1, 4), 1, 0), 0, 0),
    ]


# --- forecast and cube ------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_keeps_up_with_the_recent_mean(spark, data_dir, folder):
    sales = Facts(spark, os.path.join(data_dir, folder)).sales.select("producto", "fecha", "cantidad").toPandas()
    rows = jobs.demand_forecast(spark, os.path.join(data_dir, folder)).toPandas()
    held_out = rows[rows.units.notna()]
    start = held_out.week_start.min()
    known = sales[sales.fecha < start]
    assert set(rows.producto) == set(known.producto.dropna()) and (rows.groupby("producto").size() == 8).all()
    assert (rows.forecast >= 0).all() and rows.week_start.nunique() == 8
    recent = known[known.fecha >= start - dt.timedelta(weeks=8)].groupby("producto").cantidad.sum().clip(lower=0) / 8
    mean = held_out.producto.map(recent).fillna(0)
    assert ((held_out.forecast - held_out.units) ** 2).sum() <= 1.1 * ((mean - held_out.units) ** 2).sum()
    sold = sales[(sales.fecha >= start) & (sales.fecha < start + dt.timedelta(weeks=4)) & sales.producto.isin(known.producto)].cantidad.sum()
    assert held_out.units.sum() == sold


def test_cube_counts_within_five_percent_under_any_filter(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = jobs.sales_cube(spark, folder).collect()
    sales = Facts(spark, folder).sales.withColumn("month", F.trunc("fecha", "month")).cache()
    exact = sales.cube("month", "linea_negocio", "region").agg(F.grouping_id().alias("g"), F.sum("valor"), F.sum("cantidad"), F.count_distinct("cliente"), F.count_distinct("id_factura"))
    names = {g: "+".join(n for i, n in enumerate(("month", "linea_negocio", "region")) if not g >> (2 - i) & 1) for g in range(8)}
    exact = {(names[r.g], *r[:3]): r[4:] for r in exact.collect()}
    assert len(found) == len(exact)
    for row in found:
        amount, units, customers, invoices = exact[tuple(row)[:4]]
        assert (row.amount, row.units) == (amount, units)
        assert row.customers == pytest.approx(customers, rel=0.05) and row.invoices == pytest.approx(invoices, rel=0.05)
    months, lines = [dt.date(2025, 12, 1), dt.date(2026, 1, 1)], ["ASEO", "COSMETICOS"]
    some = sales.filter(F.col("month").isin(months) & F.col("linea_negocio").isin(lines))
    assert jobs.cube_totals(spark, months, lines).first().customers == pytest.approx(some.select("cliente").distinct().count(), rel=0.05)


# --- feeds ------------------------------------------------------------------


def test_a_file_with_shifted_amounts_stands_out(spark):
    rng = np.random.default_rng(1)
    lines = "archivo string, cantidad string, valor string"
    usual = {f"f{i}": rng.lognormal(9, 1, 400).round(2) for i in range(6)}
    usual["f5"] = usual["f5"] * 100  # a lost decimal sign
    rows = [(name, str(i % 7), repr(float(v))) for name, values in usual.items() for i, v in enumerate(values)]
    rows += [("f5", "12.0", "NaN"), ("f6", None, "x"), ("f2", "3", "1,5")]
    found = {(r.archivo, r.measure): r for r in reports.feed_drift(spark.createDataFrame(rows, lines)).collect()}
    assert [k for k, r in found.items() if r.drifted] == [("f5", "valor")]
    assert tuple(found["f5", "cantidad"])[2:4] == (401, 400) and tuple(found["f6", "valor"])[2:] == (1, 0, None, False)
    for i in range(1, 6):
        own, before = np.sort(usual[f"f{i}"]), np.sort(np.concatenate([usual[f"f{k}"] for k in range(i)]))
        at_all = np.concatenate([own, before])
        gap = np.abs(np.searchsorted(own, at_all, "right") / len(own) - np.searchsorted(before, at_all, "right") / len(before)).max()
        assert found[f"f{i}", "valor"].drift == pytest.approx(gap, abs=0.02)


def test_products_are_suggested_by_correlation(spark):
    rng = np.random.default_rng(2)
    days, products = 60, 12
    sold = rng.poisson(4, (products, days)) * (rng.random((products, days)) < 0.7)
    left = np.array([sold[3] * 10, sold[8] + rng.poisson(1, days), np.full(days, 5), rng.poisson(3, days)])
    table = lambda name, rows: spark.createDataFrame([(f"{name}{i:02}", day(d), float(u)) for i, r in enumerate(rows) for d, u in enumerate(r) if u], f"{'cod_inventario' if name == 'I' else 'producto'} string, fecha date, units double")
    found = reconcile.suggest_products(table("I", left), table("P", sold), F.lit(days)).collect()
    expected = []
    for i, x in enumerate(left):
        scores = sorted((-round(np.corrcoef(x, y)[0, 1], 6), p) for p, y in enumerate(sold)) if x.std() else []
        expected += [(f"I{i:02}", rank, f"P{p:02}", -score, int((x > 0).sum())) for rank, (score, p) in enumerate(scores[:3], 1) if score < 0]
    assert sorted(map(tuple, found)) == [pytest.approx(e) if isinstance(e, float) else e for e in expected]
    assert expected[0][2] == "P03" and expected[3][2] == "P08"


def test_suggestions_do_not_depend_on_the_blocks_compared(spark):
    rng = np.random.default_rng(5)
    rows = lambda name, n: [(f"{name}{i:02}", day(d), float(u)) for i in range(n) for d, u in enumerate(rng.poisson(2, 30)) if u]
    exits = spark.createDataFrame(rows("I", 20), "cod_inventario string, fecha date, units double")
    sold = rows("P", 25)
    # P90 to P92 sell like P03: equal scores go to the least product, also across blocks.
    sold += [(f"P9{i}", d, u) for i in range(3) for p, d, u in sold if p == "P03"]
    sales = spark.createDataFrame(sold, "producto string, fecha date, units double")
    whole, cut = (sorted(map(tuple, reconcile.suggest_products(exits, sales, F.lit(30), block=b).collect())) for b in (100, 6))
    assert whole == cut and len(whole) > 40


def test_pairs_of_codes_and_products_are_not_shuffled(spark):
    daily = lambda key, n: spark.range(n * 40).selectExpr(f"concat('{key}', id div 40) AS {key}", "date_add(DATE'2026-01-05', cast(id % 40 AS int)) AS fecha", "cast(hash(id) % 50 + 60 AS double) AS units")
    found = reconcile.suggest_products(daily("cod_inventario", 300), daily("producto", 300), F.lit(40))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and found.count() == 900


def test_daily_series_are_packed_tightly(spark):
    daily = spark.range(500).selectExpr("'I1' AS cod", "date_add(DATE'2025-01-01', cast(id AS int)) AS fecha", "cast(id % 7 AS double) AS units")
    row = reconcile._series(daily, "cod").first()
    assert len(row.series) < 500


def test_forecast_reads_the_sales_once(spark, scratch):
    spark.range(300).selectExpr("'P1' AS producto", "date_add(DATE'2025-01-06', cast(id AS int)) AS fecha", "cast(3 AS int) AS cantidad").write.parquet(f"{scratch}/sales")
    found = planning.demand_forecast(spark.read.parquet(f"{scratch}/sales"))
    assert found.count() == 8 and not [f for f in found.inputFiles() if scratch in f]
