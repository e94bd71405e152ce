"""Streaming jobs over small made-up arrival files, stopped and restarted."""

import datetime as dt

from distrilake.sources.feeds import ENTREGAS_GPS, MOVIMIENTOS_INVENTARIO, VENTAS_RAW
from distrilake.streaming import jobs

D = dt.datetime


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_incremental_refresh_counts_repeats_once(spark, scratch):
    # Made-up export rows; the second file repeats one row of the first.
    first = [("FAC1", "1", "2026-01-02", " prd 1 ", "cliente 1", "3", "10.5", "V1", None, "ventas_20260103_0000.csv", D(2026, 1, 3, 1)),
             ("FAC2", "1", "sin fecha", "PRD 2", "CLIENTE 2", "1", "1.0", "V1", None, "ventas_20260103_0000.csv", D(2026, 1, 3, 1))]
    second = [first[0],
              ("FAC3", "1", "02/01/2026", "PRD 3", "CLIENTE 3", "N/A", "1,5", "V2", None, "ventas_20260103_0400.csv", D(2026, 1, 3, 5))]
    land(spark, first, VENTAS_RAW, f"{scratch}/landing/0001")

    def run():
        return jobs.refresh_sales_incremental(spark, f"{scratch}/landing", f"{scratch}/silver", f"{scratch}/ck")

    assert run().count() == 1
    land(spark, second, VENTAS_RAW, f"{scratch}/landing/0002")
    out = sorted((r.id_factura, r.producto, r.cantidad, r.valor) for r in run().collect())
    assert out == [("FAC1", "PRD 1", 3, 10.5), ("FAC3", "PRD 3", None, None)]
    assert run().count() == 2


def test_files_landing_in_reverse_order_lose_nothing(spark, scratch):
    # Made-up export rows and GPS events, one file per day, the newest first.
    for i, day in enumerate(range(20, 0, -4)):
        row = (f"FAC{day}", "1", "2026-01-02", "PRD 1", "CLIENTE 1", "3", "10.5", "V1", None, f"ventas_202601{day:02d}_0000.csv", D(2026, 1, day))
        event = (f"FAC{day}", day, None, None, "R01", "V1", "TRK-1", "ENTREGADO", D(2026, 1, 3, 18), D(2026, 1, 3, 10), None, None, D(2026, 1, day))
        land(spark, [row, row], VENTAS_RAW, f"{scratch}/sales/{i}")
        land(spark, [event, event], ENTREGAS_GPS, f"{scratch}/gps/{i}")
        if i % 2 == 0:
            silver = jobs.refresh_sales_incremental(spark, f"{scratch}/sales", f"{scratch}/silver", f"{scratch}/ck1", max_files=1)
            files = jobs.sales_stream_by_file(spark, f"{scratch}/sales", f"{scratch}/files", max_files=1)
            gps = jobs.gps_stream_compliance(spark, f"{scratch}/gps", f"{scratch}/sink", f"{scratch}/ck2", max_files=1)
    assert silver.count() == 5
    assert {(r.landed, r.kept, r.invoices) for r in files.collect()} == {(2, 1, 1)} and files.count() == 5
    assert [(r.events, r.on_time) for r in gps.collect()] == [(5, 5)]


def test_gps_running_counts_survive_restart(spark, scratch):
    promised = D(2026, 1, 3, 18)

    def event(eid, delivered, uploaded):
        # Made-up GPS event.
        return ("FAC1", eid, "4.1", "-74.1", "R01", "V1", "TRK-1", "ENTREGADO", promised, delivered, 1.0, 0.2, uploaded)

    land(spark, [event(1, D(2026, 1, 3, 10), D(2026, 1, 3, 11)), event(2, None, D(2026, 1, 3, 12))], ENTREGAS_GPS, f"{scratch}/landing/0001")

    def run():
        return jobs.gps_stream_compliance(spark, f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ck")

    run()
    land(spark, [event(1, D(2026, 1, 3, 10), D(2026, 1, 3, 11)), event(3, D(2026, 1, 4, 9), D(2026, 1, 6, 9))], ENTREGAS_GPS, f"{scratch}/landing/0002")
    rows = run().collect()
    assert [(r.ruta, r.day, r.events, r.delivered, r.on_time) for r in rows] == [("R01", dt.date(2026, 1, 3), 3, 2, 1)]


def test_inventory_balance_stream(spark, scratch):
    def move(mid, qty, day):
        # Made-up stock movement.
        return (mid, "INV-1", "B01", day, None, qty, "ENTRADA", "L1", D(2026, 1, day.day, 6))

    land(spark, [move(1, 10, dt.date(2026, 1, 1)), move(2, -4, dt.date(2026, 1, 2))], MOVIMIENTOS_INVENTARIO, f"{scratch}/landing/0001")

    def run():
        return jobs.inventory_stream_balance(spark, f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ck")

    run()
    land(spark, [move(2, -4, dt.date(2026, 1, 2)), move(3, 7, dt.date(2026, 1, 5))], MOVIMIENTOS_INVENTARIO, f"{scratch}/landing/0002")
    row = run().first()
    assert (row.balance, row.movements, row.last_fecha) == (13, 3, dt.date(2026, 1, 5))


def test_late_events_are_dropped_from_closed_windows(spark, scratch):
    def event(eid, delivered, uploaded):
        # Made-up GPS event.
        return ("FAC1", eid, None, None, "R01", "V1", "TRK-1", "ENTREGADO", D(2026, 1, 3, 18), delivered, None, None, uploaded)

    land(spark, [event(1, D(2026, 1, 3, 10, 15), D(2026, 1, 3, 10, 20))], ENTREGAS_GPS, f"{scratch}/landing/0001")

    def run():
        return jobs.gps_late_event_windows(spark, f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ck", "1 hour")

    run()
    land(spark, [event(2, D(2026, 1, 4, 12, 0), D(2026, 1, 4, 12, 5))], ENTREGAS_GPS, f"{scratch}/landing/0002")
    run()
    land(spark, [event(3, D(2026, 1, 3, 10, 30), D(2026, 1, 6, 9)), event(4, D(2026, 1, 5, 9, 0), D(2026, 1, 5, 9, 1))], ENTREGAS_GPS, f"{scratch}/landing/0003")
    out = run().orderBy("window_start").collect()
    assert [(r.window_start, r.deliveries) for r in out] == [(D(2026, 1, 3, 10), 1), (D(2026, 1, 4, 12), 1)]


def test_rows_a_microsecond_apart_are_not_repeats(spark, scratch):
    # Made-up sales lines for this test.
    rows = [("FAC1", "1", "2026-01-04", "PRD 1", "CLIENTE 1", "2", "10.00", "V001", None, "a.csv", dt.datetime(2026, 1, 5, 8, 0, 0, us)) for us in (1, 2, 2)]
    spark.createDataFrame(rows, VENTAS_RAW).write.parquet(f"{scratch}/landing/0")
    assert jobs.refresh_sales_incremental(spark, f"{scratch}/landing", f"{scratch}/silver", f"{scratch}/cp").count() == 2
    assert [r.kept for r in jobs.sales_stream_by_file(spark, f"{scratch}/landing", f"{scratch}/files").collect()] == [2]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def land_spellings(spark, scratch):
    # Made-up sales lines: the first two are copies, the third differs only in spelling.
    rows = [("FAC1", "1", "2026-01-04", p, "CLIENTE 1", "2", "-0.0", "V001", None, "a.csv", D(2026, 1, 5)) for p in ("PRD 1", "PRD 1", "prd 1")]
    land(spark, rows, VENTAS_RAW, f"{scratch}/landing/0")


def test_silver_leaves_repeats_out_without_sorting(spark, scratch):
    land_spellings(spark, scratch)
    silver = jobs.refresh_sales_incremental(spark, f"{scratch}/landing", f"{scratch}/silver", f"{scratch}/cp")
    assert [(r.producto, str(r.valor)) for r in silver.collect()] == [("PRD 1", "-0.0")] * 2
    assert "SortAggregate" not in plan(silver)


def test_file_report_does_not_copy_rows_to_count(spark, scratch):
    land_spellings(spark, scratch)
    files = jobs.sales_stream_by_file(spark, f"{scratch}/landing", f"{scratch}/files")
    assert [tuple(r) for r in files.collect()] == [("a.csv", 3, 2, 1)]
    assert "Expand" not in plan(files)
