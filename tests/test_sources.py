"""Sources and sinks keep values exactly and report rows that do not fit."""

import glob
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from distrilake.plans.ingest import publish_table
from distrilake.sources import files
from distrilake.sources.catalog import create_view
from distrilake.sources.files import read_csv_strings, read_json, write_csv, write_csv_single, write_partitioned


def test_json_rows_failing_the_schema_are_kept_and_reported(spark, scratch):
    path = os.path.join(scratch, "crm.json")
    # Made-up CRM export lines; the third is deliberately broken for this test.
    with open(path, "w", encoding="utf-8") as out:
        out.write('{"crm_id": "ACC1", "cartera": 10.5}\n')
        out.write('{"crm_id": "ACC2", "cartera": "mucho"}\n')
        out.write('{"crm_id": "ACC3", "cartera": \n')
    schema = T.StructType([T.StructField("crm_id", T.StringType()), T.StructField("cartera", T.DoubleType())])
    rows = read_json(spark, path, schema).collect()
    assert len(rows) == 3
    bad = [r for r in rows if r._corrupt_record is not None]
    assert len(bad) == 2 and rows[0].cartera == 10.5


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up rows: padding, empty text, NULL, quotes and a multi-line note.
    rows = [(" 001 ", "", None, 'dice "hola"'), ("\t2", "x", "a\nb", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    write_csv(df, os.path.join(scratch, "many"))
    write_csv_single(df, os.path.join(scratch, "one"))
    for folder in ("many", "one"):
        back = read_csv_strings(spark, os.path.join(scratch, folder))
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    parts = [f for f in os.listdir(os.path.join(scratch, "one")) if f.startswith("part-")]
    assert len(parts) == 1


def test_partitioned_write_replaces_only_its_partitions(spark, scratch):
    path = os.path.join(scratch, "zone")
    write_partitioned(spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string"), path, "p")
    write_partitioned(spark.createDataFrame([(3, "b")], "v int, p string"), path, "p")
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (3, "b")]


def test_crm_json_export_lands_with_rejects(spark, scratch):
    from distrilake.plans import ingest
    from distrilake.sources.lake import Lake

    path = os.path.join(scratch, "cuentas.json")
    # Made-up CRM export lines; the last one is deliberately broken for this test.
    with open(path, "w", encoding="utf-8") as out:
        out.write('{"crm_id": "ACC1", "nombre": "Tienda 1", "cartera": 5.0, "ejecutivo": "Ana", '
                  '"contacto": {"email": "a@x.example", "telefono": null}, "actualizado": "2026-01-05T08:00:00"}\n')
        out.write('{"crm_id": "ACC2", "nombre": "Tienda 2", "contacto": null, "actualizado": "2026-01-05T09:00:00"}\n')
        out.write('{"crm_id": "ACC3", "nombre": \n')
    landed = ingest.land_crm_accounts(spark, scratch, json_path=path).collect()
    assert sorted(r.crm_id for r in landed) == ["ACC1", "ACC2"]
    assert [r.email for r in sorted(landed, key=lambda r: r.crm_id)] == ["a@x.example", None]
    assert spark.read.parquet(Lake(spark).bronze("cuentas_crm_rejects")).count() == 1


def test_row_counts_and_preview(spark):
    from distrilake.operators.inspect import preview, row_counts

    # Made-up rows for this test, with a NULL sort key.
    df = spark.createDataFrame([(3, "c"), (None, "a"), (1, "b"), (1, "a")], "k int, v string")
    assert {r.table_name: r.rows for r in row_counts({"t": df, "empty": df.limit(0)}).collect()} == {"t": 4, "empty": 0}
    assert [tuple(r) for r in preview(df, 3, ["k"]).collect()] == [(None, "a"), (1, "a"), (1, "b")]


def test_views_outlive_the_session_that_made_them(spark):
    create_view(spark, "kept_view", "SELECT id FROM range(2)")
    publish_table(spark, spark.range(3), "kept_table")
    other = spark.newSession()
    assert (other.table("kept_view").count(), other.table("kept_table").count()) == (2, 3)
    create_view(spark, "kept_table", "SELECT 1 AS id")
    publish_table(spark, spark.range(4), "kept_view")
    assert (other.table("kept_view").count(), other.table("kept_table").count()) == (4, 1)


def test_inventory_ranges_hold_each_id_once_and_spread(spark, scratch):
    from distrilake.plans.ingest import extract_inventory
    from distrilake.sources.feeds import MOVIMIENTOS_INVENTARIO

    # Made-up movements: one far-off id and many close together, all twice.
    ids = spark.range(4000).selectExpr("IF(id = 0, 1000000000000, id) AS movimiento_id")
    moves = ids.unionByName(ids).selectExpr(*[
        f.name if f.name == "movimiento_id" else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in MOVIMIENTOS_INVENTARIO
    ])
    moves.write.parquet(f"{scratch}/movimientos_inventario.parquet")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        out = extract_inventory(spark, scratch).selectExpr("movimiento_id AS id", "input_file_name() AS part")
    finally:
        spark.conf.unset(coalesce)
    ranges = out.groupBy("part").agg(F.min("id"), F.max("id"), F.count("id"))
    sizes = sorted(tuple(r)[1:] for r in ranges.collect())
    assert sum(n for _, _, n in sizes) == 4000 and max(n for _, _, n in sizes) < 1500
    assert all(a[1] < b[0] for a, b in zip(sizes, sizes[1:]))


def test_csv_files_stay_small_unless_one_is_wanted(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 10)
    df = spark.range(35).coalesce(1)
    files.write_csv(df, f"{scratch}/many")
    files.write_csv_single(df, f"{scratch}/one")
    parts = [len(glob.glob(f"{scratch}/{name}/part-*.csv")) for name in ("many", "one")]
    assert parts == [4, 1] and files.read_csv_inferred(spark, f"{scratch}/many").count() == 35
