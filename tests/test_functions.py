"""Edge cases of the column functions, on small literal tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from distrilake.functions import (
    blank_to_null,
    mask_characters,
    name_block,
    name_key,
    normalize_code,
    numeric_key,
    parse_decimal_text,
    parse_sale_date,
    tax_id_digits,
    to_double,
    to_int,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_sale_date_accepted_spellings(spark):
    got = one_column(spark, ["2026-05-03", "03/05/2026", "05-03-2026", "3/5/2026", "5-3-2026", "29/02/2024"], parse_sale_date)
    assert got == [dt.date(2026, 5, 3)] * 5 + [dt.date(2024, 2, 29)]


def test_parse_sale_date_rejects(spark):
    bad = ["31/02/2026", "13-05-2026", "05/13/2026", "2026-5-3", "2026/05/03", "3/5/26",
           "2026-05-03 10:00:00", " 2026-05-03", "", "sin fecha", None, "12026-05-03", "003/05/2026"]
    assert one_column(spark, bad, parse_sale_date) == [None] * len(bad)


def test_normalize_code_keeps_inner_text(spark):
    assert one_column(spark, [" café  molido ", "\tx ", "ñu", None], normalize_code) == ["CAFÉ  MOLIDO", "\tX", "ÑU", None]


def test_blank_customer(spark):
    got = one_column(spark, ["", "  ", "\t", " ab "], lambda c: blank_to_null(normalize_code(c)))
    assert got == [None, None, "\t", "AB"]


def test_to_int(spark):
    got = one_column(spark, ["3", " 3 ", "-7", "+2", "3.0", "3.7", "1e2", "abc", "3000000000", "N/A", None, "\t3"], to_int)
    assert got == [3, 3, -7, 2, None, None, None, None, None, None, None, None]


def test_to_int_strict_raises(spark):
    df = spark.createDataFrame([("3.0",)], "v string")
    with pytest.raises(Exception, match="unreadable integer"):
        df.select(to_int("v", strict=True)).collect()


def test_to_double(spark):
    got = one_column(spark, ["3.7", "1e2", "1,5", "NaN", "Infinity", " -2.50 ", ".5", "1d", "0x10", None], to_double)
    assert got[0] == 3.7 and got[1] == 100.0 and got[2] is None
    assert got[3] != got[3]  # NaN
    assert got[4] == float("inf") and got[5] == -2.5 and got[6] == 0.5
    assert got[7:] == [None, None, None]


def test_money_rounds_half_up_from_text(spark):
    got = one_column(spark, ["2.675", "-2.675", "10", "NaN", "1,5"], parse_decimal_text)
    assert [None if g is None else str(g) for g in got] == ["2.68", "-2.68", "10.00", None, None]


def test_numeric_key(spark):
    got = one_column(
        spark,
        ["FAC001", "FAC-001", "ARROZ 500G", "P1 X 2", " cliente 00162 ", "ARROZ", "MUÑOZ 5", "LECHE 1.5L", "F2026-001", "Customer#0001"],
        numeric_key,
    )
    assert got == [1, -1, 500, 12, 162, None, None, None, None, None]


def test_name_key_drops_accents_punctuation_and_suffixes(spark):
    got = one_column(
        spark,
        ["Droguería Don Tobías 118 S.A.S.", "  Tienda La Esquina Feliz 162 S.A.S ", "Minimercado SAS Ltda.", "S.A.", "El Cañaveral 8 Ltda"],
        name_key,
    )
    assert got == ["drogueria don tobias 118", "tienda la esquina feliz 162", "minimercado", "", "el canaveral 8"]


def test_name_block_and_tax_id(spark):
    assert one_column(spark, ["tienda 12 sur 3", "abc"], name_block) == ["123", ""]
    assert one_column(spark, ["800.584.820-0", "800584820", None, "n/a"], tax_id_digits) == ["800584820", "800584820", None, None]


def test_mask_keeps_length_and_shape(spark):
    # Made-up contact values for this test.
    got = one_column(spark, ["Ána.Pérez+57@x.co", "+57 300 1234567", None], mask_characters)
    assert got == ["Xxx.Xxxxx+nn@x.xx", "+nn nnn nnnnnnn", None]


def test_a_trailing_line_break_makes_a_number_unreadable(spark):
    row = spark.range(1).select(to_int(F.lit("3\n")).alias("i"), to_double(F.lit("3.5\n")).alias("d"), to_int(F.lit(" 3 ")).alias("ok")).first()
    assert tuple(row) == (None, None, 3)
