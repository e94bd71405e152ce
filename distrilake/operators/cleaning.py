"""Bronze-to-silver cleaning of the sales export.

The order is fixed: exact repeats are removed before any normalization, so
rows that differ only in case or date spelling both survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distrilake.functions import (
    blank_to_null,
    normalize_code,
    parse_sale_date,
    to_double,
    to_int,
)

REQUIRED_SALE_COLUMNS = ("cliente", "fecha")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column count once; NULL equals NULL.

    The aggregation is partial on the map side, so a row copied many times
    collapses before the shuffle.
    """
    return df.dropDuplicates()


def parse_dates(df: DataFrame, column: str = "fecha") -> DataFrame:
    """Replace the raw date text by its parsed date (NULL when no spelling fits)."""
    return df.withColumns({column: parse_sale_date(column)})


def normalize_sale_text(df: DataFrame) -> DataFrame:
    """Product and customer codes trimmed and upper-cased; blank customer NULL."""
    return df.withColumns(
        {
            "producto": normalize_code("producto"),
            "cliente": blank_to_null(normalize_code("cliente")),
        }
    )


def drop_incomplete(df: DataFrame, required=REQUIRED_SALE_COLUMNS) -> DataFrame:
    """Drop rows where any required column is NULL."""
    return df.dropna(subset=list(required))


def cast_sale_numbers(df: DataFrame, strict: bool = False) -> DataFrame:
    """Type units as int and amounts as double; unreadable text gives NULL, or fails when strict."""
    return df.withColumns(
        {"cantidad": to_int("cantidad", strict), "valor": to_double("valor", strict)}
    )


def clean_sales(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Silver sales: dedup, parse dates, normalize codes, drop incomplete, type numbers.

    Columns keep their names and positions; only ``fecha``, ``producto``,
    ``cliente``, ``cantidad`` and ``valor`` change.
    """
    return (
        raw.transform(dedup_rows)
        .transform(parse_dates)
        .transform(normalize_sale_text)
        .transform(drop_incomplete)
        .transform(lambda df: cast_sale_numbers(df, strict))
    )


# Rule name -> predicate that is true when the (deduplicated, raw) row fails it.
def quarantine_rules() -> list[tuple[str, F.Column]]:
    """The quality rules a deduplicated raw sales row must pass, in reporting order."""
    return [
        ("fecha", parse_sale_date("fecha").isNull()),
        ("cliente", F.col("cliente").isNull() | (F.btrim("cliente", F.lit(" ")) == "")),
        ("producto", F.col("producto").isNull() | (F.btrim("producto", F.lit(" ")) == "")),
        ("cantidad", to_int("cantidad").isNull()),
        ("valor", to_double("valor").isNull() | F.isnan(to_double("valor"))),
    ]


def with_reject_reasons(df: DataFrame, rules=None, column: str = "reasons") -> DataFrame:
    """Add the names of the failed rules, in rule order, as an array."""
    rules = rules if rules is not None else quarantine_rules()
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.withColumn(column, reasons)


def quarantine(df: DataFrame, rules=None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejects); rejects keep raw values plus reasons."""
    tagged = with_reject_reasons(df, rules)
    rejects = tagged.filter(F.size("reasons") > 0)
    valid = tagged.filter(F.size("reasons") == 0).drop("reasons")
    return valid, rejects
