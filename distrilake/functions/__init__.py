"""Column-to-Column expressions shared by the jobs (all JVM built-ins)."""

from distrilake.functions.dates import parse_sale_date
from distrilake.functions.numbers import numeric_key, parse_decimal_text, to_double, to_int
from distrilake.functions.text import (
    blank_to_null,
    mask_characters,
    name_block,
    name_key,
    normalize_code,
    tax_id_digits,
)

__all__ = [
    "blank_to_null",
    "mask_characters",
    "name_block",
    "name_key",
    "normalize_code",
    "numeric_key",
    "parse_decimal_text",
    "parse_sale_date",
    "tax_id_digits",
    "to_double",
    "to_int",
]
