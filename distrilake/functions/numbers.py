"""Number typing and numeric key extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally space-padded, optionally signed run of digits.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Optionally space-padded decimal number with '.' point and optional exponent,
# or the special values NaN and (signed) Infinity.
DECIMAL_TEXT = r"^ *([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity) *\z"
# A whole signed integer with nothing around it.
KEY_TEXT = r"^[+-]?[0-9]+\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _strict(text: Column, value: Column, what: str) -> Column:
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), text, F.lit("'"))),
    ).otherwise(value)


def to_int(col: Column | str, strict: bool = False) -> Column:
    """Text to int; anything but a padded signed integer within range is NULL.

    ``'3.0'``, ``'3.7'``, ``'1e2'``, ``'N/A'`` and ``'3000000000'`` give NULL;
    with ``strict=True`` such a value fails the job instead.
    """
    c = _col(col)
    value = F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("int"))
    return _strict(c, value, "integer") if strict else value


def to_double(col: Column | str, strict: bool = False) -> Column:
    """Text to double; '.' decimal point, optional exponent, NaN and Infinity.

    Comma decimals (``'1,5'``) and other text give NULL, or fail when strict.
    """
    c = _col(col)
    value = F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))
    return _strict(c, value, "number") if strict else value


def parse_decimal_text(col: Column | str, scale: int = 2) -> Column:
    """Decimal text rounded half-up to ``scale`` digits as decimal(18, scale).

    The text is read as an exact decimal, so rounding does not depend on a
    binary double.  NaN, Infinity and unreadable text give NULL.
    """
    c = _col(col)
    exact = F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("decimal(38,12)"))
    return F.round(exact, scale).try_cast(f"decimal(18,{scale})")


def numeric_key(col: Column | str, dtype: str = "bigint") -> Column:
    """Delete ASCII letters and white space, then read the rest as an integer.

    ``FAC001`` gives 1, ``FAC-001`` gives -1, ``ARROZ 500G`` gives 500 and
    ``P1 X 2`` gives 12.  Punctuation and non-ASCII letters survive the
    deletion and make the key NULL (``MUÑOZ 5``, ``LECHE 1.5L``).
    """
    rest = F.regexp_replace(_col(col), r"[a-zA-Z\s]", "")
    return F.when(rest.rlike(KEY_TEXT), rest.try_cast(dtype))
