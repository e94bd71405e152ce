"""Invoice date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted spellings of an invoice date, in the order they are tried,
# each with the regular expression the whole text must match first.
SALE_DATE_FORMATS: tuple[tuple[str, str], ...] = (
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("MM-dd-yyyy", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("M-d-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
)


def parse_sale_date(col: Column | str, formats=SALE_DATE_FORMATS) -> Column:
    """First format whose pattern matches the whole text and names a real day.

    The separator decides field order (``03/05/2026`` and ``05-03-2026`` are
    both 3 May 2026).  Padding, a time suffix, unpadded ISO dates, two-digit
    years and impossible days give NULL.  The regular expression guards make
    the result independent of how lenient the datetime parser is.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        *[F.when(c.rlike(pattern), F.try_to_date(c, fmt)) for fmt, pattern in formats]
    )
