"""Text normalization, name keys and masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_code(col: Column | str) -> Column:
    """Trim leading and trailing U+0020 spaces and upper-case.

    Inner spaces, tabs, no-break spaces and accents are kept.
    """
    return F.upper(F.btrim(_col(col), F.lit(" ")))


def blank_to_null(col: Column | str) -> Column:
    """NULL when the text is empty after trimming spaces; a lone tab is kept."""
    return F.nullif(_col(col), F.lit(""))


# Lower-case accented Latin letters and the plain letters they fold to,
# position by position.
ACCENTED = "àáâãäåāăąçćčďèéêëēęěìíîïīñńňòóôõöøōőŕřśšşťùúûüūůűýÿžźż"
UNACCENTED = "aaaaaaaaacccdeeeeeeeiiiiinnnoooooooorrssstuuuuuuuyyzzz"
# Words dropped from the end of a business name, repeatedly.
NAME_SUFFIXES = ("s", "a", "sa", "sas", "ltda")


def name_key(col: Column | str) -> Column:
    """Comparable business-name key.

    Lower-case, fold accents, turn every character outside a-z and 0-9 into
    a space, split into words, drop trailing legal-form words (``S.A.S.``,
    ``Ltda.``) as often as they appear, and join with single spaces.
    """
    folded = F.translate(F.lower(_col(col)), ACCENTED, UNACCENTED)
    words = F.split(F.trim(F.regexp_replace(folded, "[^a-z0-9]+", " ")), " ")
    words = F.filter(words, lambda w: w != "")
    suffixes = F.array(*[F.lit(s) for s in NAME_SUFFIXES])
    # Keep the words up to the last one that is not a legal-form suffix.
    keep = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1))),
        F.lit(0),
        lambda acc, i: F.when(
            (i <= F.size(words)) & ~F.array_contains(suffixes, F.element_at(words, i)), i
        ).otherwise(acc),
    )
    return F.array_join(F.slice(words, F.lit(1), F.greatest(keep, F.lit(0))), " ")


def name_block(key: Column | str) -> Column:
    """The digits of a name key, in order; empty when it has none."""
    return F.regexp_replace(_col(key), "[^0-9]", "")


def tax_id_digits(col: Column | str) -> Column:
    """Tax id reduced to its digits; a dotted id loses the check digit after '-'.

    ``800.584.820-0`` and ``800584820`` give the same value; NULL or
    digit-less text gives NULL, so it never links two records.
    """
    c = _col(col)
    body = F.when(c.contains(".") & c.contains("-"), F.regexp_replace(c, "-[0-9]*$", "")).otherwise(c)
    return F.nullif(F.regexp_replace(body, "[^0-9]", ""), F.lit(""))


def mask_characters(col: Column | str) -> Column:
    """Upper-case letters to X, lower-case to x, digits to n; the rest kept."""
    return F.mask(_col(col), F.lit("X"), F.lit("x"), F.lit("n"), F.lit(None).cast("string"))
