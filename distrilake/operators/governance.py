"""Row-level security, column masking and access auditing.

These produce restricted tables; anyone who can read the underlying files
bypasses them, so they complement storage permissions rather than replace
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distrilake.functions import mask_characters, normalize_code

PRICE_ROLES = frozenset({"GERENTE"})
CONTACT_ROLES = frozenset({"GERENTE", "AUDITOR"})


def normalize_role(role: str | None) -> str | None:
    """A role name as compared against the cleared roles: spaces trimmed, upper-cased."""
    return None if role is None else role.strip(" ").upper()


def granted_lines(grants: DataFrame, user: str) -> DataFrame:
    """Distinct business lines granted to ``user`` (exact name), upper-cased."""
    return (
        grants.filter((F.col("usuario") == F.lit(user)) & F.col("linea").isNotNull())
        .select(normalize_code("linea").alias("_line"))
        .distinct()
    )


def filter_by_entitlement(sales: DataFrame, grants: DataFrame, user: str, line_col: str = "linea_negocio") -> DataFrame:
    """Only the rows whose business line the user is granted; no grant, no rows."""
    lines = granted_lines(grants, user)
    return sales.join(lines, F.upper(sales[line_col]) == lines["_line"], "left_semi")


def mask_product_prices(products: DataFrame, role: str | None, cleared=PRICE_ROLES) -> DataFrame:
    """List price and margin as NULL for roles not cleared to see them."""
    visible = normalize_role(role) in cleared
    cols = ["producto", "nombre", "categoria", "linea"]
    if visible:
        return products.select(*cols, "precio", "margen")
    return products.select(*cols, F.lit(None).cast("double").alias("precio"), F.lit(None).cast("double").alias("margen"))


def mask_crm_contacts(accounts: DataFrame, role: str | None, cleared=CONTACT_ROLES) -> DataFrame:
    """Contact data and executive name masked character by character.

    Upper-case letters become X, lower-case x, digits n; other characters
    and the length are kept, so masked values still show their shape.
    """
    if normalize_role(role) in cleared:
        return accounts
    masked = {c: mask_characters(c) for c in ("email", "telefono", "ejecutivo")}
    return accounts.withColumns(masked)


def access_audit(history: DataFrame, grants: DataFrame) -> DataFrame:
    """Successful and failed queries, last query and views read, per user."""
    per_user = history.groupBy("usuario").agg(
        F.count_if(F.col("ok")).alias("ok"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.max("ts").alias("last_seen"),
        F.count_distinct("vista").alias("views"),
    )
    holders = grants.select(F.col("usuario").alias("_u")).distinct()
    flagged = per_user.join(holders, per_user["usuario"] == holders["_u"], "left")
    return flagged.select(
        "usuario", "ok", "failed", "last_seen", "views", F.col("_u").isNotNull().alias("granted")
    )
