"""Governance jobs: row-level security, masking and access auditing."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from distrilake.operators import governance, kpis
from distrilake.operators.reconcile import flatten_crm
from distrilake.plans.common import counted, log, rows_of
from distrilake.plans.facts import Facts
from distrilake.sources.files import write_parquet
from distrilake.sources.lake import Lake, escape_partition

# The analyst account the jobs answer for when no user is named.
DEFAULT_USER = "usr0001"
DEFAULT_ROLE = "ANALISTA"

QUERY_LOG_SCHEMA = "usuario string, ts timestamp_ntz, vista string, ok boolean, filas bigint, duracion_ms int"


def log_query(spark: SparkSession, user: str, view: str, ok: bool, rows: int | None, millis: int) -> None:
    """Append one read to the warehouse query history."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = (user, now, view, ok, rows, int(millis))
    spark.createDataFrame([row], QUERY_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        Lake(spark).audit("query_history")
    )


def filter_by_entitlement(spark: SparkSession, folder: str, user: str = DEFAULT_USER) -> DataFrame:
    """The sales fact rows of the business lines ``user`` is granted (row-level security)."""
    f = Facts(spark, folder)
    return governance.filter_by_entitlement(f.sales, f.grants, user)


def regional_sales_for_user(spark: SparkSession, folder: str, user: str = DEFAULT_USER) -> DataFrame:
    """The regional sales view under the user's row filter; the read is logged.

    The result is written once (so the logged row count is the one served)
    and every attempt, failed or not, lands in the query history.
    """
    start = time.monotonic()
    path = Lake(spark).path("served", "ww_ventas_region", f"usuario={escape_partition(user)}")
    try:
        f = Facts(spark, folder)
        view = kpis.sales_by_region(governance.filter_by_entitlement(f.sales, f.grants, user))
        view, obs = counted(view.withColumn("amount", F.col("amount").cast("decimal(18,2)")), "served")
        write_parquet(view, path)
        rows = rows_of(obs)
    except Exception:
        log_query(spark, user, "ww_ventas_region", False, None, int((time.monotonic() - start) * 1000))
        raise
    log_query(spark, user, "ww_ventas_region", True, rows, int((time.monotonic() - start) * 1000))
    log.info("ww_ventas_region served %d rows to %s", rows, user)
    return spark.read.parquet(path)


def mask_product_prices(spark: SparkSession, folder: str, role: str | None = DEFAULT_ROLE) -> DataFrame:
    """The product master with list price and margin hidden unless ``role`` is cleared."""
    return governance.mask_product_prices(Facts(spark, folder).products, role)


def mask_crm_contacts(spark: SparkSession, folder: str, role: str | None = DEFAULT_ROLE) -> DataFrame:
    """The landed CRM accounts with contact data masked unless ``role`` is cleared."""
    accounts = flatten_crm(Facts(spark, folder).feed("cuentas_crm"))
    return governance.mask_crm_contacts(accounts, role)


def access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The auditor's report: successful and failed warehouse queries, last query and views per user."""
    f = Facts(spark, folder)
    return governance.access_audit(f.query_history, f.grants)

