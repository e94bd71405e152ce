"""Quality jobs: quarantine, the clean-rate gate, versioned sales loads and
column-level views of each cleaning rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distrilake.functions import (
    blank_to_null,
    normalize_code,
    numeric_key,
    parse_sale_date,
    to_double,
    to_int,
)
from distrilake.operators.cleaning import clean_sales, dedup_rows, quarantine, with_reject_reasons
from distrilake.operators.star import load_sales_rows
from distrilake.plans.common import counted, log, rows_of
from distrilake.sources.feeds import FEED_SCHEMAS, read_feed
from distrilake.sources.files import write_parquet
from distrilake.sources.lake import Lake, source_id
from distrilake.sources.catalog import LOAD_ID, append_load, loads_table

# --- quarantine and gate ----------------------------------------------------


def quarantine_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Reject table of deduplicated raw sales rows failing any rule.

    Rejects are written with their raw values and reasons; the valid rows
    are what ``load_sales`` goes on to load.
    """
    valid, rejects = quarantine(dedup_rows(read_feed(spark, folder, "ventas_raw")))
    path = Lake(spark).path("quality", "sales_rejects")
    out, obs = counted(rejects, "rejects")
    write_parquet(out, path)
    log.info("quarantine_sales: %d rows rejected", rows_of(obs))
    return spark.read.parquet(path)


class QualityGateError(RuntimeError):
    """The clean rate is not above the threshold; loading must stop."""


def gate(raw: DataFrame, clean: DataFrame, threshold: float = 0.98) -> DataFrame:
    """rows_in, rows_out, rate and passed (rate strictly above threshold)."""
    tagged = raw.select(F.lit(1).alias("i"), F.lit(0).alias("o")).unionByName(
        clean.select(F.lit(0).alias("i"), F.lit(1).alias("o"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("i"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("rows_out"),
    )
    rate = F.when(F.col("rows_in") > 0, F.col("rows_out") / F.col("rows_in")).cast("double")
    return counts.withColumn("rate", rate).withColumn(
        "passed", F.coalesce(F.col("rate") > F.lit(threshold), F.lit(False))
    )


def check_clean_rate(rows_in: int, rows_out: int, threshold: float) -> None:
    """Raise ``QualityGateError`` unless rows_out / rows_in is above ``threshold``."""
    if rows_in <= 0 or not rows_out / rows_in > threshold:
        raise QualityGateError(f"clean rate {rows_out}/{rows_in} is not above {threshold}")


def require_gate(result: DataFrame) -> None:
    """Raise ``QualityGateError`` unless the gate row passed."""
    row = result.first()
    if row is None or not row["passed"]:
        raise QualityGateError(f"clean-rate gate failed: {row.asDict() if row else 'no input'}")


def quality_gate(spark: SparkSession, folder: str, threshold: float = 0.98) -> DataFrame:
    """Whether the share of raw sales rows surviving cleaning is above ``threshold``."""
    raw = read_feed(spark, folder, "ventas_raw")
    return gate(raw, clean_sales(raw), threshold)


# --- versioned sales table --------------------------------------------------


class SalesTable:
    """The sales table over a catalog table of landed rows, one partition per load.

    A load only appends its batch.  The table is the valid rows of each
    invoice's latest landed version, found by aggregation when it is read, so
    replays, older files loaded late, versions split over several loads and
    loads that overlap all give the same table.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def table(self) -> DataFrame:
        """The current sales lines."""
        return load_sales_rows(loads_table(self.spark, self.name, FEED_SCHEMAS["ventas_raw"]))

    def rejects(self) -> DataFrame:
        """Every raw row loaded so far that fails a rule, with the rules' names."""
        schema = with_reject_reasons(self.spark.createDataFrame([], FEED_SCHEMAS["ventas_raw"])).schema
        return loads_table(self.spark, f"{self.name}_rejects", schema).drop(LOAD_ID).distinct()

    def load(self, batch_raw: DataFrame, gate_threshold: float | None = None) -> dict:
        """Append a raw batch, and its rejected rows to the reject table; returns the row counts of both.

        With ``gate_threshold`` the batch's clean rate is checked first and a
        failing batch loads nothing.
        """
        if gate_threshold is not None:
            require_gate(gate(batch_raw, clean_sales(batch_raw), gate_threshold))
        rejects, rejected = counted(quarantine(batch_raw)[1], "rejected")
        append_load(self.spark, f"{self.name}_rejects", rejects)
        rows, landed = counted(batch_raw, "landed")
        load = append_load(self.spark, self.name, rows)
        report = {"load": load, "landed": rows_of(landed), "rejected": rows_of(rejected)}
        log.info("load_sales: %s", report)
        return report


def load_sales(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the sales export into the sales table; latest invoice versions win.

    ``table`` names the catalog table to load into; by default each export
    folder feeds its own, so reruns of one folder are replays.
    """
    target = SalesTable(spark, table or f"lake.ventas_{source_id(folder)}")
    target.load(read_feed(spark, folder, "ventas_raw"))
    return target.table()


# --- one view per cleaning rule ---------------------------------------------


def parse_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw date text with its parsed date and row count.

    Counting happens first, so each distinct text is parsed once.
    """
    counts = read_feed(spark, folder, "ventas_raw").groupBy("fecha").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("fecha", parse_sale_date("fecha").alias("parsed"), "rows")


def normalize_sale_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw product and customer code with its normalized form and row count."""
    raw = read_feed(spark, folder, "ventas_raw")
    pairs = raw.select(F.lit("producto").alias("field"), F.col("producto").alias("raw")).unionByName(
        raw.select(F.lit("cliente").alias("field"), F.col("cliente").alias("raw"))
    )
    counts = pairs.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("rows"))
    normalized = F.when(F.col("field") == "cliente", blank_to_null(normalize_code("raw"))).otherwise(normalize_code("raw"))
    return counts.select("field", "raw", normalized.alias("normalized"), "rows")


def cast_sale_numbers(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Every distinct raw (units, amount) text pair with its typed values and row count."""
    counts = read_feed(spark, folder, "ventas_raw").groupBy("cantidad", "valor").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "cantidad", "valor",
        to_int("cantidad", strict).alias("units"),
        to_double("valor", strict).alias("amount"),
        "rows",
    )


KEY_FIELDS = ("id_factura", "producto", "cliente")


def numeric_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct invoice, product and customer code with the integer key derived from it."""
    raw = read_feed(spark, folder, "ventas_raw")
    pairs = None
    for field in KEY_FIELDS:
        part = raw.select(F.lit(field).alias("field"), F.col(field).alias("raw"))
        pairs = part if pairs is None else pairs.unionByName(part)
    counts = pairs.filter(F.col("raw").isNotNull()).groupBy("field", "raw").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("field", "raw", numeric_key("raw", "bigint").alias("key"), "rows")


def drop_incomplete_sales(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw rows lack a customer, a date or either (no dedup)."""
    raw = read_feed(spark, folder, "ventas_raw")
    no_cliente = blank_to_null(normalize_code("cliente")).isNull()
    no_fecha = parse_sale_date("fecha").isNull()
    out = raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(no_cliente).alias("no_cliente"),
        F.count_if(no_fecha).alias("no_fecha"),
        F.count_if(no_cliente | no_fecha).alias("dropped"),
    )
    return out.withColumn("rows_out", F.col("rows_in") - F.col("dropped"))


REPORTED_FEEDS = (
    "ventas_raw", "entregas_gps", "movimientos_inventario", "cuentas_crm",
    "homologacion_productos", "permisos",
)


def repeat_counts(df: DataFrame, name: str) -> DataFrame:
    """rows and distinct_rows of one table from a single grouping on all columns."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows")


def duplicate_feed_report(spark: SparkSession, folder: str, tables=REPORTED_FEEDS) -> DataFrame:
    """Rows, distinct rows and the share of exact repeats in each raw feed."""
    out = None
    for name in tables:
        part = repeat_counts(read_feed(spark, folder, name), name)
        out = part if out is None else out.unionByName(part)
    repeated = F.col("rows") - F.col("distinct_rows")
    return out.select(
        "table_name", "rows", "distinct_rows", repeated.alias("repeated"),
        F.when(F.col("rows") > 0, repeated / F.col("rows")).cast("double").alias("repeated_share"),
    )

