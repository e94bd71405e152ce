"""Streaming jobs: incremental silver refresh and live operational counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from distrilake.operators.cleaning import cast_sale_numbers, drop_incomplete, normalize_sale_text, parse_dates
from distrilake.sources.feeds import FEED_SCHEMAS
from distrilake.streaming.running import latest_totals, running_totals

EVENT_TIME = "_event_time"


# Upper bound on files per micro-batch, so a large backlog is worked off in
# bounded batches instead of one.
MAX_FILES_PER_BATCH = 1000


def read_arrivals(spark: SparkSession, landing: str, feed: str, max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files landing under ``landing`` with the feed's schema.

    Files are taken oldest first; ``max_files`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def row_digest(columns: list[str]) -> F.Column:
    """SHA-256 of a row's values in full; NULL and empty text give different digests.

    Every value is preceded by its length, so no two rows give the same text.
    """
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, where it may outgrow the executors' memory."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def run_to_sink(df: DataFrame, sink: str, checkpoint: str, name: str) -> None:
    """Process everything that has arrived, append to ``sink``, then stop."""
    query = (
        df.writeStream.queryName(name)
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


#: Sales columns whose text cleaning changes, and the prefix under which silver keeps that text.
CLEANED_COLUMNS = ("fecha", "producto", "cliente", "cantidad", "valor")
RAW = "_raw_"


def refresh_sales_incremental(
    spark: SparkSession, landing: str, silver: str, checkpoint: str, max_files: int | None = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Clean newly arrived sales export files into the silver table.

    Files may arrive in any order and however late.  Each appended row also
    carries the raw text of the columns that cleaning changes, so that repeats
    are left out when the table is read and rows that differed only in spelling
    stay apart.  The sink's commit log and the checkpoint make restarts resume
    without loss or duplicates.
    """
    raw = read_arrivals(spark, landing, "ventas_raw", max_files)
    marked = raw.withColumns({f"{RAW}{c}": F.col(c) for c in CLEANED_COLUMNS})
    clean = drop_incomplete(normalize_sale_text(parse_dates(marked))).transform(cast_sale_numbers)
    run_to_sink(clean, silver, checkpoint, "refresh_sales_incremental")
    rows = spark.read.parquet(silver)
    # Rows that agree in all else have the same valor; as a key it would lose the sign of -0.0.
    return rows.dropDuplicates([c for c in rows.columns if c != "valor"]).select(*raw.columns)


def gps_stream_compliance(spark: SparkSession, landing: str, sink: str, checkpoint: str, max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Running events, deliveries and on-time deliveries per route and promised day.

    Every event counts once however late it arrives: its id stays in the state.
    """
    use_disk_state(spark)
    events = read_arrivals(spark, landing, "entregas_gps", max_files).dropDuplicates(["evento_id"])
    flags = events.select(
        "ruta",
        F.to_date("fecha_prometida").alias("day"),
        F.lit(1).alias("events"),
        F.col("fecha_entrega").isNotNull().cast("int").alias("delivered"),
        F.coalesce(F.col("fecha_entrega") <= F.col("fecha_prometida"), F.lit(False)).cast("int").alias("on_time"),
    )
    sums = ["events", "delivered", "on_time"]
    run_to_sink(running_totals(flags, ["ruta", "day"], sums), sink, checkpoint, "gps_stream_compliance")
    return latest_totals(spark, sink, ["ruta", "day"], sums)


def inventory_stream_balance(spark: SparkSession, landing: str, sink: str, checkpoint: str, max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Running stock balance, movement count and last movement day per code and depot.

    Every movement counts once however late it arrives: its id stays in the state.
    """
    use_disk_state(spark)
    moves = read_arrivals(spark, landing, "movimientos_inventario", max_files).dropDuplicates(["movimiento_id"])
    flags = moves.select(
        "cod_inventario", "bodega",
        F.col("cantidad").cast("long").alias("balance"),
        F.lit(1).alias("movements"),
        F.col("fecha").alias("last_fecha"),
    )
    keys = ["cod_inventario", "bodega"]
    run_to_sink(running_totals(flags, keys, ["balance", "movements"], ["last_fecha"]), sink, checkpoint, "inventory_stream_balance")
    return latest_totals(spark, sink, keys, ["balance", "movements", "last_fecha"])


def access_log_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Daily per-user successful and failed warehouse queries and rows returned."""
    log = read_arrivals(spark, landing, "historial_consultas", max_files)
    flags = log.select(
        "usuario",
        F.to_date("ts").alias("day"),
        F.lit(1).alias("queries"),
        (~F.col("ok")).cast("int").alias("failed"),
        F.coalesce(F.col("filas"), F.lit(0)).alias("rows_returned"),
    )
    sums = ["queries", "failed", "rows_returned"]
    run_to_sink(running_totals(flags, ["usuario", "day"], sums), sink, checkpoint, "access_log_stream")
    return latest_totals(spark, sink, ["usuario", "day"], sums)


def sales_stream_by_file(
    spark: SparkSession, landing: str, root: str, max_files: int | None = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Per export file: rows landed, rows kept by cleaning and distinct invoices.

    The stream appends one narrow row per arrival; repeats are left out when
    the report is read, so files may arrive in any order.  Copies of a row share
    their invoice, so they are told apart within it and only one narrow row per
    invoice is counted for the file.
    """
    raw = read_arrivals(spark, landing, "ventas_raw", max_files)
    cleaned = normalize_sale_text(parse_dates(raw.withColumn("digest", row_digest(raw.columns))))
    marks = cleaned.select(
        "archivo", F.btrim("id_factura", F.lit(" ")).alias("invoice"), "digest",
        (F.col("cliente").isNotNull() & F.col("fecha").isNotNull()).alias("complete"),
    )
    run_to_sink(marks, f"{root}/rows", f"{root}/_checkpoint", "sales_stream_by_file")
    rows = spark.read.schema(marks.schema).parquet(f"{root}/rows")
    invoices = rows.groupBy("archivo", "invoice").agg(
        F.count("*").alias("landed"), F.count_distinct(F.when(F.col("complete"), F.col("digest"))).alias("kept")
    )
    return invoices.groupBy("archivo").agg(
        F.sum("landed").alias("landed"), F.sum("kept").alias("kept"), F.count("invoice").alias("invoices")
    )


def gps_late_event_windows(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, lateness: str = "6 hours"
) -> DataFrame:
    """Hourly deliveries per route; windows close once the watermark passes them.

    Event time is the delivery time.  An event arriving more than
    ``lateness`` behind the latest delivery seen is too late: its window is
    already closed and it is dropped.  Only closed windows are emitted.
    """
    events = read_arrivals(spark, landing, "entregas_gps").filter(F.col("fecha_entrega").isNotNull())
    timed = events.withColumn(EVENT_TIME, F.col("fecha_entrega").cast("timestamp")).withWatermark(EVENT_TIME, lateness)
    deduped = timed.dropDuplicates(["evento_id", EVENT_TIME])
    counts = deduped.groupBy(F.window(EVENT_TIME, "1 hour").alias("w"), "ruta").agg(F.count(F.lit(1)).alias("deliveries"))
    shaped = counts.select(
        "ruta",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "deliveries",
    )
    run_to_sink(shaped, sink, checkpoint, "gps_late_event_windows")
    return spark.read.parquet(sink)


