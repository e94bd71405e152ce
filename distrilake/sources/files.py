"""File sources and sinks: CSV, JSON and Parquet.

Writers replace their target (``mode="overwrite"``) unless told otherwise;
partitioned writes replace only the partitions they carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keep every value exactly as written: no trimming, empty text distinct
# from NULL, multi-line notes quoted.
CSV_EXACT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
    "escape": '"',
}


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV with a header and inferred column types (one extra scan)."""
    opts = {**CSV_EXACT, "inferSchema": "true", **options}
    return spark.read.options(**opts).csv(path)


# Stands for a quoted empty field while reading, so that empty text ("")
# and NULL (an empty unquoted field) stay distinct.
EMPTY_TEXT_MARK = "\ue000"


def read_csv_strings(
    spark: SparkSession, path: str, schema: T.StructType | None = None, **options
) -> DataFrame:
    """CSV with a header, every column text (or the given declared schema).

    A quoted empty field reads as empty text and an unquoted empty field as
    NULL, matching how ``write_csv`` writes them.
    """
    reader = spark.read.options(**{**CSV_EXACT, "emptyValue": EMPTY_TEXT_MARK, **options})
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(
        *[
            F.when(F.col(c) == EMPTY_TEXT_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if c in text else F.col(c)
            for c in df.columns
        ]
    )


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet, optionally with a declared schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    corrupt_column: str = "_corrupt_record",
) -> DataFrame:
    """JSON lines with a declared schema; rows that do not fit it are kept.

    Such rows have NULL fields and their raw text in ``corrupt_column`` so
    that they can be reported instead of silently dropped.
    """
    full = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType(), True)])
    return (
        spark.read.schema(full)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_column)
        .json(path)
    )


#: Rows per CSV file: one whose notes may span lines is read by one task.
CSV_FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Replace a folder of CSV part files with a header, each of at most ``CSV_FILE_ROWS`` rows."""
    df.write.mode(mode).options(**{**CSV_EXACT, "maxRecordsPerFile": CSV_FILE_ROWS, **options}).csv(path)


def write_csv_single(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """As ``write_csv`` with exactly one part file.

    ``repartition(1)`` adds a shuffle, so the work before it keeps all its
    tasks; only the final file write runs in a single task.
    """
    write_csv(df.repartition(1), path, mode=mode, **{"maxRecordsPerFile": 0, **options})


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace a Parquet folder (or append with ``mode='append'``)."""
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, *columns: str, fmt: str = "parquet") -> None:
    """Write partitioned by ``columns``, replacing only the partitions present.

    Rows are clustered by the partition columns with a ``REBALANCE`` hint:
    adaptive execution splits a partition value holding a large share of
    the rows over several tasks and packs small values together, so each
    folder gets few, evenly sized files.
    """
    (
        df.hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .format(fmt)
        .save(path)
    )
