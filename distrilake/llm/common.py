"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distrilake.sources.lake import Lake

#: Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an export folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage, survives lost executors and gives Spark the real
    size of the table, so it only broadcasts what it has measured.
    """
    spark = df.sparkSession
    path = Lake(spark).scratch(name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def meeting_cells(members: DataFrame, key: str, item: str, per_cell: int) -> DataFrame:
    """Deal the members of each key into cells in which every two of them meet.

    Keys with one member are left out.  A key with more than ``per_cell``
    members is cut into slots by a hash of ``item``; each pair of slots forms
    a cell, so a hot key spreads over many bounded cells instead of one task.
    Adds ``cell`` and ``slot``; two members of one slot share several cells
    and are to be compared where ``home`` is true, members of different slots
    meet once.
    """
    sizes = (
        members.groupBy(key).agg(F.count("*").alias("_members")).filter("_members > 1")
    )
    slots = F.ceil(F.col("_members") / per_cell).cast("int")
    return (
        members.join(sizes, key)
        .withColumn("_slots", slots)
        .withColumn("slot", F.pmod(F.xxhash64(item, F.lit("slot")), F.col("_slots")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_slots") - 1)))
        .withColumn("home", F.col("_other") == F.col("slot"))
        .withColumn(
            "cell",
            F.struct(key, F.least("slot", "_other").alias("low"), F.greatest("slot", "_other").alias("high")),
        )
        .drop("_members", "_slots", "_other")
    )
