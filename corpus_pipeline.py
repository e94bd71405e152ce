"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage is a function of (spark, docs, folder) whose result is written and
read again before the next one.  All but the last return the columns of the
documents they were given.  A document without an id gets a negative one made
from its text, so that it passes through the stages like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distrilake.llm.byte_bpe import bpe_encode
from distrilake.llm.common import read_table, stored
from distrilake.llm.fuzzy_lines import drop_repeated_lines
from distrilake.llm.quality_rules import quality_outliers
from distrilake.llm.simhash import simhash_groups
from distrilake.llm.source_mixing import mix_sources


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with an id in every row."""
    made = F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63)))
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    docs = identified(docs)
    return docs.join(quality_outliers(docs).filter("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that an earlier one has."""
    return drop_repeated_lines(identified(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, and one row of each document."""
    docs = identified(docs)
    kept = simhash_groups(docs, shingle_words=4, radius=4).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    docs = identified(docs)
    copies = mix_sources(docs).groupBy("doc_id").agg(F.sum("copies").cast("int").alias("copies")).filter("copies > 0")
    return docs.dropDuplicates(["doc_id"]).join(copies, "doc_id").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as 32-bit integers."""
    return bpe_encode(docs.select("doc_id", "source", "text")).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicate documents", near_duplicates),
    ("source mixing", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of an export folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
