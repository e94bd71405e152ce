"""The text operators applied to the tables of an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distrilake.llm import (
    byte_bpe,
    fuzzy_lines,
    html_content,
    language_id,
    license_scan,
    pivot_index,
    quality_rules,
    simhash,
    source_mixing,
    url_filter,
)
from distrilake.llm.common import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether quality rules keep it."""
    judged = quality_rules.quality_outliers(read_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"), shingle_words=4, radius=4)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.bpe_encode(docs, decoded_col="decoded").select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language_id.train_language_model(docs.filter("not held_out"))
    found = language_id.predict_language(docs, model)
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "lang_pred", "score")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = source_mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents with the equal or similar line that is kept for it."""
    return fuzzy_lines.fuzzy_line_groups(read_table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return pivot_index.embedding_groups(read_table(spark, folder, "embeddings"), similarity=0.9)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that every document states."""
    return license_scan.document_licenses(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_content.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


#: Which pages may be used: host, beginning of the path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block every web page, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(read_table(spark, folder, "pages"), rules)
