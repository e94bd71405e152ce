"""Allow and block lists for URLs: a sorted array of digests, memory-mapped on every machine.

A rule is a host and the beginning of a path; it fits its host and all
subdomains.  The rules' digests lie sorted in one file beside the full rules,
so that all workers of a machine share one copy and read only the pages that
their searches touch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distrilake.llm.common import stored
from distrilake.sources.lake import Lake

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bytes sent to the shared folder at once.
PIECE = 1 << 23


def xxh64(texts: pa.Array) -> np.ndarray:
    """64-bit digest of every text."""
    return np.fromiter((xxhash.xxh64_intdigest(text) for text in texts.to_pylist()), np.uint64, len(texts))


def url_parts(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with ``host`` (A-Z lower-cased) and ``path``, both empty without ``://``."""
    start = F.instr(url_col, "://")
    rest = F.when(start > 0, F.substring(url_col, start + 3, F.length(url_col))).otherwise("")
    urls = urls.withColumn("_rest", rest).withColumn("_host", F.regexp_extract("_rest", "^[^/?#]*", 0))
    path = F.regexp_extract(F.substring("_rest", F.length("_host") + 1, F.length("_rest")), "^[^?#]*", 0)
    return urls.withColumns({"host": F.translate("_host", UPPER, LOWER), "path": path}).drop("_rest", "_host")


def build_index(rules: DataFrame, max_rules: int, digest: Callable[[pa.Array], np.ndarray] = xxh64) -> pa.Table:
    """Rules (host, path, verdict) as a table sorted by ``key``, the digest of ``rule``.

    ``block`` wins over ``allow`` for equal rules.
    """
    rules = rules.filter(F.col("host").isNotNull() & F.col("verdict").isNotNull()).select(
        F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    )
    rules = stored(rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")), "url-rules")
    found = rules.count()
    if found > max_rules:
        raise ValueError(f"{found} rules do not fit the limit of {max_rules}, which bounds the memory of one machine")
    table = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("path_length"), "verdict").toArrow()
    table = table.append_column("key", pa.array(digest(table["rule"].combine_chunks()), pa.uint64()))
    return table.sort_by([("key", "ascending"), ("rule", "ascending")]).combine_chunks()


def share_index(spark: SparkSession, index: pa.Table) -> str:
    """Write the index to the shared folder and have every executor fetch it; returns the file's name."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, index.schema) as writer:
        writer.write_table(index, max_chunksize=max(1, len(index)))
    content, name = sink.getvalue(), f"url-rules-{uuid.uuid4().hex}.arrow"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{Lake(spark).scratch('url-rules')}/{name}")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = store.create(path)
    for at in range(0, content.size, PIECE):
        out.write(bytearray(content[at : at + PIECE]))
    out.close()
    spark.sparkContext.addFile(store.makeQualified(path).toString())
    return name


def find_rules(keys: np.ndarray, rules: pa.Array, texts: pa.Array, digest: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The place of every text among the ``rules``, or -1.

    All digests are sought at once; where one is found, the full rule is
    compared, and then the next one with the same digest.
    """
    wanted = digest(texts)
    at, found = np.searchsorted(keys, wanted), np.full(len(texts), -1)
    open_ = np.flatnonzero(at < len(keys))
    while len(open_ := open_[keys[at[open_]] == wanted[open_]]):
        equal = pc.equal(rules.take(pa.array(at[open_])), texts.take(pa.array(open_))).to_numpy(zero_copy_only=False)
        found[open_[equal]] = at[open_[equal]]
        open_ = open_[~equal]
        at[open_] += 1
        open_ = open_[at[open_] < len(keys)]
    return found


def longest_rules(
    hosts: pa.Array, paths: pa.Array, index: pa.Table, shapes: list[tuple[int, int]], digest: Callable[[pa.Array], np.ndarray] = xxh64
) -> np.ndarray:
    """The place in the index of each URL's longest fitting rule, or -1.

    ``shapes`` are the lengths (host, path) that rules have, longest first.
    Only beginnings and endings of these lengths are cut from a URL, whatever
    its own length.
    """
    found = np.full(len(hosts), -1)
    if not len(index):
        return found
    keys, rules = index["key"].chunk(0).to_numpy(), index["rule"].chunk(0)
    host_length, path_length = (pc.utf8_length(part).to_numpy() for part in (hosts, paths))
    for host, path in shapes:
        fits = np.flatnonzero((found < 0) & (host_length >= host) & (path_length >= path))
        if not len(fits):
            continue
        tails = pc.utf8_slice_codeunits(hosts.take(pa.array(fits)), -host - 1)
        whole = host_length[fits] == host
        fits_label = whole | pc.starts_with(tails, ".").to_numpy(zero_copy_only=False)
        fits, tails, whole = fits[fits_label], tails.filter(pa.array(fits_label)), whole[fits_label]
        tails = pc.if_else(pa.array(whole), tails, pc.utf8_slice_codeunits(tails, 1))
        heads = pc.utf8_slice_codeunits(paths.take(pa.array(fits)), 0, path) if path else pa.array([""] * len(fits), pa.string())
        found[fits] = find_rules(keys, rules, pc.binary_join_element_wise(tails, heads, ""), digest)
    return found


def filter_urls(
    urls: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url", max_rules: int = 20_000_000
) -> DataFrame:
    """Judge every URL by the longest rule (host, path, verdict) that fits it.

    Returns the id, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``default`` then).  Of equally long rules the one with the
    longer host counts.  Null URLs and those without ``://`` have an empty host
    and path.  Repeated rows are judged each on its own, an empty table gives
    an empty result, and other columns are ignored.  ``max_rules`` bounds the
    index, about 60 bytes a rule; more rules raise an error.
    """
    spark = urls.sparkSession
    index = build_index(rules, max_rules)
    shapes = {(r["host_length"], r["path_length"]) for r in index.select(["host_length", "path_length"]).group_by(["host_length", "path_length"]).aggregate([]).to_pylist()}
    shapes = sorted(shapes, key=lambda s: (s[0] + s[1], s[0]), reverse=True)
    name = share_index(spark, index)
    parts = url_parts(urls.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url")), "_url").select(F.col("_id").alias(id_col), "host", "path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with pa.memory_map(SparkFiles.get(name)) as file:
            index = pa.ipc.open_file(file).read_all()
            for batch in batches:
                hosts, paths = (batch.column(i).fill_null("") for i in (1, 2))
                at = longest_rules(hosts, paths, index, shapes)
                place = pa.array(at, mask=at < 0)
                fits = [index[column].combine_chunks().take(place) for column in ("rule", "verdict")]
                yield pa.RecordBatch.from_arrays([batch.column(0), hosts, paths, fits[0], fits[1].fill_null(default)], names)

    names = [id_col, "host", "path", "rule", "verdict"]
    kind = parts.schema[0].dataType.simpleString()
    return parts.mapInArrow(run, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
