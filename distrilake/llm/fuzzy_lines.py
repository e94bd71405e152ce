"""Repeated and nearly repeated lines of a corpus, found by MinHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distrilake.llm.common import meeting_cells, stored
from distrilake.llm.components import connected_components

#: Characters per shingle.
SHINGLE = 7
#: Two lines of similarity 0.8 agree in one of 8 bands of 4 hashes with a
#: chance of 98.5%, two of similarity 0.9 with 99.99%.
BANDS, ROWS = 8, 4
#: Lines hashed at a time: the hashes take several times the memory of their text.
LINES_AT_ONCE = 500
_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def band_keys(lines: list[str]) -> np.ndarray:
    """``BANDS`` keys of every line (of at least ``SHINGLE`` characters) as signed integers.

    All lines are hashed end to end; shingles that reach into the next line
    are left out of the minima.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    rolled = np.zeros(len(codes) - SHINGLE + 1, np.uint32)
    for i in range(SHINGLE):
        rolled = (rolled ^ codes[i : i + len(rolled)]) * np.uint32(0x01000193)
        rolled ^= rolled >> np.uint32(15)
    starts = np.cumsum(lengths) - lengths
    bounds = np.stack([starts, starts + lengths - SHINGLE + 1], 1).ravel()
    bounds = bounds[:-1] if bounds[-1] >= len(rolled) else bounds
    keys = np.empty((len(lines), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(lines), band, np.uint64)
        for a in _MULTIPLIERS[band * ROWS : (band + 1) * ROWS]:
            mixed = rolled * a
            least = np.minimum.reduceat(mixed ^ (mixed >> np.uint32(16)), bounds)[::2]
            key = key * np.uint64(0x9E3779B97F4A7C15) + least
            key ^= key >> np.uint64(29)
        keys[:, band] = key
    return keys.view(np.int64)


def linked_lines(ids: list[int], texts: list[str], similarity: float) -> Iterator[tuple[int, int]]:
    """Links that connect all of ``texts`` whose shingles' Jaccard similarity is high enough.

    Each line is compared with those that no link has reached yet, so a group
    of copies costs one comparison per line.
    """
    shingles = [{t[i : i + SHINGLE] for i in range(len(t) - SHINGLE + 1)} for t in texts]
    apart = list(range(len(ids)))
    while apart:
        frontier = [apart.pop()]
        while frontier and apart:
            at = frontier.pop()
            own, rest = shingles[at], []
            for other in apart:
                common = len(own & shingles[other])
                if common >= similarity * (len(own) + len(shingles[other]) - common):
                    frontier.append(other)
                    yield ids[at], ids[other]
                else:
                    rest.append(other)
            apart = rest


def corpus_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``line`` (number from 0), ``line_text`` and its hash ``id`` for lines with a letter or digit."""
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("line", "line_text"))
    return lines.filter(F.col("line_text").rlike(r"[\p{L}\p{N}]")).withColumn("id", F.xxhash64("line_text"))


def fuzzy_line_groups(
    docs: DataFrame, similarity: float = 0.8, per_cell: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group the lines of all documents that are equal or nearly so.

    Returns ``doc_id``, ``line``, ``keeper_doc``, ``keeper_line`` and
    ``kept`` for every line with a letter or digit; others, such as brackets
    and rules, say nothing that could repeat.  Lines are linked if they are
    equal or the Jaccard similarity of their character shingles, which lines
    under ``SHINGLE`` characters lack, is at least ``similarity``; of each group
    the first line, by ``doc_id`` and line number, is the keeper.  Null texts
    have no lines; a repeated row repeats its lines, which share their
    verdict.  Equal lines are recognised by a 64-bit hash.
    """
    lines = corpus_lines(docs, id_col, text_col)
    kind = dict(lines.dtypes)["doc_id"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, LINES_AT_ONCE):
                batch = whole.slice(start, LINES_AT_ONCE)
                texts = batch.column(3).to_pylist()
                long = [len(t) >= SHINGLE for t in texts]
                keys = band_keys([t for t, has in zip(texts, long) if has]) if any(long) else np.empty(0, np.int64)
                ends = np.cumsum([0, *long], dtype=np.int32) * np.int32(BANDS)
                bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], bands], ["id", "doc_id", "line", "bands"])

    signed = lines.select("id", "doc_id", "line", "line_text").mapInArrow(sign, f"id long, doc_id {kind}, line int, bands array<long>")
    distinct = stored(
        signed.groupBy("id").agg(
            F.min(F.struct("doc_id", "line")).alias("first"), F.first("bands").alias("bands")
        ), "lines",
    )
    cells = meeting_cells(distinct.select("id", F.explode("bands").alias("key")), "key", "id", per_cell)
    groups = stored(
        cells.groupBy("cell").agg(F.array_sort(F.collect_set("id")).alias("ids")).filter(F.size("ids") > 1).select("ids").distinct(), "groups"
    )
    members = groups.select(F.xxhash64("ids").alias("group"), F.explode("ids").alias("id"))
    wanted = stored(members.join(distinct.select("id", "first.*"), "id"), "members")
    texts = wanted.select("doc_id", "line", "id").distinct().join(lines.select("doc_id", "line", "line_text"), ["doc_id", "line"])
    filled = (
        members.join(texts.select("id", "line_text").dropDuplicates(["id"]), "id").groupBy("group")
        .agg(F.collect_list(F.struct("id", "line_text")).alias("lines"))
        .select(F.col("lines.id").alias("ids"), F.col("lines.line_text").alias("texts"))
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for i, t in zip(*map(pa.Array.to_pylist, batch.columns)) for link in linked_lines(i, t, similarity)]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    parts = connected_components(filled.mapInArrow(verify, "a long, b long"))
    rooted = stored(parts.join(distinct.select(F.col("id").alias("node"), "first"), "node"), "rooted")
    keepers = rooted.groupBy("component").agg(F.min("first").alias("keeper"))
    merged = rooted.join(keepers, "component").select(F.col("node").alias("id"), "keeper")
    final = distinct.join(merged, "id", "left").select("id", F.coalesce("keeper", "first").alias("keeper"))
    return lines.select("doc_id", "line", "id").join(final, "id").select(
        "doc_id", "line", F.col("keeper.doc_id").alias("keeper_doc"), F.col("keeper.line").alias("keeper_line"),
        (F.struct("doc_id", "line") == F.col("keeper")).alias("kept"),
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every line removed from ``text_col`` whose keeper stands elsewhere.

    Options are those of ``fuzzy_line_groups``.  All rows and columns stay;
    a text may become empty.
    """
    groups = fuzzy_line_groups(docs, id_col=id_col, text_col=text_col, **options)
    gone = groups.filter("not kept").groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_gone"))
    rest = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(rest, "\n"))
    return docs.join(gone, docs[id_col] == gone["_doc"], "left").withColumn(text_col, text).select(*docs.columns)
