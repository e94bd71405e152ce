"""Near-duplicate embeddings through a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distrilake.llm.common import meeting_cells, stored
from distrilake.llm.components import LocalForest, connected_components

#: Rows of a cell whose similarities are computed at once.
BLOCK = 512
#: Reference points are less alike than this cosine.  A group of near copies
#: then holds one or two of them, and its members agree on the others nearby.
APART = 0.7


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """Up to ``count`` reference points that lie ``APART``.

    They are picked in turn from the four times as many distinct vectors with
    the lowest hashes.
    """
    drawn = vectors.orderBy(F.xxhash64("node", F.lit("pivot")), "node").limit(4 * count).select("vector").toPandas()
    if drawn.empty:
        return np.empty((0, 0))
    candidates = unit(np.array(drawn["vector"].to_list(), np.float64))
    chosen, found = np.empty((count, candidates.shape[1])), 0
    for candidate in candidates:
        if found < count and (chosen[:found] @ candidate < APART).all():
            chosen[found] = candidate
            found += 1
    return chosen[:found]


def describe(vectors: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """``vectors`` with ``order``, the numbers of the nearest pivots from near to far."""
    nearest = min(nearest, len(pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = unit(np.array(batch.column(2).to_pylist(), np.float64)) @ pivots.T
                top = np.argpartition(-near, nearest - 1, axis=1)[:, :nearest]
                order = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1)
                column = pa.FixedSizeListArray.from_arrays(pa.array(order.astype(np.int32).ravel()), nearest).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], ["node", "copies", "vector", "order"])

    return vectors.select("node", "copies", "vector").mapInArrow(run, "node long, copies long, vector array<float>, order array<int>")


def links_in_cell(
    vectors: np.ndarray, order: np.ndarray, slots: np.ndarray, pivot: int, crossed: bool, least_shared: int, similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions that one inverted list links.

    Candidates are vectors that share ``least_shared`` of their nearest
    pivots, counted on bit sets; the exact cosine confirms them.  A pair that
    meets in several lists counts in that of its lowest shared pivot only,
    and, in a cell of two slots, if it has one vector in each.
    """
    bits = np.zeros((len(order), 16), np.uint64)
    for column in order.T:
        spot = column % 1024
        bits[np.arange(len(order)), spot // 64] |= np.uint64(1) << (spot % 64).astype(np.uint64)
    vectors = unit(vectors)
    for start in range(0, len(order), BLOCK):
        rows = slice(start, start + BLOCK)
        shared = np.zeros((len(bits[rows]), len(order)), np.uint16)
        for word in range(bits.shape[1]):
            shared += np.bitwise_count(bits[rows, None, word] & bits[None, :, word])
        a, b = np.nonzero((shared >= least_shared) & (vectors[rows] @ vectors.T >= similarity - 1e-9))
        a += start
        ahead = (a < b) & ((slots[a] != slots[b]) | (not crossed))
        a, b = a[ahead], b[ahead]
        for at in range(0, len(a), 1 << 16):
            x, y = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
            both = (order[x][:, :, None] == order[y][:, None, :]).any(2)
            first = np.where(both, order[x], np.iinfo(np.int32).max).min(1)
            right = (first == pivot) & (np.einsum("ij,ij->i", vectors[x], vectors[y]) >= similarity)
            yield x[right], y[right]


def embedding_links(
    vectors: DataFrame, similarity: float, pivots: int, nearest: int, least_shared: int, per_cell: int
) -> DataFrame:
    """From distinct ``vectors`` (node, copies, vector): rows (a, b, links).

    ``links`` is what one cell adds to the links of ``a``; ``b``, if not null,
    is a vector that ``a`` is connected with.
    """
    points = choose_pivots(vectors, pivots)
    if not len(points):
        return vectors.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0).cast("long").alias("links"))
    least_shared = min(least_shared, len(points))
    lists = describe(vectors, points, nearest).withColumn("pivot", F.explode("order"))
    cells = (
        meeting_cells(lists, "pivot", "node", per_cell).groupBy("cell")
        .agg(F.collect_list(F.struct("node", "copies", "slot", "order", "vector")).alias("members"))
        .select("cell.*", *[F.col(f"members.{c}").alias(c) for c in ("node", "copies", "slot", "order", "vector")])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pivot, low, high = (batch.column(k)[i].as_py() for k in range(3))
                node, copies, slots = (batch.column(k)[i].values.to_numpy() for k in range(3, 6))
                order, vector = (batch.column(k)[i].values.flatten().to_numpy().reshape(len(node), -1) for k in (6, 7))
                forest, links = LocalForest(len(node)), np.zeros(len(node), np.int64)
                found = links_in_cell(vector.astype(np.float64), order, slots, pivot, low != high, least_shared, similarity)
                for a, b in found:
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    forest.union(a, b)
                has = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(node[has]), pa.array(node[forest.root[has]]), pa.array(links[has])], ["a", "b", "links"])

    return cells.mapInArrow(run, "a long, b long, links long")


def embedding_groups(
    embeddings: DataFrame, similarity: float = 0.9, pivots: int = 1024, nearest: int = 12, least_shared: int = 2,
    per_cell: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Group vectors linked by a cosine of at least ``similarity``.

    Returns per row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (it is its own).

    Every vector is indexed under its ``nearest`` of ``pivots`` reference
    points, a bounded sample that the driver holds.  Links are confirmed by
    the exact cosine, so none below ``similarity`` is returned; a pair is
    missed only if it shares fewer than ``least_shared`` nearest pivots.
    Equal vectors are indexed once and count as linked copies.  Vectors that
    are null, empty, zero, or hold a null or non-finite component link with
    nothing.  Vectors of each length have an index of their own; lengths are
    few.  Other columns are ignored.
    """
    rows = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("good", good)
    distinct = stored(
        rows.filter("good").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors"
    )
    lengths = [row[0] for row in distinct.select(F.size("vector")).distinct().collect()]
    of_length = [distinct.filter(F.size("vector") == length) for length in lengths] or [distinct]
    links = [embedding_links(vectors, similarity, pivots, nearest, least_shared, per_cell) for vectors in of_length]
    found = stored(reduce(DataFrame.unionByName, links), "links")
    groups = connected_components(found.select("a", "b")).select("node", "component")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    settled = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    linked = rows.filter("good").join(settled, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.filter("not good").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
