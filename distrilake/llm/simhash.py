"""Near-duplicate documents by SimHash fingerprints compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distrilake.llm.common import stored
from distrilake.llm.components import LocalForest, components_through_keys

SEED = 42
BITS = 64
#: Fingerprints of one block of lanes that is abandoned together.
BLOCK_WORDS = 64
#: Fingerprints compared at once by a task, at least one cell.
LANES = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    A-Z are lower-cased and words split at ASCII white space.  Each run of
    ``shingle_words`` words (a shorter text: all its words) is hashed with
    XXH64; a bit is set if more than half of the hashes set it.  No words
    give 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle_words + 1)
    first, last = starts[:n].tolist(), (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.array(
            [digest(joined[s:e], SEED) for s, e in zip(first[at : at + (1 << 16)], last[at : at + (1 << 16)])],
            np.uint64,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(radius: int) -> list[int]:
    """Bit masks of which at least one is equal in fingerprints within ``radius``.

    The bits fall into ``radius + 2`` blocks; that many differing bits leave
    two blocks untouched, so each mask covers a pair of blocks.
    """
    edges = np.linspace(0, BITS, radius + 3).round().astype(int)
    blocks = [sum(1 << int(bit) for bit in range(s, e)) for s, e in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(codes: np.ndarray, sizes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints within ``radius`` bits inside consecutive groups.

    ``sizes`` are the group lengths in descending order.  The fingerprints
    are stored as 64 vertical bit planes, one lane each.  For every offset the
    planes are compared with themselves shifted by that offset, which updates
    the distances of all lanes at once: binary counters with a carry-save
    step per plane, preloaded so that the top carry appears when a distance
    passes the radius.  Blocks whose lanes have all passed it are abandoned.
    """
    n = len(codes)
    words = -(-n // 64) + 1
    bits = np.zeros((words * 64, BITS), np.uint8)
    bits[:n] = np.unpackbits(codes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    del bits
    ends = np.cumsum(sizes)
    room = np.repeat(ends, sizes) - np.arange(n)
    digits = (radius + 1).bit_length()
    preload = (1 << digits) - 1 - radius
    for offset in range(1, int(sizes[0])):
        lanes = int(ends[np.searchsorted(-sizes, -offset, "left") - 1])
        use = -(-lanes // 64)
        open_lanes = np.zeros(-(-use // BLOCK_WORDS) * BLOCK_WORDS * 64, np.uint8)
        open_lanes[:lanes] = room[:lanes] > offset
        alive = np.packbits(open_lanes, bitorder="little").view(np.uint64).reshape(-1, BLOCK_WORDS)
        blocks = np.flatnonzero(alive.any(1))
        alive = alive[blocks]
        counter = [np.full(alive.shape, -(preload >> d & 1) & (2**64 - 1), np.uint64) for d in range(digits)]
        whole, part = divmod(offset, 64)
        for plane in range(BITS):
            at = np.minimum(blocks[:, None] * BLOCK_WORDS + np.arange(BLOCK_WORDS), words - 1)
            own = planes[plane]
            later = own[np.minimum(at + whole, words - 1)]
            if part:
                after = own[np.minimum(at + whole + 1, words - 1)]
                later = later >> np.uint64(part) | after << np.uint64(64 - part)
            carry = own[at] ^ later
            for d in range(digits):
                counter[d], carry = counter[d] ^ carry, counter[d] & carry
            alive = alive & ~carry
            if plane % 8 == 7:
                keep = alive.any(1)
                if not keep.all():
                    blocks, alive = blocks[keep], alive[keep]
                    counter = [c[keep] for c in counter]
                if not len(blocks):
                    break
        if len(blocks):
            row, lane = np.nonzero(np.unpackbits(alive.view(np.uint8), axis=1, bitorder="little"))
            first = blocks[row] * BLOCK_WORDS * 64 + lane
            yield first, first + offset


def _links_of(cells: list[tuple[np.ndarray, np.ndarray]], radius: int) -> pa.RecordBatch:
    cells.sort(key=lambda c: -len(c[0]))
    ids = np.concatenate([c[0] for c in cells])
    codes = np.ascontiguousarray(np.concatenate([c[1] for c in cells]))
    forest = LocalForest(len(ids))
    for first, second in close_pairs(codes, np.array([len(c[0]) for c in cells]), radius):
        forest.union(first, second)
    node, root = forest.links()
    return pa.RecordBatch.from_arrays([pa.array(ids[node]), pa.array(ids[root])], ["a", "b"])


def near_groups(codes: DataFrame, radius: int, per_cell: int = 1024) -> DataFrame:
    """``node`` and ``component`` of ``codes`` (node, fingerprint) linked within ``radius`` bits.

    Fingerprints are compared only where one of ``block_masks`` agrees.  Each
    task returns a spanning forest of the links it finds, never all pairs.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(radius)])
    keyed = codes.select("node", "fingerprint", F.posexplode(masks).alias("_mask", "_bits")).select(
        "node", "fingerprint", F.xxhash64("_mask", F.col("fingerprint").bitwiseAND(F.col("_bits"))).alias("key")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, lanes = [], 0
        for batch in batches:
            for nodes, codes in zip(batch.column(0), batch.column(1)):
                held.append((nodes.values.to_numpy(), codes.values.to_numpy()))
                lanes += len(nodes)
                if lanes >= LANES:
                    yield _links_of(held, radius)
                    held, lanes = [], 0
        if held:
            yield _links_of(held, radius)

    def link(cells: DataFrame) -> DataFrame:
        members = cells.groupBy("cell").agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
        lists = members.select(F.col("members.node").alias("nodes"), F.col("members.fingerprint").alias("codes"))
        return lists.mapInArrow(run, "a long, b long")

    return components_through_keys(keyed, per_cell, link)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` reachable through links, for every input row.
    Null and empty texts have fingerprint zero and are linked like any other;
    repeated rows stay repeated; a null ``doc_id`` never names a component
    unless nothing else can.  Other columns of ``docs`` are not read.
    """
    marks = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "codes")
    near = near_groups(distinct.filter("node is not null"), radius)
    groups = distinct.join(near, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marks.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
