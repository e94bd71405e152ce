"""Byte-level BPE encoding and decoding with the files of public tokenizers."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The characters with Unicode's White_Space property.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A text cut where white space begins, which is always the start of a piece.
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: How byte-level tokenizers cut a text before merging: contractions, letters,
#: digits, other signs, white space.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
NONE = np.iinfo(np.int64).max
#: Distinct chunks a worker remembers, characters it encodes at once, and tree leaves it merges at once.
REMEMBERED = 800_000
CHARS_AT_ONCE = 4_000_000
LEAVES_AT_ONCE = 1 << 15
#: So few pieces side by side are merged faster one after the other, on plain lists.
FEW_PIECES = 32


def byte_letters() -> dict[str, int]:
    """The printable character by which a vocabulary file writes each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """Merges and tokens of one byte-level BPE vocabulary, as arrays."""

    pairs: np.ndarray  #: left id * 2**32 + right id of each merge, sorted
    ranks: np.ndarray  #: rank of each of ``pairs``
    merged: np.ndarray  #: token id that the merge of each rank gives
    bytes_of: np.ndarray  #: bytes of all tokens, end to end
    starts: np.ndarray  #: where each token's bytes start; one entry more than tokens
    first: np.ndarray  #: token id of each single byte
    special: dict[str, int]  #: strings that are one token wherever they occur
    digest: str  #: names the file's content

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file of the byte-level BPE kind."""
        with open(path, "rb") as file:
            content = file.read()
        spec = json.loads(content)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"] is None or (
            spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or spec["normalizer"]
        ):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        ids, letters = spec["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        tokens = {i: bytes(letters[c] for c in t) for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
        texts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        return cls(
            pairs[order], order, np.array([ids[a + b] for a, b in merges], np.int64),
            np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]),
            np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64), special,
            hashlib.sha256(content).hexdigest(),
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair of ids, ``NONE`` where they do not merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE)

    @cached_property
    def rank_of(self) -> dict[int, int]:
        """``ranks`` by pair, for single look-ups."""
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))


def merge_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces (of at least one byte each) end to end, and how many each has.

    Every piece has a segment tree over its adjacent pairs, whose leaves hold
    rank and position and whose inner nodes hold the least of their children.
    The root therefore names the leftmost pair of lowest rank.  A merge
    changes three leaves, each repaired on its way to the root.  Pieces of
    similar length are worked on side by side, one merge each per step.
    """
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    widths = 1 << np.ceil(np.log2(lengths)).astype(np.int64)
    order = np.argsort(widths, kind="stable")
    ids, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for width, start, end in zip(*_runs(widths[order])):
        step = max(1, LEAVES_AT_ONCE // width)
        for at in range(start, end, step):
            part = [pieces[i] for i in order[at : min(at + step, end)].tolist()]
            merge = _merge_rows if len(part) > FEW_PIECES or width == 1 else _merge_each
            for out, found in zip((ids, counts), merge(vocabulary, part, width)):
                out.append(found)
    starts = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
    return gather(np.concatenate(ids), starts, np.argsort(order))


def _runs(values: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Value, start and end of each run of a sorted array."""
    found, starts = np.unique(values, return_index=True)
    return found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(values)]


def _merge_rows(vocabulary: Vocabulary, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, n)
    raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
    inside = np.arange(width) < lengths[:, None]
    ids = np.where(inside, vocabulary.first[raw], -1)
    before = np.tile(np.arange(-1, width - 1), (n, 1))
    after = np.where(np.arange(1, width + 1) < lengths[:, None], np.arange(1, width + 1), -1)
    tree = np.full((n, 2 * width), NONE, np.int64)
    if width > 1:
        rank = vocabulary.rank(ids[:, :-1], ids[:, 1:])
        rank[~inside[:, 1:]] = NONE
        tree[:, width:-1] = np.where(rank == NONE, NONE, rank * width + np.arange(width - 1))
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2

    def put(row: np.ndarray, leaf: np.ndarray, value: np.ndarray) -> None:
        node = leaf + width
        tree[row, node] = value
        while width > 1 and node[0] > 1:
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def pair_key(row: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = vocabulary.rank(ids[row, left], ids[row, right])
        return np.where(rank == NONE, NONE, rank * width + left)

    row = np.flatnonzero(tree[:, 1] != NONE) if width > 1 else np.empty(0, np.int64)
    while len(row):
        best = tree[row, 1]
        left = best % width
        right = after[row, left]
        beyond = after[row, right]
        ids[row, left] = vocabulary.merged[best // width]
        ids[row, right] = -1
        after[row, left] = beyond
        put(row, right, np.full(len(row), NONE))
        more = beyond >= 0
        before[row[more], beyond[more]] = left[more]
        put(row, left, np.where(more, pair_key(row, left, beyond), NONE))
        back = before[row, left]
        has = back >= 0
        if has.any():
            put(row[has], back[has], pair_key(row[has], back[has], left[has]))
        row = row[tree[row, 1] != NONE]
    keep = ids >= 0
    return ids[keep], keep.sum(1)


def _merge_each(vocabulary: Vocabulary, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``_merge_rows`` gives, for a few pieces that may be very long."""
    merged = [_merge_one(vocabulary, piece, width) for piece in pieces]
    return np.array([*chain.from_iterable(merged)], np.int64), np.fromiter(map(len, merged), np.int64, len(merged))


def _merge_one(vocabulary: Vocabulary, piece: bytes, width: int) -> list[int]:
    first = vocabulary.first[np.frombuffer(piece, np.uint8)]
    rank = vocabulary.rank(first[:-1], first[1:])
    level = np.full(width, NONE)
    level[: len(rank)] = np.where(rank == NONE, NONE, rank * width + np.arange(len(rank)))
    levels = [level]
    while len(level) > 1:
        level = np.minimum(level[::2], level[1::2])
        levels.append(level)
    tree = np.concatenate([[NONE], *reversed(levels)]).tolist()
    ids, n = first.tolist(), len(first)
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]
    rank_of, result, none = vocabulary.rank_of, vocabulary.merged, NONE

    def put(leaf: int, left: int, right: int) -> None:
        """Rank the pair at ``leaf`` anew and repair the tree as far as that changes it."""
        rank = rank_of.get(ids[left] << 32 | ids[right]) if right >= 0 else None
        node, value = leaf + width, none if rank is None else rank * width + leaf
        while tree[node] != value:
            tree[node] = value
            if node == 1:
                break
            value = min(value, tree[node ^ 1])
            node >>= 1

    while (best := tree[1]) != none:
        rank, left = divmod(best, width)
        right = after[left]
        beyond = after[right]
        ids[left], ids[right], after[left] = int(result[rank]), -1, beyond
        put(right, right, -1)
        put(left, left, beyond)
        if beyond >= 0:
            before[beyond] = left
        if before[left] >= 0:
            put(before[left], before[left], left)
    return [i for i in ids if i >= 0]


def gather(flat: np.ndarray, starts: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``index`` of ``flat`` (cut at ``starts``) end to end, and their lengths."""
    lengths = starts[index + 1] - starts[index]
    shift = starts[index] - (np.cumsum(lengths) - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths


class Encoder:
    """Encodes texts one batch at a time, remembering chunks it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbered(self.vocabulary.special)
        self.flat = np.array(list(self.vocabulary.special.values()), np.int64)
        self.starts = np.arange(len(self.flat) + 1)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.known) > REMEMBERED:
            self._forget()
        known, seen = self.known, len(self.known)
        index, counts = [], []
        for text in texts:
            before = len(index)
            for part in self.marks.split(text) if self.marks else [text]:
                if part in self.vocabulary.special:
                    index.append(known[part])
                else:
                    index.extend(map(known.__getitem__, CHUNKS.findall(part)))
            counts.append(len(index) - before)
        if new := list(islice(known, seen, None)):
            pieces = _Numbered([])
            cut = [[*map(pieces.__getitem__, PIECES.findall(chunk))] for chunk in new]
            merged, lengths = merge_pieces(self.vocabulary, [p.encode() for p in pieces])
            starts = np.concatenate(([0], np.cumsum(lengths)))
            parts = np.fromiter(map(len, cut), np.int64, len(cut))
            ids, lengths = gather(merged, starts, np.fromiter(chain.from_iterable(cut), np.int64, parts.sum()))
            ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum(parts)]
            self.flat = np.concatenate([self.flat, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        ids, lengths = gather(self.flat, self.starts, np.array(index, np.int64))
        total = np.concatenate(([0], np.cumsum(lengths)))
        return np.split(ids, total[np.cumsum(counts)][:-1])


class _Numbered(dict):
    """Gives each new key the next number."""

    def __init__(self, keys):
        super().__init__({k: i for i, k in enumerate(keys)})

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def _default(path: str | None) -> Vocabulary:
    return Vocabulary.read(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def bpe_encode(
    df: DataFrame, tokenizer: str | None = None, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None
) -> DataFrame:
    """``df`` with ``text_col`` replaced by its token ids.

    ``ids_col`` is binary: the ids as little-endian unsigned 32-bit integers,
    the layout of packed training shards; null and empty texts give no ids.
    Special tokens spelled out in a text are encoded as themselves.
    ``tokenizer`` is a JSON file that the driver reads, by default
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.  All other columns are kept,
    except one already named ``ids_col``, which is replaced.

    ``decoded_col`` names a further column for the text that the ids decode
    to, as ``bpe_decode`` gives it, to verify shards as they are packed: one
    Python worker a task then does both.
    """
    vocabulary = _default(tokenizer)

    def run(texts: pa.Array) -> list[pa.Array]:
        encoder, out, held, size = _encoder(vocabulary), [], [], 0
        for text in texts:
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size >= CHARS_AT_ONCE:
                out += encoder.encode(held)
                held, size = [], 0
        out += encoder.encode(held) if held else []
        packed = pa.array([ids.astype("<u4").tobytes() for ids in out], pa.binary())
        return [packed, _decoded(vocabulary, packed)] if decoded_col else [packed]

    return _replaced(df, text_col, {ids_col: "binary"} | ({decoded_col: "string"} if decoded_col else {}), run)


_ENCODERS: dict[str, Encoder] = {}


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """The Python worker's encoder, whose memory lasts over batches and tasks."""
    if vocabulary.digest not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[vocabulary.digest] = Encoder(vocabulary)
    return _ENCODERS[vocabulary.digest]


def bpe_decode(df: DataFrame, tokenizer: str | None = None, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``df`` with ``ids_col`` (as ``bpe_encode`` makes it) replaced by the text it stands for.

    Bytes that are no valid UTF-8 become U+FFFD; null ids give an empty text.
    """
    vocabulary = _default(tokenizer)

    return _replaced(df, ids_col, {text_col: "string"}, lambda packed: [_decoded(vocabulary, packed)])


def _decoded(vocabulary: Vocabulary, packed: pa.Array) -> pa.Array:
    ids = (np.frombuffer(p.as_py() or b"", "<u4").astype(np.int64) for p in packed)
    texts = (gather(vocabulary.bytes_of, vocabulary.starts, i)[0] for i in ids)
    return pa.array([t.tobytes().decode("utf-8", "replace") for t in texts], pa.string())


def _replaced(df: DataFrame, old: str, new: dict[str, str], run) -> DataFrame:
    """``df`` with the columns ``new`` (name: type), which ``run`` makes of column ``old``, in its place at the end."""
    others = [c for c in df.columns if c != old and c not in new]
    schema = df.select(*others, *[F.lit(None).cast(kind).alias(name) for name, kind in new.items()]).schema

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *rest, column = batch.columns
            yield pa.RecordBatch.from_arrays([*rest, *run(column)], [*others, *new])

    return df.select(*others, old).mapInArrow(each, schema)
