"""Stretches of text that repeat a passage three times or more in a row.

A run is a longest stretch of words in which words one period apart are
equal.  Runs are found by seed and extend: short word sequences that occur
again one lag later are the seeds, and each is extended along its lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has this many words and periods at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of the shortest seeds.  In a run at least 16 words in a row equal the
#: word one period on, and two periods of them; so for periods under 16 they
#: hold 8 words that start at a multiple of 8, and for periods from k to 2k
#: they hold k words that start at a multiple of k.
SEED = 8
#: Documents are searched together up to so many words; a longer one goes alone.
WORDS_AT_ONCE = 1 << 17


def doubled_digests(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``, the digest of so many words from every place on."""
    levels = [words.astype(np.uint64)]
    while 2 << (len(levels) - 1) <= longest:
        size = 1 << (len(levels) - 1)
        mixed = levels[-1][:-size] * np.uint64(0x9E3779B97F4A7C15) + levels[-1][size:]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        levels.append(mixed)
    return levels


def equal_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words are equal from the places ``a`` and ``b`` (a < b) on, or going back from them."""
    found = np.zeros(len(a), np.int64)
    for power in reversed(range(len(levels))):
        x, y = (a + found, b + found) if ahead else (a - found - (1 << power), b - found - (1 << power))
        inside = (x >= 0) & (y < len(levels[power]))
        same = levels[power][np.where(inside, x, 0)] == levels[power][np.where(inside, y, 0)]
        found += (same & inside).astype(np.int64) << power
    return found


def seed_pairs(places: np.ndarray, digests: np.ndarray, size: int, lags: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (place, lag) of equal sequences, and all places whose sequence occurs again.

    The index holds every given place; seeds are those at multiples of ``size``.
    """
    order = np.argsort(digests[places], kind="stable")
    places, keys = places[order], digests[places][order]
    starts = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.empty(0, bool)
    again = ~(starts & np.r_[starts[1:], True]) if len(keys) else starts
    places, group = places[again], np.cumsum(starts)[again]
    span = len(digests) + lags.stop
    index = group * span + places
    seeds = places % size == 0
    first = np.searchsorted(index, index[seeds] + lags.start)
    counts = np.searchsorted(index, index[seeds] + lags.stop) - first
    a = np.repeat(places[seeds], counts)
    within = np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts)
    return a, places[np.repeat(first, counts) + within] - a, np.sort(places)


def extend_seeds(levels: list[np.ndarray], place: np.ndarray, lag: np.ndarray) -> Iterator[np.ndarray]:
    """Longest stretches (start, stop, period) around the seeds.

    Seeds are taken lag by lag in the order of their places, all lags at
    once.  ``covered`` is how far each lag's last stretch reaches: seeds
    before that lie in it and are passed over, so every stretch is extended once.
    """
    order = np.lexsort((place, lag))
    place, lag = place[order], lag[order]
    span = len(levels[0]) + 1
    index = lag * span + place
    at = np.flatnonzero(np.r_[True, lag[1:] != lag[:-1]]) if len(lag) else np.empty(0, np.int64)
    while len(at):
        a, period = place[at], lag[at]
        covered = a + equal_words(levels, a, a + period, ahead=True)
        start = a - equal_words(levels, a, a + period, ahead=False)
        yield np.stack([start, covered + period, period], 1)
        at = np.searchsorted(index, period * span + covered)
        at = at[(at < len(lag)) & (lag[np.minimum(at, len(lag) - 1)] == period)]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Runs (start, stop, period) of ``words``, by start, then period.

    Numbers stand for the words of several documents, which share none;
    ``longest`` is the length of the longest document.
    """
    levels = doubled_digests(words, longest)
    stretches, size = [np.empty((0, 3), np.int64)], SEED
    places = np.arange(len(levels[3])) if len(levels) > 3 else np.empty(0, np.int64)
    while size * LEAST_PERIODS <= longest and len(places):
        digests = levels[size.bit_length() - 1]
        lags = range(1 if size == SEED else size, 2 * size)
        a, lag, places = seed_pairs(places[places < len(digests)], digests, size, lags)
        stretches.extend(extend_seeds(levels, a, lag))
        size *= 2
    runs = np.concatenate(stretches)
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    # A stretch also has every multiple of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)] if len(runs) else np.empty(0, bool)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def search_documents(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of every document, given as lists of words."""
    bases = np.cumsum([0, *map(len, texts)])
    numbers = np.empty(bases[-1], np.int64)
    for base, words in zip(bases, texts):
        seen: dict[bytes, int] = {}
        numbers[base : base + len(words)] = [seen.setdefault(word, i) for i, word in enumerate(words, base)]
    runs = find_runs(numbers, max(map(len, texts), default=0))
    edges = np.zeros(bases[-1] + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    keep = np.cumsum(edges) == 0
    # Empty documents share their base with the next one, which the runs belong to.
    document = np.searchsorted(bases, runs[:, 0], side="right") - 1
    fields = [pa.array(c) for c in (runs[:, 0] - bases[document], runs[:, 1] - runs[:, 0], runs[:, 2])]
    ends = np.searchsorted(document, np.arange(len(texts) + 1))
    found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    collapsed = [b" ".join(compress(words, keep[base : base + len(words)])) for base, words in zip(bases, texts)]
    return found, pa.array(collapsed, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of every document and its text without the repetitions.

    Returns per row the id, ``runs`` (start as word number from 0, length and
    period in words; by start, then period) and ``collapsed``, the words that
    no run repeats, joined by single spaces.  Words are separated by ASCII
    white space.  A null text has no words, repeated rows are judged each on
    its own, an empty table gives an empty result, and other columns are
    ignored.  A task needs about 200 bytes for every word of its longest document.
    """
    docs = docs.select(id_col, F.col(text_col).cast("binary").alias("_text"))
    kind = docs.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, texts, words = 0, [], 0
            for text in batch.column(1):
                if texts and words > WORDS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start : start + len(texts)], *search_documents(texts)], [id_col, "runs", "collapsed"])
                    start, texts, words = start + len(texts), [], 0
                texts.append((text.as_py() or b"").split())
                words += len(texts[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0)[start:], *search_documents(texts)], [id_col, "runs", "collapsed"])

    return docs.mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one repeated most often, and digests of runs and collapsed text."""
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("best", F.reduce("runs", F.get("runs", F.lit(0)), more))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
