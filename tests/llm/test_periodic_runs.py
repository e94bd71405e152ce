"""Periodic runs against a search of all lags.  All texts are made up."""

import hashlib
import random

from distrilake.llm.periodic_runs import periodic_runs, run_digests, search_documents

DOCS = "doc_id long, text string, runs int, start string"


def all_lags(words):
    """Runs (start, length, period) found by trying every lag at every word."""
    smallest = {}
    for lag in range(1, len(words) // 3 + 1):
        start = 0
        while start + lag < len(words):
            stop = start
            while stop + lag < len(words) and words[stop] == words[stop + lag]:
                stop += 1
            length = stop + lag - start
            if stop > start and length >= max(24, 3 * lag):
                smallest.setdefault((start, length), lag)
            start = stop + 1
    return sorted(((s, n, lag) for (s, n), lag in smallest.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        part = [rng.choice("ab" if rng.random() < 0.7 else "abcdef") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 30, 40]))]
        words += part * rng.choice([1, 1, 2, 3, 4, 9])
        del words[len(words) - rng.randint(0, min(9, len(words))) :]
    return words


def test_runs_equal_those_of_all_lags():
    rng = random.Random(3)
    for _ in range(150):
        docs = [repetitive(rng) for _ in range(rng.randint(1, 6))]
        runs, collapsed = search_documents([[w.encode() for w in words] for words in docs])
        found = [[(r["start"], r["length"], r["period"]) for r in of] for of in runs.to_pylist()]
        assert found == [all_lags(words) for words in docs]
        for words, of, text in zip(docs, found, collapsed.to_pylist()):
            repeated = {i for start, length, period in of for i in range(start + period, start + length)}
            assert text == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_every_row_is_searched(spark):
    rng = random.Random(4)
    texts = ["\n".join(repetitive(rng)) for _ in range(60)] + [None, "", " \t\n", "x " * 300_000, "ñandú é " * 30]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame([*rows, rows[5], (None, "a " * 24, 1, "x")], DOCS).repartition(3)).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        words = "a " * 24 if row.doc_id is None else texts[row.doc_id] or ""
        words = words.encode().split()
        expected = [(0, 300_000, 1)] if row.doc_id == 63 else all_lags(words)
        assert [tuple(r) for r in row.runs] == expected
    assert periodic_runs(spark.createDataFrame([], DOCS)).count() == 0


def test_the_run_repeated_most_often_is_reported(spark):
    text = "a b c d e f g h " * 3 + "z " + "p q " * 12 + "y " + "r s " * 12 + "r"
    plain = "no run here"
    rows = {r.doc_id: r for r in run_digests(spark.createDataFrame([(1, text, 1, "x"), (2, plain, 1, "x")], DOCS)).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 3, 50, 25, 2, 12500, sha("0,24,8\n25,24,2\n50,25,2\n"), sha("a b c d e f g h z p q y r s"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, sha(""), sha(plain))
