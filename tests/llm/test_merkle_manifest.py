"""The Merkle manifest against a plain tree built level by level.  All documents are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from distrilake.llm import merkle_manifest
from distrilake.llm.merkle_manifest import build_manifest, verify_documents

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    texts = [None if v is None else str(v) for v in (row[0], row[1], row[2], row[3], row[4])]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def plain_tree(nodes):
    """The root, and per node its siblings from the bottom up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            if i ^ 1 < len(nodes):
                for m in members[i]:
                    proofs[m].append(nodes[i ^ 1])
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], proofs


def plain_manifest(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf(r) for r in sorted(by_lang[lang])]) for lang in langs}
    root, above = plain_tree([trees[lang][0] for lang in langs])
    return {
        row[0]: (leaf(row), trees[lang][0], root, proof + above[at])
        for at, lang in enumerate(langs) for row, proof in zip(sorted(by_lang[lang]), trees[lang][1])
    }


def documents(ids, langs):
    return [(i, f"s{i % 3}" if i % 5 else None, langs[n % len(langs)], len(langs) + n if n % 7 else None, "ñ" * (n % 4) if n % 6 else None, "x", 1) for n, i in enumerate(ids)]


@pytest.mark.parametrize(
    "step, ids, langs",
    [
        (10, range(45), ["en", None, "de", "", "en", "en", "éü"]),
        (2, [*range(-70, 130), 1 << 40, (1 << 40) + 65, (1 << 62) + 3, -(1 << 50)], ["en", "en", "en", "de"]),
        (1, range(0, 9000, 211), ["en"]),
        (10, [7], ["en"]),
    ],
)
def test_proofs_equal_a_plain_tree(spark, monkeypatch, step, ids, langs):
    monkeypatch.setattr(merkle_manifest, "STEP", step)
    rows = documents(ids, langs)
    expected = plain_manifest(rows)
    docs = spark.createDataFrame(rows, DOCS)
    found = verify_documents(docs, build_manifest(docs)).collect()
    assert len(found) == len(rows) and all(r.verified and r.folded_root == r.root for r in found)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [s.digest for s in r.siblings if s.digest]) for r in found} == expected


def test_changed_and_unknown_rows_do_not_verify(spark):
    docs = spark.createDataFrame(documents(range(30), ["en", "de"]), DOCS)
    manifest = build_manifest(docs)
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 4, "other").otherwise(F.col("text")))
    changed = changed.withColumn("doc_id", F.when(F.col("doc_id") == 9, 900).otherwise(F.col("doc_id")))
    assert {r.doc_id for r in verify_documents(changed, manifest).collect() if not r.verified} == {4, 900}


def test_repeated_rows_shared_ids_and_missing_ids(spark):
    rows = documents(range(6), ["en"])
    rows += [rows[2], (3, None, "en", 1, "another text", "x", 1), (None, None, "en", None, None, "x", 1), (None, None, "en", None, None, "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = verify_documents(docs, build_manifest(docs)).collect()
    assert len(found) == len(rows) and len({r.root for r in found}) == 1
    verified = sorted(((r.doc_id is not None, r.doc_id or 0) for r in found if r.verified))
    assert verified == [(False, 0), (False, 0), (True, 0), (True, 1), (True, 2), (True, 2), (True, 3), (True, 4), (True, 5)]


def test_an_empty_table_gives_an_empty_manifest(spark):
    docs = spark.createDataFrame([], DOCS)
    manifest = build_manifest(docs)
    assert manifest.count() == 0 and verify_documents(docs, manifest).count() == 0
