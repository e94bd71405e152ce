"""Very long words, small sources and groups of nearly equal lines.

All texts here are made up for the tests.
"""

import os
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from distrilake.llm import byte_bpe, fuzzy_lines, quality_rules, simhash
from distrilake.llm.components import components_through_keys


def test_long_unbroken_words_encode_like_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, library = byte_bpe.Encoder(byte_bpe.Vocabulary.read(path)), Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ["".join(rng.choices("etaoinsh", k=n)) for n in (33, 20_000, 100_000)] + ["=-" * 9_000, "中文" * 2_000, "a" * 5_000]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_estimates_of_small_groups_lean_on_the_wider_one(spark):
    fits = spark.createDataFrame(
        [("wide", [0.0, 0.0], [1.0, 0.0, 0.0, 1.0]), ("small", [4.0, 0.0], [0.25, 0.0, 0.0, 1.0]), ("large", [4.0, 0.0], [0.25, 0.0, 0.0, 1.0])],
        "`group` string, mean array<double>, precision array<double>",
    )
    sizes = spark.createDataFrame([("small", "wide", 100), ("large", "wide", 9900)], "own string, wide string, count long")
    found = {r.own: r for r in quality_rules.blended_estimates(fits, sizes, peers=100).collect()}
    assert np.allclose(found["small"].mean, [2, 0]) and np.allclose(found["small"].precision, [1 / 2.5, 0, 0, 1])
    assert np.allclose(found["large"].mean, [3.96, 0]) and np.allclose(found["large"].precision, [1 / 3.97, 0, 0, 1])


def test_a_small_source_of_junk_is_rejected(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))
    rows = [(i, prose(150), "en", "big") for i in range(400)] + [(1000 + i, prose(150), "en", "small") for i in range(9)]
    rows += [(2000 + i, " ".join(w + "#$%&|" for w in prose(150).split()), "en", "junk") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.quality_outliers(docs).filter("kept").collect()}
    assert kept == {r[0] for r in rows if r[3] != "junk"}


def test_near_equal_lines_group_like_brute_force(spark):
    rng = random.Random(4)
    lines = []
    for _ in range(40):
        base = "".join(rng.choices("abcdefghij ", k=rng.randint(60, 160))) + "x"
        lines.append(base)
        for _ in range(rng.randint(0, 8)):
            at = rng.randrange(len(base))
            lines.append(base[:at] + rng.choice("klmnop") + base[at + rng.randint(0, 1) :])
    rng.shuffle(lines)
    shingles = [{t[i : i + fuzzy_lines.SHINGLE] for i in range(len(t) - fuzzy_lines.SHINGLE + 1)} for t in lines]
    alike = [(i, j) for i, j in combinations(range(len(lines)), 2) if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j])]
    group = list(range(len(lines)))
    for i, j in alike:
        low, high = sorted((group[i], group[j]))
        group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    # A small cell size spreads each group over many cells.
    for per_cell in (200, 3):
        found = {r.doc_id: r.keeper_doc for r in fuzzy_lines.fuzzy_line_groups(docs, per_cell=per_cell).collect()}
        assert all(group[keeper] == group[doc] for doc, keeper in found.items())
        assert sum(found[i] == found[j] for i, j in alike) >= 0.98 * len(alike) > 100


def test_fingerprint_groups_equal_brute_force_in_small_cells(spark):
    rng = random.Random(6)
    codes = {0, 1, 3, 7, 15, 31, 1023}
    for _ in range(12):
        base = rng.getrandbits(64)
        codes |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(20)}
    codes = sorted(codes)
    near = [(i, j) for i, j in combinations(range(len(codes)), 2) if (codes[i] ^ codes[j]).bit_count() <= 4]
    group = list(range(len(codes)))
    for i, j in near:
        low, high = sorted((group[i], group[j]))
        group = [low if g == high else g for g in group]
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)]
    found = simhash.near_groups(spark.createDataFrame(signed, "node long, fingerprint long"), 4, per_cell=3).collect()
    linked = {i for pair in near for i in pair}
    assert {r.node: r.component for r in found} == {i: group[i] for i in linked}


def test_a_hot_key_of_copies_is_compared_in_proportion_to_its_size(spark):
    compared = []

    def link(cells):
        """All nodes are alike but for the first seven."""
        compared.append(cells.count())
        kind = F.when(F.col("node") < 7, F.col("node")).otherwise(-1)
        return cells.groupBy("cell", kind).agg(F.min("node").alias("a"), F.collect_list("node").alias("all")).select("a", F.explode("all").alias("b"))

    keyed = spark.range(3000).select(F.lit(1).cast("long").alias("key"), F.col("id").alias("node"))
    found = {r.node: r.component for r in components_through_keys(keyed, 10, link).collect()}
    assert found == {i: 7 for i in range(7, 3000)}
    assert sum(compared) < 5 * 3000
