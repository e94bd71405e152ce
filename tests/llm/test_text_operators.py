"""Text operators against brute force, exact round trips and held-out accuracy.

All texts, turns, vectors and pages here are made up for the tests.
"""

import os
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from distrilake.llm import byte_bpe, chat_format, fuzzy_lines, html_content, language_id, license_scan
from distrilake.llm import pivot_index, quality_rules, simhash, source_mixing
from distrilake.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_words long, id string"


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain prose, copies, near copies, junk, nulls, repeated rows and columns with clashing names."""
    rng = random.Random(5)
    texts = ["\n".join(words(rng, 40) for _ in range(5)) for _ in range(120)]
    texts += [texts[0], texts[1] + " end", None, "", " \n\t", "one", "ONE", "x " * 30_000, "a" * 40_000]
    texts += [" ".join(w + "#$%&" for w in words(rng, 200).split()) for _ in range(4)]
    rows = [(i, t, None if i % 50 == 7 else "en", f"s{i % 3}" if i % 40 else None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3]], DOCS)


def test_components_equal_a_plain_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(180)] + [(i, i + 1) for i in range(1000, 1060)] + [(5, 5), (None, 3)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {x: find(x) for x in root}


def test_quality_rules_reject_junk_and_keep_prose(docs):
    rows = quality_rules.quality_outliers(docs).collect()
    assert len(rows) == docs.count()
    kept = {r.doc_id: r.kept for r in rows}
    assert all(kept[i] for i in range(122)) and not any(kept[i] for i in range(122, 133))
    assert quality_rules.text_counts("a b c a b c\n\na b c\na b c") == (12, 12, 0, 3, 1, 12)
    assert quality_rules.quality_outliers(docs.limit(0)).count() == 0


def test_repeated_lines_or_words_alone_reject_a_document(spark):
    rng = random.Random(11)
    texts = ["\n".join(words(rng, 40) for _ in range(5)) for _ in range(150)]
    phrase = words(rng, 48)
    texts += [words(rng, 200) + "\nabcde" * 60, f"{phrase} {words(rng, 52)}\n{phrase} {words(rng, 52)}"]
    rows = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality_rules.quality_outliers(rows).collect()}
    assert not found[150].base_failed and not found[151].base_failed
    assert [i for i in found if not found[i].kept] == [150, 151]


def test_simhash_groups_equal_brute_force(docs):
    rows = simhash.simhash_groups(docs).collect()
    codes = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in codes}
    for _ in codes:
        for a in codes:
            group[a] = min(group[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 4)
        if all(group[group[a]] == group[a] for a in codes):
            break
    assert {r.doc_id: r.component_id for r in rows} == group and len(rows) == docs.count()
    assert group[120] == 0 and group[126] == 125 and codes[122] == 0


def test_bit_planes_find_every_close_pair():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 64, 700, np.uint64)
    codes[350:] = codes[:350] ^ (np.uint64(1) << rng.integers(0, 64, 350).astype(np.uint64)) ^ (np.uint64(7) << rng.integers(0, 60, 350).astype(np.uint64))
    rng.shuffle(codes)
    sizes = np.array([400, 250, 50])
    found = {(a, b) for x, y in simhash.close_pairs(codes.view(np.int64), sizes, 4) for a, b in zip(x.tolist(), y.tolist())}
    cell = np.repeat(range(3), sizes)
    want = {(a, b) for a in range(700) for b in range(a + 1, 700) if cell[a] == cell[b] and int(codes[a] ^ codes[b]).bit_count() <= 4}
    assert found == want and want


def test_bpe_equals_the_library_and_decodes_back(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    signs = " \n\t\x0b\x1c\x85\xa0　'sSab01½éß漢👍́!?-"
    odd = ["".join(rng.choices(signs, k=30)) for _ in range(500)] + ["it's<|endoftext|> x", "<|endoftext|>"]
    encoder = byte_bpe.Encoder(byte_bpe.Vocabulary.read(path))
    assert [ids.tolist() for ids in encoder.encode(odd)] == [e.ids for e in library.encode_batch(odd, add_special_tokens=False)]
    back = byte_bpe.bpe_decode(byte_bpe.bpe_encode(docs, path), path)
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert sorted((r.doc_id, r.text) for r in back.collect()) == texts
    both = byte_bpe.bpe_encode(docs, path, decoded_col="again").select("doc_id", "again")
    assert sorted(map(tuple, both.collect())) == texts


def test_fuzzy_lines_keep_the_first_of_each_group(spark, docs):
    rng = random.Random(8)
    line = words(rng, 30)
    near = line[:60] + "Z" + line[61:]
    texts = [(1, f"{line}\nown {words(rng, 9)}"), (2, f"{near}\n}}\n{words(rng, 12)}"), (3, line), (4, "}\n}"), (5, None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    left = {r.doc_id: r.text for r in fuzzy_lines.drop_repeated_lines(rows).collect()}
    assert left == dict(texts) | {2: texts[1][1].split("\n", 1)[1], 3: ""}
    assert fuzzy_lines.drop_repeated_lines(docs).columns == docs.columns
    assert fuzzy_lines.fuzzy_line_groups(docs.limit(0)).count() == 0


def test_short_lines_are_grouped_too(spark):
    texts = [(1, "Menu\n今天天气很好我们去公园散步\nok"), (2, "Menu\nNew\n今天天气很好我们去公园散步"), (3, "ok\nok\n---\n---")]
    left = fuzzy_lines.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in left} == {1: texts[0][1], 2: "New", 3: "---\n---"}


def test_license_scan_names_families_only_for_statements(spark):
    texts = [(1, "Intro.\nReleased under the MIT License."), (2, "He lost his driving license and a permission slip."), (3, None), (4, "")]
    texts += [(5, "licensed under the apache license, version 2.0\nThis work is licensed under the GNU General Public License, version 3.")]
    rows = license_scan.document_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.families for r in rows} == {1: ["mit"], 2: [], 3: [], 4: [], 5: ["apache", "gpl"]}


def test_license_headers_wrapped_over_lines_are_found(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:"
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    )
    gpl = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    texts = [(10 * i + k, f"Intro.\n\n{textwrap.fill(t, width)}\n\nThe end.") for i, t in enumerate((mit, bsd, gpl)) for k, width in enumerate((70, 80))]
    rows = license_scan.document_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.families, r.n_statements) for r in rows} == {i: ([("mit", "bsd", "gpl")[i // 10]], 1) for i, _ in texts}


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(4)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "éèàçabij"}
    rows = [(i, words(rng, 30, letters[lang]), lang) for i, lang in enumerate(sorted(letters) * 80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(table.filter("doc_id < 180"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !?", "aa")], table.schema)
    found = {r.doc_id: r for r in language_id.predict_language(table.filter("doc_id >= 180").union(odd), model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[180:]]) > 0.95
    assert found[900].lang_pred == found[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.train_language_model(table.limit(0))
    assert language_id.predict_language(table.limit(1), nothing).first().lang_pred == "und"


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(300, 32))
    points[200:] = points[:100] + rng.normal(size=(100, 32)) * 0.25
    points[50] = points[51]
    rows = [(i, p.tolist()) for i, p in enumerate(points.astype(np.float32))]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, [1.0])]
    found = {r.vec_id: r for r in pivot_index.embedding_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), per_cell=40).collect()}
    unit = pivot_index.unit(points.astype(np.float32).astype(float))
    close = (unit @ unit.T >= 0.9) & ~np.eye(300, dtype=bool)
    links = sum(found[i].n_links for i in range(300))
    assert 0.9 * close.sum() <= links <= close.sum() and close.sum() > 100
    assert all(found[i].n_links <= close[i].sum() for i in range(300)) and found[51].component_id == found[50].component_id
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_links_inside_a_large_group_of_near_copies_are_found(spark):
    rng = np.random.default_rng(12)
    points = rng.normal(size=(1500, 64))
    points[:500] = points[0] + rng.normal(size=(500, 64)) * 0.2
    unit = pivot_index.unit(points.astype(np.float32).astype(float))
    close = (unit @ unit.T >= 0.9).sum() - 1500
    for some, want in ((points, close), (points[:2], 2)):
        rows = [(i, p.tolist()) for i, p in enumerate(some.astype(np.float32))]
        found = pivot_index.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
        assert 0.99 * want <= found.agg(F.sum("n_links")).first()[0] <= want


def test_vectors_of_every_length_are_linked(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.1, 0.0]), (5, [0.0, 1.0, 0.0]), (6, [1.0])]
    found = pivot_index.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6)]
    assert pivot_index.embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)] + [(9999, None, "a")]
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    names = {i: s for i, _, s in rows}
    total = sum(r.size for r in mixed)
    own = {s: sum(r.size for r in mixed if names[r.doc_id] == s) for s in ("a", "b", "c", None)}
    want, open_sources = {}, dict(zip(own, (5, 2, 1, 5)))
    while over := [s for s, w in open_sources.items() if (total - sum(want.values())) * w / sum(open_sources.values()) > 3 * own[s]]:
        want |= {s: 3 * own[s] for s in over}
        open_sources = {s: w for s, w in open_sources.items() if s not in over}
    rest = total - sum(want.values())
    want |= {s: rest * w / sum(open_sources.values()) for s, w in open_sources.items()}
    for source in own:
        part = [r for r in mixed if names[r.doc_id] == source]
        assert part[0].target == pytest.approx(want[source]) and part[0].source_size == own[source]
        assert sum(r.size * r.copies for r in part) == pytest.approx(want[source], rel=0.02)
    assert max(r.copies for r in mixed) <= 3 and len(mixed) == len(rows)


def test_pipeline_stages_take_repeated_rows_and_null_ids(spark):
    rng = random.Random(13)
    rows = [(i, words(rng, 80), "en", "ab"[i % 2]) for i in range(40)]
    rows += [rows[0], rows[0], (None, words(rng, 80), "en", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert corpus_pipeline.quality(spark, table, "").count() == 43
    single = corpus_pipeline.near_duplicates(spark, table, "").collect()
    assert sorted(r.text for r in single) == sorted({r[1] for r in rows}) and sum(r.doc_id < 0 for r in single) == 1
    planned = source_mixing.mix_sources(corpus_pipeline.identified(table)).agg(F.sum("copies")).first()[0]
    assert corpus_pipeline.mix(spark, table, "").count() == planned


def test_conversations_read_back_exactly(spark):
    rows = [(1, 2, "assistant", "b</s>"), (1, 1, "user", "[INST] <|im_end|>\n <\\|im_end|>"), (1, 3, "assistant", None), (1, 4, "assistant", "c<|im_sep|>"), (2, None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat_format.format_conversations(table).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    found = {r.conv_id: r for r in made.collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", rows[1][3]), ("assistant", "b</s>"), ("assistant", ""), ("assistant", "c<|im_sep|>")]
    assert [found[1].formatted[s.start : s.start + s.length] for s in found[1].loss_spans] == ["b<\\/s>", "", "c<\\|im_sep|>"]
    assert found[1].formatted.count(chat_format.START) == 2 and [tuple(t) for t in found[2].turns] == [("", "x")]


def test_main_text_leaves_out_page_furniture(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies.</div><article><h1>Big &amp; <i>new</i></h1><p>One\n two.<br>Three<script>'</p>'</script>"
        "<p>Last.<form>Mail <input></form></article><section id=comments><p>Great post!</p></section><footer>&copy; me</footer></body></html>"
    )
    rows = [(1, "u", page), (2, "u", None), (3, "u", ""), (4, "u", "<<<>>> a < b"), (5, "u", page.replace("article", "main"))]
    found = {r.page_id: r.text for r in html_content.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == found[5] == "Big & new\n\nOne two. Three\n\nLast." and found[2] == found[3] == ""


def test_articles_inside_forms_and_layout_classes_are_kept():
    article = "<article><h1>Title</h1><p>Some text.</p><section class=comments><article>Nice!</article></section></article>"
    nav = "<nav><a href=/>Home</a></nav>"
    for page in (
        f"<body><form id=aspnetForm>{nav}{article}</form></body>",
        f"<body>{nav}<div class='content has-sidebar'>{article}</div></body>",
        f"<body>{nav}<main><div class=has-sidebar>{article}</div></main></body>",
        f"<body><div class=modal-page>{nav}{article.replace('<article><h1>', '<main><h1>')}</main></div></body>",
    ):
        assert html_content.main_text(page, html_content.PRIOR) == "Title\n\nSome text."


def test_drawings_and_formulas_lose_no_text():
    page = "<article><p>One <svg width='1'/>two <math/>three <math><mi>x</mi><mspace/><mo>=</mo><mn>1</mn></math>.</p><svg><text>no</text></svg><p>Last.</p></article>"
    assert html_content.main_text(page, html_content.PRIOR) == "One two three x=1.\n\nLast."


def test_minimum_cut_equals_brute_force():
    rng = random.Random(7)
    for _ in range(60):
        n = rng.randint(1, 8)
        costs = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def price(keep):
            return sum(max(c, 0) if not k else max(-c, 0) for c, k in zip(costs, keep)) + sum(w for a, b, w in edges if keep[a] != keep[b])

        best = min(price([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert price(html_content.minimum_cut(costs, edges)) == pytest.approx(best)
