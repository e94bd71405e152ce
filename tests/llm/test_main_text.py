"""Main text of pages whose markup misleads or is broken, and what the minimum cut adds.  All pages are made up."""

import time

import pytest

from distrilake.llm.html_content import PRIOR, block_costs, extract_main_text, main_text, text_blocks

LONG = "The river rose for three days, and on the fourth the town stood under water, its streets quiet and brown."
NAV = "<nav><ul><li><a href=/>Home</a></li><li><a href=/a>About us</a></li></ul></nav>"


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<article><h1 class='page-header'>Flood</h1><p>{LONG}</p></article>", f"Flood\n\n{LONG}"),
        (f"<article><div class='header'><h1>Flood</h1></div><p>{LONG}</p></article>", f"Flood\n\n{LONG}"),
        (f"<body>{NAV}<div class='search-engine-history'><p>{LONG}</p><p>{LONG}</p></div></body>", f"{LONG}\n\n{LONG}"),
        (f"<article><p><a href=/x\">{LONG}</a></p><p class=\"b\">{LONG}</p></article>", f"{LONG}\n\n{LONG}"),
        (f"<article><p>{LONG}</p><button>Send<p>{LONG}</p></article>", f"{LONG}\n\n{LONG}"),
        (f"<article><p>{LONG} <button>Send</button>Yes.</p><select><option>One<option>Two</select></article>", f"{LONG} Yes."),
        (f"<article><p>{LONG}</p><div class=ad>Buy now!</div><section class=comments><p>{LONG}</p></section></article>", LONG),
        (f"<article><p>{LONG}<!-- <p>no --></p><script>'</p>'</script><p title='>'>a < b</p></article><!-- open <p>no", f"{LONG}\n\na < b"),
    ],
)
def test_misleading_names_and_broken_tags(page, text):
    assert main_text(page, PRIOR) == text


def test_the_cut_overrules_single_blocks():
    """Without telling markup, a short line between paragraphs stays and a long teaser between links goes."""
    links = "".join(f"<li><a href=/{i}>More news {i}</a></li>" for i in range(6))
    teaser = "Read what happened, and why."
    page = f"<div><ul>{links}<li>{teaser}</li>{links}</ul></div><div><p>{LONG}</p><p>No</p><p>{LONG}</p></div>"
    blocks = text_blocks(page)
    alone = {b.words for b, cost in zip(blocks, block_costs(blocks, PRIOR)) if cost > 0}
    assert teaser in alone and "No" not in alone
    assert main_text(page, PRIOR) == f"{LONG}\n\nNo\n\n{LONG}"


@pytest.mark.parametrize("part", ['<a href="', "<a b='x\" ", "<!-- ", "</", "<a ", "<script>", "<div>", "<button>", "<a b='x' c=\""])
def test_a_broken_page_takes_time_in_proportion(part):
    start = time.process_time()
    main_text(part * (1_000_000 // len(part)), PRIOR)
    assert time.process_time() - start < 15


def test_weights_are_learnt_from_stated_parts(spark):
    article = f"{NAV}<article><h1>Flood</h1><p>{LONG}</p></article><footer>© Town News</footer>"
    plain = f"<div><a href=/>Home</a></div><div>{LONG}</div><div>{LONG}</div><div>© Town News</div>"
    rows = [(i, article, "x") for i in range(20)] + [(20, plain, "x"), (20, plain, "x"), (21, None, "x"), (None, "", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted(r.text for r in found) == sorted([f"Flood\n\n{LONG}"] * 20 + [f"{LONG}\n\n{LONG}"] * 2 + ["", ""])
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
