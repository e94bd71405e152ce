"""URL rules against trying every rule on every URL.  All URLs and rules are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from distrilake.llm.url_filter import build_index, filter_urls, find_rules, longest_rules

RULES = "host string, path string, verdict string, page_id int"
PAGES = "page_id long, url string, host string, rule string"


def try_all(url, rules, default="allow"):
    """(host, path, rule, verdict) by the longest rule that fits."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut], rest[cut:].split("?")[0].split("#")[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fit = [(len(h) + len(p), len(h), v == "block", h + p, v) for h, p, v, _ in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[3:] if fit else (None, default)))


@pytest.fixture(scope="module")
def case():
    rng = random.Random(8)
    hosts = ["com", "a.com", "b.a.com", "aa.com", "ñ.com", "net", "x.net", "com.net"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/é"]
    rules = [(h, p, rng.choice(["allow", "block"]), 1) for h in hosts for p in paths if rng.random() < 0.5]
    rules += [("com", "/en/", "allow", 1), ("com", "/en/", "block", 1)]
    urls = [
        f"{rng.choice(['http', 'HTTPS', 'a b'])}://{rng.choice(['', 'www.', 'WWW.', 'b.'])}{rng.choice(hosts + ['org', 'xcom'])}"
        f"{rng.choice(paths + ['/english', '/EN/'])}{rng.choice(['', '?q=/en/', '#top', '/en/://x'])}"
        for _ in range(600)
    ]
    urls += [None, "", "a.com/en", "://", "http://", "http://?a.com/", "http://a.com:80/en/", "http://Éa.com/", "http://" + "a." * 40_000 + "com/en/" + "x" * 100_000]
    return rules, urls


def test_verdicts_equal_trying_all_rules(spark, case):
    rules, urls = case
    rows = [(i, url, "x", "y") for i, url in enumerate(urls)]
    found = filter_urls(spark.createDataFrame([*rows, rows[3]], PAGES), spark.createDataFrame(rules, RULES)).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        assert tuple(row)[1:] == try_all(urls[row.page_id], rules)


def test_rules_with_one_digest_are_told_apart(spark, case):
    rules, urls = case
    few = lambda texts: np.array([len(t) % 3 for t in texts.to_pylist()], np.uint64)
    index = build_index(spark.createDataFrame(rules, RULES), 1000, digest=few)
    names = index["rule"].to_pylist()
    at = find_rules(index["key"].to_numpy(), index["rule"].chunk(0), pa.array([*names, "nothing", "a", "bb"]), few)
    assert at.tolist() == [*range(len(names)), -1, -1, -1]
    found = longest_rules(pa.array(["www.a.com"]), pa.array(["/none"]), index, [(3, 1), (3, 0)], few)
    assert found[0] < 0 or names[found[0]] in ("com/", "com")


def test_empty_tables_and_too_many_rules(spark, case):
    rules, none = spark.createDataFrame(case[0], RULES), spark.createDataFrame([], RULES)
    pages = spark.createDataFrame([(1, "http://a.com/", "x", "y")], PAGES)
    assert filter_urls(pages.limit(0), rules).count() == 0
    assert tuple(filter_urls(pages, none, default="block").first()) == (1, "a.com", "/", None, "block")
    with pytest.raises(ValueError, match="limit of 3"):
        filter_urls(pages, rules, max_rules=3)
