"""Main text of web pages by minimum-cut labelling of their text blocks."""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that hold raw text up to their end tag, none of it text of the page.
RAW = "script style template noscript title textarea iframe".split()
#: Controls and drawings, whose text is left out.  One that is not closed ends where a block begins or ends.
SILENT = set("select option optgroup button svg canvas object audio video datalist".split())
#: Elements that start a new block of text.
BLOCK = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id or role, that state what a part of a page is for.
CONTENT_TAGS, CHROME_TAGS = {"article", "main"}, {"nav", "footer", "aside", "form", "menu", "dialog"}
CHROME_WORDS = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login modal nav navbar navigation newsletter notice notification pagination pager popup promo promotion "
    "related reply replies respond share sharing sidebar signup social sponsor sponsored subscribe".split()
)
#: Those that also say so of what encloses an article; others, as in "has-sidebar", may only describe the layout.
ASIDE_WORDS = set("comment comments disqus promo promotion related replies reply respond sponsor sponsored".split())
#: Words that only hint at it: parts of articles have such names too.
CONTENT_HINTS = set("article content main post entry story body text".split())
CHROME_HINTS = set("form header masthead menu search toolbar widget".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TAG_NAME = re.compile(r"[a-zA-Z][^\s/>]*")
ATTRIBUTE = re.compile(r"[\s/]*(?:(?P<end>>)|(?P<name>[^\s/>][^\s/>=]*)(?:\s*=\s*(?:(?P<quote>[\"'])|(?P<value>[^\s>]*)))?)")
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW}
#: Log odds of content before any page was seen: constant, length, share of links, full stop, heading, commas,
#: place on the page, copyright sign, what the markup states and what it hints at.
PRIOR = np.array([-1.5, 0.4, -3.0, 1.0, 1.0, 0.3, 0.0, -2.0, 5.0, 1.0])
MARKUP = slice(8, 10)
#: The text counts for so much at most, so that it does not overrule what the markup states.
TEXT_LIMIT = 3.0
SAMPLE_BLOCKS = 50_000
#: Cost of telling neighbours apart, less with each element between them.
ADJACENT, SIBLING = 1.0, 0.5


@dataclass
class Tag:
    """A start or end tag, the text before it, and the words of its class, id and role."""

    before: str
    name: str
    closes: bool = False
    empty: bool = False
    names: frozenset[str] = frozenset()


@dataclass
class Text:
    """One block of text and where it stands."""

    words: str
    path: tuple[int, ...]  #: numbers of the elements around it, from the root
    markup: tuple[int, int]  #: what the markup states and hints: 1 content, -1 page furniture, 0 nothing
    linked: int  #: characters inside links
    heading: bool


def read_tags(page: str) -> Iterator[Tag]:
    """The tags of a page in order, then one without a name for the text after the last.

    Every character is read once, however tags, quotes and comments are
    broken: each search starts where the last one ended.  A quote that is
    never closed does not count as one.
    """
    last_quote = {quote: page.rfind(quote) for quote in "\"'"}
    text = at = 0
    while (at := page.find("<", at)) >= 0:
        closes = page.startswith("/", at + 1)
        name = TAG_NAME.match(page, at + 1 + closes)
        if name is None:
            if page[at + 1 : at + 2] not in ("!", "?", "/"):
                at += 1  # a plain "<"
                continue
            comment = page.startswith("<!--", at)
            end = page.find("-->" if comment else ">", at + 2)
            yield Tag(page[text:at], "")
            text = at = len(page) if end < 0 else end + (3 if comment else 1)
            continue
        tag, before, end, names, empty = name[0].lower(), page[text:at], name.end(), set(), False
        while (part := ATTRIBUTE.match(page, end)) and not part["end"]:
            value, end = part["value"] or "", part.end()
            if part["quote"] and last_quote[part["quote"]] >= end:
                close = page.index(part["quote"], end)
                value, end = page[end:close], close + 1
            if part["name"].lower() in ("class", "id", "role"):
                names.update(w.lower() for w in NAME_WORD.findall(value))
        if part:
            empty, end = page[part.end() - 2] == "/", part.end()
        else:
            end = len(page)
        if tag in RAW_END and not closes:
            close = RAW_END[tag].search(page, end)
            end = close.start() if close else len(page)
        yield Tag(before, tag, closes, empty, frozenset(names))
        text = at = end
    yield Tag(page[text:], "")


def markup_of(tag: Tag, around: tuple[int, int], holds: bool) -> tuple[int, int]:
    """What an element states and hints about its text, given its parent's and whether it ``holds`` an article."""
    stated, hinted = around
    if tag.name == "main":
        return 1, 0
    if stated < 0 or tag.name in CHROME_TAGS and not (tag.name == "form" and holds):
        return -1, hinted
    if tag.name in ("html", "body"):
        return around
    content = bool(tag.names & CONTENT_HINTS)
    if tag.names & (ASIDE_WORDS if holds or content else CHROME_WORDS):
        return -1, hinted
    if tag.name == "article":
        return 1, 0
    if not holds and (tag.names & CHROME_HINTS and not content or tag.name == "header"):
        return stated, -1
    return stated, 1 if content else hinted


def text_blocks(page: str) -> list[Text]:
    """Blocks of text in page order: references decoded, white space made single."""
    blocks: list[Text] = []
    around: list[int] = []  # number of the innermost element of each block
    stack: list[tuple[str, int]] = [("", 0)]
    elements: list[tuple[Tag, int]] = [(Tag("", ""), 0)]  # with the parent's number
    holders: set[int] = set()  # numbers of the elements around an article
    counts = dict.fromkeys(("a", "math", "article", "silent", "block"), 0)  # open elements of these kinds
    parts: list[str] = []
    linked = 0

    def kinds(name: str) -> list[str]:
        return [k for k, is_one in (("silent", name in SILENT), ("block", name in BLOCK)) if is_one] + [name] * (name in counts)

    def finish() -> None:
        nonlocal linked
        if parts and (words := " ".join("".join(parts).split())):
            inner = [s for s in stack if s[0] in BLOCK or not s[0]]
            blocks.append(Text(words, tuple(s[1] for s in inner), (0, 0), linked, inner[-1][0][:1] == "h" and inner[-1][0][1:].isdigit()))
            around.append(stack[-1][1])
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        for name, _ in stack[depth:]:
            for kind in kinds(name):
                counts[kind] -= 1
        del stack[depth:]

    def innermost(fits: Callable[[str], bool]) -> int:
        return next((d for d in range(len(stack) - 1, 0, -1) if fits(stack[d][0])), 0)

    for tag in read_tags(page):
        if tag.before and not counts["silent"]:
            parts.append(html.unescape(tag.before))
            linked += len(tag.before) * (counts["a"] > 0)
        name = tag.name
        if not name:
            continue
        if name in BLOCK:
            finish()
            if counts["silent"]:
                close(next(d for d, s in enumerate(stack) if s[0] in SILENT))
        elif name == "br":
            parts.append(" ")
        if tag.closes:
            depth = innermost(lambda n: n == name or name not in BLOCK and n in BLOCK)
            if depth and stack[depth][0] == name:
                close(depth)
        elif name not in VOID and name not in RAW_END and not (tag.empty and (name in ("math", "svg") or counts["math"] or counts["silent"])):
            if name in BLOCK or name == "a":
                # A paragraph ends where the next block begins, and with it what was left open in it.
                depth = innermost(lambda n: n in BLOCK)
                if name in BLOCK and depth and (stack[depth][0] == "p" or stack[depth][0] == name == "li"):
                    close(depth)
            if name in CONTENT_TAGS and not counts["article"] and markup_of(tag, (0, 0), False)[0] > 0:
                holders.update(s[1] for s in stack)
            elements.append((tag, stack[-1][1]))
            stack.append((name, len(elements) - 1))
            for kind in kinds(name):
                counts[kind] += 1
    finish()
    said = [(0, 0)]
    for number, (tag, parent) in enumerate(elements[1:], 1):
        said.append(markup_of(tag, said[parent], number in holders))
    for block, number in zip(blocks, around):
        block.markup = said[number]
    return blocks


def features(blocks: list[Text]) -> np.ndarray:
    """What the classifier sees of each block, in the order of ``PRIOR``."""
    n = len(blocks)
    rows = [
        (1.0, np.log1p(len(b.words)), min(1.0, b.linked / len(b.words)), b.words[-1] in ".!?…:\"'»”", b.heading,
         min(3.0, sum(map(b.words.count, ",.;")) / len(b.words) * 20), i / n, "©" in b.words, *b.markup)
        for i, b in enumerate(blocks)
    ]
    return np.array(rows, float).reshape(n, len(PRIOR))


def fit_weights(x: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Logistic regression that starts from, and is drawn to, the ``PRIOR``.

    Each block counts twice, once without its markup, so that the text is
    learnt as well where the markup alone would do.
    """
    plain = x.copy()
    plain[:, MARKUP] = 0
    x, y = np.concatenate([x, plain]), np.concatenate([content, content]).astype(float)
    weights, balance = PRIOR.copy(), np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (balance * (chance - y)) + 0.01 * len(y) * (weights - PRIOR)
        curve = (x * (balance * chance * (1 - chance))[:, None]).T @ x + 0.01 * len(y) * np.eye(len(PRIOR))
        weights -= np.linalg.solve(curve, slope)
    return weights


def train_weights(pages: DataFrame, sample_pages: int = 2000, id_col: str = "page_id", html_col: str = "html") -> np.ndarray:
    """Weights that tell content from page furniture, learnt from blocks whose markup states which they are.

    They come from about ``sample_pages`` whole pages chosen by a hash of their
    id; ``SAMPLE_BLOCKS`` of them at most reach the driver, each as a few
    numbers.  Where the pages state only one kind, the weights stay the ``PRIOR``.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.column(0):
                blocks = text_blocks(page.as_py() or "")
                stated = [(b.markup[0] > 0, x) for b, x in zip(blocks, features(blocks)) if b.markup[0]]
                yield pa.RecordBatch.from_arrays([pa.array([s[0] for s in stated], pa.bool_()), pa.array([s[1] for s in stated], pa.list_(pa.float64()))], ["label", "x"])

    total = max(1, pages.count())
    ticket = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = pages.filter(ticket < sample_pages / total).select(html_col)
    rows = sample.mapInArrow(label, "label boolean, x array<double>").orderBy(F.xxhash64("x"), "x").limit(SAMPLE_BLOCKS).toPandas()
    if rows["label"].nunique() < 2:
        return PRIOR
    return fit_weights(np.array(rows["x"].to_list()), rows["label"].to_numpy())


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    A positive cost is the capacity from the source, a negative one that to
    the sink; edges have the same capacity both ways.  Flow is sent along
    shortest paths level by level until the sink is cut off.  Nodes that could
    go either way stay with the source.
    """
    n = len(costs)
    supply, demand = [max(c, 0.0) for c in costs], [max(-c, 0.0) for c in costs]
    to: list[list[int]] = [[] for _ in range(n)]
    head, room = [], []
    for a, b, capacity in edges:
        to[a].append(len(head))
        to[b].append(len(head) + 1)
        head += [b, a]
        room += [capacity, capacity]
    tiny = 1e-9
    while True:
        level = [0 if d > tiny else -1 for d in demand]
        queue = deque(i for i in range(n) if not level[i])
        while queue:
            at = queue.popleft()
            for e in to[at]:
                if level[head[e]] < 0 and room[e ^ 1] > tiny:
                    level[head[e]] = level[at] + 1
                    queue.append(head[e])
        starts = [i for i in range(n) if supply[i] > tiny and level[i] >= 0]
        if not starts:
            return [depth < 0 for depth in level]
        following = [0] * n
        for start in starts:
            while supply[start] > tiny:
                path, at = [], start
                while level[at] or demand[at] <= tiny:
                    while following[at] < len(to[at]):
                        e = to[at][following[at]]
                        if room[e] > tiny and level[head[e]] == level[at] - 1 >= 0:
                            break
                        following[at] += 1
                    else:
                        if not path:
                            break
                        at = head[path.pop() ^ 1]
                        following[at] += 1
                        continue
                    path.append(e)
                    at = head[e]
                else:
                    flow = min([supply[start], demand[at], *(room[e] for e in path)])
                    supply[start] -= flow
                    demand[at] -= flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    continue
                break


def block_costs(blocks: list[Text], weights: np.ndarray) -> np.ndarray:
    """Log odds that each block is content, by its own text and markup."""
    x = features(blocks)
    markup = x[:, MARKUP] @ weights[MARKUP]
    return np.clip(x @ weights - markup, -TEXT_LIMIT, TEXT_LIMIT) + markup


def main_text(page: str | None, weights: np.ndarray) -> str:
    """The page's content blocks joined by blank lines; empty for a null page."""
    blocks = text_blocks(page) if page else []
    if not blocks:
        return ""
    costs = block_costs(blocks, weights)
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            before = blocks[i - 1].path
            common = next((k for k, (a, b) in enumerate(zip(before, block.path)) if a != b), min(len(before), len(block.path)))
            edges.append((i - 1, i, ADJACENT / (1 + max(0, len(before) + len(block.path) - 2 * common - 2))))
        parent = block.path[:-1]
        if last.get(parent, i - 1) != i - 1:
            edges.append((last[parent], i, SIBLING))
        last[parent] = i
    return "\n\n".join(b.words for b, keep in zip(blocks, minimum_cut(costs.tolist(), edges)) if keep)


def extract_main_text(pages: DataFrame, sample_pages: int = 2000, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``text``, the main text of each page.

    A classifier of text and markup, trained on blocks whose elements state
    what they are, prices each block as content or page furniture; a minimum
    cut labels the blocks so that neighbours agree unless their prices say
    otherwise.  Whole pages are read.  Null, empty and text-free pages give an
    empty text; repeated rows are treated alike.  Other columns are kept,
    except one named ``text``.
    """
    weights = train_weights(pages, sample_pages, id_col, html_col)
    others = [c for c in pages.columns if c not in (html_col, "text")]
    schema = pages.select(*others, F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *rest, column = batch.columns
            yield pa.RecordBatch.from_arrays([*rest, pa.array([main_text(p.as_py(), weights) for p in column], pa.string())], [*others, "text"])

    return pages.select(*others, html_col).mapInArrow(run, schema)
