"""The main text of web pages, by boosted trees over the elements of each page.

Every element is described by its tag, the words of its class, id and role, its depth, the length, place,
punctuation and link share of the text below it, and how it compares with its siblings.  Trees trained on made-up layouts
give the probabilities that it lies inside boilerplate and, if not, that it is boilerplate itself.  Labels
are then chosen for the page as a whole: dropping an element drops all that lies in it, so what its contents
look like counts for or against it.  Sums are made from the leaves up, the choice from the root down.

Text is cut into blocks at block elements; white space inside a block becomes one space, and two line
breaks join the blocks.  Scripts, styles, comments and the page head have no text.  Unclosed and stray tags
are tolerated.  Null and empty pages have an empty text.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm import boosted_trees
from pickwise.llm.page_layouts import random_page
from pickwise.session import ship_package

#: Made-up pages to train on, and pages whose elements are scored at a time.
TRAINING_PAGES, PAGES_AT_ONCE = 3000, 64

_BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
                    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th "
                    "thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = frozenset("head script style noscript template svg iframe textarea select title object".split())
_RAW = re.compile(r"(?i)script|style|textarea|title|iframe")
# Opening one of these ends an open element of the other kind, up to the nearest container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
_FENCES = frozenset("ul ol dl table select div section article main aside body".split())

_TOKEN = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""")
_ATTRIBUTE = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
_TAGS = ["p", "div", "section", "article", "main", "aside", "nav", "header", "footer", "form", "ul", "ol", "li", "a", "span", "button",
         "h1", "h2", "table", "td", "blockquote"]
_WORDS = ["nav", "menu", "breadcrumb", "topbar", "tab", "pagina", "head", "mast", "foot", "copyright", "legal", "colophon", "side",
          "widget", "related", "column", "trend", "recommend", "read", "cookie", "notice", "alert", "consent", "gdpr", "paywall",
          "newsletter", "subscribe", "popup", "ad", "ads", "advert", "sponsor", "promo", "banner", "comment", "response", "disqus",
          "discussion", "repl", "share", "social", "author", "tags", "search", "login", "content", "body", "article", "post", "entry",
          "story", "main", "text", "contentinfo", "complementary", "dialog", "icon", "row", "col", "container"]


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    attributes: str
    chars: int = 0
    linked: int = 0
    marks: int = 0
    before: int = 0
    below: int = 0
    children: list[int] = field(default_factory=list)


def parse(page: str) -> tuple[list[Element], list[tuple[int, str | None]]]:
    """Elements in page order, and the page's texts and block breaks (None), each with its element."""
    elements, open_, pieces = [Element("", -1, 0, "")], [0], []
    silent, at, last = 0, 0, page.rfind(">") + 1

    def close(to: int) -> None:
        nonlocal silent
        while len(open_) > to:
            tag = elements[open_.pop()].tag
            silent -= tag in _SILENT
            if tag in _BLOCKS:
                pieces.append((open_[-1], None))

    def text(start: int, end: int) -> None:
        if end > start and not silent:
            pieces.append((open_[-1], page[start:end]))

    begin = 0  # of the text that hasn't been taken yet
    while (at := page.find("<", at)) >= 0:
        if page.startswith(("<!", "<?"), at):
            text(begin, at)
            mark = "-->" if page.startswith("<!--", at) else ">"
            end = page.find(mark, at + 2)
            at = begin = len(page) if end < 0 else end + len(mark)
            continue
        match = _TOKEN.match(page, at, last) if at < last else None
        if not match:
            at += 1
            continue
        text(begin, at)
        at = begin = match.end()
        tag, closing = match[2].lower(), match[1]
        if closing:
            for i in range(len(open_) - 1, 0, -1):
                if elements[open_[i]].tag == tag:
                    close(i)
                    break
                if elements[open_[i]].tag in _FENCES and tag not in _BLOCKS:
                    break
            continue
        if tag in _BLOCKS:  # a block ends an open paragraph and what is open in it
            for i in range(len(open_) - 1, 0, -1):
                own = elements[open_[i]].tag
                if own == "p" or own in _ENDS.get(tag, ()):
                    close(i)
                    if own == "p":
                        break
                elif own in _FENCES:
                    break
            pieces.append((open_[-1], None))
        if tag == "br":
            pieces.append((open_[-1], " "))
        if tag in _VOID:
            continue
        elements.append(Element(tag, open_[-1], len(open_), " ".join(a.strip("\"'") for a in _ATTRIBUTE.findall(match[3])).lower()
                                + (" data-drop" if "data-drop" in match[3] else "")))
        elements[open_[-1]].children.append(len(elements) - 1)
        if match[3].endswith("/") and tag in ("svg", "path", "iframe"):
            continue
        open_.append(len(elements) - 1)
        silent += tag in _SILENT
        if _RAW.fullmatch(tag):  # its content has no tags
            end = re.compile(f"(?i)</{tag}").search(page, at)
            text(begin, end.start() if end else len(page))
            at = begin = end.start() if end else len(page)
    text(begin, len(page))
    close(1)
    return elements, pieces


def features(elements: list[Element], pieces: list[tuple[int, str | None]]) -> np.ndarray:
    """One row per element."""
    for owner, text in pieces:
        if text and (size := len(text.strip())):
            elements[owner].chars += size
            elements[owner].marks += text.count(",") + text.count(".")
            if elements[owner].tag == "a":
                elements[owner].linked += size
    for e in reversed(elements[1:]):  # children come after their parents
        parent = elements[e.parent]
        parent.chars += e.chars
        parent.marks += e.marks
        parent.linked += e.chars if e.tag == "a" else e.linked
        parent.below += e.below + 1
    total = max(1, elements[0].chars)
    largest = [0] * len(elements)  # child of each element, in characters
    for e in elements[1:]:
        largest[e.parent] = max(largest[e.parent], e.chars)
    for e in elements:  # text before an element: that before its parent and in its elder siblings
        at = e.before
        for child in e.children:
            elements[child].before = at
            at += elements[child].chars
    rows = []
    for e in elements:
        siblings = elements[e.parent].children if e.parent >= 0 else [0]
        numbers = [e.depth, math.log1p(e.chars), e.chars / total, e.linked / max(1, e.chars), e.chars / (1 + e.below),
                   len(siblings), e.chars / max(1, elements[max(0, e.parent)].chars),
                   e.before / total, e.marks / max(1, e.chars), e.chars / max(1, largest[max(0, e.parent)]),
                   elements[max(0, e.parent)].chars / total]
        rows.append((numbers, e.tag, e.attributes.removesuffix(" data-drop")))
    return np.array([numbers + _named(tag, attributes) for numbers, tag, attributes in rows], np.float32)


@lru_cache(maxsize=1 << 14)
def _named(tag: str, attributes: str) -> list[float]:
    tokens = re.findall(r"[a-z]+", attributes)
    # Short words must stand alone, others may begin a longer one.
    return [float(bool(tokens))] + [float(tag == t) for t in _TAGS] + [
        float(any(t == w if len(w) < 4 else t.startswith(w) for t in tokens)) for w in _WORDS]


@lru_cache(maxsize=1)
def boilerplate_model(pages: int = TRAINING_PAGES, seed: int = 1) -> tuple[boosted_trees.Trees, boosted_trees.Trees]:
    """Trees for the log-odds that an element is boilerplate, its surroundings being kept, and that it lies inside boilerplate."""
    rng, x, y, within = random.Random(seed), [], [], []
    for _ in range(pages):
        elements, pieces = parse(random_page(rng))
        dropped = np.array(["data-drop" in e.attributes for e in elements])
        inside = np.zeros(len(elements), bool)
        for i, e in enumerate(elements[1:], 1):
            inside[i] = inside[e.parent] or dropped[e.parent]
        x.append(features(elements, pieces))
        y.append(dropped)
        within.append(inside)
    rows, labels, inside = np.concatenate(x), np.concatenate(y).astype(float), np.concatenate(within)
    # Elements inside boilerplate say nothing about what would be kept.
    return boosted_trees.fit(rows[~inside], labels[~inside]), boosted_trees.fit(rows, inside.astype(float))


def kept_elements(elements: list[Element], logits: np.ndarray, inside: np.ndarray) -> list[bool]:
    """The likeliest labels of the whole page, in which every kept element lies in kept ones.

    ``logits`` are the log-odds that an element is boilerplate if its parent is kept, ``inside`` those that
    it lies inside boilerplate.  The page itself is always kept.
    """
    outside = -np.logaddexp(0, inside)
    drop = (outside - np.logaddexp(0, -logits)).tolist()
    keep = (outside - np.logaddexp(0, logits)).tolist()
    within = (-np.logaddexp(0, -inside)).tolist()
    for i in range(len(elements) - 1, 0, -1):
        if elements[i].chars:
            parent = elements[i].parent
            keep[parent] += max(keep[i], drop[i])
            drop[parent] += within[i]
            within[parent] += within[i]
    kept = [True] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        kept[i] = kept[e.parent] and (keep[i] >= drop[i] or e.tag in ("html", "body"))
    return kept


def _blocks(pieces: list[tuple[int, str | None]], kept: list[bool]) -> Iterator[str]:
    block: list[str] = []
    for owner, text in [*pieces, (0, None)]:
        if text is None:
            if joined := " ".join(html.unescape("".join(block)).split()):
                yield joined
            block = []
        elif kept[owner]:
            block.append(text)


def main_texts(pages: list[str], model: tuple[boosted_trees.Trees, boosted_trees.Trees]) -> list[str]:
    """The main text of each page."""
    parsed = [parse(page) for page in pages]
    rows = np.concatenate([features(*p) for p in parsed]) if parsed else None
    logits, inside = (trees.logits(rows) if parsed else np.zeros(0) for trees in model)
    out, at = [], 0
    for elements, pieces in parsed:
        own = slice(at, at + len(elements))
        out.append("\n\n".join(_blocks(pieces, kept_elements(elements, logits[own], inside[own]))))
        at += len(elements)
    return out


def extract_main_text(pages: DataFrame, page: str = "html") -> Column:
    """A column with the main text of the column ``page`` of ``pages``."""
    ship_package(pages.sparkSession)
    model = boilerplate_model()

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for at in range(0, len(column), PAGES_AT_ONCE):
            out += main_texts([p or "" for p in column.slice(at, PAGES_AT_ONCE).to_pylist()], model)
        return pa.array(out, pa.string())

    return extract(F.col(page))
